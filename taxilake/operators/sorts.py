"""Ordering and previews of results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_results(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending order on ``keys`` (period for weekly results, hour then weekday for reports)."""
    return df.orderBy(*keys)


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows: a top-``n`` by ``order_by`` when given (taken per task, then merged),
    otherwise any ``n`` rows, as a quick look at a table after it is written."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
