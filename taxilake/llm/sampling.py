"""Repeatable samples and held-out folds by a row's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label`` (all, if fewer), picked by a hash of doc_id."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_class / count)).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    return rows.where(F.col(label).isNotNull() & (place < share))
