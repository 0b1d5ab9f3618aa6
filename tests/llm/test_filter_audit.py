"""The audit of text filters against SQL that takes every document through every order."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxilake.llm import filter_audit


def by_sql(folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(filter_audit.FILTER_AUDIT_SQL)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_audit_equals_sql(spark, tables_root, which):
    expected = by_sql(f"{tables_root}/{which}")
    found = filter_audit.filter_audit_job(spark, f"{tables_root}/{which}")
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())


def test_odd_rows_equal_sql(spark, scratch):
    long = " ".join(f"w{i}" for i in range(199))
    rows = [(1, None, None, "x"), (2, "", None, "x"), (3, long, "", "x"), (4, f"{long} end", "fr", "x"), (5, f"{long}  end\n", "fr", "x"),
            (6, f"{long} end", "de", None), (7, "Ab " * 300, "fr", "x"), (8, "É" * 97 + "AAA", "fr", "x"), (9, "É" * 96 + "AAA", "fr", "x"),
            (10, "a b\x0bc " * 30_000, "fr", "x"), (11, "100 %", "de", "x"), (12, "100 %", "fr", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(4, 1, 0), (6, 1, 1), (7, None, 1), (12, 0, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/{name}.parquet/*.parquet')")
    found = filter_audit.filter_audit_job(spark, scratch).collect()
    assert len(found) == 600 * 3
    assert sorted(map(tuple, found)) == sorted(con.sql(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_rows_without_or_with_one_id(spark):
    docs = spark.createDataFrame([(None, "same", "en"), (None, "same", "en"), (3, "same", "en"), (3, "same", "en"), (4, "same", "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 0)], "doc_id long, quality int, toxic int")
    row = filter_audit.filter_audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (4, 1, 1, 0)
    assert filter_audit.filter_audit(docs.where(F.lit(False)), labels).count() == 0


@given(st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_positional_counts(words):
    found = filter_audit.positional_popcount(np.array(words, np.uint32))
    assert found.tolist() == [sum(word >> bit & 1 for word in words) for bit in range(32)]
