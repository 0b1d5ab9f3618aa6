"""The corpus pipeline's filters on rows without an id, and on rows that share one."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_are_judged_by_their_own_text(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    none = docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    with_ids = corpus_pipeline.one_of_each_group(spark, docs, small_dir).count()
    assert corpus_pipeline.one_of_each_group(spark, none, small_dir).count() == with_ids > 1
    shared = docs.limit(1).withColumn("text", F.lit("0123 4567 89")).unionByName(docs.limit(1))
    found = corpus_pipeline.known_language(spark, docs.unionByName(none).unionByName(shared), small_dir)
    assert found.where("doc_id IS NULL").count() == found.where("doc_id IS NOT NULL").count() - 1 > 0
    assert found.where("text = '0123 4567 89'").count() == 0
