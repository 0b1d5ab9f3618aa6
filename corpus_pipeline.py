"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it wrote: poor text goes, then text in no known
language, then all but one document of each group of near-duplicates. The last stage
places what is left in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import stored
from taxilake.llm.language_id import UNKNOWN, identify_languages, train_languages
from taxilake.llm.near_duplicates import near_duplicates
from taxilake.llm.packing import pack_documents
from taxilake.llm.quality import score_quality, train_quality


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Rows that have themselves as doc_id, so that each is judged by its own text, whatever its id."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from the labels."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(_whole_rows(docs), model).where("predicted = 1").select("doc_id.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; their predicted language becomes lang."""
    found = identify_languages(_whole_rows(docs), train_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select("doc_id.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates; rows that share an id or have none are compared like any others."""
    numbered = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-rows")
    kept = near_duplicates(numbered.select(F.col("row_number").alias("doc_id"), "text")).where("kept")
    return numbered.join(kept.select(F.col("doc_id").alias("row_number")), "row_number", "left_semi").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_quality),
    ("language id", known_language),
    ("near-duplicates", one_of_each_group),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
