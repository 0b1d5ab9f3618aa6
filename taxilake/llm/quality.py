"""Text quality from compression: what a dictionary of good text saves over one of bad text.

Each text is compressed with a zstandard dictionary built from good labelled texts
and with one built from bad ones. The size difference, normalised, becomes a
probability by a logistic regression on labelled texts outside the dictionaries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import text_slices
from .linear import fit_logistic, logistic
from .sampling import fold, sample_per_class

DICTIONARY_BYTES = 1 << 18
#: Labelled texts sampled per class to fit on; longer texts than LONGEST_SAMPLE are left out of the fit only.
SAMPLE_PER_CLASS = 2500
LONGEST_SAMPLE = 1 << 20
ACCEPTED = 0.3


@dataclass
class QualityModel:
    """Two dictionaries and the calibration; without dictionaries every text scores ``constant``."""

    dictionaries: tuple[bytes, bytes] | None = None
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None
    constant: float = 0.5

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Compressed-size differences per byte and per compressed byte, with size and compressibility."""
        good, bad = (np.array([len(compress(text)) for text in texts], float) for compress in self._compressors())
        size = np.array([len(text) + 16.0 for text in texts])
        each, relative, packed = (bad - good) / size, (bad - good) / (bad + good), np.log(np.minimum(good, bad) / size)
        length = np.log(size)
        return np.stack([each, relative, packed, packed ** 2, relative * packed, each * packed, length, length ** 2], 1)

    def _compressors(self):
        for dictionary in self.dictionaries:
            yield zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False,
                write_dict_id=False).compress

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text is good."""
        if self.dictionaries is None or not texts:
            return np.full(len(texts), self.constant)
        scaled = (self.features(texts) - self.centre) / self.spread
        return logistic(np.c_[scaled, np.ones(len(texts))] @ self.weights)


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on a sample of about ``per_class`` good and as many bad labelled documents.

    Rows without an id, a text or a quality are not used. However few texts a class has, the
    model learns from them. Only without any text of one class is it constant: the share of good labels, or a
    half without any.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    constant = QualityModel(constant=counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5)
    if len(counts) < 2:
        return constant
    picked = sample_per_class(known, "quality", per_class)  # its size is bounded, so it can be broadcast
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST_SAMPLE)
            .join(F.broadcast(picked), "doc_id").collect())
    rows.sort(key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), row["text"]))  # a fixed shuffle
    texts = [[row["text"].encode() for row in rows if row["quality"] == quality] for quality in (1, 0)]
    fewest = min(map(len, texts))
    if not fewest:
        return constant
    dictionaries = []
    for own in texts:
        samples = own[:max(1, 2 * len(own) // 5)]
        size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
        try:
            dictionaries.append(zstandard.train_dictionary(size, samples, level=3).as_bytes())
        except zstandard.ZstdError:  # too little text to select from: the texts themselves serve as dictionary
            dictionaries.append(b"\n".join(samples)[:DICTIONARY_BYTES])
    model = QualityModel((dictionaries[0], dictionaries[1]))
    rest = [own[max(1, 2 * len(own) // 5):] or own for own in texts]  # a sole text serves for both
    features = model.features(rest[0] + rest[1])
    good = np.repeat([1.0, 0.0], [len(rest[0]), len(rest[1])])
    weight = np.repeat([counts[1] / len(rest[0]), counts[0] / len(rest[1])], [len(rest[0]), len(rest[1])])
    model.centre, model.spread = features.mean(0), features.std(0) + 1e-9
    model.weights = fit_logistic((features - model.centre) / model.spread, good, weight * len(good) / weight.sum(),
                                 ridge=max(1e-2, 25 / fewest ** 2))  # few texts must not decide too much
    return model


def score_quality(docs: DataFrame, model: QualityModel, accepted: float = ACCEPTED) -> DataFrame:
    """Chance of good quality of every whole text: doc_id, score, predicted (1 from ``accepted`` on).

    Null texts count as empty ones, which are scored like any other. Every input
    row gives one row, repeated ones too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = shared.value.score([(text or "").encode() for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array((scores >= accepted).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four folds in five; the fifth is marked held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
