"""Language identification in two steps: the language family first, then the language within it.

Both steps are one-versus-one linear support vector machines on hashed character
n-grams of the whole text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import hashed_ngrams, text_slices
from .linear import fit_linear_svm, logistic
from .sampling import fold, sample_per_class

#: Families of common language codes; a language not named here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNKNOWN = "und"
BUCKETS = 4096
NGRAMS = (2, 3)
#: Documents sampled per language to fit on, and rows turned into features at once.
SAMPLE_PER_LANGUAGE = 500
ROWS_AT_ONCE = 512


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the n-gram shares, so that every text has length 1."""
    counts = hashed_ngrams(texts, NGRAMS, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


@dataclass
class PairwiseChoice:
    """One machine for every two classes; the class that wins most, by chance-weighted votes, is chosen."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseChoice:
        choice = cls(sorted(set(labels)))
        for a, b in combinations(range(len(choice.classes)), 2):
            rows = np.isin(labels, [choice.classes[a], choice.classes[b]])
            choice.weights[a, b] = fit_linear_svm(x[rows], labels[rows] == choice.classes[a])
        return choice

    def chances(self, x: np.ndarray) -> np.ndarray:
        """A share for each class, which add up to 1."""
        votes = np.full((len(x), len(self.classes)), 1e-9 if self.weights else 1.0)
        for (a, b), weights in self.weights.items():
            chance = logistic(4 * (x @ weights[:-1] + weights[-1]))
            votes[:, a] += chance
            votes[:, b] += 1 - chance
        return votes / votes.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """The choice among families, and for each family the choice within it."""

    families: PairwiseChoice | None = None
    languages: dict[str, PairwiseChoice] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and its chance for every text; ``und`` with 0 for texts without letters."""
        found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(lettered)
        if self.families is None or not len(rows):
            return found, score
        x = text_features(texts.take(pa.array(rows)))
        chances = self.families.chances(x)
        best = chances.argmax(1)
        for k, family in enumerate(self.families.classes):
            own = best == k
            within = self.languages[family].chances(x[own])
            found[rows[own]] = np.array(self.languages[family].classes, object)[within.argmax(1)]
            score[rows[own]] = chances[own, k] * within.max(1)
        return found, score


def train_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of every value of lang.

    Documents without lang or without a letter are not used; without any others
    the model answers ``und``.
    """
    usable = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picked = sample_per_class(usable, "lang", per_language)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [row.astype(np.float32).tobytes() for row in text_features(part["text"])]
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.string()), part["lang"],
                                                  pa.array(rows, pa.binary())], ["doc_id", "lang", "features"])

    rows = picked.mapInArrow(featured, "doc_id string, lang string, features binary").collect()
    if not rows:
        return LanguageModel()
    rows.sort(key=lambda row: (row["doc_id"] or "", row["lang"], row["features"]))
    x = np.stack([np.frombuffer(row["features"], np.float32) for row in rows]).astype(float)
    languages = np.array([row["lang"] for row in rows], object)
    family_of = defaultdict(str, {code: family for family, codes in FAMILIES.items() for code in codes})
    families = np.array([family_of[language] or language for language in languages], object)
    return LanguageModel(PairwiseChoice.fit(x, families), {
        family: PairwiseChoice.fit(x[families == family], languages[families == family]) for family in set(families)})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0. Every input row
    gives one row, repeated ones too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=4 << 20):
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found, score = shared.value.predict(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two folds in three; the third is marked held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_languages(docs.where(fold(F.col("doc_id"), 3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
