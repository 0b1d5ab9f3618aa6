"""How text filters work together: what each removes, alone and after others, in every order.

Every document becomes a 32-bit word whose bit S is set if the document survives the
set S of filters. Counting the words' bits by place, per part and label, tells how many
documents survive each set of filters, and with that every order's steps follow without
looking at a document again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import plain_words, text_slices
from .components import stored

#: The filters, in the order of their bits: too short, too repetitive, too many capitals, symbols, repeated text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Least share of distinct words, and greatest share of capitals among all characters, in percent.
DISTINCT_PERCENT, CAPITAL_PERCENT = 50, 3
SYMBOLS = b"#$%&*|"

_SETS = 1 << len(FILTERS)
#: The survival word of each combination of failed filters: the sets that hold none of them.
SURVIVAL = np.array([sum(1 << chosen for chosen in range(_SETS) if not chosen & failed) for failed in range(_SETS)],
                    np.uint32)
#: Parts whose counts a task holds before it passes them on; results do not depend on it.
_HELD_PARTS = 1000

_CAPITAL, _SYMBOL, _START = 1, 2, 4
_KIND = np.zeros(256, np.uint8)
_KIND[ord("A"):ord("Z") + 1] |= _CAPITAL
_KIND[list(SYMBOLS)] |= _SYMBOL
_KIND[[byte for byte in range(256) if byte & 0xC0 != 0x80]] |= _START  # the first byte of a character


def failed_by_text(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    words = plain_words(texts)
    counts = np.diff(words.offsets)
    own = np.repeat(np.arange(len(texts), dtype=np.int64), counts) * max(1, len(words.distinct)) + words.codes
    distinct = np.bincount(np.unique(own) // max(1, len(words.distinct)), minlength=len(texts))

    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    kinds = _KIND[np.frombuffer(held, np.uint8)[starts[0]:starts[-1]]] if held is not None else np.zeros(0, np.uint8)
    starts = starts - starts[0]
    totals = {}
    for kind in (_CAPITAL, _SYMBOL, _START):
        so_far = np.concatenate([[0], np.cumsum((kinds & kind) > 0)])
        totals[kind] = so_far[starts[1:]] - so_far[starts[:-1]]
    return ((counts < LEAST_WORDS) * 1 + (100 * distinct < DISTINCT_PERCENT * counts) * 2
            + (100 * totals[_CAPITAL] > CAPITAL_PERCENT * totals[_START]) * 4 + (totals[_SYMBOL] > 0) * 8)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders take three words of equal weight at once: their sum stays, their
    carry counts twice. At most two words of each weight are left to be read bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third:2 * third], words[2 * third:3 * third], words[3 * third:]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, rest])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def document_flags(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest (128 bits of the text) and failed (bits of the filters A to D) of every row."""

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in text_slices(batches):
            digests = [blake2b(text.as_buffer() if text.is_valid else b"", digest_size=16).digest() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(digests, pa.binary()),
                 pa.array(failed_by_text(batch["text"]), pa.int32())], ["doc_id", "part", "digest", "failed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    return parts.mapInArrow(flag, f"doc_id {kind}, part string, digest binary, failed int")


def surviving_counts(flags: DataFrame) -> DataFrame:
    """Documents that survive each set of filters: part, chosen (bits of the set), documents, good, toxic.

    ``flags`` has part, failed (bits of all five filters), good and toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            totals = np.stack(list(held.values())) if held else np.zeros((0, 3, _SETS), np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(held), object), _SETS), pa.string()),
                 pa.array(np.tile(np.arange(_SETS), len(held)), pa.int32()), *(pa.array(totals[:, k].ravel()) for k in range(3))],
                ["part", "chosen", "documents", "good", "toxic"])

        for batch in batches:
            coded = batch["part"].dictionary_encode()
            code, words = np.asarray(coded.indices), SURVIVAL[batch["failed"].to_numpy()]
            labels = [np.ones(len(code), bool)] + [batch[name].to_numpy(zero_copy_only=False) for name in ("good", "toxic")]
            for k, part in enumerate(coded.dictionary.to_pylist()):
                found = np.stack([positional_popcount(words[(code == k) & label]) for label in labels])
                held[part] = held.get(part, 0) + found
            if len(held) > _HELD_PARTS:
                yield passed_on()
                held.clear()
        yield passed_on()

    found = flags.select("part", "failed", "good", "toxic").mapInArrow(
        count, "part string, chosen int, documents long, good long, toxic long")
    return found.groupBy("part", "chosen").agg(*(F.sum(name).alias(name) for name in ("documents", "good", "toxic")))


def _steps(survivors: np.ndarray) -> list[dict]:
    """Every step of every order of the filters, from the survivors (all, good, toxic) of each set of filters."""
    every, size = _SETS - 1, len(FILTERS)
    shapley = {}
    for k in range(size):
        without = [chosen for chosen in range(_SETS) if not chosen >> k & 1]
        orders = [factorial(chosen.bit_count()) * factorial(size - 1 - chosen.bit_count()) for chosen in without]
        shapley[k] = sum(int(survivors[0, chosen] - survivors[0, chosen | 1 << k]) * n
                         for chosen, n in zip(without, orders, strict=True))
    rows = []
    for order in permutations(range(size)):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed = survivors[:, before] - survivors[:, after]
            rows.append({
                "filter_order": "".join(FILTERS[x] for x in order), "step": step, "kept": survivors[0, after],
                "removed": removed[0], "redundant": survivors[0, 0] - survivors[0, 1 << k] - removed[0],
                "unique_fails": survivors[0, every ^ 1 << k] - survivors[0, every],
                "good_lost": removed[1], "toxic_lost": removed[2], "shapley": shapley[k]})
            before = after
    return rows


def audited_orders(survivors: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``surviving_counts``."""
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                by_set = np.array([[row["documents"], row["good"], row["toxic"]] for row in counts]).T
                steps = pa.Table.from_pylist(_steps(by_set)).select(names)
                steps = steps.set_column(1, "step", steps["step"].cast(pa.int32()))
                yield from steps.add_column(0, "part", pa.array([part] * len(steps), pa.string())).combine_chunks().to_batches()

    # One entry per set of filters: 32 in each part.
    parts = survivors.groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("chosen", "documents", "good", "toxic"))).alias("counts"))
    return parts.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names[2:]))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five text filters remove from each part (language) of a corpus, for every order of applying them.

    The filters are: under 200 words (A), under half of the words distinct (B), over 3 percent capitals (C), any of
    ``#$%&*|`` (D), and a text that a row with a smaller doc_id has too (E). Per part, order and step: documents kept
    after it, removed by it, redundant (failing its filter, but removed before), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed here and labelled so), and shapley, its filter's removals summed over
    all orders.

    Null texts are empty, a null lang is the empty part. Rows are documents of their own even if they share a
    doc_id; rows without one never count as repeats, nor others as repeats of them. A document has a label if any
    row of ``labels`` with its id says so. Other columns are ignored; an empty table has no parts.
    """
    flags = stored(document_flags(docs), "document-flags")
    first = flags.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    joined = flags.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("failed") + F.when(repeated, 16).otherwise(0)).alias("failed"),
        *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")))
    return audited_orders(surviving_counts(joined))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' audit over all documents and their labels."""
    return filter_audit(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


#: Reference SQL (DuckDB, tables as views under their names): every document is taken through every order.
FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
                 min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts),
failing AS (SELECT doc_id, part, [
    len(words) < 200,
    100 * len(list_distinct(words)) < 50 * len(words),
    100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
    regexp_matches(text, '[#$%&*|]'),
    first_id < doc_id] AS fails FROM split),
labelled AS (SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
                    count(*) AS n FROM failing LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
           FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5),
steps AS (SELECT filter_order, step::INTEGER AS step, substr(filter_order, step, 1) AS letter,
                 [strpos('ABCDE', substr(filter_order, k, 1)) FOR k IN range(1, step)] AS earlier,
                 strpos('ABCDE', substr(filter_order, step, 1)) AS own
          FROM orders, range(1, 6) r(step)),
met AS (SELECT part, filter_order, step, letter, n, good, toxic, fails[own] AS failed,
               len([k FOR k IN earlier IF fails[k]]) > 0 AS gone,
               len([f FOR f IN fails IF f]) AS n_failed FROM labelled, steps),
counted AS (SELECT part, filter_order, step, letter,
    coalesce(sum(n) FILTER (NOT gone AND NOT failed), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (NOT gone AND failed), 0)::BIGINT AS removed,
    coalesce(sum(n) FILTER (gone AND failed), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (failed AND n_failed = 1), 0)::BIGINT AS unique_fails,
    coalesce(sum(n) FILTER (NOT gone AND failed AND good), 0)::BIGINT AS good_lost,
    coalesce(sum(n) FILTER (NOT gone AND failed AND toxic), 0)::BIGINT AS toxic_lost
    FROM met GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
