"""Phrases whose words keep company: counted exactly over a whole corpus, per language.

1. Texts become blocks of word codes with a vocabulary of their own. Words that are
   frequent in a language are numbered, and each block is told the numbers of its own;
   no task ever needs the corpus's vocabulary.
2. Pairs of frequent words are counted in quotient filters, one per share of the corpus,
   which are merged range by range.
3. Longer phrases are counted the same way, but only where all their pairs may be
   frequent, as a bit table of fixed size tells. It never rules out a frequent pair.
4. Each frequent phrase is scored by its weakest cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrow_text import text_slices
from .components import stored
from .quotient_filter import LEAST_ID_BITS, Layout, QuotientFilter

#: Words of the longest phrase.
MOST_WORDS = 5
#: Occurrences of the rarest phrase that counts.
LEAST_COUNT = 100
#: Phrases returned per language.
BEST = 2000
#: The name of texts without a language.
NO_LANGUAGE = "und"

#: Text of a block, n-grams that a task counts before it passes them on, and n-grams per range of
#: the merged filters. They bound memory; results do not depend on them.
BLOCK_BYTES, COUNTED_AT_ONCE, PER_RANGE = 2 << 20, 2 << 20, 2 << 20
#: Size of the table that tells which pairs may be frequent: 8 MB whatever the corpus.
PAIR_TABLE_BITS = 26
#: Shares of a language that are ranked apart before its best phrases are.
_RANKED_APART = 64

_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANKS = _CUTS.copy()
_BLANKS[[0x09, 0x20]] = True


def phrase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of texts, A-Z lower-cased, and the code of every word in order, with -1 where phrases end.

    Phrases end at ``.,;:!?``, at line ends and with the text; null is empty.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if starts[0] == starts[-1]:
        return pa.array([], pa.string()), np.zeros(0, np.int32)
    flat = np.frombuffer(texts.buffers()[2], np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    cut, blank = _CUTS[flat], _BLANKS[flat]
    ends = np.zeros(len(flat) + 1, np.int32)
    np.add.at(ends, starts[:-1], 1)
    piece = np.cumsum(ends[:-1] + cut)
    begins = ~blank
    begins[1:] &= blank[:-1] | (ends[1:-1] > 0)
    piece = piece[begins]

    spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(starts.astype(np.int32)),
                                         pa.py_buffer(np.where(cut, np.uint8(32), flat)))
    words = pc.ascii_split_whitespace(spaced).flatten()
    coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    return coded.dictionary, np.insert(np.asarray(coded.indices), np.flatnonzero(np.diff(piece)) + 1, -1)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Texts of one language at a time as block, lang, words, counts (of each word) and codes (int32, -1 ends a phrase)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, max_bytes=BLOCK_BYTES):
            for lang in pc.unique(batch["lang"]):
                words, codes = phrase_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
                counts = np.bincount(codes[codes >= 0], minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([lang.as_py()]), pa.array([words], pa.list_(pa.string())), pa.array([counts]),
                     pa.array([codes.astype("<i4").tobytes()])], ["block", "lang", "words", "counts", "codes"])
                number += 1

    named = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return named.mapInArrow(cut, "block long, lang string, words array<string>, counts array<long>, codes binary")


def numbered(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Rows with an ``id`` from 1 on without gaps, and their number. Only the sizes of partitions are collected."""
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)
    sizes = dict(placed.groupBy(part).count().collect())
    before, total = {}, 0
    for key in sorted(sizes):
        before[key], total = total, total + sizes[key]
    if not total:
        return placed.withColumnRenamed("place", "id"), 0
    first = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), part)
    return placed.withColumn("id", first + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("place"), total


def numbered_blocks(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """The blocks' words by their ids (uint32), with 0 where a phrase ends or a word has no id. ``words``: lang, word, id."""
    own = blocks.select("block", "lang", F.posexplode("words").alias("code", "word"))
    # At most as many entries as a block has words.
    known = own.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list("code").alias("known"), F.collect_list("id").alias("ids"))

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, known, ids in zip(batch["codes"], batch["known"], batch["ids"], strict=True):
                codes, known = np.frombuffer(held.as_buffer(), "<i4"), known.values.to_numpy()
                table = np.zeros(max(codes.max(initial=0), known.max(initial=0)) + 2, "<u4")  # the last is for -1
                table[known] = ids.values.to_numpy()
                found = table[codes]
                beside = np.append(found[1:], 0) > 0
                yield pa.RecordBatch.from_arrays([pa.array([found[(found > 0) | beside].tobytes()])], ["ids"])

    return blocks.select("block", "codes").join(known, "block").select("codes", "known", "ids").mapInArrow(
        translate, "ids binary")


def pair_places(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Where the pair table has the bit of each pair of ids."""
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - PAIR_TABLE_BITS)).astype(np.int64)


def pair_table(pairs: DataFrame) -> np.ndarray:
    """One bit per place, set for every pair of ``pairs`` (ids): at most 2 ** PAIR_TABLE_BITS bits come to the driver."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pair_places(ids[:, 0], ids[:, 1]) + 1)], ["place"])

    bits = pairs.select("ids").mapInArrow(place, "place long").groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    size = (1 << 15) // 8
    table = np.zeros((1 << PAIR_TABLE_BITS) // 8, np.uint8)
    for bucket, held in bits.toLocalIterator():
        table[(bucket - 1) * size:bucket * size] = np.frombuffer(held, np.uint8)
    return table


def counted_phrases(blocks: DataFrame, sizes: tuple[int, ...], id_bits: int, range_bits: int, least: int,
                    pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of the given numbers of words that occur ``least`` times or more: ids, n.

    ``blocks`` has ids (uint32, 0 between phrases). With ``pairs``, only phrases are counted whose pairs all
    have their bit set in that table.
    """
    layouts = {size: Layout(size, id_bits, range_bits) for size in sizes}
    table = None if pairs is None else blocks.sparkSession.sparkContext.broadcast(pairs)
    columns = ["size", "range", "quotients", "remainders", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {size: [] for size in sizes}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for size, numbers in held.items():
                if numbers:
                    rows = [(size, *row) for row in QuotientFilter.of(np.concatenate(numbers, 1)).packed(layouts[size])]
                    numbers.clear()
                    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], columns)

        waiting = 0
        for batch in batches:
            for block in batch["ids"]:
                ids = np.frombuffer(block.as_buffer(), "<u4")
                joined = (ids[1:] > 0) & (ids[:-1] > 0)
                if table is not None:
                    places = pair_places(ids[:-1], ids[1:])
                    joined &= table.value[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0
                for size in sizes:
                    whole = np.ones(max(0, len(ids) - size + 1), bool)
                    for k in range(size - 1):
                        whole &= joined[k:len(whole) + k]
                    at = np.flatnonzero(whole)
                    if len(at):
                        held[size].append(layouts[size].permuted([ids[at + k] for k in range(size)]))
                        waiting += len(at)
                if waiting > COUNTED_AT_ONCE:
                    yield from passed_on()
                    waiting = 0
        yield from passed_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, filters, waiting = None, [], 0

        def frequent() -> pa.RecordBatch:
            layout, whole = layouts[place[0]], QuotientFilter.merged(filters)
            kept = whole.counts >= least
            ids = np.stack(layout.restored(whole.numbers[:, kept]), 1).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * layout.words, pa.int32()), ids.ravel())
            return pa.RecordBatch.from_arrays([lists, pa.array(whole.counts[kept])], ["ids", "n"])

        for batch in batches:
            for row in range(batch.num_rows):
                here = (batch["size"][row].as_py(), batch["range"][row].as_py())
                if here != place and filters:
                    yield frequent()
                    filters, waiting = [], 0
                place = here
                filters.append(QuotientFilter.unpacked(
                    layouts[here[0]], here[1], *(batch[name][row].as_py() for name in columns[2:])))
                waiting += len(filters[-1].counts)
                if waiting > 2 * PER_RANGE:
                    filters = [QuotientFilter.merged(filters)]
                    waiting = 0
        if filters:
            yield frequent()

    shards = blocks.select("ids").mapInArrow(count, "size int, range long, quotients binary, remainders binary, counts binary")
    return (shards.repartition("size", "range").sortWithinPartitions("size", "range")
            .mapInArrow(merge, "ids array<long>, n long"))


def best_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Every phrase by its weakest cut: ids, a, l, r, and quotient a / (l * r) times 1000 n, rounded down, as score.

    ``phrases`` has ids, a and n (words of its language); ``words`` has ids and a. Of cuts with equal scores the first counts.
    """
    size = F.size("ids")
    parts = phrases.select("ids", "a", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "ids", "a", "n", "k", F.explode(F.array(
            F.struct(F.lit(True).alias("first"), F.slice("ids", F.lit(1), F.col("k")).alias("part")),
            F.struct(F.lit(False).alias("first"), F.slice("ids", F.col("k") + 1, size - F.col("k")).alias("part")))).alias("x"))
    counts = words.select(F.col("ids").alias("part"), F.col("a").alias("part_a")).unionByName(
        phrases.select(F.col("ids").alias("part"), F.col("a").alias("part_a")))
    cuts = parts.select("ids", "a", "n", "k", "x.*").join(counts, "part").groupBy("ids", "k").agg(
        F.max("a").alias("a"), F.max("n").alias("n"), F.max(F.when(F.col("first"), F.col("part_a"))).alias("l"),
        F.max(F.when(~F.col("first"), F.col("part_a"))).alias("r"))
    exact = F.expr("1000 * (CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(15, 0))) "
                   "div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    return (cuts.withColumn("score", exact).groupBy("ids").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut"))
            .select("ids", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def outside_longer(phrases: DataFrame) -> DataFrame:
    """Phrases (ids, a, ...) that occur somewhere without any of the longer phrases that hold them."""
    size = F.size("ids")
    inner = phrases.where(size > 2).select("a", "ids", F.explode(F.sequence(F.lit(2), size - 1)).alias("words"))
    inner = inner.select("a", "ids", "words", F.explode(F.sequence(F.lit(1), size - F.col("words") + 1)).alias("start"))
    held = inner.groupBy(F.slice("ids", F.col("start"), F.col("words")).alias("ids")).agg(F.max("a").alias("longer"))
    return phrases.join(held, "ids", "left").where("longer IS NULL OR longer < a").drop("longer")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to 5 words of every language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z) and stand between blanks; phrases do not cross ``.,;:!?`` or line ends. a is how
    often the phrase occurs (``least`` or more), n the number of words in its language. Cut in two, its parts occur
    l and r times; score is 1000 a n / (l r) rounded down, of the cut where it is lowest. Phrases that occur only
    inside one longer phrase are left out. Equal scores go by higher a, then by the phrase's bytes.

    Null and empty texts have no words, a null lang is ``und``; repeated rows count again, and other columns are
    ignored. An empty table has no phrases.
    """
    blocks = stored(text_blocks(docs), "text-blocks")
    own = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x"))
    frequent = own.groupBy("lang", F.col("x.words").alias("word")).agg(F.sum("x.counts").alias("a")).where(F.col("a") >= least)
    words, known = numbered(frequent, "frequent-words")
    by_lang = blocks.groupBy("lang").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, count: total + count)).alias("n"))
    total = by_lang.agg(F.sum("n")).first()[0] or 0

    id_bits = max(LEAST_ID_BITS, known.bit_length())
    range_bits = max(0, ceil(log2(max(1, total / PER_RANGE))))
    ids = stored(numbered_blocks(blocks, words), "numbered-blocks")
    pairs = stored(counted_phrases(ids, (2,), id_bits, range_bits, least), "frequent-pairs")
    longer = counted_phrases(ids, tuple(range(3, MOST_WORDS + 1)), id_bits, range_bits, least, pair_table(pairs))
    phrases = pairs.unionByName(longer).withColumnRenamed("n", "a")

    spelled = (phrases.select("ids", "a", F.posexplode("ids").alias("at", "id")).join(words.drop("a"), "id").groupBy("ids")
               .agg(F.max("a").alias("a"), F.max("lang").alias("lang"), F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    spelled = stored(spelled.join(by_lang, "lang"), "spelled-phrases")
    scored = best_cuts(spelled, words.select(F.array("id").alias("ids"), "a")).join(
        outside_longer(spelled.select("ids", "a", "lang", "phrase")).drop("a"), "ids")
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_APART))
    ahead = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(
        F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
