"""Near-duplicate documents: MinHash bands find candidates, whole shingle sets confirm them.

Texts with equal shingle sets are joined first, and one of each class goes on. Two
documents that agree on all hashes of a band are candidates. Every document is
first compared with one other only, the best connected of its buckets; after that, just pairs
that are not yet in one component are. So large groups of copies do not cost all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import lowered_words, text_slices
from .components import connected_components, stored
from .vector_blocks import matrix

SHINGLE_WORDS = 5
#: Least similarity, as shares of 100.
SIMILARITY = 75
#: 32 bands of 4 hashes miss a pair of similarity 0.75 once in 190,000 times.
BANDS, BAND_HASHES = 32, 4
#: Estimates from 256 four-bit hashes stray by 0.028; pairs estimated below this, over 5 times that away, are not confirmed.
SKETCH_HASHES, LEAST_ESTIMATE = 256, 0.60
#: Documents of large groups are told apart by finer sketches, whose estimates stray by 0.01: again 5 times that below.
FINE_HASHES, LEAST_FINE_ESTIMATE = 2048, 0.70
#: Documents of one bucket that are compared at once; fuller buckets are dealt out.
TILE_DOCUMENTS = 4096
#: Documents whose ids may be sent to every task to read only their texts; beyond that all texts are shuffled.
BROADCAST_DOCUMENTS = 1_000_000



def _drawn(seed: int, hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts of universal hash functions."""
    drawn = np.random.default_rng(seed).integers(1, 1 << 32, (2, hashes), dtype=np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


_COARSE, _FINE = _drawn(20, SKETCH_HASHES), _drawn(21, FINE_HASHES)
_SHINGLES_AT_ONCE = 1 << 15
#: Text whose shingles a task holds at once, at some 13 bytes for each of text.
_TEXT_AT_ONCE = 2 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, over their bytes in steps of 8."""
    texts = words.cast(pa.binary()).to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    out = _mixed(sizes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    for start in range(0, int(sizes.max(initial=0)), 8):
        rows = np.flatnonzero(sizes > start)
        parts = b"".join(texts[row][start:start + 8].ljust(8, b"\0") for row in rows)
        out[rows] = _mixed(out[rows] ^ np.frombuffer(parts, np.uint64)) + np.uint64(start)
    return out


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as sorted hashes: all of them, and where each text's begin.

    A text of fewer words than a shingle has them all as its only one; a text without words has none.
    """
    words = lowered_words(texts)
    hashed = _word_hashes(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts = np.diff(words.offsets)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    row = np.repeat(np.arange(len(texts)), shingles)
    ends = np.cumsum(shingles)
    first = np.arange(len(row)) - np.repeat(ends - shingles, shingles) + words.offsets[row]
    left = words.offsets[row + 1] - first
    value = np.zeros(len(row), np.uint64)
    for k in range(SHINGLE_WORDS):
        here = hashed[np.minimum(first + k, max(0, len(hashed) - 1))] if len(row) else value
        value = np.where(left > k, _mixed(value * np.uint64(31) + here), value)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def min_hashes(values: np.ndarray, starts: np.ndarray, functions: tuple[np.ndarray, np.ndarray] = _COARSE) -> np.ndarray:
    """The least value of each universal hash function over every set; sets must not be empty."""
    factors, shifts = functions
    out = np.empty((len(starts) - 1, len(factors)), np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    row = 0
    while row < len(out):
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + _SHINGLES_AT_ONCE, side="right")) - 1)
        part, own = short[starts[row]:starts[stop]], starts[row:stop] - starts[row]
        for k in range(len(factors)):
            out[row:stop, k] = np.minimum.reduceat(part * factors[k] + shifts[k], own)
        row = stop
    return out


def sketches(least: np.ndarray) -> np.ndarray:
    """4 bits of each least value, 16 to a number."""
    bits = (_mixed(least.astype(np.uint64)) & np.uint64(15)).reshape(len(least), -1, 16)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash (128 bits of the whole set), bands, sketch (4 bits of each hash)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=_TEXT_AT_ONCE):
            values, starts = shingle_sets(batch["text"])
            counts = np.diff(starts)
            full = np.flatnonzero(counts)
            bands, sketch = np.zeros((len(counts), BANDS), np.uint64), np.zeros((len(counts), SKETCH_HASHES // 16), np.uint64)
            sums = np.zeros((len(counts), 2), np.uint64)
            if len(full):
                least = min_hashes(values, np.append(starts[full], len(values))).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                for k in range(BAND_HASHES):
                    key = _mixed(key * np.uint64(31) + least[:, k:BANDS * BAND_HASHES:BAND_HASHES])
                bands[full] = key
                sketch[full] = sketches(least)
                sums[full, 0] = np.add.reduceat(_mixed(values), starts[full])
                sums[full, 1] = np.add.reduceat(_mixed(values + np.uint64(77)), starts[full])
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(
                pa.list_(pa.int64())) for x in (sums, bands, sketch)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), *lists],
                                             ["doc_id", "n_shingles", "set_hash", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_hash array<long>, "
              "bands array<long>, sketch array<long>")


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every sketch of ``a`` with every one of ``b``: the share of equal hashes, less chance ones."""
    differ = np.zeros((len(a), len(b)), np.int32)
    for k in range(a.shape[1]):
        bits = a[:, k, None] ^ b[None, :, k]
        bits |= bits >> np.uint64(2)
        bits |= bits >> np.uint64(1)
        differ += np.bitwise_count(bits & np.uint64(0x1111111111111111))
    return 1 - differ / (SKETCH_HASHES * 15 / 16)


def fine_sketches(docs: DataFrame) -> DataFrame:
    """doc_id and fine, a sketch of many hashes, of documents with shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=_TEXT_AT_ONCE):
            values, starts = shingle_sets(batch["text"])
            full = np.flatnonzero(np.diff(starts))
            if len(full):
                fine = sketches(min_hashes(values, np.append(starts[full], len(values)), _FINE)).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(full)), pa.FixedSizeListArray.from_arrays(
                    pa.array(fine.ravel()), fine.shape[1]).cast(pa.list_(pa.int64()))], ["doc_id", "fine"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fine array<long>")


def _finely_similar(fine: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows may be similar by their finer sketches; a row of zeros, without one, may be to all."""
    out, known = np.ones(len(a), bool), fine.any(1)
    for start in range(0, len(a), 4096):
        one, other = a[start:start + 4096], b[start:start + 4096]
        bits = fine[one] ^ fine[other]
        bits |= bits >> np.uint64(2)
        bits |= bits >> np.uint64(1)
        differ = np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(1, dtype=np.int64)
        out[start:start + 4096] = (1 - differ / (FINE_HASHES * 15 / 16) >= LEAST_FINE_ESTIMATE) | ~known[one] | ~known[other]
    return out


def _similar_in_bucket(band: int, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one bucket's tile that may be similar and lie in two components, larger id first.

    A pair that also meets in an earlier band is left to that one.
    """
    ids, parts, tile = (rows[name].to_numpy() for name in ("doc_id", "component", "tile"))
    sketch, bands, fine = (matrix(rows[name].combine_chunks(), np.int64).view(np.uint64) for name in ("sketch", "bands", "fine"))
    two = tile.min() != tile.max()
    for start in range(0, len(ids), 256):
        own = slice(start, start + 256)
        near = ((parts[own, None] != parts) & (ids[own, None] > ids)
                & (estimated_similarity(sketch[own], sketch) >= LEAST_ESTIMATE))
        if two:
            near &= tile[own, None] != tile
        a, b = np.nonzero(near)
        a += start
        first = ~(bands[a, :band] == bands[b, :band]).any(1)
        a, b = a[first], b[first]
        similar = _finely_similar(fine, a, b)
        yield ids[a[similar]], ids[b[similar]]


def similar_pairs(placed: DataFrame) -> DataFrame:
    """Pairs (u, v) of documents that share a bucket, may be similar and lie in two components.

    ``placed`` has band, key, n (the bucket's size), doc_id, component, sketch, fine and bands. Buckets
    of more than a tile are dealt out, and every two tiles of them meet in one place.
    """
    tiles = F.ceil(F.col("n") / TILE_DOCUMENTS).cast("int")
    meeting = (placed.withColumn("tile", F.pmod(F.xxhash64("doc_id"), tiles).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
               .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
               .select("band", "key", "low", "high", "tile", "doc_id", "component", "sketch", "fine", "bands"))
    place = ["band", "key", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
            found = [(np.zeros(0, np.int64),) * 2]
            for start, stop in zip(bounds, bounds[1:], strict=False):
                if stop - start > 1:
                    found += _similar_in_bucket(rows["band"][start].as_py(), rows.slice(start, stop - start))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["u", "v"])

        held = None  # the last bucket may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
                keys = np.stack([table[name].to_numpy() for name in place])
                new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
                bounds = np.concatenate([[0], new])
                yield pairs(table, bounds)
                held = table.slice(bounds[-1])
        if held is not None:
            yield pairs(held, np.array([0, held.num_rows]))

    return meeting.repartition(*place).sortWithinPartitions(*place).mapInArrow(search, "u long, v long")


def _texts_of(ids: DataFrame, docs: DataFrame, at_most: int) -> DataFrame:
    """Rows of the documents named by ``ids``, of which there are ``at_most`` so many."""
    return docs.join(F.broadcast(ids) if at_most <= BROADCAST_DOCUMENTS else ids, "doc_id", "left_semi")


def confirmed_links(pairs: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets share ``similarity`` percent of their union."""
    wanted = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    number = 2 * pairs.count()
    if number <= BROADCAST_DOCUMENTS:
        docs = _texts_of(wanted, docs, number)
    texts = docs.select(F.col("doc_id").alias("u"), "text")
    both = (pairs.select("u", "v").join(texts, "u")
            .join(texts.select(F.col("u").alias("v"), F.col("text").alias("other")), "v"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=_TEXT_AT_ONCE, beside="other"):
            counts, keys, rows = [], [], []
            for column in ("text", "other"):
                values, starts = shingle_sets(batch[column])
                counts.append(np.diff(starts))
                rows.append(np.repeat(np.arange(batch.num_rows), counts[-1]))
                keys.append(_mixed(values + rows[-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            key, row = np.concatenate(keys), np.concatenate(rows)
            order = np.argsort(key)
            same = key[order][1:] == key[order][:-1]
            shared = np.bincount(row[order][1:][same], minlength=batch.num_rows)
            linked = 100 * shared >= similarity * (counts[0] + counts[1] - shared)
            yield batch.select(["u", "v"]).filter(pa.array(linked & (shared > 0)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.select("u", "v", "text", "other").mapInArrow(confirm, f"u {kind}, v {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar shingle sets: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable by links; kept marks that document.
    Null and empty texts have no shingles and link with nothing. Rows that share a
    doc_id are one document, linked if any of their texts is; its n_shingles is the
    largest. Rows without an id come back as one row, kept. Other columns are ignored.
    """
    signed = stored(signatures(docs), "signatures")
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_hash").agg(F.min("doc_id").alias("v"))
    copies = named.select("set_hash", F.col("doc_id").alias("u")).join(classes, "set_hash").where("u != v")
    copies = stored(copies.select("u", "v").distinct(), "copies")

    sole = named.join(copies.select(F.col("u").alias("doc_id")), "doc_id", "left_anti")
    banded = sole.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(banded.join(shared, ["band", "key"]), "buckets")
    # The original of a group meets more documents than its copies do, so it is the one to compare with.
    connected = buckets.groupBy("doc_id").agg(F.sum("n").alias("connected"))
    centres = buckets.join(connected, "doc_id").groupBy("band", "key").agg(
        F.max_by("doc_id", F.struct("connected", -F.col("doc_id"))).alias("centre"))
    met = (buckets.join(centres, ["band", "key"]).where("doc_id != centre")
           .groupBy("doc_id", "centre").agg(F.count("*").alias("n")))
    nearest = met.groupBy("doc_id").agg(F.max_by("centre", F.struct("n", -F.col("centre"))).alias("v"))
    tried = stored(nearest.select(F.col("doc_id").alias("u"), "v"), "first-pairs")
    links = stored(confirmed_links(tried, docs), "first-links")

    # What is still apart: every pair of a bucket that lies in two components and may be similar.
    parts = connected_components(links)
    placed = (buckets.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("band", "key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band", "key")
    crowded = stored(placed.join(mixed, ["band", "key"]), "crowded")
    several = crowded.select("doc_id").distinct()
    fine = fine_sketches(_texts_of(several, docs, several.count())).groupBy("doc_id").agg(
        F.when(F.count("*") == 1, F.first("fine")).alias("fine"))  # several texts of one id have none in common
    apart = crowded.join(sole.select("doc_id", "sketch", "bands").dropDuplicates(["doc_id"]), "doc_id").join(
        fine, "doc_id", "left").withColumn("fine", F.coalesce("fine", F.array_repeat(F.lit(0).cast("long"), FINE_HASHES // 16)))
    rest = stored(similar_pairs(apart).join(tried, ["u", "v"], "left_anti"), "other-pairs")
    found = copies.unionByName(links).unionByName(confirmed_links(rest, docs))

    groups = connected_components(found).withColumnRenamed("node", "doc_id")
    counted = signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return counted.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents, one row per document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
