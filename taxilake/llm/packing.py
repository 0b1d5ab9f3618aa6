"""Packing tokenised documents into training sequences of fixed length.

Sum-of-squares packing: with N(g) open sequences that have g free places, a piece
goes where the sum of N(g) squared ends up smallest. That keeps the open gaps
varied, so later pieces find one that fits.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import blank_led_pieces, ragged_take, text_slices
from .byte_pair import SPLIT_PATTERN, read_ranks

SEQUENCE_LENGTH = 2048
#: Pieces that one task packs together. Each such group leaves a handful of sequences partly empty.
GROUP_PIECES = 8192


def _distinct_ids(distinct: pa.Array, vocabulary: tiktoken.Encoding,
                  sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the distinct pieces, end to end, and how many each has.

    Pieces that begin with a blank and do not end with one split in a joined text as they do alone,
    so one call encodes them all.
    """
    joinable = pc.and_(pc.starts_with(distinct, " "), pc.invert(pc.ends_with(distinct, " ")))
    alone = np.flatnonzero(~joinable.to_numpy(zero_copy_only=False))
    joined = np.flatnonzero(joinable.to_numpy(zero_copy_only=False))
    lengths = np.zeros(len(distinct), np.int64)
    led = distinct.take(pa.array(joined))
    ids = vocabulary.encode_to_numpy("".join(led.to_pylist()), disallowed_special=())
    ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(pc.binary_length(led).to_numpy().astype(np.int64)))
    lengths[joined] = np.diff(np.concatenate([[-1], ends]))
    others = [vocabulary.encode_ordinary(text) for text in distinct.take(pa.array(alone)).to_pylist()]
    lengths[alone] = [len(some) for some in others]
    order = np.concatenate([joined, alone])
    starts = np.empty(len(distinct), np.int64)
    starts[order] = np.cumsum(lengths[order]) - lengths[order]
    flat = np.concatenate([ids, np.array([i for some in others for i in some], np.uint32)]).astype("<u4")
    return ragged_take(flat, starts, lengths, np.arange(len(distinct))), lengths


_vocabularies: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def _vocabulary(ranks) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a broadcast rank table and the bytes of each token, built once per Python worker."""
    if id(ranks) not in _vocabularies:
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        _vocabularies.clear()
        _vocabularies[id(ranks)] = (
            tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes)
    return _vocabularies[id(ranks)]


def token_pieces(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """Every document's token ids and then ``end_id``, cut into pieces of at most ``length``.

    Only longer documents are cut; all their pieces are full but the first, which
    may be shorter. Returns doc_id, piece (from 0), start, length and ids_crc32 of
    the ids as little-endian unsigned 32-bit numbers. Strings of special tokens
    are ordinary text. A null or empty text is its end id alone; repeated rows give
    their pieces each time; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, sizes = _vocabulary(ranks.value)
        for batch in text_slices(batches):
            pieces = blank_led_pieces(batch["text"])
            flat, lengths = _distinct_ids(pieces.distinct, vocabulary, sizes)
            ids = ragged_take(flat, np.cumsum(lengths) - lengths, lengths, pieces.codes)
            ends = np.concatenate([[0], np.cumsum(lengths[pieces.codes])])[pieces.offsets]
            rows = []
            for row in range(batch.num_rows):
                own = np.append(ids[ends[row]:ends[row + 1]], np.uint32(end_id)).astype("<u4")
                first = (len(own) - 1) % length + 1
                bounds = [0, *range(first, len(own) + 1, length)]
                rows += [(row, k, a, b - a, zlib.crc32(own[a:b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            row, piece, start, size, crc = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed from the longest to the shortest."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by free places
    opened: dict[int, list[int]] = defaultdict(list)
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    closed = np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # The sum of squares changes by twice N(gap - size) - N(gap), plus a constant.
        growth = np.where(counts[size:capacity] > 0, counts[:capacity - size] - counts[size:capacity], closed)
        best = int(growth.argmin()) if len(growth) else 0
        if len(growth) and growth[best] <= counts[capacity - size]:
            gap = size + best
            counts[gap] -= 1
            sequence[i] = opened[gap].pop()
        else:
            gap = capacity
            sequence[i] = used
            used += 1
        offset[i] = capacity - gap
        if gap > size:
            counts[gap - size] += 1
            opened[gap - size].append(int(sequence[i]))
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces of at most ``length`` into sequences of ``length``; adds sequence_id and offset.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed by one task.
    ``pieces`` is read twice, so it should be stored or cheap.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        sequence, offset = place_pieces(group["length"].to_numpy(), length)
        group["sequence_id"] = group.pop("packing_group") * (1 << 32) + sequence
        group["offset"] = offset
        return group

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("packing_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack whole documents into as few sequences of ``length`` tokens as the method finds.

    One row per piece: the columns of ``token_pieces``, sequence_id and offset.
    An empty table gives no rows.
    """
    pieces = token_pieces(docs, ranks_path, length).persist(StorageLevel.DISK_ONLY)
    return pack_pieces(pieces, length)


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie when the corpus is packed into sequences of 2048."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(folder, "byte_bpe_50k.tiktoken"))
