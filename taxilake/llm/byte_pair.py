"""Byte-level BPE: encoding by automaton matches and backtracking, and decoding.

A sequence of tokens is what the merges produce exactly when every two adjacent
tokens are: merging the bytes of the two gives these two again. So the encoder
takes the longest match at each place, checks it against the token before it
(each pair is checked once and remembered) and goes back to shorter matches when
they do not fit. Work is linear in the length of a word.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from .arrow_text import Pieces, blank_led_pieces, ragged_take, text_slices

#: How the rank files' vocabularies split a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and pairs remembered by a task before it starts afresh; results do not depend on it.
REMEMBERED = 800_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_parts(word: bytes, ranks: dict[bytes, int], stop: int = 1) -> list[bytes]:
    """Merge by definition: join the adjacent parts of lowest rank, leftmost first, down to ``stop`` parts."""
    never = len(ranks) + 256
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > stop:
        joined = [ranks.get(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        lowest = min(joined)
        if lowest == never:
            break
        at = joined.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.never = len(ranks) + 256
        self.reach = max(map(len, ranks))
        # The two parts that merge last into each token. Tokens that merging never yields
        # can only be whole words, which are looked up first.
        self.halves = {token: halves for token in ranks
                       if len(halves := merge_parts(token, ranks, 2)) == 1 or b"".join(halves) == token and len(halves) == 2}
        self.shorter = {ranks[token]: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1)
                                            if token[:n] in self.halves), -1) for token in self.halves}
        self.matches = ahocorasick.Automaton()
        for token in self.halves:
            self.matches.add_word(token.decode("latin-1"), ranks[token])
        self.matches.make_automaton()
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at a token's left (0) or right (1) end while it is merged, each with the
        rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            part, until, known = self.tokens[token], self.never, []
            while True:
                known.append((part, until))
                if len(part) == 1:
                    break
                until, part = self.ranks[part], self.halves[part][-side]
            known.reverse()
            self.edges[side][token] = known
        return known

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives the two tokens: no merge crosses their border."""
        fit = self.fits.get((left, right))
        if fit is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            ends, starts, i, j, fit = self.edge(left, 1), self.edge(right, 0), 0, 0, True
            rank, never = self.ranks.get, self.never
            while True:
                (part, until), (other, other_until) = ends[i], starts[j]
                across = rank(part + other, never)
                if across < until and across <= other_until and across != never:
                    fit = False
                    break
                if until == other_until == never:
                    break
                if until <= other_until:
                    i += 1
                else:
                    j += 1
            self.fits[left, right] = fit
        return fit

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word, as merging gives them."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        size, text = len(word), word.decode("latin-1")
        longest, sizes, shorter = self.matches.iter_long, self.sizes, self.shorter
        known, adjacent, reach = self.fits.get, self.adjacent, self.reach
        dead = bytearray(size + 1)
        out: list[int] = []
        at, token = 0, next(longest(text[:reach]))[1]
        while at < size:
            while token >= 0:
                end = at + sizes[token]
                if not dead[end] and (not out or known((out[-1], token)) or adjacent(out[-1], token)):
                    break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at = end
                if at < size:  # every byte is a token, so the first match starts here
                    token = next(longest(text[at:at + reach]))[1]
            else:  # nothing fits here: the token before must be shorter
                dead[at] = 1
                last = out.pop()
                at -= sizes[last]
                token = shorter[last]
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        ids: list[int] = []
        words = self.words
        for word in self.split(text):
            found = words.get(word)
            if found is None:
                if len(words) >= REMEMBERED:
                    words.clear()
                found = words[word] = self.encode_word(word.encode())
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, ByteBpe] = {}


def _encoder(key: str, ranks: dict[bytes, int], pattern: str) -> ByteBpe:
    """One encoder per vocabulary and Python worker."""
    if key not in _encoders:
        _encoders[key] = ByteBpe(ranks, pattern)
    return _encoders[key]


def _vocabulary(spark: SparkSession, ranks_path: str):
    """The rank file's content for the tasks (fixed size), and a key for its encoder."""
    ranks = read_ranks(ranks_path)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return spark.sparkContext.broadcast(ranks), key


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: doc_id, token_ids array<int>.

    ``pattern`` must be one that splits texts at single blanks, as the public
    byte-level vocabularies do. Null and empty texts have no ids; every input row
    gives one row, repeated ones too; other columns are ignored.
    """
    ranks, key = _vocabulary(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(key, ranks.value, pattern)
        for batch in text_slices(batches):
            pieces = blank_led_pieces(batch["text"])
            ids = [bpe.encode(piece) for piece in pieces.distinct.to_pylist()]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for some in ids for i in some), np.int32, lengths.sum())
            taken = ragged_take(flat, np.cumsum(lengths) - lengths, lengths, pieces.codes)
            ends = np.concatenate([[0], np.cumsum(lengths[pieces.codes])])[pieces.offsets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), taken)], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {_id_type(docs)}, token_ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes of every row's token_ids: doc_id, decoded binary. Null ids decode to nothing."""
    ranks, key = _vocabulary(encoded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(key, ranks.value, SPLIT_PATTERN)
        for batch in batches:
            texts = [bpe.decode(ids or []) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {_id_type(encoded)}, decoded binary")


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _joined(pieces: Pieces, values: pa.Array, by: str | bytes) -> pa.Array:
    """The values of each text's pieces, joined."""
    lists = pa.ListArray.from_arrays(pa.array(pieces.offsets, pa.int32()), values.take(pa.array(pieces.codes)))
    return pc.binary_join(lists, pa.scalar(by, values.type))


def encoding_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text and decode its ids again, keeping digests of both instead of the ids.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes), so that two encoders or two runs over a
    corpus can be compared row by row. Rows are treated as in ``encode_texts``.
    """
    ranks, key = _vocabulary(docs.sparkSession, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(key, ranks.value, pattern)
        for batch in text_slices(batches):
            pieces = blank_led_pieces(batch["text"])
            ids = [bpe.encode(piece) for piece in pieces.distinct.to_pylist()]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            counts = np.concatenate([[0], np.cumsum(lengths[pieces.codes])])[pieces.offsets]
            written = _joined(pieces, pa.array([",".join(map(str, some)) for some in ids], pa.string()), ",")
            decoded = _joined(pieces, pa.array([bpe.decode(some) for some in ids], pa.binary()), b"")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(counts)),
                 pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in written], pa.string()),
                 pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {_id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and the decoded bytes of every document, by the multilingual byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
