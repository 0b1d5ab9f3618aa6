"""BPE with word ends: all new words of a slice are merged together by an index of their pairs.

The index maps each pair that can merge to all its positions in the slice. Ranks are
taken in ascending order; a rank's merge is applied at all its positions at once, and
the pairs beside them move to the lists of their new ranks. So a merge costs nothing
where it does not occur, and words of any length take time in proportion to their merges.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from .arrow_text import Pieces, plain_words, ragged_take, text_slices

#: Words remembered by a task before it starts afresh; results do not depend on it.
REMEMBERED = 800_000
#: Text merged at once.
SLICE_BYTES = 8 << 20


class PairMerges:
    """The merges of one vocabulary: which two tokens join, in what order, and into what."""

    def __init__(self, tokens: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.tokens, self.word_end = tokens, word_end
        self.ranks = {(tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(merges)}
        self.steps = [(tokens[a], tokens[b], tokens[a + b]) for a, b in merges]
        made = {joined: rank for rank, (_, _, joined) in enumerate(self.steps)}
        if len(made) < len(merges) or any(made.get(part, -1) >= rank for (a, b), rank in self.ranks.items() for part in (a, b)):
            raise ValueError("every token must come from one merge, and its parts from earlier ones")

    def first_tokens(self, word: str) -> list[int]:
        """A token for each letter of a word; the last carries the word's end."""
        return [self.tokens[letter] for letter in word[:-1]] + [self.tokens[word[-1] + self.word_end]]

    def merged(self, words: list[str]) -> list[list[int]]:
        """Token ids of every word."""
        symbols: list[int] = []
        bounds = [0]
        for word in words:
            symbols += self.first_tokens(word)
            bounds.append(len(symbols))
        after = list(range(1, len(symbols) + 1))
        for end in bounds[1:]:
            after[end - 1] = -1
        before = [-1] * len(symbols)
        for at, then in enumerate(after):
            if then >= 0:
                before[then] = at

        ranks, positions = self.ranks, defaultdict(list)
        for at, then in enumerate(after):
            if then >= 0:
                rank = ranks.get((symbols[at], symbols[then]))
                if rank is not None:
                    positions[rank].append(at)
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, joined = self.steps[rank]
            for at in sorted(positions.pop(rank)):
                then = after[at]
                if symbols[at] != left or then < 0 or symbols[then] != right:
                    continue  # one of the two has joined another since
                symbols[at], symbols[then] = joined, -1
                beyond = after[at] = after[then]
                if beyond >= 0:
                    before[beyond] = at
                for start, end in ((before[at], at), (at, beyond)):
                    if start >= 0 and end >= 0:
                        new = ranks.get((symbols[start], symbols[end]))
                        if new is not None:
                            if new not in positions:
                                heapq.heappush(active, new)
                            positions[new].append(start)
        return [[token for token in symbols[start:end] if token >= 0] for start, end in zip(bounds, bounds[1:], strict=False)]


class WordEncoder:
    """Encoder and decoder of a tokenizer file whose words are BPE with word ends and hold no white space."""

    def __init__(self, definition: str):
        whole, parts = Tokenizer.from_str(definition), json.loads(definition)
        model = parts["model"]
        if parts.get("decoder") or parts.get("post_processor") or model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("the tokenizer file must hold BPE with word ends, without decoder or post-processor")
        self.merges = PairMerges(model["vocab"], [tuple(pair) for pair in model["merges"]], model["end_of_word_suffix"])
        self.normalized, self.split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.find_special = regex.compile("|".join(f"({regex.escape(text)})" for text in self.special) or r"(?!)")
        self.names = {number: text for text, number in (model["vocab"] | self.special).items()}
        self.words: dict[str, list[int]] = {}

    def words_of(self, piece: str) -> list[str | int]:
        """The words and special tokens of a piece of text."""
        found: list[str | int] = []
        at = 0
        for match in self.find_special.finditer(piece):
            found += [word for word, _ in self.split(self.normalized(piece[at:match.start()]))]
            found.append(self.special[match[0]])
            at = match.end()
        return found + [word for word, _ in self.split(self.normalized(piece[at:]))]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of every piece; pieces are texts or parts of them between white space."""
        split = [self.words_of(piece) for piece in pieces]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = list({word for words in split for word in words if isinstance(word, str) and word not in self.words})
        self.words.update(zip(new, self.merges.merged(new), strict=True))
        return [[token for word in words for token in ([word] if isinstance(word, int) else self.words[word])]
                for words in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ids with a blank between each two, word ends and special tokens as they are."""
        return " ".join(map(self.names.__getitem__, ids))


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per vocabulary and Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _definition(spark: SparkSession, tokenizer_path: str):
    """The tokenizer file's content for the tasks; its size does not depend on the data."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded_slices(batches: Iterator[pa.RecordBatch], encoder: WordEncoder):
    """Slices of rows, the ids of their distinct pieces, and the pieces that make up each text (empty ones left out)."""
    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        pieces = plain_words(batch["text"])
        ids = encoder.encode(pieces.distinct.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        full = lengths[pieces.codes] > 0
        offsets = np.concatenate([[0], np.cumsum(full)])[pieces.offsets]
        yield batch, ids, lengths, Pieces(pieces.distinct, pieces.codes[full], offsets)


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text: doc_id, token_ids array<int>, without added special tokens.

    The strings of special tokens inside a text give those tokens. Null and empty texts have no ids; every
    input row gives one row, repeated ones too; other columns are ignored.
    """
    definition = _definition(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, lengths, pieces in _encoded_slices(batches, _encoder(definition.value)):
            flat = np.fromiter((token for some in ids for token in some), np.int32, lengths.sum())
            taken = ragged_take(flat, np.cumsum(lengths) - lengths, lengths, pieces.codes)
            ends = np.concatenate([[0], np.cumsum(lengths[pieces.codes])])[pieces.offsets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), taken)], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {_id_type(docs)}, token_ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The text of every row's token_ids: doc_id, decoded. Null ids decode to nothing."""
    definition = _definition(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            texts = [encoder.decode(ids or []) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {_id_type(encoded)}, decoded string")


def _digests(pieces: Pieces, values: list[str]) -> pa.Array:
    """SHA-256 of each text's values, joined by blanks."""
    taken = pa.array(values, pa.string()).take(pa.array(pieces.codes))
    lists = pa.ListArray.from_arrays(pa.array(pieces.offsets, pa.int32()), taken)
    return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in pc.binary_join(lists, " ")], pa.string())


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text and decode its ids again, keeping digests of both instead of the ids.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by blanks) and decoded_sha256 (of the decoded
    text in UTF-8), so that two encoders or two runs over a corpus can be compared row by row. Rows are treated
    as in ``encode_texts``.
    """
    definition = _definition(docs.sparkSession, tokenizer_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch, ids, lengths, pieces in _encoded_slices(batches, encoder):
            counts = np.concatenate([[0], np.cumsum(lengths[pieces.codes])])[pieces.offsets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(counts)), _digests(pieces, [" ".join(map(str, some)) for some in ids]),
                 _digests(pieces, [encoder.decode(some) for some in ids])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {_id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and the decoded text of every document, by the vocabulary with word ends."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
