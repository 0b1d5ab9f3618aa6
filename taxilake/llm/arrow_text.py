"""Splitting whole columns of text with Arrow, so that Python sees each distinct piece once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once in a task. It bounds memory; results do not depend on it.
SLICE_BYTES = 16 << 20

_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
#: Texts in which a blank touches other white space, starts or ends the text, or that hold the mark.
_IRREGULAR = rf" (?:{_SPACE}|$)|{_SPACE} |^ |\x01"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES,
                beside: str | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most ``max_bytes`` of text, that of ``beside`` included, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(pc.fill_null(pc.binary_length(batch[name]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for name in (column, beside) if name)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Pieces:
    """Texts as runs of codes: text i is ``codes[offsets[i]:offsets[i + 1]]`` into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lowered_words(texts: pa.Array) -> Pieces:
    """Words between blanks, tabs and line ends (bytes 0x20 and 0x09 to 0x0D), A-Z lower-cased; null is empty."""
    return plain_words(pc.ascii_lower(texts))


def plain_words(texts: pa.Array) -> Pieces:
    """Words between blanks, tabs and line ends as they are written; null is empty."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    offsets = np.asarray(split.offsets).astype(np.int64)
    offsets -= offsets[0]
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    coded = words.filter(full).dictionary_encode()
    return Pieces(coded.dictionary, np.asarray(coded.indices), kept[offsets])


def blank_led_pieces(texts: pa.Array) -> Pieces:
    """Pieces that start at each single blank and join up to the text.

    Patterns that let a blank lead the word after it, and otherwise never
    match across a blank, split a text exactly as they split these pieces.
    Texts where blanks meet other white space stay whole.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, _IRREGULAR)
    marked = pc.if_else(whole, texts, pc.replace_substring(texts, " ", "\x01 "))
    if pc.any(whole).as_py():
        lists = [[text] if alone else text.split("\x01")
                 for text, alone in zip(marked.to_pylist(), whole.to_pylist(), strict=True)]
        split = pa.array(lists, pa.list_(pa.string()))
    else:
        split = pc.split_pattern(marked, "\x01")
    offsets = np.asarray(split.offsets).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    return Pieces(coded.dictionary, np.asarray(coded.indices), offsets - offsets[0])


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate ``values[starts[c]:starts[c] + lengths[c]]`` for every c of ``codes``."""
    taken = lengths[codes]
    ends = np.cumsum(taken)
    shift = starts[codes] - (ends - taken)
    return values[np.repeat(shift, taken) + np.arange(ends[-1] if len(ends) else 0)]


def hashed_ngrams(texts: pa.Array, sizes: tuple[int, ...], buckets: int) -> np.ndarray:
    """Counts of each text's byte n-grams by hash bucket, a row per text; A-Z lower-cased, null is empty.

    A blank is put around each text, so that its first and last letters show.
    """
    padded = pc.binary_join_element_wise("", pc.ascii_lower(pc.fill_null(texts, "")), "", " ")
    lengths = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.frombuffer(b"".join(x.as_buffer() for x in padded), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)) * buckets, lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(flat))  # bytes to the end of the text
    counts = np.zeros(len(texts) * buckets)
    for size in sizes:
        code = np.full(max(0, len(flat) - size + 1), size, np.uint32)
        for k in range(size):
            code = (code + flat[k:len(flat) - size + 1 + k]) * np.uint32(2654435761)
            code ^= code >> np.uint32(15)
        whole = left[:len(code)] >= size
        counts += np.bincount((row[:len(code)] + code % np.uint32(buckets))[whole], minlength=len(counts))
    return counts.reshape(len(texts), buckets)
