"""Counting quotient filters of n-grams: compact counters that lose nothing and merge by sorting.

An n-gram of word ids is packed into as few 64-bit numbers as hold it and scattered by a
permutation that can be undone. The leading bits, the quotient, say where its counter
lies; the filter keeps how many counters each quotient has, and of each only the other
bits, the remainder, and its count. So two n-grams never share a counter, filters of
different parts of a corpus merge like sorted lists, and every n-gram can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits of the quotient within a range of the filter.
QUOTIENT_BITS = 8
#: Least bits of a word id, so that two of them hold the quotient and a remainder.
LEAST_ID_BITS = 8

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _scattered(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class Layout:
    """How n-grams of ``words`` ids, each below 2 ** ``id_bits``, are packed and dealt to 2 ** ``range_bits`` ranges."""

    words: int
    id_bits: int
    range_bits: int

    @property
    def together(self) -> int:
        """Ids in one 64-bit number."""
        return 64 // self.id_bits

    @property
    def widths(self) -> list[int]:
        """Bits used of each 64-bit number."""
        return [self.id_bits * min(self.together, self.words - at) for at in range(0, self.words, self.together)]

    @property
    def dealt_bits(self) -> int:
        """Leading bits that say the range; few different n-grams need no more ranges than they have bits for."""
        return min(self.range_bits, self.widths[0] - QUOTIENT_BITS)

    def permuted(self, columns: list[np.ndarray]) -> np.ndarray:
        """The scattered numbers of n-grams, given as a column of ids for each place; a row per 64-bit number."""
        out = np.zeros((len(self.widths), len(columns[0])), np.uint64)
        for k, ids in enumerate(columns):
            part = out[k // self.together]
            part <<= np.uint64(self.id_bits)
            part |= ids.astype(np.uint64)
        for k, width in enumerate(self.widths):
            if len(out) > 1:
                out[k] = out[k] + _scattered(out[k - 1]) & np.uint64((1 << width) - 1)
            out[k] = self._stirred(out[k], width, _FACTOR)
        return out

    def restored(self, numbers: np.ndarray) -> list[np.ndarray]:
        """The columns of ids that ``permuted`` has scattered."""
        out = numbers.copy()
        for k in reversed(range(len(self.widths))):
            out[k] = self._stirred(out[k], self.widths[k], _INVERSE)
            if len(out) > 1:
                out[k] = out[k] - _scattered(out[k - 1]) & np.uint64((1 << self.widths[k]) - 1)
        columns = []
        for k in range(self.words):
            held = self.widths[k // self.together] // self.id_bits
            shift = np.uint64(self.id_bits * (held - 1 - k % self.together))
            columns.append(out[k // self.together] >> shift & np.uint64((1 << self.id_bits) - 1))
        return columns

    @staticmethod
    def _stirred(x: np.ndarray, width: int, factor: int) -> np.ndarray:
        """One to one on numbers of ``width`` bits; the inverse factor undoes it."""
        half, mask = np.uint64((width + 1) // 2), np.uint64((1 << width) - 1)
        x = (x ^ (x >> half)) * np.uint64(factor) & mask
        return x ^ (x >> half)


def _bytes(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each value, all first bytes before all second ones."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _values(held: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    if count:
        size = len(held) // count
        out[:, :size] = np.frombuffer(held, np.uint8).reshape(size, count).T
    return out.view("<u8").ravel()


def _size(most: int) -> int:
    return max(1, (int(most).bit_length() + 7) // 8)


@dataclass
class QuotientFilter:
    """Counters of n-grams, in the order of their scattered numbers."""

    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, numbers: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Counters of n-grams in any order; an n-gram that comes again adds to its count."""
        counts = np.ones(numbers.shape[1], np.int64) if counts is None else counts
        order = np.lexsort(numbers[::-1])
        numbers, counts = numbers[:, order], counts[order]
        new = np.ones(len(counts), bool)
        new[1:] = (numbers[:, 1:] != numbers[:, :-1]).any(0)
        firsts = np.flatnonzero(new)
        return cls(numbers[:, firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts)

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(np.concatenate([x.numbers for x in filters], 1), np.concatenate([x.counts for x in filters]))

    def packed(self, layout: Layout) -> list[tuple[int, bytes, bytes, bytes]]:
        """The filter's ranges that hold counters: range, counters per quotient, remainders, counts."""
        rest = np.uint64(layout.widths[0] - layout.dealt_bits)
        ranges = self.numbers[0] >> rest
        bounds = np.append(np.flatnonzero(np.diff(ranges, prepend=np.uint64(1 << 63))), len(ranges))
        remainder_bits = layout.widths[0] - layout.dealt_bits - QUOTIENT_BITS
        out = []
        for start, stop in zip(bounds, bounds[1:], strict=False):
            own, counts = self.numbers[:, start:stop], self.counts[start:stop]
            quotients = own[0] >> np.uint64(remainder_bits) & np.uint64((1 << QUOTIENT_BITS) - 1)
            held = np.bincount(quotients.astype(np.int64), minlength=1 << QUOTIENT_BITS)
            remainders = [_bytes(own[0] & np.uint64((1 << remainder_bits) - 1), (remainder_bits + 7) // 8)]
            remainders += [_bytes(part, (width + 7) // 8) for part, width in zip(own[1:], layout.widths[1:], strict=True)]
            out.append((int(ranges[start]), _bytes(held, _size(held.max())), b"".join(remainders),
                        _bytes(counts, _size(counts.max()))))
        return out

    @classmethod
    def unpacked(cls, layout: Layout, place: int, quotients: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        """One range as ``packed`` gives it."""
        held = _values(quotients, 1 << QUOTIENT_BITS).astype(np.int64)
        total, at = int(held.sum()), 0
        remainder_bits = layout.widths[0] - layout.dealt_bits - QUOTIENT_BITS
        numbers = np.zeros((len(layout.widths), total), np.uint64)
        for k, width in enumerate([remainder_bits, *layout.widths[1:]]):
            size = (width + 7) // 8 * total
            numbers[k] = _values(remainders[at:at + size], total)
            at += size
        lead = np.repeat(np.arange(1 << QUOTIENT_BITS, dtype=np.uint64), held) + np.uint64(place << QUOTIENT_BITS)
        numbers[0] |= lead << np.uint64(remainder_bits)
        return cls(numbers, _values(counts, total).astype(np.int64))
