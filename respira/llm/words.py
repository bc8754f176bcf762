"""Words of whole texts as arrays: bounds, counts and 64-bit fingerprints, computed from Arrow buffers.

A word is a longest run of bytes other than the six ASCII white-space characters. In UTF-8 those six
bytes never occur inside another character, so bytes can be cut without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; with its arrays, a slice takes about fifteen times as much memory.
SLICE_BYTES = 4 << 20

SPACES = (9, 10, 11, 12, 13, 32)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes * np.uint64(_ODD))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and those of its inverse."""
    out = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


class Texts:
    """Some whole texts with their words: bytes, row offsets, word bounds and each row's words.

    ``first[i]:first[i + 1]`` are the words of row ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IS_WORD[data]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # Rows lie next to each other: a word also begins and ends where a row does.
        cut = offsets[1:-1]
        cut = cut[inside[cut] & inside[cut + 1]]
        begins[cut] = ends[cut] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self)), self.counts)

    def fingerprints(self, lower: bool = False) -> np.ndarray:
        """A 64-bit value for each word, equal for equal words; ``lower`` takes A-Z as a-z."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, base + SLICE_BYTES, "right")))
            piece = self.data[base:self.ends[to - 1]]
            size = SLICE_BYTES if len(piece) <= SLICE_BYTES else 1 << len(piece).bit_length()
            powers, inverse = _powers(size)
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_byte_values(lower)[piece] * powers[:len(piece)], out=sums[1:])
            starts, ends = self.starts[at:to] - base, self.ends[at:to] - base
            out[at:to] = (sums[ends] - sums[starts]) * inverse[starts]
            at = to
        return mix(out)

    def words(self, places: np.ndarray) -> list[str]:
        """The words at ``places``, decoded together."""
        starts, lengths = self.starts[places], self.ends[places] - self.starts[places] + 1
        data = self.data.take(ranges(starts, lengths), mode="clip")
        data[np.cumsum(lengths) - 1] = ord(" ")
        return data.tobytes().decode("utf-8", "replace").split(" ")[:-1]


def factors(n: int, seed: int = 0) -> np.ndarray:
    """``n`` odd multipliers, one for each place of a word sequence."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(1000 * (seed + 1))) | np.uint64(1)


def sequences(values: np.ndarray, places: list[int], seed: int = 0) -> np.ndarray:
    """A fingerprint of the values at ``places`` after every start that has them all."""
    n = max(0, len(values) - max(places))
    out = np.zeros(n, np.uint64)
    for place, factor in zip(places, factors(len(places), seed), strict=True):
        out += values[place:place + n] * factor
    return mix(out)


def within(first: np.ndarray, width: int) -> np.ndarray:
    """Whether ``width`` words from each start lie in one row; for all starts that have so many."""
    ends = np.repeat(first[1:], np.diff(first))
    n = max(0, len(ends) - width + 1)
    return np.arange(n) + width <= ends[:n]


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a batch into runs of whole rows of about ``limit`` bytes of text, with their words."""
    data, offsets = buffers(batch.column(column))
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of the ranges ``starts[i] .. starts[i] + lengths[i]``, one range after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
