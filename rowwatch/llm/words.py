"""Vectorised word splitting and hashing of Arrow text columns.

A batch of texts is handled as one byte buffer.  Words are maximal runs of
bytes outside a separator set, so a multi-byte UTF-8 character never splits.
Buffers are cut into slices of a few megabytes between texts, which bounds the
memory of the per-byte arrays; one text longer than a slice is a slice itself.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 4096

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next slice unless a very long text needed it."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data`` and, per text, the range of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has words first[i] .. first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False, stems: tuple[int, ...] = ()) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal bytes (``lower``: A-Z count as a-z).

        With ``stems``, one column for the word and one for its beginning of
        each of these numbers of bytes.
        """
        if not len(self.starts):
            return np.zeros((0, 1 + len(stems)) if stems else 0, np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        values *= _power_table(_BASE, len(self.data))
        np.cumsum(values, out=sums[1:])
        back = _power_table(_INVERSE, len(self.data))[self.starts]
        begin = sums[self.starts]
        if not stems:
            return mix((sums[self.ends] - begin) * back)
        cuts = [self.ends, *(np.minimum(self.starts + n, self.ends) for n in stems)]
        return np.stack([mix((sums[cut] - begin) * back) for cut in cuts], axis=1)


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS) -> Words:
    """Words of the texts that lie in ``data`` between consecutive ``offsets``."""
    inside = ~separators[data]
    n = len(data)
    before = np.zeros(n, bool)
    after = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def give_back() -> None:
    """Return to the system what earlier batches took; the worker would keep it through all later tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)  # what NumPy freed between pieces still in use


def giving_back(
    run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, which returns its memory at its end; a worker without a task would hold it meanwhile."""

    def wrapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back()

    return wrapped


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts with at most ``limit`` bytes, or one text.

    The column may also be binary.
    """
    give_back()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    n = len(column)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, row + SLICE_TEXTS, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_slices(column: pa.Array, separators: np.ndarray = BLANKS) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) over the whole column, slice by slice."""
    for row, end, data, offsets in byte_slices(column):
        yield row, end, split(data, offsets, separators)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of each text, and the range of each text's shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ranges = np.concatenate([[0], np.cumsum(made)])
    if not ranges[-1]:
        return np.zeros(0, np.uint64), ranges
    begin = np.repeat(first[:-1] - ranges[:-1], made) + np.arange(ranges[-1])
    end = np.repeat(first[1:], made)
    total = np.zeros(len(begin), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for i in range(width):
        total = total * np.uint64(_BASE) + np.where(begin + i < end, padded[begin + i], np.uint64(0))
    return mix(total), ranges


def distinct(values: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values (their upper 52 bits) sorted and without repeats, and their new ranges.

    The number of the text goes above the 52 bits, so one plain sort serves a
    whole slice; slices have at most ``SLICE_TEXTS`` texts.
    """
    text = np.repeat(np.arange(len(ranges) - 1, dtype=np.uint64), np.diff(ranges))
    keys = np.sort((text << np.uint64(52)) | (values >> np.uint64(12)))
    keep = np.ones(len(keys), bool)
    keep[1:] = keys[1:] != keys[:-1]
    keys = keys[keep]
    bounds = np.arange(len(ranges), dtype=np.uint64)
    found = np.searchsorted(keys, bounds[:-1] << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), np.concatenate([found, [len(keys)]])
