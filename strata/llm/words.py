"""Whole Arrow columns of text as numpy arrays of words.

The functions work on the UTF-8 bytes of many texts at once, so a task spends
no Python call per word. Batches are cut into slices of bounded size first;
one very long text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2 << 20

#: Hashes of spans are polynomials modulo this prime, each at two bases. A sum of 2^32 terms fits 64 bits.
_PRIME = (1 << 31) - 1
_BASES = ((1103515245, 1640531527), (1812433253, 1566083941))
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a slice: ``row[i]`` is the text that word i is in,
    ``data[start[i]:end[i]]`` its bytes; text r has ``data[offset[r]:offset[r + 1]]``."""

    data: np.ndarray
    offset: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(len(self.offset)))


def byte_set(chars: bytes) -> np.ndarray:
    """Lookup table that is true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


IS_SPACE = byte_set(WHITE_SPACE)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most SLICE_BYTES of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(size), 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
            yield batch.slice(begin, stop - begin)
            begin = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offset[0] : offset[-1]], offset - offset[0]


def split_words(texts: pa.Array, separator: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes that are not in ``separator``, never across texts."""
    data, offset = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offset[1:-1]
    begins[edge] |= inside[edge]
    ends[edge[edge > 0] - 1] |= inside[edge[edge > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offset, np.searchsorted(offset, start, side="right") - 1, start, end)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fold(x: np.ndarray) -> np.ndarray:
    """Numbers below 2^62 brought under 2^32 without changing them modulo the prime."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, ..., base ** (n - 1) modulo the prime, kept up to a few slices' length."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.ones(max(n, SLICE_BYTES + 1), np.uint64)
        done, step = 1, base
        while done < len(table):
            more = min(done, len(table) - done)
            table[done : done + more] = table[:more] * np.uint64(step) % np.uint64(_PRIME)
            done, step = done + more, step * step % _PRIME
        table = table.astype(np.uint32)
        if n > 4 * SLICE_BYTES:
            return table
        _powers[base] = table
    return _powers[base][:n]


class SpanHash:
    """Hashes of any spans of a slice's bytes, or of other numbers below 2^31, from running sums.

    Different spans get the same hash with a chance of about 2^-60 for each of their elements;
    hashes of another ``seed`` are independent of that.
    """

    def __init__(self, data: np.ndarray, seed: int = 0) -> None:
        self.parts = []
        for base in _BASES[seed]:
            sums = np.zeros(len(data) + 1, np.uint64)
            terms = sums[1:]
            np.add(data, 1, out=terms, dtype=np.uint64)
            terms *= _power(base, len(data))
            np.cumsum(_fold(terms), out=terms)
            self.parts.append((sums, _power(pow(base, -1, _PRIME), len(data) + 1)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        high, low = ((sums[end] - sums[start]) % np.uint64(_PRIME) * scale[start] % np.uint64(_PRIME) for sums, scale in self.parts)
        return mix(high << np.uint64(31) | low)


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    return SpanHash(words.data, seed).of(words.start, words.end)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of ``width`` consecutive values from every position that has so many."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i : i + n]
    return mix(out)


def whole_windows(row: np.ndarray, width: int) -> np.ndarray:
    """True for each position whose window of ``width`` words stays in one text."""
    n = max(0, len(row) - width + 1)
    return row[:n] == row[width - 1 : width - 1 + n]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """True for each of n positions that a window of ``width`` from ``starts`` covers."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + width, n), -1)
    return np.cumsum(edge[:-1]) > 0
