"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words, word hashes and hashes of runs of words come
from a few array operations over many documents at once, so no Python code
runs for each word.  Hashes depend on the words alone, never on where they
stand, on the partition or on the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; one longer document is handled by itself.
CHUNK_BYTES = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next call unless a long text needed it."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        steps = np.full(max(n, CHUNK_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= CHUNK_BYTES:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, by prefix sums."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(base, n)[:n], dtype=np.uint64, out=sums[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), n)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of consecutive rows: where they lie in ``data``, their row and hash."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def run_starts(self, k: int) -> np.ndarray:
        """Index of each word with which k consecutive words of one row begin."""
        n = len(self.row) - k + 1
        return np.flatnonzero(self.row[:n] == self.row[k - 1:]) if n > 0 else np.zeros(0, np.int64)

    def run_hashes(self, starts: np.ndarray, k: int, which: int = 0) -> np.ndarray:
        """64-bit hashes of the k words from each start; ``which`` 0 and 1 are independent."""
        return _run_hashes(self.hash, starts, starts + k, _WORD_BASES[which])

    def counts(self) -> np.ndarray:
        """Words in each row."""
        return np.bincount(self.row, minlength=len(self.bounds) - 1)


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    solid = np.ones(len(data) + 2, dtype=bool)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    solid[0] = solid[-1] = False
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] |= solid[1:-1][inner]
    ends[inner - 1] |= solid[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(data, bounds, start, end, row,
                 _run_hashes(data.astype(np.uint64) + np.uint64(1), start, end, _BYTE_BASE))


def text_bytes(text: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the bounds of its rows in them; null is empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks() if text.num_chunks != 1 else text.chunk(0)
        if isinstance(text, pa.ChunkedArray):
            text = pa.concat_arrays(text.chunks)
    text = text.cast(pa.large_string()).fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_chunks(text: pa.Array | pa.ChunkedArray,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Words]]:
    """(first row, words) of consecutive row ranges of about ``chunk_bytes``.

    Every row is in exactly one range, and whole: a row longer than the limit
    has a range to itself.
    """
    data, bounds = text_bytes(text)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + chunk_bytes, "right")) - 1)
        yield row, _words(data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        row = stop


def to_long(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed bigint."""
    return hashes.view(np.int64)
