"""Text columns of Arrow batches as numpy arrays: rows, words and rolling hashes.

Words are maximal runs of bytes other than the ASCII white space 0x20 and
0x09-0x0D, which is the same in UTF-8 bytes as in characters.  Hashes are 64
bits wide and depend on content alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: Text is handled in blocks of about so many bytes; a longer text is one block of its own.
BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(20_240_607).integers(0, 2**64, 256, np.uint64)
_FOLDED_CODES = BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(bounds) - 1`` of a column; row i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte bounds of each word of a block; row i holds the words rows[i] to rows[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(block: Block, apart: np.ndarray = SPACE) -> Words:
    """Find the words of a block between the bytes that ``apart`` marks; no word reaches across rows."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~apart[block.data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = block.bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes), np.searchsorted(starts, block.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that each bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        n = max(n, 2 * BLOCK_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of values[start:end] for each pair of bounds, from one running sum."""
    powers, inverse = _base_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(block: Block, found: Words, fold_case: bool = False) -> np.ndarray:
    """A hash of each word; with ``fold_case`` the letters A-Z count as a-z."""
    codes = _FOLDED_CODES if fold_case else BYTE_CODES
    return range_hashes(codes[block.data], found.starts, found.ends)


def windows(rows: np.ndarray, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` consecutive items within each row: starts, ends, and each row's bounds among them.

    With ``short``, a row of fewer items (but at least one) is one window itself.
    """
    counts = np.diff(rows)
    n = np.where(counts >= length, counts - length + 1, (counts > 0) & short)
    bounds = np.concatenate([[0], np.cumsum(n)])
    starts = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], n)
    return starts, np.minimum(starts + length, np.repeat(rows[1:], n)), bounds


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values byte by byte; sorted or close values shrink to the bits in which they differ."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T))


def unpack(data: bytes, dtype: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending unsigned values by their steps."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A string column of the rows data[bounds[i]:bounds[i + 1]]."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())
