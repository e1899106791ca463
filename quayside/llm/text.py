"""Texts of an Arrow column as one flat byte array, with words, spans and their hashes.

Everything here is vectorised over a batch of documents, so a task never builds a Python
object per word. Words are runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. NULL texts count as empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Each byte value counts as a fixed random number, so similar words get unrelated hashes.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20260101)).integers(1, 2**63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Word spans of a batch: byte starts and ends, and per document the first word's number."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each value starts (one more for the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; reckoned, which is much faster than looking each byte up in ``LOWER``."""
    return data | ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Where words start and end; a word never crosses from one document to the next."""
    if not len(data):
        return Words(*np.zeros((2, 0), np.int64), np.zeros(len(offsets), np.int64))
    space = SPACE[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:], closes[:-1] = space[:-1], space[1:]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:count]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal spans hash alike wherever they stand.

    ``values`` are bytes or the hashes of words. The sums of a polynomial up to each
    position give any span's hash in constant time, however long it is.
    """
    if values.dtype == np.uint8:
        values = BYTE_VALUES[values]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    length = (ends - starts).astype(np.uint64)
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts] + length)


def local_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: int = 1 << 16) -> np.ndarray:
    """``span_hashes`` of short spans sorted by start, over ``piece`` bytes at a time, which a processor's cache holds."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(hashes):
        first = starts[at]
        end = max(at + 1, int(np.searchsorted(starts, first + piece)))
        hashes[at:end] = span_hashes(data[first : ends[at:end].max()], starts[at:end] - first, ends[at:end] - first)
        at = end
    return hashes


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    return local_hashes(data, found.starts, found.ends)


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Every position from which ``length`` consecutive items lie in one document."""
    counts = np.diff(offsets)
    position = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    return np.flatnonzero(position + length <= np.repeat(counts, counts))


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Mask of the positions that lie in a window of ``length`` from any of the distinct ``starts``."""
    change = np.zeros(total + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:total]) > 0


def joined_words(data: np.ndarray, offsets: np.ndarray, found: Words, keep: np.ndarray) -> list[bytes]:
    """Per document, the kept words joined by one space."""
    change = np.zeros(len(data) + 1, np.int8)
    owner_end = np.repeat(offsets[1:], np.diff(found.offsets))[keep]
    change[found.starts[keep]] += 1
    change[np.minimum(found.ends[keep] + 1, owner_end)] -= 1  # with the byte after the word
    mask = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    left = np.where(SPACE[data], np.uint8(32), data)[mask].tobytes()
    cuts = np.r_[0, np.cumsum(mask)][offsets].tolist()
    return [left[a:b].rstrip(b" ") for a, b in zip(cuts, cuts[1:])]
