"""Whole texts as numpy arrays: bytes, words and rolling hashes of an Arrow batch.

A worker receives documents in Arrow batches.  The functions here look at the
text buffer of a batch directly, in slices of a quarter of a megabyte, so memory stays
bounded and no Python object is made per word.  A single longer document is one
slice of its own.  Null texts count as empty.

Hashes have 64 bits.  Two different words or word sequences of one corpus
share a hash with a chance of about n^2 / 2^65 for n distinct ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_rng = np.random.default_rng(20_240_607)
_odd = lambda n: _rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES = _odd(256)
STEP = _odd(64)
_BASE = int(_odd(1)[0])
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte tables: A-Z lowered, and which bytes belong to a word under two definitions.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_all = np.arange(256)
NOT_SPACE = ~((_all == 0x20) | ((_all >= 0x09) & (_all <= 0x0D)))
ALPHANUMERIC = ((_all >= 0x30) & (_all <= 0x39)) | ((_all >= 0x61) & (_all <= 0x7A)) | (_all >= 0x80)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * STEP[62]
    x = (x ^ (x >> np.uint64(29))) * STEP[63]
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of rows; row i of a run is bytes[bounds[i]:bounds[i+1]]."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def span_hasher(data: np.ndarray):
    """A function of (starts, ends) that hashes each data[start:end]; equal bytes have equal hashes anywhere."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power[:-1], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each data[start:end]."""
    return span_hasher(data)(starts, ends)


def words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends, and per text the index of its first word (with the total at the end)."""
    if len(data) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = in_word[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive values; a run may cross texts, see ``run_starts``."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n] * STEP[0]
    for i in range(1, width):
        total = (total ^ (total >> np.uint64(31))) * STEP[1] + hashes[i : i + n]
    return mix(total)


def run_starts(firsts: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words at which a run of ``width`` words starts and ends within one text."""
    n = int(firsts[-1])
    if n < width:
        return np.empty(0, np.int64)
    fits = np.zeros(n + 1, np.int32)
    lengths = np.diff(firsts)
    long = lengths >= width
    np.add.at(fits, firsts[:-1][long], 1)
    np.add.at(fits, firsts[1:][long] - width + 1, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate arange(start, start + length) for each pair."""
    total = int(lengths.sum())
    if total == 0:
        return np.empty(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
