"""Number columns as packed arrays, so that a shuffle moves few rows with many values each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def dealt(bucket: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The parts of ``arrays`` by bucket, in their old order within each."""
    if len(bucket) == 0:
        return
    order = np.argsort(bucket, kind="stable")
    own, first = np.unique(bucket[order], return_index=True)
    for b, *parts in zip(own.tolist(), *(np.split(a[order], first[1:]) for a in arrays)):
        yield b, parts


def pack(arrays: list[np.ndarray]) -> pa.Array:
    """One binary value per array."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def unpack(column: pa.ChunkedArray, kind) -> np.ndarray:
    """All values of a packed column in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
