"""Many numbers in one row: arrays as binary values that compress and travel well."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def to_planes(values: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones, and so on: high bytes of sorted or close numbers compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The array that ``to_planes`` packed."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def in_buckets(names: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """Cut sorted 64-bit hashes into equal ranges: bucket, first and last position of each that has any."""
    borders = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    at = np.concatenate([[0], np.searchsorted(names, borders), [len(names)]]).tolist()
    for bucket in range(buckets):
        if at[bucket] < at[bucket + 1]:
            yield bucket, at[bucket], at[bucket + 1]
