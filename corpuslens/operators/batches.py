"""Utilities for limiting the memory usage of functions that process Arrow batches."""

from collections.abc import Iterator

import numpy as np


def bounded_slices(row_sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a batch into slices whose total size is at most ``limit`` plus the size of one row."""
    offsets = np.cumsum(row_sizes, dtype=np.int64) - row_sizes
    _, slice_starts = np.unique(offsets // limit, return_index=True)
    for start, end in zip(slice_starts, [*slice_starts[1:], len(row_sizes)]):
        yield slice(int(start), int(end))
