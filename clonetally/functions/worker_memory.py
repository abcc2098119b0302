"""Limit Python worker memory usage. Workers are reused, and an executor may run several per core."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024


def release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow's allocator and the system allocator (used by NumPy) both retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_in_slices(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``func`` to all rows of the given string columns in slices of about ``SLICE_BYTES``.

    This keeps scratch memory independent of read length and batch size. The memory is released afterwards.
    """
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    total_bytes = max(row_bytes.sum(), 1)
    slice_ids = (
        (np.maximum(np.cumsum(row_bytes), 1) - 1)
        * math.ceil(total_bytes / SLICE_BYTES)
        // total_bytes
    )
    slices = np.split(np.arange(len(row_bytes)), np.flatnonzero(np.diff(slice_ids)) + 1)
    result = pa.concat_arrays(
        [func(*(column.take(rows) for column in columns)) for rows in slices]
    )
    release_unused_memory()
    return result
