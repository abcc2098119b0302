"""Convert Arrow strings to NumPy matrices for vectorized comparison of read batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CELLS_PER_MATRIX = 1 << 20


def text_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in characters, or 0 for null."""
    return pc.utf8_length(strings).fill_null(0).to_numpy().astype(np.int64)


def to_char_matrix(strings: pa.Array, width: int) -> np.ndarray:
    """Encode non-null strings as zero-padded matrix rows: bytes if all are ASCII, otherwise code points."""
    padded = pc.utf8_rpad(strings, width, padding="\0")
    data = padded.buffers()[2][: pc.sum(pc.binary_length(padded)).as_py()]
    if data.size == len(strings) * width:
        return np.frombuffer(data, np.uint8).reshape(len(strings), width)
    return np.frombuffer(
        data.to_pybytes().decode().encode("utf-32-le"), np.uint32
    ).reshape(len(strings), width)


def matrix_to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Convert the rows of a zero-padded byte matrix to unpadded byte strings."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def group_by_length(
    lengths: np.ndarray, group_keys: np.ndarray | int = 0
) -> Iterator[np.ndarray]:
    """Yield batches of indices of non-empty rows, grouped by key and power-of-two length bucket.

    This keeps each batch's matrix small and prevents one very long read from inflating the padding of the others.
    """
    indices = np.flatnonzero(lengths > 0)
    buckets = (group_keys * 64 + np.frexp(np.maximum(lengths, 128))[1])[indices]
    order = np.argsort(buckets, kind="stable")
    for group in np.split(indices[order], np.flatnonzero(np.diff(buckets[order])) + 1):
        batch_size = max(1, CELLS_PER_MATRIX // lengths[group].max(initial=1))
        for start in range(0, len(group), batch_size):
            yield group[start : start + batch_size]
