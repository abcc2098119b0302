"""Byte-aligned variable-length coding with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each value takes 1 to 4 little-endian data bytes. A control byte stores ``length - 1`` for four values, using two
bits each, starting from the least significant bits. Every sequence is zero-padded to a multiple of four values so
that it starts on a control byte boundary.
"""

import numpy as np

VALUE_LENGTHS = 1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)
# Lookup tables by control byte: the number of data bytes, and which of the 16 bytes of four uint32 values are stored.
DATA_BYTES = VALUE_LENGTHS.sum(axis=1).astype(np.uint8)
STORED_BYTE_MASK = (np.arange(4) < VALUE_LENGTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each sequence length in ``counts``."""
    return (counts + 3) // 4


def _non_padding_mask(counts: np.ndarray) -> np.ndarray:
    return np.tile([True, False], len(counts)).repeat(
        np.column_stack([counts, -counts % 4]).ravel()
    )


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode concatenated uint32 sequences, with lengths given by ``counts``, into control bytes and data bytes."""
    padded = np.zeros(4 * count_control_bytes(counts).sum(), "<u4")
    padded[_non_padding_mask(counts)] = values
    codes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).compress(
        STORED_BYTE_MASK.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode the output of ``encode`` back into the original values."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(STORED_BYTE_MASK.take(control, axis=0))] = data
    return padded.view("<u4")[_non_padding_mask(counts)]
