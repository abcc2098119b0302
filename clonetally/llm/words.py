"""Vectorized word tokenization of Arrow text batches, without creating a Python object per word."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SLICE_BYTES = 1024 * 1024
LONG_WORD_BYTES = 64
LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(characters: str, negate: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps the given ASCII characters (or all other bytes, if ``negate``) to 1."""
    return bytes((chr(byte) in characters) != negate for byte in range(256))


NOT_BLANK = byte_class(string.whitespace, negate=True)
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
UTF8_START_BYTES = bytes(not 0x80 <= byte < 0xC0 for byte in range(256))
# Byte length of a UTF-8 character, indexed by its leading byte.
CHARACTER_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``, which must span the whole array."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into one or more contiguous chunks, each exceeding ``limit`` by at most the size of its last row."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return map(slice, [0, *split_points], [*split_points, len(sizes)])


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch into slices of whole texts to bound intermediate array sizes. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        texts[rows] for rows in chunk_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def map_texts(function: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``function`` to slices of the ``text`` column as an Arrow UDF."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)("text")


class Words:
    """Tokenized texts, stored as byte offsets into a single buffer of newline-terminated texts.

    A word is a run of bytes in the ``word_class`` byte class. If ``lower`` is set, ASCII letters are lowercased.
    The words of text ``i`` have indices from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, word_class: bytes = NOT_BLANK, lower: bool = False
    ):
        data = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        self.data = data.lower() if lower else data
        self.text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.inside = self.marks(word_class)
        edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.data.translate(table), bool)

    def cut_between(self, left: bytes, right: bytes) -> None:
        """Split words in place wherever a byte in class ``left`` is followed by one in class ``right``."""
        splits = np.flatnonzero(self.marks(left)[:-1] & self.marks(right)[1:]) + 1
        self.starts, self.ends = (
            np.sort(np.append(edges, splits), kind="stable")
            for edges in (self.starts, self.ends)
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            np.frombuffer(self.data, np.uint8)[self.inside],
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def _stem_ends(self, n_characters: int) -> np.ndarray:
        """Return the end offset of each word's prefix. Only non-ASCII prefixes are scanned character by character."""
        data = np.frombuffer(self.data, np.uint8)
        ends = np.minimum(self.starts + n_characters, self.ends)
        non_ascii = np.flatnonzero(
            np.maximum.reduceat(data, np.column_stack([self.starts, ends]).ravel())[::2]
            >= 0x80
        )
        offsets = self.starts[non_ascii]
        for _ in range(n_characters):
            offsets = np.minimum(
                offsets + CHARACTER_BYTES[data[offsets]], self.ends[non_ascii]
            )
        ends[non_ascii] = offsets
        return ends

    def hashes(self, max_characters: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix of at most ``max_characters`` code points.

        Hashing is vectorized across words, eight bytes per iteration. Rare long words, such as encoded files or
        scripts without spaces, would add an iteration for every eight bytes, so they are hashed individually.
        """
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = (
            self._stem_ends(max_characters) if max_characters else self.ends
        ) - self.starts
        hashes = scramble(uint64_view[self.starts] & LOW_BYTES[np.minimum(lengths, 8)])
        for i in np.flatnonzero(lengths > LONG_WORD_BYTES):
            hashes[i] = xxh64_intdigest(
                self.data[self.starts[i] : self.starts[i] + lengths[i]]
            )
        pending = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD_BYTES))
        offset = 8
        while len(pending):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = scramble(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
            offset = offset + 8
        return hashes
