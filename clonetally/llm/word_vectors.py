"""Learn word vectors by random indexing, and pool them into one vector per document.

Every word has a sparse random *index vector*. Its *context vector* is the sum of its neighbours' index vectors
over the whole corpus, with the left neighbour's rotated to encode direction (Kanerva; Sahlgren). The word's
shape, such as "uppercase with a trailing exclamation mark", is treated as a second word at the same position, which
lets rare words share statistics. The embedding table has a fixed size: the most frequent words each get a dedicated
row, and all other words and the shapes are hashed into the remaining rows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.llm.words import Words, scramble, iter_text_slices

SHAPE_ROWS = 1024
# Number of hash bits that identify a word. A frequent word far outweighs any rare words that collide with it.
WORD_BITS = 20
POOLED_AT_ONCE = 4096
# Each character class is one bit of a word shape; non-ASCII bytes count as lowercase.
PUNCTUATION_KINDS = (".,;:'\"()-", "!?", "#$%&*+/<=>@\\^_|~")
CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *PUNCTUATION_KINDS,
)
KIND_BITS = bytes(
    (
        sum(
            1 << bit
            for bit, char_class in enumerate(CHARACTER_KINDS)
            if chr(byte) in char_class
        )
        if byte < 0x80
        else 1
    )
    for byte in range(256)
)
PUNCTUATION_OR_ZERO = np.array(
    [byte * (chr(byte) in string.punctuation) for byte in range(256)], np.uint64
)


def _hash_words_and_shapes(words: Words) -> np.ndarray:
    """Return two rows of hashes: words, and shapes (character classes, first class and trailing punctuation)."""
    class_bits = np.frombuffer(words.data.translate(KIND_BITS), np.uint8)
    trailing_punct = PUNCTUATION_OR_ZERO[
        np.frombuffer(words.data, np.uint8)[words.ends - 1]
    ]
    shapes = (
        trailing_punct << 8 | class_bits[words.starts]
    ) << 8 | np.bitwise_or.reduceat(class_bits, words.starts)
    return np.stack([words.hashes(), scramble(~shapes)])


def _lookup_rows(
    hashes: np.ndarray, word_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices of the words and of their shapes."""
    word_buckets, shape_buckets = (hashes >> 64 - WORD_BITS).view(np.int64)
    return (
        word_rows[word_buckets].astype(np.int64),
        shape_buckets * SHAPE_ROWS >> WORD_BITS,
    )


def _find_frequent_words(docs: DataFrame, count: int) -> np.ndarray:
    """Return the hash buckets of the ``count`` most frequent words. Counts are pre-aggregated per partition."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**WORD_BITS, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                np.add.at(
                    counts, (Words(texts).hashes() >> 64 - WORD_BITS).view(np.int64), 1
                )
        nonzero_idx = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch([nonzero_idx, counts[nonzero_idx]], ["word", "n"])

    partial_counts_df = docs.select("text").mapInArrow(
        count_words, "word int, n bigint"
    )
    totals_df = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    return (
        totals_df.orderBy(F.desc("n"), "word").limit(count).toArrow()["word"].to_numpy()
    )


def assign_rows(frequent_buckets: np.ndarray, shared_rows: int) -> np.ndarray:
    """Map each word hash bucket to a table row: dedicated rows for ``frequent_buckets``, shared rows for the rest."""
    word_rows = (
        SHAPE_ROWS + len(frequent_buckets) + np.arange(2**WORD_BITS) % shared_rows
    )
    word_rows[frequent_buckets] = SHAPE_ROWS + np.arange(len(frequent_buckets))
    return word_rows.astype(np.min_scalar_type(word_rows.max()))


def add_contexts(sums: np.ndarray, word_rows: np.ndarray, texts: pa.Array) -> None:
    """Add neighbours' index vectors to ``sums`` in place. Each has a +1 and a -1 for both the word and its shape."""
    words, dimensions = Words(texts), sums.shape[1]
    hashes = _hash_words_and_shapes(words)
    text_idx = words.owners()
    left = np.flatnonzero(text_idx[:-1] == text_idx[1:])
    row_offsets = [rows * dimensions for rows in _lookup_rows(hashes, word_rows)]
    for centres, neighbours, rotation in (
        (left, left + 1, 0),
        (left + 1, left, 0x8000),
    ):
        centre_offsets = [offsets[centres] for offsets in row_offsets]
        neighbour_hashes = hashes[:, neighbours].view(np.int64)
        for sign, shift in ((1, 0), (-1, 16)):
            for col_idx in (
                (neighbour_hashes >> shift ^ rotation) & 0xFFFF
            ) * dimensions >> 16:
                for offsets in centre_offsets:
                    np.add.at(sums.ravel(), offsets + col_idx, sums.dtype.type(sign))


@dataclass(frozen=True, eq=False)
class WordVectors:
    """An embedding ``table`` of unit vectors (zeros for rows with no context) and the mapping from ``assign_rows``."""

    table: np.ndarray
    word_rows: np.ndarray

    @property
    def pooled_size(self) -> int:
        """The number of dimensions in a pooled document vector."""
        return 2 * self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the mean word vector, the mean shape vector and three scalar features.

        The features are the mean similarity of adjacent words, the norm of the mean word vector, and the log
        word count. A text with no words produces all zeros.
        """
        words = Words(texts)
        word_rows, shape_rows = _lookup_rows(
            _hash_words_and_shapes(words), self.word_rows
        )
        word_sums, shape_sums = np.zeros((2, len(texts), self.table.shape[1]))
        similarity = np.zeros(len(texts))
        for text_idx, (start, end) in enumerate(
            zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
        ):
            for offset in range(start, end, POOLED_AT_ONCE):
                vectors = self.table.take(
                    word_rows[offset : min(offset + POOLED_AT_ONCE + 1, end)], axis=0
                )
                shape_vectors = self.table.take(
                    shape_rows[offset : min(offset + POOLED_AT_ONCE, end)], axis=0
                )
                word_sums[text_idx] += vectors[:POOLED_AT_ONCE].sum(axis=0)
                shape_sums[text_idx] += shape_vectors.sum(axis=0)
                similarity[text_idx] += np.vdot(vectors[:-1], vectors[1:])
        n_words = np.diff(words.bounds)
        sums = np.column_stack(
            [word_sums, shape_sums, similarity, np.linalg.norm(word_sums, axis=1)]
        )
        return np.column_stack(
            [sums / np.maximum(n_words, 1)[:, None], np.log1p(n_words) / 10]
        ).astype(np.float32)


def learn_word_vectors(
    docs: DataFrame,
    own_rows: int = 11_264,
    shared_rows: int = 4096,
    dimensions: int = 64,
) -> WordVectors:
    """Learn context vectors from the full corpus and remove their common component.

    A first pass finds the ``own_rows`` most frequent words, which each get a dedicated vector. Each task
    pre-aggregates into a local table, so frequent words cause no skew. The table size bounds the data that is
    shuffled per task, collected and later broadcast.
    """
    if own_rows < 1 or shared_rows < 1 or dimensions < 2:
        raise ValueError("the table needs rows of both kinds and at least 2 dimensions")
    word_rows = assign_rows(_find_frequent_words(docs, own_rows), shared_rows)
    n_rows = SHAPE_ROWS + own_rows + shared_rows
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_rows, dimensions), np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                add_contexts(sums, word_rows, texts)
        nonzero_idx = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_idx, *np.ascontiguousarray(sums[nonzero_idx].T)],
            ["row", *dim_cols],
        )

    partial_sums_df = docs.select("text").mapInArrow(
        sum_contexts, ", ".join(f"{name} bigint" for name in ["row", *dim_cols])
    )
    rows, *columns = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("row").sum(*dim_cols).toArrow().columns
    )
    table = np.zeros((n_rows, dimensions))
    table[rows] = np.column_stack(columns)
    common_component = table.sum(axis=0)
    table -= np.outer(table @ common_component, common_component) / max(
        common_component @ common_component, 1
    )
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-3)
    return WordVectors(table.astype(np.float32), word_rows)
