"""Convert texts to sets of 64-bit shingle hashes and compute exact overlaps between two blocks of sets."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clonetally.llm.words import Words, lengths_to_offsets, concat_ranges, scramble

MAX_BATCH_CELLS = 2**21


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets.

    A text with fewer than ``shingle_words`` words yields a single shingle, or none if it has no words.
    """
    words = Words(texts, lower=True)
    # Add the length to distinguish words that differ only by trailing NUL characters.
    word_hashes = words.hashes() + (words.ends - words.starts).astype(np.uint64)
    n_words = np.diff(words.bounds)
    words_remaining = np.repeat(words.bounds[1:], n_words) - np.arange(len(words))
    hashes = scramble(word_hashes)
    for shift in range(1, min(shingle_words, len(words))):
        np.copyto(
            hashes[:-shift],
            scramble(hashes[:-shift] + word_hashes[shift:]),
            where=words_remaining[:-shift] > shift,
        )

    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = hashes[concat_ranges(words.bounds[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every left/right pair of sets by multiplying incidence matrices in batches."""
    common = np.intersect1d(
        *(pc.unique(sets.flatten()) for sets in (left, right)), assume_unique=True
    )
    sparse_matrices = []
    for sets in (left, right):
        columns = (
            pc.index_in(sets.flatten(), pa.array(common, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        sparse_matrices.append(
            (len(sets), np.repeat(np.arange(len(sets)), sets.value_lengths()), columns)
        )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    batch_size = max(1, MAX_BATCH_CELLS // max(len(left), len(right), 1))
    for start in range(0, len(common), batch_size):
        n_columns = min(batch_size, len(common) - start)
        matrices = []
        for n_rows, rows, columns in sparse_matrices:
            in_batch = (start <= columns) & (columns < start + n_columns)
            matrices.append(np.zeros((n_rows, n_columns), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


class Block(NamedTuple):
    """Groups of shingle sets. Members of a group have the same size, prefix and suffix length."""

    sizes: np.ndarray
    prefixes: pa.ListArray
    suffix_sizes: np.ndarray
    group_of_member: np.ndarray
    set_nos: np.ndarray
    shingles: pa.ListArray

    @classmethod
    def of(cls, groups: pa.StructArray) -> "Block":
        """Build a block from rows of ``size``, ``prefix``, ``suffix_size`` and ``members`` (``set_no``, ``shingles``)."""
        sizes, prefixes, suffix_sizes, members = groups.flatten()
        set_ids, shingles = members.flatten().flatten()
        group_indices = np.repeat(np.arange(len(groups)), members.value_lengths())
        return cls(
            sizes.to_numpy(),
            prefixes,
            suffix_sizes.to_numpy(),
            group_indices,
            set_ids.to_numpy(),
            shingles,
        )


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def find_similar_pairs(left: Block, right: Block, threshold: Fraction) -> np.ndarray:
    """Return similar pairs between two blocks as four rows: left set id, right set id, intersection and union size.

    Candidate groups must share a prefix shingle. Any further overlap lies after the prefix that ends first, and the
    total cannot exceed the smaller set. Only groups whose upper bound meets the threshold are verified per member.
    A self-join (``left is right``) returns each pair once.
    """
    prefix_overlaps = intersection_sizes(left.prefixes, right.prefixes)
    size_sums = np.add.outer(left.sizes, right.sizes)
    max_overlaps = prefix_overlaps + np.maximum.outer(
        left.suffix_sizes, right.suffix_sizes
    )
    max_overlaps = np.minimum(max_overlaps, np.minimum.outer(left.sizes, right.sizes))
    group_indices = np.ix_(left.group_of_member, right.group_of_member)
    is_candidate = (
        (prefix_overlaps > 0)
        & _meets_jaccard_threshold(max_overlaps, size_sums, threshold)
    )[group_indices]
    if left is right:
        is_candidate = np.triu(is_candidate, 1)

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    overlaps = intersection_sizes(
        left.shingles.take(rows), right.shingles.take(columns)
    )
    tile = np.ix_(rows, columns)
    size_sums = size_sums[group_indices][tile]
    left_idx, right_idx = matches = np.nonzero(
        is_candidate[tile] & _meets_jaccard_threshold(overlaps, size_sums, threshold)
    )
    set_ids = left.set_nos[rows[left_idx]], right.set_nos[columns[right_idx]]
    return np.stack(
        [*set_ids, overlaps[matches], size_sums[matches] - overlaps[matches]]
    )
