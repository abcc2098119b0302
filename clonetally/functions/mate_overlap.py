"""Overlap detection and base correction for paired-end reads."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from clonetally.functions.dna import BASES, COMPLEMENTS
from clonetally.functions.letters import (
    to_char_matrix,
    matrix_to_byte_strings,
    group_by_length,
    text_lengths,
)
from clonetally.functions.quality import PHRED_OFFSET
from clonetally.params import MergeParams


class Mates(NamedTuple):
    """Character matrices of both mates' bases and qualities, with mate 2 oriented to the strand of mate 1."""

    seq1: np.ndarray
    qual1: np.ndarray
    seq2: np.ndarray
    qual2: np.ndarray


MATE_TEXTS = Mates._fields
OVERLAP_METRICS = ("mate_offset", "overlap_len", "mismatches", "repaired_bases")
REPAIRED_COLUMNS = tuple(f"repaired_{name}" for name in MATE_TEXTS)
OVERLAP_TYPE = ", ".join(
    [f"{name} int" for name in OVERLAP_METRICS]
    + [f"{name} string" for name in REPAIRED_COLUMNS]
)


def _complement_mate2(mates: Mates) -> Mates:
    complemented = mates.seq2.tobytes().translate(
        bytes.maketrans(BASES.encode(), COMPLEMENTS.encode())
    )
    return mates._replace(
        seq2=np.frombuffer(complemented, np.uint8).reshape(mates.seq2.shape)
    )


def _find_first_overlap(
    target: np.ndarray,
    query: np.ndarray,
    target_len: np.ndarray,
    query_len: np.ndarray,
    params: MergeParams,
) -> np.ndarray:
    """Return the offset, length and mismatch count of ``query``'s first prefix match in ``target``; zeros if none."""
    width = target.shape[1]
    seed_len = params.min_overlap
    alignments = np.zeros((3, len(target)), np.int32)
    target_columns = target.T.copy()
    seed_columns = query[:, :seed_len].T.copy()
    for offset in range(width - seed_len + 1):
        # The seed (the first bases of the overlap) rules out most candidates; only the rest are compared in full.
        seed_diff = (target_columns[offset : offset + seed_len] != seed_columns).view(
            np.uint8
        )
        rows = np.flatnonzero(
            seed_diff.sum(axis=0, dtype=np.min_scalar_type(seed_len))
            <= params.max_mismatches
        )
        rows = rows[
            (alignments[1, rows] == 0) & (target_len[rows] - offset >= seed_len)
        ]
        if len(rows):
            overlap = np.minimum(target_len[rows] - offset, query_len[rows])
            suffix = target[rows, offset:]
            prefix = query[rows, : width - offset]
            mismatches = np.count_nonzero(
                (suffix != prefix) & (suffix > 0) & (prefix > 0), axis=1
            )
            is_match = (mismatches <= params.max_mismatches) & (
                mismatches * 100 <= overlap * params.max_mismatch_pct
            )
            alignments[0, rows[is_match]] = offset
            alignments[1:, rows[is_match]] = overlap[is_match], mismatches[is_match]
    return alignments


def _align_mates(
    seq1: np.ndarray,
    seq2: np.ndarray,
    len1: np.ndarray,
    len2: np.ndarray,
    params: MergeParams,
) -> np.ndarray:
    """Align mate 2 (already reverse-complemented) to mate 1, falling back to aligning mate 1 to mate 2."""
    alignments = _find_first_overlap(seq1, seq2, len1, len2, params)
    unmatched = alignments[1] == 0
    alignments[:, unmatched] = _find_first_overlap(
        seq2[unmatched], seq1[unmatched], len2[unmatched], len1[unmatched], params
    )
    alignments[0, unmatched] *= -1
    return alignments


def _repair_bases(mates: Mates, offsets: np.ndarray, params: MergeParams) -> np.ndarray:
    """Replace low-quality mismatches in place with the other mate's high-quality base. Return the count per pair."""
    seq1, qual1, seq2, qual2 = mates
    low_quality = params.poor_quality + PHRED_OFFSET
    high_quality = params.confident_quality + PHRED_OFFSET
    n_pairs, width = seq1.shape
    windows = sliding_window_view(np.pad(seq2, ((0, 0), (width, width))), width, axis=1)
    aligned_seq2 = windows[np.arange(n_pairs), width - offsets]
    pair_idx, positions = np.nonzero(
        (seq1 != aligned_seq2) & (seq1 > 0) & (aligned_seq2 > 0)
    )
    idx1 = (pair_idx, positions)
    idx2 = (pair_idx, positions - offsets[pair_idx])
    needs_repair1 = (qual1[idx1] <= low_quality) & (qual2[idx2] >= high_quality)
    needs_repair2 = (qual2[idx2] <= low_quality) & (qual1[idx1] >= high_quality)
    for mate1, mate2 in ((seq1, seq2), (qual1, qual2)):
        mate1[idx1] = np.where(needs_repair1, mate2[idx2], mate1[idx1])
        mate2[idx2] = np.where(needs_repair2, mate1[idx1], mate2[idx2])
    return np.bincount(pair_idx[needs_repair1 | needs_repair2], minlength=n_pairs)


def find_overlap_batch(
    seq1: pa.Array,
    qual1: pa.Array,
    seq2: pa.Array,
    qual2: pa.Array,
    params: MergeParams,
) -> pa.Array:
    """Return ``OVERLAP_METRICS`` for each overlapping pair, plus ``REPAIRED_COLUMNS`` where a base was replaced."""
    len1 = text_lengths(seq1)
    len2 = text_lengths(seq2)
    metrics = np.zeros((len(OVERLAP_METRICS), len(seq1)), np.int32)
    repaired = np.full((len(MATE_TEXTS), len(seq1)), None)
    oriented = seq1, qual1, pc.ascii_reverse(seq2), pc.ascii_reverse(qual2)
    can_overlap = np.minimum(len1, len2) >= params.min_overlap
    for rows in group_by_length(np.maximum(len1, len2) * can_overlap):
        width = max(len1[rows].max(), len2[rows].max())
        mates = _complement_mate2(
            Mates._make(
                to_char_matrix(strings.take(rows), width) for strings in oriented
            )
        )
        offsets, overlaps, mismatches = _align_mates(
            mates.seq1, mates.seq2, len1[rows], len2[rows], params
        )
        metrics[:3, rows] = offsets, overlaps, mismatches

        has_mismatch = mismatches > 0
        mismatched_mates = Mates._make(matrix[has_mismatch] for matrix in mates)
        repair_counts = _repair_bases(mismatched_mates, offsets[has_mismatch], params)
        metrics[3, rows[has_mismatch]] = repair_counts
        for strings, matrix in zip(repaired, _complement_mate2(mismatched_mates)):
            strings[rows[has_mismatch][repair_counts > 0]] = matrix_to_byte_strings(
                matrix[repair_counts > 0]
            )
    strings = [pa.array(strings, pa.string()) for strings in repaired]
    fields = [*metrics, *strings[:2], *map(pc.ascii_reverse, strings[2:])]
    return pa.StructArray.from_arrays(
        fields, OVERLAP_METRICS + REPAIRED_COLUMNS, mask=pa.array(metrics[1] == 0)
    )


def find_mate_overlap(params: MergeParams) -> Column:
    """Return the overlap of the valid, uppercase mates in the ``MATE_TEXTS`` columns, or null if there is none.

    Reverse-complemented mate 2 is tried at offsets 0, 1, 2, ... of mate 1, then at -1, -2, ..., and the
    first alignment that meets the length and mismatch thresholds is used.
    """

    @F.arrow_udf(OVERLAP_TYPE)
    def overlap_mates(
        seq1: pa.Array, qual1: pa.Array, seq2: pa.Array, qual2: pa.Array
    ) -> pa.Array:
        return find_overlap_batch(seq1, qual1, seq2, qual2, params)

    return overlap_mates(*MATE_TEXTS)
