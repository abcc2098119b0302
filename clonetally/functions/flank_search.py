"""Approximate matching of the two sequences flanking a barcode.

A match aligns the full flank to a substring of the read, or only its inner part at a read boundary. It may
contain up to ``floor(error_rate * aligned flank bases)`` errors. Matching bases score +1, mismatches -1 and gaps -2.
Matches are ranked by highest score, then leftmost start, shortest length and fewest errors.

The mismatch, insertion and deletion counts determine a match's score and length, so it is enough to track
the end positions for each allowed combination. This takes one bit per position and read, letting NumPy
process 64 reads per machine word. The number of combinations is cubic in the allowed errors, so above
``MAX_ENUMERATED_ERRORS`` the search falls back to ``long_flanks``, which finds the same matches.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby, product
from operator import attrgetter, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clonetally.functions.flank_letters import match_flank_base, pack
from clonetally.functions.letters import to_char_matrix, group_by_length, text_lengths
from clonetally.functions.long_flanks import find_best_long_flank_matches
from clonetally.functions.worker_memory import apply_in_slices
from clonetally.params import SearchParams

MAX_ENUMERATED_ERRORS = 3
HIT_FIELDS = (
    "score",
    "is_reverse",
    "barcode_start",
    "barcode_end",
    "up_errors",
    "dn_errors",
)
HIT_TYPE = "struct<" + ", ".join(f"{name}: int" for name in HIT_FIELDS) + ">"
NO_SCORE = np.iinfo(np.int32).min


class Matches(NamedTuple):
    """Matches with the same edit counts, stored as one bit per start position and read."""

    score: int
    length: int
    errors: int
    starts: np.ndarray


def _find_matches(
    reads: np.ndarray,
    max_ends: np.ndarray,
    flank: str,
    complemented: bool,
    params: SearchParams,
) -> Iterator[Matches]:
    """Yield the matches that end at or before ``max_ends``, for each combination of edit counts.

    The flank is aligned backwards from its last base, so it may be truncated at position 0.
    """
    error_rate = Fraction(str(params.error_rate))
    read_bases = np.ascontiguousarray(reads.T)
    n_ends = len(read_bases) + 1
    flank_bases = flank[::-1][: int(n_ends / (1 - error_rate))]
    max_errors = int(error_rate * len(flank_bases))
    padding = len(flank_bases) + max_errors + 1
    match_masks = {
        base: pack(match_flank_base(read_bases, base, complemented), padding)
        for base in set(flank_bases)
    }
    edit_counts = [
        edits
        for edits in product(range(max_errors + 1), repeat=3)
        if sum(edits) <= max_errors
    ]
    states = {
        (0, 0, 0): pack(
            np.arange(n_ends, dtype=np.int32)[:, None] <= max_ends.astype(np.int32)
        )
    }
    for n_aligned, base in enumerate(flank_bases, 1):
        prev_states = states
        states = {}
        allowed_errors = int(error_rate * n_aligned)
        for n_sub, n_ins, n_del in (
            edits for edits in edit_counts if edits[0] + edits[2] <= n_aligned
        ):
            length = n_aligned + n_ins - n_del
            errors = n_sub + n_ins + n_del
            prev_ends = prev_states.get((n_sub, n_ins, n_del))
            transitions = (
                (
                    None
                    if prev_ends is None
                    else prev_ends & match_masks[base][padding - length :][:n_ends]
                ),
                prev_states.get((n_sub - 1, n_ins, n_del)),
                states.get((n_sub, n_ins - 1, n_del)),
                prev_states.get((n_sub, n_ins, n_del - 1)),
            )
            states[n_sub, n_ins, n_del] = ends = reduce(
                or_, (mask for mask in transitions if mask is not None)
            )
            if errors <= allowed_errors and n_aligned >= min(
                params.min_overlap, len(flank)
            ):
                starts = (
                    ends[length:]
                    if n_aligned == len(flank)
                    else ends[length : length + 1].copy()
                )
                yield Matches(n_aligned - 2 * errors - n_del, length, errors, starts)


def _select_top_scoring(match_groups: Iterator[Matches]) -> np.ndarray:
    """Return each read's top-scoring matches as an array with rows ``read, start, length, errors, score``."""
    results = [np.empty((5, 0), np.int64)]
    matched = np.uint64(0)
    by_score = attrgetter("score")
    for _, tied in groupby(
        sorted(match_groups, key=by_score, reverse=True), key=by_score
    ):
        unmatched = ~matched
        for score, length, errors, starts in tied:
            newly_matched = np.bitwise_or.reduce(starts) & unmatched
            (word_indices,) = newly_matched.nonzero()
            if len(word_indices):
                starts = starts[:, word_indices] & newly_matched[word_indices]
                start, word = starts.nonzero()
                hit, bit = np.unpackbits(
                    starts[start, word][:, None].view(np.uint8), axis=1
                ).nonzero()
                match_stats = np.repeat([[length], [errors], [score]], len(hit), axis=1)
                results.append(
                    np.vstack(
                        [word_indices[word[hit]] * 64 + bit, start[hit], match_stats]
                    )
                )
                matched = matched | newly_matched
    return np.concatenate(results, axis=1)


def _find_best_matches(
    reads: np.ndarray,
    max_ends: np.ndarray,
    flank: str,
    complemented: bool,
    params: SearchParams,
) -> np.ndarray:
    error_rate = Fraction(str(params.error_rate))
    if int(error_rate * len(flank)) > MAX_ENUMERATED_ERRORS:
        return find_best_long_flank_matches(
            reads, max_ends, flank, complemented, error_rate, params.min_overlap
        )
    return _select_top_scoring(
        _find_matches(reads, max_ends, flank, complemented, params)
    )


def _select_best_per_read(
    matches: np.ndarray, mirrored: bool
) -> tuple[np.ndarray, ...]:
    """Break ties to select one match per read and return ``read, end, errors, score``.

    If the reads are reversed (``mirrored``), the leftmost match is the one with the largest end position.
    """
    read_idx, start, length, errors, score = matches
    order = np.lexsort(
        (errors, length, -(start + length) if mirrored else start, read_idx)
    )
    best = order[np.diff(read_idx[order], prepend=-1) != 0]
    return read_idx[best], (start + length)[best], errors[best], score[best]


def _search_strand(
    strand: np.ndarray,
    reversed_strand: np.ndarray,
    lengths: np.ndarray,
    flanks: tuple[str, str],
    reverse: bool,
    params: SearchParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ``HIT_FIELDS`` of the reads that match both flanks.

    ``reversed_strand`` holds the same reads as ``strand``, each reversed but not complemented.
    """
    up, dn = flanks
    ups = _find_best_matches(strand, lengths, up, reverse, params)
    reads, start, up_errors, up_score = _select_best_per_read(ups, mirrored=False)
    dns = _find_best_matches(
        reversed_strand[reads], lengths[reads] - start, dn[::-1], reverse, params
    )
    both, suffix_len, dn_errors, dn_score = _select_best_per_read(dns, mirrored=True)
    reads = reads[both]
    hit = (
        up_score[both] + dn_score,
        reverse,
        start[both],
        lengths[reads] - suffix_len,
        up_errors[both],
        dn_errors,
    )
    return reads, np.array(np.broadcast_arrays(*hit))


def search_batch(
    seqs: pa.Array, ups: pa.Array, dns: pa.Array, params: SearchParams, both: bool
) -> pa.Array:
    """Return each read's best hit, or null if a flank is missing. Set ``both`` to also search the reverse strand."""
    lengths = text_lengths(seqs)
    up_ids, dn_ids = (
        pc.dictionary_encode(x, "encode").indices.to_numpy().astype(np.int64)
        for x in (ups, dns)
    )
    hits = np.full((len(HIT_FIELDS), len(seqs)), NO_SCORE, np.int32)
    has_flanks = (text_lengths(ups) > 0) & (text_lengths(dns) > 0)
    for rows in group_by_length(lengths * has_flanks, up_ids * len(seqs) + dn_ids):
        group_seqs, flanks = seqs.take(rows), (
            ups[rows[0]].as_py(),
            dns[rows[0]].as_py(),
        )
        forward, mirrored = (
            to_char_matrix(x, lengths[rows].max())
            for x in (group_seqs, pc.utf8_reverse(group_seqs))
        )
        for reverse in (False, True) if both else (False,):
            strand, reversed_strand = (
                (mirrored, forward) if reverse else (forward, mirrored)
            )
            reads, strand_hits = _search_strand(
                strand, reversed_strand, lengths[rows], flanks, reverse, params
            )
            is_better = strand_hits[0] > hits[0, rows[reads]]
            hits[:, rows[reads[is_better]]] = strand_hits[:, is_better]
    return pa.StructArray.from_arrays(
        list(hits), HIT_FIELDS, mask=pa.array(hits[0] == NO_SCORE)
    )


def find_approximate_hit(
    seq: Column | str,
    up: Column | str,
    dn: Column | str,
    params: SearchParams,
    both: bool,
) -> Column:
    """Return the best hit as a struct of ``HIT_FIELDS``, or null if there is none.

    Positions are 0-based on the best-scoring strand. Ties prefer the forward strand.
    """

    @F.arrow_udf(HIT_TYPE)
    def search_flanks(seqs: pa.Array, ups: pa.Array, dns: pa.Array) -> pa.Array:
        return apply_in_slices(
            partial(search_batch, params=params, both=both), seqs, ups, dns
        )

    return search_flanks(seq, up, dn)
