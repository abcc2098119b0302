"""Prefiltering and banded alignment, used by ``flank_search`` for flanks that allow many errors.

A bit-parallel edit distance finds the candidate end positions in each read. The flank is aligned and scored
only at those positions, and the band is widened only while a match with more errors could still be the best.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np

from clonetally.functions.flank_letters import match_flank_base, pack

MAX_BATCH_CELLS = 1 << 20
UNREACHABLE_COST = 1 << 14


def _compute_min_errors(
    match_masks: Mapping[str, np.ndarray], flank: str, max_errors: int
) -> np.ndarray:
    """Return the flank's minimum edit distance per end position and read, capped at ``max_errors + 1``.

    The flank may be aligned in full or truncated at position 0.
    """
    packed = {base: pack(mask) for base, mask in match_masks.items()}
    (n_positions, n_words), n_reads = (
        packed[flank[0]].shape,
        match_masks[flank[0]].shape[1],
    )
    states = np.full((max_errors + 1, n_positions + 1, n_words), ~np.uint64(0))
    for base in flank:
        with_error = states[:-1, :-1] | states[:-1, 1:]
        states[:, 1:] = states[:, :-1] & packed[base]
        states[1:, 1:] |= with_error
        for errors in range(max_errors):
            states[errors + 1, 1:] |= states[errors, :-1]
    return sum(
        (
            np.unpackbits(~state.view(np.uint8), axis=1, count=n_reads)
            for state in states
        ),
        np.int16(0),
    )


def _align(
    match_masks: Mapping[str, np.ndarray],
    flank: str,
    read_idx: np.ndarray,
    ends: np.ndarray,
    max_errors: np.ndarray,
    is_full_flank: bool,
) -> Iterator[np.ndarray]:
    """Yield the matches ending at ``ends`` as arrays with rows ``read, start, length, errors, score``.

    A match of ``n_aligned`` flank bases may have up to ``max_errors[n_aligned]`` errors. The alignment runs
    backwards. Each DP cell holds the minimum number of deletions, which gives the best score, for one error
    count and one diagonal (read bases minus flank bases).
    """
    band = int(max_errors.max())
    dp = np.full((band + 1, 2 * band + 1, len(read_idx)), UNREACHABLE_COST, np.int16)
    dp[0, band] = 0
    positions = np.clip(
        ends - np.arange(-band, len(flank) + band + 1)[:, None], 0, ends - 1
    )
    penalties = {
        base: ~mask[positions, read_idx] * np.int16(UNREACHABLE_COST)
        for base, mask in match_masks.items()
    }
    for n_aligned, base in enumerate(reversed(flank), 1):
        prev_dp = dp
        dp = np.maximum(dp, penalties[base][n_aligned : n_aligned + 2 * band + 1])
        np.minimum(dp[1:], prev_dp[:-1], out=dp[1:])
        np.minimum(dp[1:, :-1], prev_dp[:-1, 1:] + 1, out=dp[1:, :-1])
        for errors in range(band):
            np.minimum(dp[errors + 1, 1:], dp[errors, :-1], out=dp[errors + 1, 1:])
        is_complete = is_full_flank and n_aligned == len(flank)
        candidates = np.flatnonzero(
            is_complete | (np.abs(ends - n_aligned) <= max_errors[n_aligned])
        )
        if len(candidates):
            errors, diagonal, idx = np.nonzero(
                dp[: max_errors[n_aligned] + 1, :, candidates] < UNREACHABLE_COST
            )
            idx = candidates[idx]
            length = n_aligned + diagonal - band
            start = ends[idx] - length
            score = n_aligned - 2 * errors - dp[errors, diagonal, idx]
            yield np.stack([read_idx[idx], start, length, errors, score])[
                :, start >= 0 if is_complete else start == 0
            ]


def find_best_long_flank_matches(
    reads: np.ndarray,
    max_ends: np.ndarray,
    flank: str,
    complemented: bool,
    error_rate: Fraction,
    min_overlap: int,
) -> np.ndarray:
    """Return each read's best matches that end at or before its ``max_ends`` entry.

    The result is an array with rows ``read, start, length, errors, score``.
    """
    read_bases = np.ascontiguousarray(reads.T)
    suffix = flank[-int((len(read_bases) + 1) / (1 - error_rate)) :]
    min_length = min(min_overlap, len(flank))
    max_errors = np.array(
        [int(error_rate * n) if n >= min_length else -1 for n in range(len(suffix) + 1)]
    )
    match_masks = {
        base: match_flank_base(read_bases, base, complemented) for base in set(suffix)
    }
    max_errors_by_end = max_errors[
        [
            min(int(end / (1 - error_rate)), len(suffix))
            for end in range(len(read_bases) + 1)
        ]
    ]
    min_errors = _compute_min_errors(match_masks, suffix, max(max_errors[-1], 0))
    end, read_idx = np.nonzero(
        (min_errors <= max_errors_by_end[:, None])
        & (np.arange(len(max_errors_by_end))[:, None] <= max_ends)
    )
    matches = [np.empty((5, 0), np.int64)]
    best_scores = np.full(len(reads), np.iinfo(np.int64).min)
    band = 0
    while len(read_idx):
        errors = np.maximum(min_errors[end, read_idx], band + (band > 0))
        is_candidate = (errors <= max_errors_by_end[end]) & (
            np.minimum(end, len(suffix)) - 2 * errors >= best_scores[read_idx]
        )
        end, read_idx, band = (
            end[is_candidate],
            read_idx[is_candidate],
            band + 1 + band // 2,
        )
        in_band, batch_size = np.flatnonzero(
            errors[is_candidate] <= band
        ), 1 + MAX_BATCH_CELLS // (2 * band * band + len(suffix))
        for batch in (
            in_band[offset : offset + batch_size]
            for offset in range(0, len(in_band), batch_size)
        ):
            for hits in _align(
                match_masks,
                suffix,
                read_idx[batch],
                end[batch],
                np.minimum(max_errors, band),
                suffix == flank,
            ):
                np.maximum.at(best_scores, hits[0], hits[4])
                matches.append(hits[:, hits[4] == best_scores[hits[0]]])
    matches = np.concatenate(matches, axis=1)
    return matches[:, matches[4] == best_scores[matches[0]]]
