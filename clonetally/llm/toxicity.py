"""Detect toxic passages as maximal scoring segments of token log-odds, tested with extreme-value statistics.

A token's score is its log-odds of toxic versus clean text, minus a small penalty. A passage is a maximal scoring
segment (Ruzzo and Tompa, 1999), so a few lines of abuse are not diluted by a long document. In clean text of
n tokens, the expected number of segments scoring at least x (the E-value) is ``K * n * exp(-slope * x)`` (Karlin
and Altschul, 1990), with both constants fitted on clean examples. A passage is significant if its E-value is small.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.llm.corpus import sample_labelled_documents, with_struct_fields
from clonetally.llm.descent import ConvergenceError
from clonetally.llm.words import (
    ALPHANUMERIC,
    UTF8_START_BYTES,
    Words,
    map_texts,
    lengths_to_offsets,
    iter_text_slices,
)

STEM_CHARACTERS = 5
PRIOR_WEIGHT = 8.0
TOKEN_PENALTY = 0.5
# Scores are fixed-point integers with this many units per nat, so that sums are exact.
SCORE_SCALE = 1024
TAIL_FRACTION = 0.05
MAX_SLOPE = 3.0
RESULT_SCHEMA = (
    "score double, p_value double, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>"
)
PASSAGE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
RESULT_ARROW_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "p_value": pa.float64(),
        "passages": pa.list_(PASSAGE_ARROW_TYPE),
    }
)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return the start, exclusive end and score of every maximal scoring segment, in order. Runs in linear time."""
    prefix_sums = lengths_to_offsets(scores)
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry holds start, end, the prefix sums at both, and the index of the nearest earlier segment
    # with a lower starting prefix sum.
    segments = []
    for start, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        end, prev_idx = start + 1, len(segments) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = segments[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((start, end, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def max_segment_score(scores: np.ndarray) -> int:
    """Return the maximum segment score, allowing the empty segment (score 0)."""
    prefix_sums = lengths_to_offsets(scores)
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _tokenize_and_hash(texts: pa.Array, n_buckets: int) -> tuple[Words, np.ndarray]:
    """Return the alphanumeric tokens and their hash buckets: two rows for the tokens, then two for their stems."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    hash_halves = [
        (hashes >> 32, hashes & 0xFFFFFFFF)
        for hashes in (words.hashes(), words.hashes(STEM_CHARACTERS))
    ]
    return words, np.array(hash_halves).view(np.int64) * n_buckets >> 32


@dataclass(frozen=True, eq=False)
class TokenCounts:
    """Count-min sketches of the document frequency of each token and stem in clean and toxic examples.

    A token's count is the minimum of its two buckets, so one hash collision with a toxic token does not make it toxic.
    """

    clean: np.ndarray
    toxic: np.ndarray
    toxic_share: float

    def scores(
        self, buckets: np.ndarray, bounds: np.ndarray, clean_example: bool = False
    ) -> np.ndarray:
        """Score each token. With ``clean_example``, exclude the example's own counts (leave-one-out).

        Stem counts are smoothed with a Dirichlet prior centred on the overall share of toxic tokens, and token
        counts with a prior centred on the stem, so a rare token backs off to its stem, or to a score near zero.
        Consecutive repeats of a token within a text (delimited by ``bounds``) have their score capped at zero.
        """
        toxic_prob = self.toxic_share
        for bucket_a, bucket_b in buckets[::-1]:
            clean, toxic = (
                np.minimum(counts[bucket_a], counts[bucket_b])
                for counts in (self.clean, self.toxic)
            )
            toxic_prob = (toxic + PRIOR_WEIGHT * toxic_prob) / (
                toxic + clean + (PRIOR_WEIGHT - clean_example)
            )
        log_odds = np.log(toxic_prob / (1 - toxic_prob)) - math.log(
            self.toxic_share / (1 - self.toxic_share)
        )
        scores = np.rint((log_odds - TOKEN_PENALTY) * SCORE_SCALE).astype(np.int64)
        repeat_idx = np.setdiff1d(
            np.flatnonzero(buckets[0, 0, 1:] == buckets[0, 0, :-1]) + 1, bounds
        )
        scores[repeat_idx] = np.minimum(scores[repeat_idx], 0)
        return scores


def _count_tokens(examples_df: DataFrame, n_buckets: int) -> TokenCounts:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int32)
        for batch in batches:
            for label, label_counts in enumerate(counts):
                for texts in iter_text_slices(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    words, buckets = _tokenize_and_hash(texts, n_buckets)
                    pairs = np.sort((words.owners() * n_buckets + buckets).ravel())
                    np.add.at(
                        label_counts,
                        pairs[np.diff(pairs, prepend=-1) > 0] % n_buckets,
                        np.int32(1),
                    )
        nonzero_idx = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [nonzero_idx, counts[0, nonzero_idx], counts[1, nonzero_idx]],
            ["bucket", "clean", "toxic"],
        )

    totals_df = (
        examples_df.select("text", "label")
        .mapInArrow(count_buckets, "bucket int, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").cast("int"), F.sum("toxic").cast("int"))
    )
    nonzero_idx, *counts = (column.to_numpy() for column in totals_df.toArrow().columns)
    sketches = np.zeros((2, n_buckets), np.int32)
    sketches[:, nonzero_idx] = counts
    return TokenCounts(
        *sketches, toxic_share=float((sketches[1].sum() + 1) / (sketches.sum() + 2))
    )


class ExtremeValueDistribution(NamedTuple):
    """Tail distribution of clean-text segment scores above the threshold ``floor``."""

    floor: float
    slope: float
    rate: float

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log E-value of ``score`` for a text of ``n_tokens`` tokens."""
        return self.slope * (score - self.floor) - math.log(self.rate * n_tokens)

    def needed(self, e_value: float, n_tokens: int) -> float:
        """Return the score threshold above which a segment's E-value is less than ``e_value``."""
        return (
            self.floor + max(math.log(self.rate * n_tokens / e_value), 0) / self.slope
        )


def fit_extreme_value_distribution(
    max_scores: np.ndarray, n_tokens: int
) -> ExtremeValueDistribution:
    """Fit the distribution to the maximum segment scores of clean texts totalling ``n_tokens`` tokens.

    Excesses over a high threshold are modelled as exponential. The slope is estimated from their upper quartile,
    which is robust to a few mislabelled texts. A pseudo-observation of 1 stabilizes small samples. True log-odds
    have a slope near 1, so ``MAX_SLOPE`` only prevents many nearly tied scores from making any small excess
    significant. A ``ConvergenceError`` warning is issued when the slope is capped.
    """
    threshold = (
        float(np.quantile(max_scores, 1 - TAIL_FRACTION)) if len(max_scores) else 0.0
    )
    excess = np.append(max_scores[max_scores > threshold] - threshold, 1.0)
    slope = math.log(4) / float(np.quantile(excess, 0.75))
    if slope > MAX_SLOPE:
        warnings.warn(
            f"the clean peaks give a slope of {slope:.3g}; {MAX_SLOPE} is used",
            ConvergenceError,
            stacklevel=2,
        )
    return ExtremeValueDistribution(
        threshold, min(slope, MAX_SLOPE), len(excess) / (int(n_tokens) + 1)
    )


def combined_p_value(neg_log_e_values: list[float]) -> float:
    """Return the probability that clean text has passages scoring this high, given their negative log E-values.

    Uses the tail probability of the sum of the top r values (Karlin and Altschul, 1993), for the most significant
    r. Each additional passage doubles the estimate to correct for multiple testing.
    """
    min_log_tail, total = math.inf, 0.0
    for r, neg_log_e in enumerate(sorted(neg_log_e_values, reverse=True), 1):
        total += neg_log_e
        log_coefficient = (
            (r - 1) * math.log(2 * max(total, 1)) - math.lgamma(r + 1) - math.lgamma(r)
        )
        min_log_tail = min(min_log_tail, log_coefficient - total)
    return -math.expm1(-math.exp(min(min_log_tail, 10)))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Token counts and the extreme-value distribution of the resulting segment scores in clean text."""

    counts: TokenCounts
    extremes: ExtremeValueDistribution

    def _scan(
        self, scores: np.ndarray, max_e_value: float
    ) -> tuple[float, list[tuple[int, int, float, float]]]:
        """Return one text's p-value and significant passages, with positions as token offsets."""
        max_score = max_segment_score(scores) / SCORE_SCALE
        if not max_score:
            return 1.0, []
        threshold = self.extremes.needed(max_e_value, len(scores))
        if max_score <= threshold:
            return (
                combined_p_value([self.extremes.surprise(max_score, len(scores))]),
                [],
            )
        segments = (
            (start, end, score / SCORE_SCALE)
            for start, end, score in find_maximal_segments(scores)
        )
        significant = [segment for segment in segments if segment[2] > threshold]
        neg_log_e_values = [
            self.extremes.surprise(score, len(scores)) for _, _, score in significant
        ]
        return combined_p_value(neg_log_e_values), [
            (*segment, math.exp(-neg_log_e))
            for segment, neg_log_e in zip(significant, neg_log_e_values)
        ]

    def judge(
        self, texts: pa.Array, max_e_value: float, false_positive_rate: float
    ) -> pa.Array:
        """Return the score, p-value and significant passages for each text."""
        words, buckets = _tokenize_and_hash(texts, len(self.counts.clean))
        scores = self.counts.scores(buckets, words.bounds)
        is_char_start = words.marks(UTF8_START_BYTES)
        results = []
        for (token_start, token_end), (byte_start, byte_end) in zip(
            pairwise(words.bounds), pairwise(words.text_starts)
        ):
            p_value, passages = self._scan(scores[token_start:token_end], max_e_value)
            if passages:
                char_offsets = lengths_to_offsets(is_char_start[byte_start:byte_end])
                starts, ends = (
                    char_offsets[byte_offsets[token_start:token_end] - byte_start]
                    for byte_offsets in (words.starts, words.ends)
                )
                passages = [
                    (starts[start], ends[end - 1], *stats)
                    for start, end, *stats in passages
                ]
            toxic_weight = false_positive_rate * (1 - p_value)
            clean_weight = p_value * (1 - false_positive_rate)
            results.append(
                (toxic_weight / (toxic_weight + clean_weight), p_value, passages)
            )
        return pa.array(results, RESULT_ARROW_TYPE)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    n_buckets: int = 2**20,
) -> ToxicityModel:
    """Count tokens in up to ``max_examples`` labelled documents, and fit the tail distribution on the clean ones.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean). Tokens are counted once per document and
    hashed into ``n_buckets``, which fixes the model size. With no examples, no token gets a positive score.
    """
    examples_df = sample_labelled_documents(docs, labels, max_examples)
    counts = _count_tokens(examples_df, n_buckets)

    def compute_max_scores(texts: pa.Array) -> pa.Array:
        words, buckets = _tokenize_and_hash(texts, n_buckets)
        scores = counts.scores(buckets, words.bounds, clean_example=True)
        max_scores = [
            max_segment_score(scores[start:end]) / SCORE_SCALE
            for start, end in pairwise(words.bounds)
        ]
        return pa.StructArray.from_arrays(
            [np.array(max_scores, float), np.diff(words.bounds)], ["peak", "n_tokens"]
        )

    clean_stats = (
        examples_df.filter("label = 0")
        .select(
            F.xxhash64("text").alias("lot"),
            map_texts(compute_max_scores, "peak double, n_tokens bigint").alias(
                "extreme"
            ),
        )
        .distinct()
        .orderBy("lot")
        .limit(max_examples)
        .select("extreme.*")
        .toArrow()
    )
    return ToxicityModel(
        counts,
        fit_extreme_value_distribution(
            clean_stats["peak"].to_numpy(), clean_stats["n_tokens"].to_numpy().sum()
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    max_e_value: float = 0.05,
    false_positive_rate: float = 1e-4,
) -> DataFrame:
    """Add the significant ``passages``, their combined ``p_value``, and a ``score`` from 0 to 1.

    Each passage has code point offsets (``start``, exclusive ``end``), its ``log_odds``, and an ``e_value`` of at
    most ``max_e_value``: the expected number of segments scoring as high in clean text of the same length. The
    score is 0.5 when the p-value equals ``false_positive_rate``. Ties between segments go to the shortest. Null
    and empty texts score 0. Each row is scanned in full and independently, without a shuffle.
    """
    result_col = map_texts(
        lambda texts: model.judge(texts, max_e_value, false_positive_rate),
        RESULT_SCHEMA,
    )
    return with_struct_fields(docs, result_col, RESULT_ARROW_TYPE.names)
