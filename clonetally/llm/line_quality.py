"""Quality rules based on text statistics and a conditional random field (CRF) that labels lines content or boilerplate.

The CRF is a linear chain over a text's lines, so an ambiguous line takes the label of its neighbours. Its features
cover a line's text, its position, and its document frequency relative to the rest of its text. Document frequency
counts *distinct* texts, which detects prose-like advertisements without penalising duplicates or near duplicates.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.execution import look_up, materialize
from clonetally.functions.structs import expand_struct
from clonetally.llm.descent import minimise
from clonetally.llm.words import (
    UTF8_START_BYTES,
    Words,
    byte_class,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    iter_text_slices,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = byte_class("#*$%&|<>")
CAPITALS = byte_class(string.ascii_uppercase)
DIGITS = byte_class(string.digits)
PUNCTUATION = byte_class(string.punctuation)
SENTENCE_ENDS = byte_class(".?!")

# Per-line features. Each lies between 0 and 1 and is then scaled with the square root of the line's word count, so
# that a short header and footer do not outweigh a long paragraph.
TEXT_FEATURES = (
    "constant",
    "blank",
    "repeated",
    "words",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "repeated_words",
    "stutter",
    "ends_sentence",
)
FEATURES = (*TEXT_FEATURES, "at_edge", "recurs", "recurs_at_edge")
# Recurrence saturates when a line's document frequency is this multiple of its text's character-weighted median.
RECURRENCE_SATURATION = 8
# Lines with fewer characters than this can recur by chance, so their recurrence is down-weighted.
MIN_INFORMATIVE_CHARS = 20
CHAIN_LINES = 32
WEIGHT_DECAY = 1e-4


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct (left, right) pair of small non-negative integers."""
    return pd.factorize(left * (right.max(initial=0) + 1) + right)[0]


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts]
    for offset in range(3):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated


class Lines:
    """Per-line ``counts`` and ``features`` for a batch of texts; ``bounds`` holds each text's line offsets."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        line_starts = np.append(
            0, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
        )
        word_offsets = np.searchsorted(words.starts, line_starts)
        self.bounds = np.searchsorted(line_starts, words.text_starts)

        buffers = [None, pa.py_buffer(line_starts), pa.py_buffer(words.data)]
        lines = pa.Array.from_buffers(pa.large_binary(), len(line_starts) - 1, buffers)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        is_duplicate = pd.Index(
            _factorize_pairs(text_ids, lines.dictionary_encode().indices.to_numpy())
        ).duplicated()
        word_ids = words.spellings().dictionary_encode().indices.to_numpy()

        n_words = np.diff(word_offsets)
        has_words = n_words > 0
        n_chars = segment_sums(
            words.inside & words.marks(UTF8_START_BYTES), line_starts
        )
        n_symbols = segment_sums(words.marks(SYMBOLS), line_starts)
        n_repeat_words = segment_sums(
            _in_repeated_window(word_ids, words.owners()), word_offsets
        )
        self.counts = dict(
            zip(
                COUNT_COLUMNS,
                (n_words, n_chars, n_symbols, is_duplicate & has_words, n_repeat_words),
            )
        )

        repeats_previous = word_ids == np.roll(word_ids, 1)
        repeats_previous[word_offsets[:-1][has_words]] = False
        ends_sentence = has_words.copy()
        ends_sentence[has_words] = words.marks(SENTENCE_ENDS)[
            words.ends[word_offsets[1:][has_words] - 1] - 1
        ]
        per_word = 1 / np.maximum(n_words, 1)
        per_character = 1 / np.maximum(n_chars, 1)
        features = {
            "constant": np.ones(len(lines)),
            "blank": ~has_words,
            "repeated": is_duplicate & has_words,
            "words": np.log1p(np.minimum(n_words, 150)) / 5,
            "word_length": np.minimum(n_chars * per_word / 20, 1),
            "symbols": np.minimum(n_symbols * per_word, 1),
            "capitals": segment_sums(words.marks(CAPITALS), line_starts)
            * per_character,
            "digits": segment_sums(words.marks(DIGITS), line_starts) * per_character,
            "punctuation": segment_sums(words.marks(PUNCTUATION), line_starts)
            * per_character,
            "repeated_words": n_repeat_words * per_word,
            "stutter": segment_sums(repeats_previous, word_offsets) * per_word,
            "ends_sentence": ends_sentence,
        }
        length_scale = (1 + np.sqrt(np.minimum(n_words, 225))) / 4
        self.features = np.column_stack(
            [features[name] * length_scale for name in TEXT_FEATURES]
        )


def _context_features(
    bounds: np.ndarray, n_chars: np.ndarray, recurring: pa.ListArray
) -> np.ndarray:
    """Compute the last three ``FEATURES`` from per-line character counts and the ``find_recurring_lines`` output."""
    doc_freqs = np.ones(len(n_chars))
    n_lines = np.diff(bounds)
    line_nos, counts = (field.to_numpy() for field in recurring.flatten().flatten())
    doc_freqs[
        np.repeat(bounds[:-1], recurring.value_lengths().fill_null(0)) + line_nos
    ] = counts
    order = np.lexsort((doc_freqs, np.repeat(np.arange(len(n_lines)), n_lines)))
    offsets = lengths_to_offsets(n_chars[order] + 1)
    medians = doc_freqs[
        order[
            np.searchsorted(offsets, (offsets[bounds[:-1]] + offsets[bounds[1:]]) / 2)
            - 1
        ]
    ]
    recurrence = np.clip(
        np.log(doc_freqs / np.repeat(medians, n_lines)) / np.log(RECURRENCE_SATURATION),
        0,
        1,
    )
    recurrence *= np.minimum(n_chars / MIN_INFORMATIVE_CHARS, 1)
    at_edge = np.isin(np.arange(len(n_chars)), [bounds[:-1], bounds[1:] - 1])
    return np.column_stack([at_edge, recurrence, recurrence * at_edge])


def find_recurring_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``text_hash`` that shares lines with other texts.

    ``copies`` is the text's row count, and ``recurring`` lists its shared lines with their document frequencies.
    Every line of every document is counted, and only hashes are shuffled. The result is materialized.
    """
    lines = materialize(
        docs.selectExpr("xxhash64(text) AS text_hash", "text")
        .selectExpr("text_hash", r"posexplode(split(text, '\n')) AS (line_no, line)")
        .filter("line != ''")
        .groupBy("text_hash", "line_no", F.xxhash64("line").alias("line_hash"))
        .agg(F.count("*").alias("copies"))
    )
    line_counts = lines.groupBy("line_hash").agg(
        F.count_distinct("text_hash").alias("holders"), F.count("*").alias("uses")
    )
    return materialize(
        look_up(lines, line_counts.filter("holders > 1"), ["line_hash"], "uses")
        .filter("holders IS NOT NULL")
        .groupBy("text_hash", "copies")
        .agg(F.collect_list(F.struct("line_no", "holders")).alias("recurring"))
    )


def with_recurrence(texts: DataFrame, recurrence: DataFrame) -> DataFrame:
    """Add the ``recurring`` column from ``recurrence``, the ``find_recurring_lines`` output for the same corpus."""
    hashed_texts = texts.drop("recurring", "copies").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return look_up(hashed_texts, recurrence, ["text_hash"], "copies")


@dataclass(frozen=True, eq=False)
class LineModel:
    """Linear-chain CRF that labels lines as boilerplate (0) or content (1).

    A label sequence scores ``features @ weights`` for each content line, plus ``transitions[previous, next]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, scores: list[float]) -> list[bool]:
        """Return the best label sequence given the content scores of one or more lines. Ties resolve to content."""
        (out_to_out, out_to_in), (in_to_out, in_to_in) = self.transitions.tolist()
        out_score = 0.0
        in_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            backpointers.append(
                (
                    in_score + in_to_out >= out_score + out_to_out,
                    in_score + in_to_in >= out_score + out_to_in,
                )
            )
            out_score, in_score = max(
                in_score + in_to_out, out_score + out_to_out
            ), score + max(in_score + in_to_in, out_score + out_to_in)
        labels = [in_score >= out_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def objective(
        self, features: np.ndarray, labels: np.ndarray, transition_mask: np.ndarray
    ) -> tuple[float, list]:
        """Compute the negative log-likelihood per line and its gradient with the forward-backward algorithm.

        Entry ``[t, c]`` of each array belongs to line t of chain c. A line has an incoming transition only where
        ``transition_mask`` is true.
        """
        scores = features @ self.weights
        transition_mask = transition_mask[1:]
        potentials = np.exp(self.transitions * transition_mask[:, :, None, None])
        emissions = np.exp(
            np.stack([np.zeros(labels.shape), scores], axis=-1)
            - np.logaddexp(0, scores)[..., None]
        )
        forward = emissions.copy()
        backward = emissions.copy()
        log_partition = np.logaddexp(0, scores).sum()
        for line in range(1, len(labels)):
            forward[line] *= np.einsum(
                "ci,cij->cj", forward[line - 1], potentials[line - 1]
            )
            backward[-line - 1] *= np.einsum(
                "cj,cij->ci", backward[-line], potentials[-line]
            )
            log_partition += np.log(forward[line] @ [1.0, 1.0]).sum()
            for probs in (forward[line], backward[-line - 1]):
                probs /= probs @ [[1.0], [1.0]]
        pair_probs = forward[:-1, :, :, None] * potentials * backward[1:, :, None, :]
        pair_probs /= np.einsum("tcij->tc", pair_probs)[..., None, None]
        content_probs = np.concatenate(
            [pair_probs[:1, :, 1, :], pair_probs[:, :, :, 1]]
        ) @ [1.0, 1.0]
        pair_counts = np.bincount(
            (2 * labels[:-1] + labels[1:])[transition_mask], minlength=4
        ).reshape(2, 2)
        loss = (
            log_partition
            - np.vdot(scores, labels)
            - np.vdot(self.transitions, pair_counts)
        )
        grads = (
            np.tensordot(content_probs - labels, features, axes=2),
            np.tensordot(transition_mask, pair_probs, axes=2) - pair_counts,
        )
        return loss / labels.size, [grad / labels.size for grad in grads]

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return each text's counts, with per-line ``characters`` and ``gains`` (scores from ``TEXT_FEATURES``)."""
        lines = Lines(texts)
        scores = lines.features @ self.weights[: len(TEXT_FEATURES)]
        per_line = {"characters": lines.counts["word_chars"], "gains": scores}
        fields = {
            name: pa.array(segment_sums(values, lines.bounds))
            for name, values in lines.counts.items()
        }
        fields |= {
            name: pa.ListArray.from_arrays(lines.bounds, values)
            for name, values in per_line.items()
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def decode(
        self, n_chars: pa.Array, scores: pa.Array, recurring: pa.Array
    ) -> pa.Array:
        """Return each text's ``content_chars`` and line labels from ``measure`` and ``find_recurring_lines`` output."""
        bounds = lengths_to_offsets(n_chars.value_lengths().to_numpy())
        n_chars = n_chars.flatten().to_numpy()
        context_scores = (
            _context_features(bounds, n_chars, recurring)
            @ self.weights[len(TEXT_FEATURES) :]
        )
        scores = (scores.flatten().to_numpy() + context_scores).tolist()
        is_content = np.zeros(len(n_chars), bool)
        for start, end in zip(bounds[:-1], bounds[1:]):
            is_content[start:end] = self.viterbi(scores[start:end])
        fields = segment_sums(n_chars * is_content, bounds), pa.ListArray.from_arrays(
            bounds, is_content
        )
        return pa.StructArray.from_arrays(fields, ["content_chars", "is_content"])


class _TrainingSample(NamedTuple):
    """Labelled lines in text order. ``follows`` is true for every line except the first of a text."""

    features: np.ndarray
    labels: np.ndarray
    follows: np.ndarray
    is_vetted: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Return, for each line, the sum of ``values`` over all lines of its text."""
        text_ids = np.cumsum(~self.follows)
        return np.bincount(text_ids, values)[text_ids]

    def train(self, model: LineModel, mask: np.ndarray) -> None:
        """Fit the model to the lines selected by ``mask``, split into chains of equal length.

        A text with a single label throughout was labelled at document level, so it is not used to learn transitions.
        """
        if mask.any():
            has_both_labels = (self.per_text(self.labels) > 0) & (
                self.per_text(~self.labels) > 0
            )
            chains = np.resize(
                np.flatnonzero(mask), (-(-mask.sum() // CHAIN_LINES), CHAIN_LINES)
            ).T
            batch = (
                self.features[chains],
                self.labels[chains].astype(int),
                (self.follows & has_both_labels)[chains],
            )
            minimise(
                [model.weights, model.transitions],
                partial(model.objective, *batch),
                WEIGHT_DECAY,
            )


def _sample_training_lines(examples: DataFrame, max_lines: int) -> _TrainingSample:
    @F.arrow_udf("array<array<double>>")
    def extract_line_features(texts: pa.Array, recurring: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in iter_text_slices(texts):
            lines = Lines(batch)
            batch_recurring = recurring[offset : offset + len(batch)]
            offset = offset + len(batch)
            features = np.hstack(
                [
                    lines.features,
                    _context_features(
                        lines.bounds, lines.counts["word_chars"], batch_recurring
                    ),
                ]
            )
            rows = pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * len(FEATURES), features.ravel()
            )
            results.append(pa.ListArray.from_arrays(lines.bounds, rows))
        return pa.concat_arrays(results)

    sample = (
        examples.dropDuplicates(["text_hash", "is_content", "is_vetted"])
        .select(
            "text_hash",
            "is_content",
            "is_vetted",
            extract_line_features("text", "recurring").alias("features"),
        )
        .withColumn("lot", F.xxhash64("text_hash", "is_content", "is_vetted"))
        .selectExpr(
            "lot",
            "is_vetted",
            "posexplode(arrays_zip(features, is_content)) AS (line_no, line)",
        )
        .filter("line.features IS NOT NULL AND line.is_content IS NOT NULL")
        .orderBy("lot", "line_no")
        .limit(max_lines)
        .select("line_no", "is_vetted", "line.*")
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    is_blank_or_duplicate = features[
        :, [FEATURES.index("blank"), FEATURES.index("repeated")]
    ].any(axis=1)
    has_previous = np.diff(sample["line_no"].to_numpy(), prepend=0) == 1
    return _TrainingSample(
        features,
        sample["is_content"].to_numpy() & ~is_blank_or_duplicate,
        has_previous,
        sample["is_vetted"].to_numpy(),
    )


def fit_line_model(examples: DataFrame, max_lines: int = 20_000) -> LineModel:
    """Train the CRF on at most ``max_lines`` lines of ``with_recurrence`` output with per-line ``is_content`` labels.

    Blank and duplicate lines count as boilerplate regardless of their label, and unlabelled lines are
    skipped. With no training data, the model labels every line as content.

    ``is_vetted`` marks texts whose labels reflect quality. Labels derived from markup do not, as a page's article may
    be low quality. The CRF is therefore trained on the vetted texts first, then again with the addition of unvetted
    texts whose content-labelled lines have a non-negative total score.
    """
    sample = _sample_training_lines(examples, max_lines)
    model = LineModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    sample.train(model, sample.is_vetted)
    content_scores = sample.per_text(sample.labels * (sample.features @ model.weights))
    sample.train(model, sample.is_vetted | (content_scores >= 0))
    return model


def apply_quality_rules(
    docs: DataFrame,
    model: LineModel,
    recurrence: DataFrame | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content: float = 0.5,
) -> DataFrame:
    """Add each text's counts, its line labels ``is_content``, and the flags ``base_failed`` and ``kept``.

    The counts are whitespace-separated words (``n_words``), their code points (``word_chars``), those in content lines
    (``content_chars``), characters from ``#*$%&|<>`` (``n_symbols``), non-blank lines that duplicate an earlier
    one (``n_dup_lines``), and words in repeated trigrams (``n_repeat_words``).
    A text fails the base rules if it is too short or too repetitive. Otherwise it is kept if its
    ``content_share`` of the characters is at least ``min_content``. A null or empty text is treated as one blank line
    with zero counts. Long texts are never truncated. Pass ``recurrence`` to reuse the ``find_recurring_lines`` output
    for ``docs``. Texts are shuffled only if that output is large and the text column is selected downstream.
    """
    recurrence = find_recurring_lines(docs) if recurrence is None else recurrence
    result_schema = ", ".join(
        [
            *(f"{name} bigint" for name in COUNT_COLUMNS),
            "characters array<bigint>",
            "gains array<double>",
        ]
    )
    doc_struct = (
        F.struct("*")
        .dropFields(*COUNT_COLUMNS, "content_chars", "is_content")
        .alias("document")
    )
    metrics = expand_struct(map_texts(model.measure, result_schema))
    scored_docs = docs.select(
        doc_struct, F.xxhash64("text").alias("text_hash"), metrics
    )

    @F.arrow_udf("content_chars bigint, is_content array<boolean>")
    def decode(n_chars: pa.Array, scores: pa.Array, recurring: pa.Array) -> pa.Array:
        return model.decode(n_chars, scores, recurring)

    labelled_docs = look_up(scored_docs, recurrence, ["text_hash"], "copies").select(
        "document.*",
        *COUNT_COLUMNS,
        expand_struct(decode("characters", "gains", "recurring")),
    )
    content_share = F.zeroifnull(F.try_divide("content_chars", "word_chars"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    quality_columns = {
        "content_share": content_share,
        "base_failed": failed,
        "kept": ~failed & (content_share >= min_content),
    }
    return labelled_docs.withColumns(quality_columns)


def content_text() -> Column:
    """Return the text with boilerplate lines removed. Requires ``is_content`` from ``apply_quality_rules``."""
    return F.array_join(
        F.filter(
            F.split("text", "\n"), lambda _, line_no: F.col("is_content")[line_no]
        ),
        "\n",
    )
