"""Test quality rule counts against plain Python, and the conditional random field (CRF) against brute force."""

import math
import random
import statistics
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clonetally.llm import line_quality
from clonetally.llm.line_labels import label_document_lines, label_page_lines
from clonetally.llm.line_quality import (
    COUNT_COLUMNS,
    FEATURES,
    LineModel,
    apply_quality_rules,
    fit_line_model,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    random_low_quality_text,
    with_doc_ids,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)

UNTRAINED_MODEL = LineModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))


def counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text):
    n_words, *_, n_repeated = counts(text)
    return n_words < 50 or 100 * n_repeated > 50 * n_words


def fit_model(examples_df):
    return fit_line_model(
        line_quality.with_recurrence(
            examples_df, line_quality.find_recurring_lines(examples_df)
        )
    )


def score_label_sequence(model, emissions, labels):
    return np.dot(emissions, labels) + sum(
        model.transitions[int(prev), int(curr)] for prev, curr in pairwise(labels)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "é", "#", "\n", "\r", "b\n", "\x1c"])
        ).map("".join),
        max_size=4,
    )
)
def test_counts_do_not_cross_document_boundaries(texts):
    metrics = UNTRAINED_MODEL.measure(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in metrics] == list(
        map(counts, texts)
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    for length in [1, 2, 3, 7] * 20:
        model, emissions = (
            LineModel(None, rng.normal(size=(2, 2))),
            rng.normal(size=length).tolist(),
        )
        expected = max(
            product((False, True), repeat=length),
            key=lambda labels: score_label_sequence(model, emissions, labels),
        )
        assert tuple(model.viterbi(emissions)) == expected
    assert UNTRAINED_MODEL.viterbi([0.0, 0.0]) == [True, True]


def test_loss_and_gradient_match_brute_force_likelihood():
    rng = np.random.default_rng(2)
    model = LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(5, 1, 3))
    labels = rng.integers(2, size=(5, 1))
    has_previous = np.array([[False], [True], [True], [False], [True]])

    def brute_force_loss():
        total = 0
        for doc_slice in (slice(0, 3), slice(3, 5)):
            emissions = features[doc_slice, 0] @ model.weights
            scores = [
                score_label_sequence(model, emissions, candidate)
                for candidate in product((0, 1), repeat=len(emissions))
            ]
            total += np.logaddexp.reduce(scores) - score_label_sequence(
                model, emissions, labels[doc_slice, 0]
            )
        return total / 5

    loss, gradients = model.objective(features, labels, has_previous)
    assert loss == pytest.approx(brute_force_loss())
    for param, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(param.shape):
            base_loss = brute_force_loss()
            param[index] += 1e-7
            assert (brute_force_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        with_doc_ids(
            (random_prose if i % 4 else random_low_quality_text)(rng, 150)
            for i in range(200)
        ),
    )
    empty_pages_df = label_page_lines(spark.createDataFrame([], "html string"))
    return fit_model(
        label_document_lines(
            docs_df.withColumn("label", F.expr("int(doc_id % 4 > 0)")), empty_pages_df
        )
    )


def test_filters_unseen_documents_by_content_ratio(spark, model):
    rng = random.Random(4)
    articles = [random_prose(rng, 200) for _ in range(20)]
    menu = "Home | News | Shop | Log in |\nBUY!! NOW!!"
    texts = [
        *(f"{menu}\n{article}" for article in articles),
        *(random_low_quality_text(rng, 200) for _ in range(20)),
    ]
    result_df = apply_quality_rules(documents(spark, with_doc_ids(texts)), model)
    assert_same_rows(
        result_df.filter("kept").select("doc_id", line_quality.content_text()),
        with_doc_ids(articles),
    )


def test_labels_page_lines_from_markup_and_document_lines_from_known_boilerplate(spark):
    html = """<title>x</title><script>a = "<nav>"</script><NAV><li><a href="/">Home</a><li>Shop</NAV><!-- <footer> -->
        <div class="ad">Buy now.</div>loose<article><h1>A <b>bold</b> title</h1><p>Tea &amp;lt; cake<br>more</article>
        <footer>&copy; us"""
    labelled_pages_df = label_page_lines(
        spark.createDataFrame([(html,), (None,), ("<p>unmarked",)], "html string")
    )
    text = "Home\nShop\nBuy now.\nA bold title\nTea &lt; cake\nmore\n© us"
    assert collect_rows(labelled_pages_df) == [
        (text, [False, False, False, True, True, True, False], False)
    ]
    labelled_docs_df = spark.createDataFrame(
        [("Buy now.\nmore", 1), ("more", 0), (None, 1)], "text string, label int"
    )
    assert_same_rows(
        label_document_lines(labelled_docs_df, labelled_pages_df),
        [("Buy now.\nmore", [False, True], True), ("more", [False], True)],
    )


def test_labels_and_filtering_match_brute_force_and_duplicates_remain_content(spark):
    rng = random.Random(5)
    ads, (first, second, *bodies) = (
        [random_prose(rng, size).replace("\n", " ") for _ in range(count)]
        for size, count in ((12, 3), (40, 122))
    )
    texts = [
        f"{rng.choice(ads)}\n{line_a}\n{line_b}"
        for line_a, line_b in zip(bodies[::2], bodies[1::2])
    ]
    near_duplicates = [f"{first}\n{second}\nEdition {i}." for i in range(30)]
    texts += [
        *near_duplicates,
        *near_duplicates,
        *[texts[0]] * 20,
        *(random_low_quality_text(rng, 70) for _ in range(20)),
    ]
    weights = {
        "constant": 2,
        "symbols": -9,
        "capitals": -6,
        "recurs": -2,
        "recurs_at_edge": -3,
    }
    model = LineModel(
        np.array([weights.get(name, 0.0) for name in FEATURES]),
        np.array([[0.5, 0], [-0.2, 0.4]]),
    )
    doc_freq = Counter(line for text in set(texts) for line in set(text.split("\n")))
    expected = []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        lengths = [len("".join(line.split())) for line in lines]
        median_freq = statistics.median_low(
            doc_freq[line]
            for line, length in zip(lines, lengths)
            for _ in range(length + 1)
        )
        emissions = line_quality.Lines(pa.array([text])).features @ model.weights[:-3]
        for i, line in enumerate(lines):
            recurrence = np.clip(math.log(doc_freq[line] / median_freq, 8), 0, 1) * min(
                lengths[i] / 20, 1
            )
            emissions[i] -= recurrence * (5 if i in (0, len(lines) - 1) else 2)
        labels = list(
            max(
                product((False, True), repeat=len(lines)),
                key=lambda candidate: score_label_sequence(model, emissions, candidate),
            )
        )
        expected.append(
            (
                doc_id,
                labels,
                not fails_base_rules(text)
                and bool(2 * np.dot(lengths, labels) >= sum(lengths)),
            )
        )
    assert [row[1:] for row in expected[:120]] == [([False, True, True], True)] * 60 + [
        ([True] * 3, True)
    ] * 60
    result_df = apply_quality_rules(documents(spark, with_doc_ids(texts)), model)
    assert_same_rows(result_df.select("doc_id", "is_content", "kept"), expected)


def test_base_rules_handle_edge_cases_and_boundary_values(spark, model):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words + ["a"] * 50,
        unique_words + ["a"] * 51,
    ]
    rows = [*edge_case_rows(), *with_doc_ids(map(" ".join, boundary_cases))]
    result_df = apply_quality_rules(documents(spark, rows), model)
    expected = [
        (doc_id, *counts(text), fails_base_rules(text), False) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", *COUNT_COLUMNS, "base_failed", "base_failed AND kept"
        ),
        expected,
    )


def test_empty_input_yields_zero_weights_and_no_rows(spark):
    empty_df = documents(spark, [])
    model = fit_model(
        empty_df.withColumns({"is_content": F.lit([True]), "is_vetted": F.lit(True)})
    )
    assert (
        not model.weights.any()
        and collect_rows(apply_quality_rules(empty_df, model)) == []
    )
