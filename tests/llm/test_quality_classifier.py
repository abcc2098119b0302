"""Test the quality classifier's word vectors, neural network and calibration."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from clonetally.llm import word_vectors
from clonetally.llm.descent import ConvergenceError, minimise
from clonetally.llm.quality_classifier import (
    Network,
    drop_poor_quality,
    fit_quality_model,
    fit_temperature,
    score_quality,
)
from clonetally.llm.words import Words
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    random_low_quality_text,
    with_doc_ids,
    edge_case_rows,
    random_prose,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "we buy milk",
        "we sell milk",
        "x y z",
        "p q r",
    ] * 5
    vectors = word_vectors.learn_word_vectors(documents(spark, with_doc_ids(texts)))
    cat, dog, buy = vectors.pool(pa.array(["cat", "dog", "buy"]))[:, :64]
    assert cat @ dog > 0.99 and cat @ buy < 0.5
    reordered = word_vectors.learn_word_vectors(
        documents(spark, with_doc_ids(sorted(texts)))
    )
    assert np.array_equal(vectors.table, reordered.table)


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    embeddings = np.random.default_rng(0).normal(size=(2048, 8)).astype(np.float32)
    vectors = word_vectors.WordVectors(
        embeddings, word_vectors.assign_rows(np.arange(24), 1000)
    )
    texts = pa.array([random_prose(random.Random(1), 1000), "", "one"])
    unchunked = vectors.pool(texts)
    monkeypatch.setattr(word_vectors, "POOLED_AT_ONCE", 7)
    assert np.allclose(vectors.pool(texts), unchunked, atol=1e-4)


def test_vectors_and_scores_match_reference_implementation(spark):
    rng = random.Random(4)
    texts = [
        (random_prose if i % 2 else random_low_quality_text)(rng, 40) for i in range(60)
    ]
    labels_df = make_labels_df(spark, [(i, i % 2) for i in range(60)])
    model = fit_quality_model(
        documents(spark, with_doc_ids(texts)),
        labels_df,
        own_rows=30,
        shared_rows=5,
        dimensions=16,
    )
    counts = Counter(" ".join(texts).split())
    hashes = word_vectors._hash_words_and_shapes(Words(pa.array(list(counts))))
    rows_by_word = dict(
        zip(
            counts,
            np.transpose(word_vectors._lookup_rows(hashes, model.vectors.word_rows)),
        )
    )
    words_per_row = Counter(rows[0] for rows in rows_by_word.values())
    assert all(
        words_per_row[rows_by_word[word][0]] == 1
        for word, n in counts.items()
        if n > counts.most_common(31)[-1][1]
    )

    index_vectors, embeddings = {word: np.zeros(16) for word in counts}, np.zeros_like(
        model.vectors.table, float
    )
    for word, hash_value in zip(2 * list(counts), hashes.ravel().tolist()):
        np.add.at(
            index_vectors[word], [hash_value >> 12 & 15, hash_value >> 28 & 15], [1, -1]
        )
    for left, right in (pair for text in texts for pair in pairwise(text.split())):
        embeddings[rows_by_word[left]] += index_vectors[right]
        embeddings[rows_by_word[right]] += np.roll(index_vectors[left], 8)
    mean_direction = embeddings.sum(axis=0) / np.linalg.norm(embeddings.sum(axis=0))
    embeddings = np.array(
        [
            (residual := row - (row @ mean_direction) * mean_direction)
            / (np.linalg.norm(residual) or 1)
            for row in embeddings
        ]
    )
    hidden_weights, hidden_bias, output_weights, output_bias = model.network.parameters
    for text, score in collect_rows(
        score_quality(documents(spark, with_doc_ids(texts)), model).select(
            "text", "score"
        )
    ):
        word_vecs, shape_vecs = embeddings[
            np.transpose([rows_by_word[word] for word in text.split()])
        ]
        coherence_features = sum(a @ b for a, b in pairwise(word_vecs)) / len(
            word_vecs
        ), np.linalg.norm(word_vecs.mean(axis=0))
        pooled = np.hstack(
            [
                word_vecs.mean(axis=0),
                shape_vecs.mean(axis=0),
                *coherence_features,
                np.log1p(len(word_vecs)) / 10,
            ]
        )
        (logit,) = (
            np.maximum(pooled @ hidden_weights + hidden_bias, 0) @ output_weights
            + output_bias
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-logit / model.temperature)), abs=1e-4
        )


def test_minimise_converges_or_warns():
    params = np.zeros(30)
    scales = np.geomspace(1, 1000, 30)

    def objective():
        return scales @ (params - 1) ** 2 / 2, [scales * (params - 1)]

    with pytest.warns(ConvergenceError, match="after 5 steps"):
        minimise([params], objective, decay=0, max_steps=5)
    minimise([params], objective, decay=0, tolerance=1e-12)
    assert np.allclose(params, 1)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(1000, 2))
    labels = features[:, 0] * features[:, 1] > 0
    network = Network(2)
    network.train(features[:500], labels[:500])
    assert np.mean((network.logits(features[500:]) > 0) == labels[500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_classifies_unlabelled_documents_and_edge_case_rows(spark):
    rng = random.Random(3)
    rows = with_doc_ids(
        (random_prose if i % 4 else random_low_quality_text)(rng, rng.randint(20, 300))
        for i in range(600)
    )
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [
        (1, 1),
        (0, 1),
        (401, None),
        (None, 1),
        (-1, 1),
        (9999, 0),
    ]
    docs_df = documents(spark, [*rows, *edge_case_rows()])
    model = fit_quality_model(docs_df, make_labels_df(spark, labels), max_examples=350)
    scores = collect_rows(
        score_quality(docs_df, model).select("doc_id", "text", "score")
    )
    assert len(scores) == len(rows) + len(edge_case_rows())
    assert all(
        0 < score <= 1 if text and text.strip() else score == 0
        for _, text, score in scores
    )
    holdout_correct = [
        (score >= 0.3) == (doc_id % 4 > 0)
        for doc_id, _, score in scores
        if doc_id is not None and doc_id >= 400
    ]
    assert np.mean(holdout_correct) > 0.98
    filtered_df = drop_poor_quality(docs_df, model).select("doc_id", "score")
    assert_same_rows(
        filtered_df, [(doc_id, "own") for doc_id, _, score in scores if score >= 0.3]
    )


def test_model_trained_on_empty_input_predicts_neutral_probability(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert model.probabilities(pa.array(["some words", ""])).to_pylist() == [0.5, 0]
    assert collect_rows(score_quality(documents(spark, []), model)) == []
