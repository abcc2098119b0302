"""Tests for ranking, sampling, sketches and models on inputs large enough to be partitioned."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clonetally.operators import classifier, mixture
from clonetally.operators.classifier import held_out_quality, score_barcodes
from clonetally.operators.counts import rank_barcodes
from clonetally.operators.diversity import downsample, draw_without_replacement
from clonetally.operators.overlap import sample_similarity
from clonetally.operators.responses import group_responses
from clonetally.operators.sketches import estimate_dominant_barcodes
from clonetally.queries.inputs import raw_counts
from clonetally.sources.tables import read_table
from tests.helpers import assert_same_rows, make_count_table, collect_rows, session_with
from tests.models.barcodes import rank_by_count
from tests.models.estimates import assert_stable_clusters, roc_auc


def test_ranks_are_consecutive_across_partitions_of_a_sample(spark):
    samples = {
        "big": {f"B{i}": 1 + (i % 50 == 0) * i for i in range(900)},
        "small": {"A": 1, "C": 1},
    }
    ranks = rank_barcodes(
        make_count_table(
            session_with(spark, {"spark.sql.adaptive.enabled": "false"}), samples
        )
    )
    expected = [
        (sample, barcode, rank)
        for sample in samples
        for rank, barcode in enumerate(rank_by_count(samples[sample]), 1)
    ]
    assert_same_rows(ranks.select("sample_id", "barcode", "abundance_rank"), expected)


def test_intersection_counts_are_exact_for_large_barcode_sets(spark):
    samples = {
        f"by{step}": {f"B{i}": 1 for i in range(0, 3000, step)} for step in (1, 2, 3)
    } | {"apart": {"A": 1}}
    overlaps = sample_similarity(make_count_table(spark, samples)).select(
        "sample_a", "sample_b", "n_shared"
    )
    assert_same_rows(
        overlaps, [("by1", "by2", 1500), ("by1", "by3", 1000), ("by2", "by3", 500)]
    )


def test_sampling_is_hypergeometric_and_supports_over_a_billion_reads():
    draws = np.array(
        [draw_without_replacement(np.array([3, 7]), 5, seed)[0] for seed in range(6000)]
    )
    assert np.bincount(draws) / len(draws) == pytest.approx(
        np.array([21, 105, 105, 21]) / 252, abs=0.02
    )
    large_draw = draw_without_replacement(np.array([10**12, 3 * 10**12]), 10**12, -1)
    assert large_draw.sum() == 10**12 and large_draw[0] == pytest.approx(
        10**12 / 4, rel=1e-4
    )


def test_bucketed_downsampling_depends_on_seed_but_not_partitioning(spark):
    counts = make_count_table(
        spark, {"deep": {f"B{i}": 1 + i % 7 for i in range(700)}, "shallow": {"A": 9}}
    )
    sampled_rows = collect_rows(downsample(counts, target=500, seed=1, bucket_size=20))
    assert sum(row[3] for row in sampled_rows) == 509 and all(
        0 <= row[3] <= row[2] for row in sampled_rows
    )
    assert_same_rows(
        downsample(counts.repartition(3), target=500, seed=1, bucket_size=20),
        sampled_rows,
    )
    assert set(
        collect_rows(downsample(counts, target=500, seed=2, bucket_size=20))
    ) != set(sampled_rows)


def test_finds_dominant_barcodes_when_cardinality_exceeds_sketch_capacity(spark):
    barcode_expr = """
        CASE WHEN id % 100 = 0 THEN 'even' WHEN id < 30000 THEN 'early'
             WHEN id % 201 = 1 THEN 'rare' ELSE string(id) END
    """
    calls = spark.range(0, 100_000, numPartitions=3).selectExpr(
        "'s' AS sample_id", f"{barcode_expr} AS barcode"
    )
    estimates = {
        row[1]: row[2:] for row in collect_rows(estimate_dominant_barcodes(calls))
    }
    assert estimates == {
        "even": (100_000, pytest.approx(1000, abs=500)),
        "early": (100_000, pytest.approx(29_700, abs=500)),
    }


def test_clusters_are_stable_for_gaussian_data_outliers_and_duplicate_points(spark):
    rng = random.Random(4)
    experiments = {
        "cloud": [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(20_000)],
        "outlier": [(1e6, 0.0), *[(rng.random(), rng.random()) for _ in range(50)]],
        "three": [(0.1, 0.3), (0.1, 0.2), (0.7, 0.2)] * 7,
        "one": [(0.1, 0.1)] * 3,
        "lattice": [(float(x), float(y)) for x in range(5) for y in range(5)],
    }
    rows = [
        (name, f"B{i}", *point)
        for name, points in experiments.items()
        for i, point in enumerate(points)
    ]
    points = spark.createDataFrame(
        rows,
        "experiment string, barcode string, control_fitness double, stress_fitness double",
    )
    assignments = collect_rows(group_responses(points))
    assert_stable_clusters(assignments)
    assert_same_rows(group_responses(points.repartition(3)), assignments)


def test_classifier_ranks_held_out_barcodes_without_label_leakage(spark, data_dir):
    counts = raw_counts(spark, data_dir("sf0.01"))
    labels = read_table(spark, data_dir("sf0.01"), "barcode_labels")
    scored = score_barcodes(counts, labels)
    auc = roc_auc(collect_rows(scored.drop("model")))
    metrics = held_out_quality(scored).first()
    assert (
        auc >= 0.8
        and metrics.binned_roc_auc == pytest.approx(auc, abs=0.01)
        and metrics.model == "logistic"
    )
    flipped_labels = labels.join(scored, "barcode").select(
        "barcode", (F.col("is_real") != F.col("held_out")).alias("is_real")
    )
    assert set(
        collect_rows(score_barcodes(counts, flipped_labels).drop("label"))
    ) == set(collect_rows(scored.drop("label")))


def test_non_convergence_raises_and_fallback_model_is_reported(spark, monkeypatch):
    monkeypatch.setattr(mixture, "MAX_STEPS", 2)
    monkeypatch.setattr(classifier, "MAX_ITERATIONS", 1)
    counts = make_count_table(spark, {"s": {f"B{i}": 1 + i % 5 * i for i in range(60)}})
    with pytest.raises(Exception, match="mixture of 's' did not converge"):
        mixture.fit_noise_and_signal(counts).collect()
    with pytest.raises(ArithmeticError, match="did not converge"):
        score_barcodes(counts, counts.selectExpr("barcode", "n > 50 AS is_real"))
    single_class_scores = score_barcodes(
        counts, counts.selectExpr("barcode", "true AS is_real")
    )
    assert held_out_quality(single_class_scores).first().model == "abundance"
