"""Tests for barcode error correction, including the neighbour search and the Poisson test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clonetally.functions.count_tests import SIGNIFICANCE_LEVEL, critical_mean
from clonetally.operators import correction, forest, neighbours, parents
from clonetally.operators.families import neighbour_families
from clonetally.params import CorrectionParams
from tests.helpers import (
    STATIC_PLAN_CONF,
    assert_same_rows,
    make_count_table,
    random_bases,
    collect_rows,
    session_with,
    shuffle_row_counts,
)
from tests.models import barcodes as model

WORKED_EXAMPLE = [
    ("AAAAAAAA", 100, "centroid", None, 0, "AAAAAAAA"),
    ("CGTCGTCG", 50, "centroid", None, 0, "CGTCGTCG"),
    ("GAAAAAAA", 16, "centroid", None, 0, "GAAAAAAA"),
    ("AAAAAAAC", 15, "corrected", "AAAAAAAA", 1, "AAAAAAAA"),
    ("AAAAAACC", 4, "corrected", "AAAAAAAC", 2, "AAAAAAAA"),
    ("AAAAAAA", 3, "corrected", "AAAAAAAA", 1, "AAAAAAAA"),
    ("AAAAACCC", 2, "corrected", "AAAAAACC", 3, "AAAAAAAA"),
    ("CGTCGTCGA", 2, "corrected", "CGTCGTCG", 1, "CGTCGTCG"),
    ("AAAACCCC", 1, "excluded_error", "AAAAACCC", 4, None),
    ("AAACCCCC", 1, "excluded_error", "AAAACCCC", 5, None),
    ("CGTCATCT", 1, "excluded_low_count", None, None, None),
    ("CGTCGTCT", 1, "corrected", "CGTCGTCG", 1, "CGTCGTCG"),
    ("CGTCTTCT", 1, "corrected", "CGTCGTCT", 2, "CGTCGTCG"),
    ("CGTGCTCG", 1, "corrected", "CGTCGTCG", 1, "CGTCGTCG"),
    ("TTGGTTGG", 1, "excluded_low_count", None, None, None),
]


def make_dense_samples(seed):
    """Generate samples of short barcodes with many tied counts, giving a dense neighbour graph."""
    rng = random.Random(seed)
    counts = [1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 9, 40]
    return {
        f"s{i}": {
            random_bases(rng, rng.randint(4, 7), "ACé"): rng.choice(counts)
            for _ in range(150)
        }
        for i in range(12)
    }


def get_expected_corrections(samples, *params):
    return [
        (sample, *label)
        for sample, counts in samples.items()
        for label in model.correct(counts, *params).values()
    ]


def test_worked_example(spark):
    traced_df = correction.trace_corrections(
        make_count_table(spark, {"s": {row[0]: row[1] for row in WORKED_EXAMPLE}})
    )
    assert_same_rows(traced_df.drop("sample_id"), WORKED_EXAMPLE)
    assert_same_rows(
        correction.corrected_counts(traced_df),
        [("s", "AAAAAAAA", 124), ("s", "CGTCGTCG", 55), ("s", "GAAAAAAA", 16)],
    )
    assert collect_rows(correction.correction_counters(traced_df)) == [
        ("s", 15, 199, 3, 8, 195, 166, 29, 2, 2, 2, 2)
    ]
    assert [df.count() for df in correction.split_by_status(traced_df)] == [11, 2, 2]


def test_deletion_keys_are_barcode_and_distinct_deletions(spark):
    barcodes = ["ACTG", "AAAA", "é😀😀A", "T"]
    keys_df = neighbours.deletion_keys(
        make_count_table(spark, {"s": dict.fromkeys(barcodes, 1)})
    )
    assert_same_rows(
        keys_df.select("barcode", "key"),
        [
            (barcode, key)
            for barcode in barcodes
            for key in model.deletion_keys(barcode)
        ],
    )


def test_neighbour_search_does_not_shuffle_every_key(spark):
    rng = random.Random(5)
    counts = {random_bases(rng, 30): 1 for _ in range(500)}
    top_neighbours_df = neighbours.most_abundant_neighbours(
        make_count_table(session_with(spark, STATIC_PLAN_CONF), {"s": counts})
    )
    assert sum(shuffle_row_counts(top_neighbours_df)) <= 6 * len(counts)


@pytest.mark.parametrize("keys_per_route", [0, 40, neighbours.KEYS_PER_ROUTE])
def test_finds_all_barcodes_sharing_a_key_at_any_skew_threshold(
    spark, monkeypatch, keys_per_route
):
    monkeypatch.setattr(neighbours, "KEYS_PER_ROUTE", keys_per_route)
    rng = random.Random(6)
    barcodes = {
        prefix + random_bases(rng, rng.randint(1, 7), "ACé")
        for prefix in ("", "ACCAC") * 200
    }
    key_counts = Counter(
        key for barcode in barcodes for key in model.deletion_keys(barcode)
    )
    shared_key_rows = [
        (barcode, key, key_counts[key])
        for barcode in barcodes
        for key in model.deletion_keys(barcode)
        if key_counts[key] > 1
    ]
    samples = dict.fromkeys(["s", None], dict.fromkeys(barcodes, 1))
    actual_df = neighbours.key_owners(make_count_table(spark, samples)).filter(
        "holders > 1"
    )
    expected = [(sample, *row) for sample in samples for row in shared_key_rows]
    assert_same_rows(
        actual_df.select("sample_id", "barcode", "key", "holders"), expected
    )


@pytest.mark.parametrize("rule", [(2, 0, 0.1), (5, 2, 0.3), (10, 6, 0.5)])
def test_dense_samples_match_sequential_reference_model(spark, rule):
    samples = make_dense_samples(rule[0])
    corrections_df = correction.correct_barcodes(
        make_count_table(spark, samples), CorrectionParams(*rule)
    )
    assert_same_rows(
        corrections_df,
        [(*row[:4], row[6]) for row in get_expected_corrections(samples, *rule)],
    )


def test_parent_assignment_propagates_across_blocks_of_large_sample(spark, monkeypatch):
    monkeypatch.setattr(parents, "LINKS_PER_BLOCK", 10)
    samples = make_dense_samples(0) | {
        "small": {row[0]: row[1] for row in WORKED_EXAMPLE}
    }
    traced_df = correction.trace_corrections(
        make_count_table(spark, samples), CorrectionParams(9, 3, 0.3)
    )
    assert_same_rows(traced_df, get_expected_corrections(samples, 9, 3, 0.3))


def test_long_singleton_chain_is_fully_traversed(spark):
    chain = {"A" * (150 - i) + "C" * i: 1 for i in range(151)} | {"A" * 150: 9}
    traced_df = correction.trace_corrections(make_count_table(spark, {"s": chain}))
    assert_same_rows(
        traced_df.select("barcode", "depth"),
        [(barcode, barcode.count("C")) for barcode in chain],
    )


def test_long_chain_converges_in_few_iterations_and_skips_converged_samples(
    spark, monkeypatch
):
    frontiers = []
    hop_calls = []
    original_offer_owners = parents._offer_owners
    original_hop = forest._hop
    monkeypatch.setattr(parents, "LINKS_PER_BLOCK", 10)
    monkeypatch.setattr(
        parents,
        "_offer_owners",
        lambda *args: frontiers.append(args[0]) or original_offer_owners(*args),
    )
    monkeypatch.setattr(
        forest, "_hop", lambda *args: hop_calls.append(1) or original_hop(*args)
    )
    chain = {"A" * (150 - i) + "C" * i: 1 for i in range(151)}
    samples = {"rooted": chain | {"A" * 150: 9}, "adrift": chain}
    corrections_df = correction.correct_barcodes(make_count_table(spark, samples))
    assert_same_rows(
        corrections_df,
        [(*row[:4], row[6]) for row in get_expected_corrections(samples)],
    )
    assert len(frontiers) == 2 and len(hop_calls) <= 5 * forest.HOPS_PER_PASS
    assert collect_rows(frontiers[1].select("sample_id").distinct()) == [("rooted",)]


def test_connected_component_spans_long_path_with_many_local_maxima(spark):
    rng = random.Random(3)
    path_counts = {
        "A" * (120 - i) + "C" * i: rng.randint(1, 50) for i in range(121) if i != 100
    } | {"G": 1}
    components_df = neighbour_families(make_count_table(spark, {"s": path_counts}))
    assert_same_rows(
        components_df.drop("sample_id"), model.connected_components(path_counts)
    )


def test_poisson_tail_crosses_significance_level_at_critical_mean(spark):
    def tail_probability(factor):
        scaled_mean = F.col("critical") * factor
        gamma_method = F.lit("org.apache.commons.math3.special.Gamma"), F.lit(
            "regularizedGammaP"
        )
        return F.java_method(
            *gamma_method, F.col("n").cast("double"), scaled_mean
        ).cast("double")

    counts_df = spark.range(1, 1500).selectExpr(
        "if(id <= 1000, id, (id - 990) * (id - 990) * 9) AS n"
    )
    tails_df = counts_df.withColumn("critical", critical_mean("n")).select(
        tail_probability(1 - 1e-10), tail_probability(1 + 1e-10)
    )
    assert all(
        below < SIGNIFICANCE_LEVEL < above for below, above in collect_rows(tails_df)
    )
