"""Tests for barcode clustering by Hamming distance."""

import random

import pytest

from clonetally import execution
from clonetally.operators import clustering
from clonetally.operators.clustering import cluster_by_hamming, cluster_profiles
from clonetally.params import ClusterParams
from tests.helpers import (
    STATIC_PLAN_CONF,
    assert_same_rows,
    make_count_table,
    random_bases,
    session_with,
    shuffle_row_counts,
)
from tests.models import barcodes as model


@pytest.mark.parametrize(("max_distance", "block_size"), [(2, 3), (1, 20), (3, 1000)])
def test_splitting_oversized_blocks_preserves_parents(spark, max_distance, block_size):
    rng = random.Random(max_distance)
    barcodes = ["GGGGGG" + random_bases(rng, 6, "ACGé") for _ in range(300)]
    barcodes += [random_bases(rng, rng.randint(1, 3)) for _ in range(60)]
    counts = {barcode: rng.choice([1, 1, 2, 3, 30, 500]) for barcode in barcodes}
    members_df = cluster_by_hamming(
        make_count_table(spark, {"s": counts}), ClusterParams(max_distance), block_size
    )
    expected = [
        (barcode, *assignment)
        for barcode, assignment in model.cluster(counts, max_distance).items()
    ]
    assert_same_rows(members_df.select("barcode", "parent", "root"), expected)


def test_shuffles_at_most_three_rows_per_barcode_and_rematerializes_only_oversized_blocks(
    spark, monkeypatch
):
    rng = random.Random(4)
    materialized_dfs = []
    original_materialize = execution.materialize
    for module in (execution, clustering):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or original_materialize(df),
        )
    roots = dict.fromkeys((random_bases(rng, 24) for _ in range(200)), 50)
    counts = roots | {
        root[:pos] + "N" + root[pos + 1 :]: 1 for root in roots for pos in (2, 20)
    }
    counts |= {"G" * 12 + random_bases(rng, 12): 1 for _ in range(25)}
    members_df = cluster_by_hamming(
        make_count_table(session_with(spark, STATIC_PLAN_CONF), {"s": counts}),
        block_size=20,
    )
    expected = [
        (barcode, *assignment)
        for barcode, assignment in model.cluster(counts, 2).items()
    ]
    assert_same_rows(members_df.select("barcode", "parent", "root"), expected)
    assert max(df.count() for df in materialized_dfs) <= len(counts)
    assert max(n for df in materialized_dfs for n in shuffle_row_counts(df)) <= 3 * len(
        counts
    )


def test_parent_search_shuffles_each_barcode_once_per_segment(spark, monkeypatch):
    rng, materialized_dfs = random.Random(5), []
    monkeypatch.setattr(
        clustering,
        "materialize",
        lambda df: materialized_dfs.append(df) or execution.materialize(df),
    )
    roots = dict.fromkeys((random_bases(rng, 24) for _ in range(100)), 50)
    counts = roots | {
        root[:pos] + "NN" + root[pos + 2 :]: 1 for root in roots for pos in (2, 7, 15)
    }
    members_df = cluster_by_hamming(
        make_count_table(session_with(spark, STATIC_PLAN_CONF), {"s": counts})
    )
    expected = [
        (barcode, *assignment)
        for barcode, assignment in model.cluster(counts, 2).items()
    ]
    assert_same_rows(members_df.select("barcode", "parent", "root"), expected)
    assert shuffle_row_counts(materialized_dfs[0]) == [len(counts)] * 3


def test_overestimated_block_sizes_preserve_parents(spark, monkeypatch):
    rng = random.Random(6)
    monkeypatch.setattr(clustering, "MIN_TALLIES", 1)
    counts = {random_bases(rng, 6): rng.choice([1, 2, 30]) for _ in range(60)}
    counts |= {"GG" + random_bases(rng, 4): 1 for _ in range(60)}
    members_df = cluster_by_hamming(
        make_count_table(spark, {"s": counts}), block_size=50
    )
    expected = [
        (barcode, *assignment)
        for barcode, assignment in model.cluster(counts, 2).items()
    ]
    assert_same_rows(members_df.select("barcode", "parent", "root"), expected)


def test_merge_threshold_is_inclusive(spark):
    thresholds = {25: 4, 100: 9, 4900: 147, 10**18: 2 * 10**16 + 7 * 10**8}
    samples = {
        f"{parent_n}+{extra}": {"AAAA": parent_n, "AACC": child_n + extra}
        for parent_n, child_n in thresholds.items()
        for extra in (0, 1)
    }
    merged_df = cluster_by_hamming(make_count_table(spark, samples)).filter(
        "parent IS NOT NULL"
    )
    assert_same_rows(
        merged_df.select("sample_id"), [(f"{parent_n}+0",) for parent_n in thresholds]
    )


def test_consensus_can_differ_from_all_members(spark):
    members = [
        ("s", barcode, n, "TAA")
        for barcode, n in {"TAA": 2, "ACA": 1, "AAG": 1}.items()
    ]
    profiles_df = cluster_profiles(
        spark.createDataFrame(
            members, "sample_id string, barcode string, n long, root string"
        )
    )
    assert_same_rows(profiles_df, [("s", "TAA", "AAA", 3, 4, 1.0)])


def test_profiles_shuffle_each_root_once_and_each_substitution_at_most_twice(spark):
    member_counts = {"AAAA": 4, "CAAA": 2, "CAéA": 2}
    members = [
        (f"s{i}", barcode, n, "AAAA")
        for i in range(20)
        for barcode, n in member_counts.items()
    ]
    members += [(f"s{i}", "GGGG", 3, "GGGG") for i in range(20)]
    schema = "sample_id string, barcode string, n long, root string"
    profiles_df = cluster_profiles(
        session_with(spark, STATIC_PLAN_CONF).createDataFrame(members, schema)
    )
    n_roots, n_substitutions = 2 * 20, 3 * 20
    assert sum(shuffle_row_counts(profiles_df)) <= n_roots + 2 * n_substitutions
    expected = ("AAAA", "AAAA", 3, 8, 1.0), ("GGGG", "GGGG", 1, 3, 0.0)
    assert_same_rows(
        profiles_df, [(f"s{i}", *profile) for i in range(20) for profile in expected]
    )
