"""Test sharding against a greedy reference implementation that assigns one group at a time."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clonetally import execution
from clonetally.llm.sharding import (
    balance_shards,
    shard_documents,
    build_shard_manifest,
    write_shards,
)
from tests.helpers import assert_same_rows, collect_rows, session_with
from tests.llm.texts import documents, with_doc_ids, edge_case_rows, random_prose
from tests.models import group_by_key


def reference_shard_assignment(sizes, n_shards):
    """Yield ``(size, shard)`` for each group, largest first, assigning it to the least-loaded shard."""
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        yield size, shard


def assert_valid_sharding(assignments, n_shards, interleaved=False):
    """Check co-location of duplicates, shard balance and slot numbering, given ``(text, shard, slot)`` per row."""
    groups = []
    for text, rows in group_by_key(assignments, lambda row: row[0]).items():
        (shard,), slots = {row[1] for row in rows}, [row[2] for row in rows]
        assert interleaved or max(slots) - min(slots) == len(rows) - 1
        groups.append((len(rows) * (len((text or "").encode()) + 1), shard))
    assert Counter(groups) == Counter(
        reference_shard_assignment([size for size, _ in groups], n_shards)
    )
    for rows in group_by_key(assignments, lambda row: row[1]).values():
        assert sorted(row[2] for row in rows) == list(range(len(rows)))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 12) | st.integers(1, 500), st.integers(1, 60), max_size=8
    ),
    st.integers(1, 7),
)
def test_batched_assignment_matches_reference(histogram, n_shards):
    histogram = sorted(histogram.items(), reverse=True)
    allocations = zip(histogram, balance_shards(histogram, n_shards))
    expected = reference_shard_assignment(
        [size for size, count in histogram for _ in range(count)], n_shards
    )
    assert {
        (size, shard): n
        for (size, _), counts in allocations
        for shard, n in counts.items()
    } == Counter(expected)


def test_balance_shards_does_not_iterate_per_group():
    assert list(balance_shards([(10**15, 1), (10, 3 * 10**12)], 4)) == [
        {0: 1},
        dict.fromkeys((1, 2, 3), 10**12),
    ]


def test_sharding_handles_duplicates_ties_and_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *(random_prose(rng, rng.randint(1, 900)) for _ in range(150)),
        *map(str, range(100, 400)),
    ]
    rows = [*with_doc_ids([*texts, *["a hot text"] * 250]), *edge_case_rows()]
    docs_df = documents(spark, rows)
    sharded_df = shard_documents(docs_df, shards=5).cache()
    assert_same_rows(
        sharded_df.drop("shard", "slot"), collect_rows(docs_df.drop("shard", "slot"))
    )
    assignments = collect_rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    assert_valid_sharding([row[1:] for row in assignments], 5)

    encoded = [
        (doc_id, (text or "").encode(), *location)
        for doc_id, text, *location in assignments
    ]
    manifest = [
        (doc_id, len(data) + 1, zlib.crc32(data), *location)
        for doc_id, data, *location in encoded
    ]
    assert_same_rows(
        build_shard_manifest(documents(spark, rows[::-1]), shards=5), manifest
    )

    write_shards(sharded_df.select("shard", "slot"), f"{tmp_path}/out")
    slots = pq.read_table(sorted(tmp_path.glob("out/shard=3/*.parquet")))[
        "slot"
    ].to_pylist()
    assert slots == list(range(sum(row[2] == 3 for row in assignments)))


def test_hot_key_duplicates_are_spread_across_tasks(spark, monkeypatch):
    spark = session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr(execution, "HOT_KEY_ROWS", 100)
    rows = [*[(None, "again")] * 300, *with_doc_ids(map(str, range(100)))]
    sharded_df = shard_documents(documents(spark, rows), shards=3)
    assignments = collect_rows(
        sharded_df.select("doc_id", "text", "shard", "slot", F.spark_partition_id())
    )
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert_valid_sharding([row[1:4] for row in assignments], 3)
    assert max(Counter(row[4] for row in assignments).values()) < 150


def test_manifest_handles_custom_grouping_key_and_empty_input(spark):
    docs_df = documents(spark, with_doc_ids(["aaa", "b", "c", "dd"]))
    manifest_df = build_shard_manifest(docs_df, shards=3, together=F.col("doc_id") % 2)
    assert_same_rows(
        manifest_df.select("doc_id", "shard", "slot"),
        [(0, 0, 0), (2, 0, 1), (1, 1, 0), (3, 1, 1)],
    )
    assert collect_rows(build_shard_manifest(documents(spark, []))) == []


def test_interleaving_spreads_duplicates_within_shard(spark):
    rows = [
        (doc_id, f"text {doc_id}")
        for doc_id in range(1500)
        for _ in range(4 if doc_id < 200 else 1)
    ]
    assignments = collect_rows(
        shard_documents(documents(spark, rows), 2, interleave=True).select(
            "text", "shard", "slot"
        )
    )
    assert_valid_sharding(assignments, 2, interleaved=True)
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    for copies in group_by_key(assignments, lambda row: row[0]).values():
        for i, relative_position in enumerate(
            sorted(slot / shard_sizes[shard] for _, shard, slot in copies)
        ):
            assert (
                i / len(copies) - 0.05
                < relative_position
                < (i + 1) / len(copies) + 0.05
            )


def test_preserves_rows_differing_only_by_microsecond_or_null(spark):
    docs_df = spark.range(12).selectExpr(
        "1L AS doc_id",
        "'same' AS text",
        "timestamp_micros(id % 2) AS seen",
        "cast(timestamp_micros(id div 2 % 2) AS timestamp_ntz) AS local",
        "array(array(NULL, 1), array(1, NULL), NULL)[id div 4] AS extra",
    )
    assert_same_rows(
        shard_documents(docs_df, 2).drop("shard", "slot"), collect_rows(docs_df)
    )
