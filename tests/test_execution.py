"""Tests for materialization, broadcast size checks, hot key handling and the plans of the highest-volume queries."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from clonetally import execution
from clonetally.queries import counts, extraction, reads
from tests.helpers import assert_same_rows, session_with


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )


def test_release_deletes_only_scratch_tables_in_its_scope(spark):
    unscoped_df = execution.materialize(spark.range(1))
    with execution.Scratch() as outer_scope:
        outer_df = execution.materialize(spark.range(2))
        with execution.Scratch():
            inner_df = execution.materialize(outer_df.union(unscoped_df))
    outer_dir = Path(urlparse(outer_df.inputFiles()[0]).path).parent
    outer_scope.release()
    assert not outer_dir.exists() and (unscoped_df.count(), inner_df.count()) == (1, 3)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, total = execution.materialize_with_sum(
        spark.range(10), F.col("id") > 6
    )
    assert total == 3 and materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_retried_task_writes_and_counts_rows_exactly_once(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    materialized_df, total = execution.materialize_with_sum(
        spark.range(0, 90_000, 1, 3).mapInArrow(fail_once, "id long")
    )
    assert (
        total == materialized_df.count() == materialized_df.distinct().count() == 90_000
    )


def test_broadcasts_only_small_tables(spark, monkeypatch, capsys):
    df = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}).range(100)
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 10_000)
    for width, is_broadcast in ((1, True), (200, False)):
        lookup_df = execution.broadcast_if_small(
            df.withColumn("text", F.lit("x" * width))
        )
        assert (
            "BroadcastHashJoin" in get_query_plan(df.join(lookup_df, "id"), capsys)
        ) == is_broadcast


def test_large_table_lookup_does_not_shuffle_hot_keys(spark, monkeypatch):
    spark = session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(execution, "HOT_KEY_ROWS", 100)
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        df.filter("id != 1")
        .groupBy("key")
        .agg(F.count("*").alias("weight"), F.max(F.col("key") + 1).alias("next"))
    )
    joined_df = execution.look_up(df, lookup_df, ["key"], "weight")
    assert_same_rows(
        joined_df, df.selectExpr("*", "if(id = 1, NULL, key + 1)").collect()
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 600
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_join_detects_hot_keys_and_does_not_shuffle_them(spark, monkeypatch, how):
    spark = session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(execution, "HOT_KEY_ROWS", 100)
    skewed_key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    )
    df = spark.range(0, 4000, numPartitions=4).selectExpr("id", skewed_key_expr)
    lookup_df = spark.range(2000).selectExpr("id AS key", "id + 1 AS next")
    joined_df = execution.join_by_size(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df.collect())
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 750
    )


def test_hottest_key_is_not_shuffled_when_hot_keys_exceed_limit(spark, monkeypatch):
    spark = session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    for name, value in {
        "MAX_BROADCAST_BYTES": 1000,
        "HOT_KEY_ROWS": 1,
        "MAX_HOT_KEYS": 10,
    }.items():
        monkeypatch.setattr(execution, name, value)
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = df.groupBy("key").count()
    for joined_df in execution.look_up(
        df, lookup_df, ["key"], "count"
    ), execution.join_by_size(df, lookup_df, ["key"]):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 600


def test_flank_matching_evaluates_udf_once_without_shuffle(spark, data_dir, capsys):
    plan = get_query_plan(extraction.match_flanks(spark, data_dir("built")), capsys)
    assert (
        plan.count("ArrowEvalPython") == 1 and "Exchange hashpartitioning" not in plan
    )


def test_pair_merging_evaluates_udf_once_and_prunes_columns(spark, data_dir, capsys):
    plan = get_query_plan(reads.read_quality_report(spark, data_dir("built")), capsys)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "title" not in plan
        and "EqualTo(mate,2)" in plan
    )


def test_ranking_plan_has_no_window_operator(spark, data_dir, capsys):
    assert "Window" not in get_query_plan(
        counts.rank_by_abundance(spark, data_dir("built")), capsys
    )


def test_top_reads_limit_is_applied_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        extraction.top_unmatched_reads(spark, data_dir("built")), capsys
    )
