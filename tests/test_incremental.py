"""Tests for incremental tables with duplicate, late-arriving and interrupted batches."""

from datetime import datetime

import pytest

from clonetally.params import CorrectionParams
from clonetally.plans.incremental import CumulativeCounts, LatestFrequencies
from clonetally.sources import store
from clonetally.sources.filesystem import Folder
from clonetally.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows


def make_count_lines_df(spark, run_id, day, *counts):
    rows = [
        (sample, run_id, barcode, n, datetime(2025, 1, day))
        for sample, barcode, n in counts
    ]
    return spark.createDataFrame(rows, SCHEMAS["count_lines"])


def test_interrupted_merge_preserves_table_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("power cut")

    table = CumulativeCounts(spark, tmp_path)
    increment_df = make_count_lines_df(spark, 2, 2, ("a", "AAAA", 1), ("a", "CCCC", 2))
    table.deliver(make_count_lines_df(spark, 1, 1, ("a", "AAAA", 5)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_json", fail_write)
        table.deliver(increment_df)
    assert_same_rows(table.counts().select("barcode", "n"), [("AAAA", 5)])
    for _ in range(2):
        CumulativeCounts(spark, tmp_path).deliver(increment_df)
    assert_same_rows(
        table.counts().select("barcode", "n", "n_runs"),
        [("AAAA", 6, 2), ("CCCC", 2, 1)],
    )


def test_incremental_batch_replaces_centroids_and_writes_only_affected_samples(
    spark, tmp_path
):
    table = CumulativeCounts(spark, tmp_path, CorrectionParams())
    table.deliver(make_count_lines_df(spark, 1, 1, ("a", "AAAA", 3), ("b", "AAAA", 3)))
    table.deliver(make_count_lines_df(spark, 2, 2, ("a", "AAAC", 90)))
    assert_same_rows(
        table.corrected(), [("a", "AAAC", 93, True), ("b", "AAAA", 3, False)]
    )
    assert {folder.name for folder in tmp_path.glob("data/2-*/*/sample=*")} == {
        "sample=a"
    }


def test_only_newer_run_overwrites_sample_even_with_empty_result(spark, tmp_path):
    table = LatestFrequencies(spark, tmp_path)
    initial_df = make_count_lines_df(
        spark, 1, 5, ("a", "AAAA", 3), ("a", "CCCC", 1), ("b", "AAAA", 4)
    )
    for batch_df in (
        initial_df,
        make_count_lines_df(spark, 2, 4, ("a", "GGGG", 9)),
        make_count_lines_df(spark, 3, 5, ("b", "TTTT", 1)),
        initial_df,
    ):
        table.deliver(batch_df)
    assert_same_rows(table.frequencies(), [("a", "AAAA", 1, 3, 0.75)])
    assert table.store.state()["commit_no"] == 2


def test_superseded_files_are_neither_read_nor_listed(spark, tmp_path):
    table = CumulativeCounts(spark, tmp_path)
    table.deliver(
        make_count_lines_df(
            spark, 1, 1, ("a*", "AAAA", 1), ("ab", "AAAA", 1), ("", "AAAA", 1)
        )
    )
    for run_id in (2, 3):
        table.deliver(make_count_lines_df(spark, run_id, run_id, ("ab", "AAAA", 1)))
    for file in tmp_path.glob("data/[12]-*/counts/sample=ab/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    assert_same_rows(
        table.counts().select("sample_id", "n"), [("a*", 1), ("ab", 3), ("", 1)]
    )
    assert [folder[:7] for folder in table.store.state()["folders"]["counts"]] == [
        "data/1-",
        "data/3-",
    ]


def test_appended_folders_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_EVERY", 2)
    log_store = store.TableStore(spark, tmp_path, {"log": "id bigint"})
    states = []
    for batch_id in range(5):
        log_store.commit(
            {"log": spark.range(batch_id, batch_id + 1, numPartitions=1)},
            batch_id=batch_id,
        )
        states.append(
            (len(log_store.state()["folders"]["log"]), log_store.state()["batch_id"])
        )
    assert states == [(1, 0), (1, 1), (2, 2), (1, 3), (2, 4)]
    assert_same_rows(log_store.rows("log"), [(0, 1), (1, 2), (2, 4), (3, 5), (4, 7)])
