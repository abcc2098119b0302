"""Tests for streaming jobs across crashes and restarts, using synthetic uploads, some deliberately corrupted."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clonetally.sources import uploads
from clonetally.sources.tables import SCHEMAS
from clonetally.streaming.calls import BarcodeCounts, deduplicate_within_batches
from clonetally.streaming.job import read_landing_stream
from clonetally.streaming.reads import MergedPairs
from clonetally.streaming.replay import replay, choose_state_partition_count
from clonetally.streaming.uploads import UploadIngest
from tests.helpers import assert_same_rows, plan_nodes
from tests.lab_files import DN, UP
from tests.models.reads import reverse_complement

NOON = datetime(2025, 1, 1, 12)


def ingest_and_process(job, table_name, rows):
    """Append any rows to the landing directory and run the job until all available input is processed."""
    spark = job.store.spark
    landing_path = f"{job.store.path}/landing"
    if rows:
        spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(1).write.mode(
            "append"
        ).parquet(landing_path)
    query = job.start(
        read_landing_stream(spark, landing_path, SCHEMAS[table_name]),
        state_partitions=2,
    )
    query.awaitTermination()
    return query


def make_barcode_calls(*call_ids, landed_at=NOON):
    return [(call_id, "s", "A" * 20, None, NOON, landed_at) for call_id in call_ids]


@pytest.mark.parametrize("is_stored_first", [False, True])
def test_batch_is_counted_exactly_once_on_crash_before_or_after_commit(
    spark, tmp_path, is_stored_first
):
    class FailingBarcodeCounts(BarcodeCounts):
        def commit_batch(self, batch, batch_id):
            if is_stored_first:
                super().commit_batch(batch, batch_id)
            raise OSError("power cut")

    job = BarcodeCounts(spark, tmp_path)
    ingest_and_process(job, "barcode_calls", make_barcode_calls(1, 2))
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest_and_process(
            FailingBarcodeCounts(spark, tmp_path),
            "barcode_calls",
            make_barcode_calls(2, 3),
        )
    ingest_and_process(job, "barcode_calls", make_barcode_calls(1, 3, 4))
    assert_same_rows(job.tally().select("n"), [(4,)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_stored_updates_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BarcodeCounts, "FOLD_EVERY", 2)
    job = BarcodeCounts(spark, tmp_path)
    for call_id in range(3):
        ingest_and_process(job, "barcode_calls", make_barcode_calls(call_id))
    assert_same_rows(job.store.rows("tally").select("n"), [(2,), (3,)])
    assert_same_rows(job.tally().select("n"), [(3,)])


def test_watermark_evicts_old_ids_and_drops_late_duplicates(spark, tmp_path):
    job = BarcodeCounts(spark, tmp_path, max_disorder="1 hour")
    next_day = datetime(2025, 1, 2)
    ingest_and_process(job, "barcode_calls", make_barcode_calls(1, 2, 3))
    ingest_and_process(job, "barcode_calls", make_barcode_calls(4, landed_at=next_day))
    query = ingest_and_process(
        job,
        "barcode_calls",
        make_barcode_calls(1) + make_barcode_calls(4, 5, landed_at=next_day),
    )
    assert_same_rows(job.tally().select("n"), [(5,)])
    assert {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }["dedupe"] == 2


def test_filtered_out_calls_are_excluded_from_deduplication_state(spark, tmp_path):
    query = ingest_and_process(
        BarcodeCounts(spark, tmp_path),
        "barcode_calls",
        make_barcode_calls(1, 1) + [(2, "s", "AC", None, NOON, NOON)],
    )
    assert {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }["dedupe"] == 1


def test_replay_splits_tied_timestamps_across_batches_and_keeps_null_timestamps(
    spark, tmp_path
):
    job = BarcodeCounts(spark, tmp_path)
    rows = make_barcode_calls(*range(40)) + make_barcode_calls(40, landed_at=None)
    replay(job, spark.createDataFrame(rows, SCHEMAS["barcode_calls"]))
    assert job.store.state()["batch_id"] == 2
    assert_same_rows(job.tally().select("n"), [(41,)])
    assert [
        choose_state_partition_count(n_rows, cores=8) for n_rows in (41, 10**6, 10**10)
    ] == [1, 8, 2000]


def test_unpaired_read_state_survives_restart_and_is_removed_after_pairing(
    spark, tmp_path
):
    job, seq = MergedPairs(spark, tmp_path), UP + DN
    initial_query = ingest_and_process(
        job,
        "fastq_records",
        [("s", 2, 7, "r2", None, reverse_complement(seq), "I" * 36, NOON)],
    )
    assert (
        job.merged().isEmpty()
        and initial_query.lastProgress.stateOperators[0].numRowsTotal == 1
    )
    restarted_query = ingest_and_process(
        job,
        "fastq_records",
        [("s", 1, 7, "r1", None, seq, "I" * 36, datetime(2026, 1, 1))],
    )
    assert_same_rows(
        job.merged().selectExpr("record_no", "seq", "completed_at > '2025-06-01'"),
        [(7, seq, True)],
    )
    assert restarted_query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_malformed_upload_is_quarantined_in_full(spark, tmp_path):
    job = UploadIngest(spark, tmp_path)
    record = b"@r\nAC\n+\nII\n"
    ingest_and_process(
        job,
        "raw_files",
        [("a.fastq", "s", record, NOON), ("b.fastq", "s", record + b"@cut\n", NOON)],
    )
    ingest_and_process(job, "raw_files", [])
    assert_same_rows(job.reads(), [("a.fastq", 1, "s", "@r", "AC", "II")])
    assert_same_rows(
        job.store.rows("quarantine"),
        [("b.fastq", "s", "cut_record", record + b"@cut\n", 1)],
    )


def test_multi_chunk_upload_has_one_ledger_entry_and_leaves_no_temp_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uploads, "UNPACKED_BYTES_AT_ONCE", 40)
    job = UploadIngest(spark, tmp_path)
    valid_fastq = b"@r\nAC\n+\nII\n" * 20
    malformed_fastq = b"@r\nAC\n-\nII\n" + valid_fastq
    payloads = {
        "a.fastq.gz": gzip.compress(valid_fastq),
        "b.fastq": malformed_fastq,
        "c.fastq": b"",
        "d.tsv": valid_fastq,
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("clonetally/*"))
    ingest_and_process(
        job,
        "raw_files",
        [(path, "s", payload, NOON) for path, payload in payloads.items()],
    )
    expected_entries = [
        ("loaded", 20, 40),
        ("rejected", 0, 0),
        ("loaded", 0, 0),
        ("skipped", 0, 0),
    ]
    assert_same_rows(
        job.ledger(),
        [(path, "s", *entry) for path, entry in zip(payloads, expected_entries)],
    )
    assert_same_rows(
        job.reads().select("file_path", "record_no"),
        [("a.fastq.gz", record_no) for record_no in range(1, 21)],
    )
    assert_same_rows(
        job.store.rows("quarantine"),
        [("b.fastq", "s", "bad_separator", malformed_fastq, 1)],
    )
    assert set(checkpoint_dir.glob("clonetally/*")) == paths_before


def test_skewed_call_ids_are_deduplicated_before_shuffle(spark):
    skewed_calls = spark.range(0, 30_000, 1, 3).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS call_id"
    )
    deduplicated_calls = deduplicate_within_batches(skewed_calls)
    assert "Exchange" not in plan_nodes(deduplicated_calls)
    assert_same_rows(deduplicated_calls, zip([*range(1, 30_000, 3), *[-1, None] * 3]))
