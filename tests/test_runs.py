"""End-to-end tests for pipeline outputs and stage recomputation on restart."""

import dataclasses

import pytest

from clonetally.operators.samples import UnusableInput
from clonetally.params import CorrectionParams, LengthRange, RunParams, SearchParams
from clonetally.plans.run_folder import (
    RunFolder,
    RunStopped,
    completed_runs,
    read_results,
    stop_during,
)
from clonetally.plans.runs import RunInputs, run_samples
from clonetally.sources.results import OutputSpec
from clonetally.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, collect_rows
from tests.lab_files import DN, UP
from tests.models import barcodes, reads, table


def load_run_inputs(spark, folder, strict=False):
    tables = [
        read_table(spark, folder, name)
        for name in ("sample_sheet", "constructs", "fastq_records")
    ]
    return RunInputs.from_tables(*tables, strict=strict)


def make_single_sample_tables(spark, seqs):
    """Build the sample sheet, constructs and records for a single-end sample whose first read is low quality."""
    rows = [
        ("s", 1, i, "r1", None, seq, "#I"[i > 0] * len(seq), None)
        for i, seq in enumerate(seqs)
    ]
    features = [("BARCODEUP", 0, 18, None), ("BARCODEDN", 18, 36, None)]
    tables = {
        "sample_sheet": [("s", "r1", None, "v")],
        "constructs": [("v", UP + DN, features, None)],
        "fastq_records": rows,
    }
    return [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()]


def get_computed_stages(spark, out_dir):
    return {
        name
        for name, status in completed_runs(spark, out_dir)[-1]["stages"].items()
        if status == "computed"
    }


def test_default_run_accounts_for_every_sample_and_record(
    spark, data_dir, tmp_path, caplog
):
    input_dir = data_dir("built")
    accepted = reads.sample_flanks(data_dir("built"), paired=True)
    run_samples(load_run_inputs(spark, input_dir), tmp_path)

    def read_output(name, *columns):
        return read_results(spark, tmp_path, name).selectExpr(*columns)

    rejected = [
        row[:2] for row in reads.check_sample_sheet(input_dir) if row[0] not in accepted
    ]
    assert_same_rows(
        read_output("rejected_samples", "sample_id", "status"),
        [*rejected, ("", "no_id"), (None, "no_id")],
    )
    assert_same_rows(
        read_output("sample_faults", "* EXCEPT (reason)"),
        reads.refuse_unusable_run(input_dir),
    )
    assert f"Rejected samples: {len(rejected)};" in caplog.text
    records = [
        row for row in table(input_dir, "fastq_records") if row.sample_id in accepted
    ]
    invalid = [
        (row.sample_id, row.mate, row.record_no, row.seq)
        for row in records
        if not reads.is_valid_record(row)
    ]
    assert_same_rows(
        read_output("quarantine", "sample_id", "mate", "record_no", "seq"), invalid
    )
    assert collect_rows(read_output("read_stats", "sum(num_seqs)")) == [
        (len(records) - len(invalid),)
    ]
    merge_rows = [row for row in reads.merge_report(input_dir) if row[0] in accepted]
    assert_same_rows(
        read_output("merge_report", "* EXCEPT (too_short, quality)"), merge_rows
    )
    summary_rows = list(barcodes.run_summary_report(input_dir))
    assert_same_rows(
        read_output("extraction_report", "sample_id", "reads_matched"),
        [(row[0], row[4]) for row in summary_rows],
    )
    n_passed, n_unique = (sum(row[i] for row in summary_rows) for i in (5, 7))
    assert collect_rows(read_output("barcode_counts", "sum(n)", "count(*)")) == [
        (n_passed, n_unique)
    ]
    ((n_used, n_low_count),) = collect_rows(
        read_output("correct_stats", "sum(reads_used)", "sum(reads_excluded_low_count)")
    )
    assert collect_rows(read_output("barcodes_corrected_low_count", "sum(n)")) == [
        (n_used + n_low_count,)
    ]
    assert collect_rows(
        read_output("uniq_barcodes_2", "sum(num_uniq_bc)")
    ) == collect_rows(read_output("barcodes_corrected", "count(*)"))


def test_restart_recomputes_only_incomplete_or_changed_stages(
    spark, data_dir, tmp_path
):
    inputs = load_run_inputs(spark, data_dir("built"))
    params = RunParams(paired=False)
    with pytest.raises(RunStopped):
        run_samples(inputs, tmp_path, params, on_written=stop_during("counts"))
    with pytest.raises(FileNotFoundError):
        read_results(spark, tmp_path, "counts")
    inputs_without_reads = dataclasses.replace(
        inputs, read=lambda _: pytest.fail("the reads were read again")
    )
    run_samples(
        inputs_without_reads,
        tmp_path,
        dataclasses.replace(params, correction=CorrectionParams(min_centroid=1)),
    )
    assert get_computed_stages(spark, tmp_path) == {
        "counts",
        "count_files",
        "corrections",
        "correction_files",
        "frequencies_2",
    }
    run_samples(inputs_without_reads, tmp_path, params)
    assert get_computed_stages(spark, tmp_path) == {
        "corrections",
        "correction_files",
        "frequencies_2",
    }
    run_samples(
        inputs_without_reads, tmp_path, dataclasses.replace(params, cutoffs=(2, 5))
    )
    assert get_computed_stages(spark, tmp_path) == {"frequencies_5"}
    assert_same_rows(
        read_results(spark, tmp_path, "barcodes_freq_2"),
        barcodes.run_single_corrected(data_dir("built")),
    )


@pytest.mark.parametrize("is_stored", [False, True])
def test_changed_sequences_are_recounted_and_supersede_older_tables(
    spark, tmp_path, is_stored
):
    out_dir = tmp_path / "out"
    reads_path = f"{tmp_path}/reads"
    for base, cutoffs in (("A", (1, 2)), ("C", 1)):
        sheet_df, constructs_df, records_df = make_single_sample_tables(
            spark, [UP + base * 20 + DN] * 2
        )
        records_df.toPandas().drop(columns=["title", "landed_at"]).to_parquet(
            reads_path
        )
        inputs = (RunInputs.from_stored if is_stored else RunInputs.from_tables)(
            sheet_df, constructs_df, reads_path if is_stored else records_df
        )
        run_samples(
            inputs, out_dir, RunParams(paired=False, correct=False, cutoffs=cutoffs)
        )
        assert_same_rows(
            read_results(spark, out_dir, "barcodes_freq_1"),
            [("s", base * 20, 2, 2, 1.0)],
        )
    with pytest.raises(FileNotFoundError, match="barcodes_freq_2 .* is superseded"):
        read_results(spark, out_dir, "barcodes_freq_2")


def test_correcting_same_counts_supersedes_raw_frequencies(spark, tmp_path):
    def run_stages(*names):
        with RunFolder(spark, tmp_path, {}) as folder:
            upstream = None
            for name in names:
                upstream = folder.stage(
                    name,
                    {name: OutputSpec(spark.range(1), per_sample=False)}.copy,
                    after=upstream,
                )

    run_stages("counts", "raw_5")
    run_stages("counts", "raw_2")
    assert read_results(spark, tmp_path, "raw_5").count() == 1
    run_stages("counts", "corrections", "corrected_2")
    with pytest.raises(FileNotFoundError, match="superseded"):
        read_results(spark, tmp_path, "raw_5")


def test_failed_background_stage_fails_run_and_is_rewritten_on_restart(spark, tmp_path):
    def run_stage(n_rows, on_written=None):
        with RunFolder(spark, tmp_path, {}, on_written) as folder:
            folder.stage_in_background(
                "stage",
                lambda: {"numbers": OutputSpec(spark.range(n_rows), per_sample=False)},
            )

    with pytest.raises(RunStopped):
        run_stage(3, stop_during("stage"))
    run_stage(5)
    run_stage(7)
    assert read_results(spark, tmp_path, "numbers").count() == 5


def test_strict_run_fails_before_writing_output(spark, data_dir, tmp_path):
    with pytest.raises(UnusableInput, match="typo: missing_r2 'typo_x'"):
        run_samples(
            load_run_inputs(spark, data_dir("built"), strict=True), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_optional_filters_apply_to_single_end_reads(spark, tmp_path):
    seqs = [
        UP + "A" * 20 + DN,
        UP + "C" * 20 + DN,
        UP + "T" * 19 + "N" + DN,
        UP + "AT" * 10 + DN[:5] + "G" * 20,
    ]
    inputs = RunInputs.from_tables(*make_single_sample_tables(spark, seqs))
    params = RunParams(
        False,
        False,
        1,
        trim_poly_g=True,
        filter_single_reads=True,
        plain_bases_only=True,
    )
    run_samples(inputs, tmp_path, params)
    assert_same_rows(
        read_results(spark, tmp_path, "barcodes_freq_1"),
        [("s", "C" * 20, 1, 2, 0.5), ("s", "AT" * 10, 1, 2, 0.5)],
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: RunParams(cutoffs=()),
        lambda: LengthRange(30, 20),
        lambda: SearchParams(1.0),
        lambda: CorrectionParams(2, -1),
    ],
)
def test_invalid_parameters_are_rejected(make):
    with pytest.raises(ValueError):
        make()
