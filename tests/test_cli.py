"""End-to-end tests for the CLI commands."""

import json
import re

import pytest

from clonetally.cli import main
from clonetally.operators.samples import UnusableInput
from clonetally.plans.run_folder import read_results
from clonetally.plans.runs import default_out_dir
from tests.helpers import assert_same_rows, read_part_files
from tests.lab_files import write_run_inputs

CLONE = "CATTGGCAAGCTTCCGATCCGGTT"
ERROR = "CATTGGCAAGCTTCCGATCCGGTA"
OTHER = "GGATCCTTAAGGCCATATCGCGAA"


def command(spark, *arguments):
    main([str(argument) for argument in arguments], spark)


def test_run_computes_frequencies_and_recomputes_when_reads_change(spark, tmp_path):
    sheet = write_run_inputs(
        tmp_path, {"day 0": {CLONE: 5, ERROR: 1, OTHER: 2, "ACGT": 2}, "empty": {}}
    )
    out = tmp_path / "out"
    command(spark, "run", "--samplesheet", sheet, "--outdir", out)
    expected_csv = f"sample_id,barcode,n,total,freq\nday 0,{CLONE},6,8,0.75\nday 0,{OTHER},2,8,0.25\n"
    assert read_part_files(out / "barcodes_freq_2/v1/sample=day+0") == expected_csv
    assert (
        read_part_files(out / "barcode_counts")
        == f"{CLONE}\t5\n{OTHER}\t2\n{ERROR}\t1\n"
    )
    assert_same_rows(
        read_results(spark, out, "all_stats"),
        [("day 0", 10, 10, 8, 80.0, 3, 2, 1), ("empty", 0, 0, 0, None, 0, 0, 0)],
    )

    command(spark, "report", out, "--outdir", tmp_path / "report", "--bin-width", 5)
    assert f"{out},day 0,Num True Barcodes,barcodes,2\n" in read_part_files(
        tmp_path / "report/summary_long"
    )
    assert f"{out},day 0,5,1,6\n" in read_part_files(
        tmp_path / "report/count_histogram"
    )

    write_run_inputs(tmp_path, {"day 0": {OTHER: 3}, "empty": {}})
    command(
        spark,
        "run",
        "--samplesheet",
        sheet,
        "--outdir",
        out,
        "--no-correct",
        "--no-summary",
    )
    assert_same_rows(
        read_results(spark, out, "barcodes_freq_2"), [("day 0", OTHER, 3, 3, 1.0)]
    )
    with pytest.raises(FileNotFoundError, match="all_stats .* is superseded"):
        command(spark, "report", out, "--outdir", tmp_path / "stale")
    with pytest.raises(FileNotFoundError, match="no statistics files"):
        command(spark, "summarise", out, "--outdir", tmp_path / "nothing")


def test_run_reports_all_missing_and_corrupt_constructs(spark, tmp_path):
    sheet = write_run_inputs(tmp_path, {"a": {CLONE: 2}, "b": {CLONE: 2}})
    out = tmp_path / "out"
    sheet.write_text(sheet.read_text().replace("vector.dna", "typo.dna", 1))
    (tmp_path / "vector.dna").write_bytes((tmp_path / "vector.dna").read_bytes()[:-1])
    error_pattern = r"a: missing_construct .*typo.dna'\nb: unreadable_construct .*vector.dna' \(cut_packet\)"
    with pytest.raises(UnusableInput, match=error_pattern):
        command(spark, "run", "--samplesheet", sheet, "--outdir", out)
    assert not out.exists()


def test_run_fails_on_missing_read_file_only_when_required(spark, tmp_path):
    sheet = write_run_inputs(tmp_path, {"a": {CLONE: 2}})
    out = tmp_path / "out"
    sheet.write_text(sheet.read_text().replace("a_R2", "typo"))
    with pytest.raises(UnusableInput, match="typo.fastq"):
        command(spark, "run", "--samplesheet", sheet, "--outdir", out)
    assert not out.exists()
    command(
        spark,
        "run",
        "--samplesheet",
        sheet,
        "--outdir",
        out,
        "--no-paired-reads",
        "--no-correct",
    )
    assert_same_rows(read_results(spark, out, "all_stats"), [("a", 2, 2, 2, 100.0)])


def test_run_and_query_accept_loaded_reads(spark, tmp_path):
    sheet = write_run_inputs(tmp_path, {"a": {CLONE: 3}})
    tables_dir = tmp_path / "tables"
    command(spark, "load-reads", sheet, "--outdir", tables_dir, "--as-records")
    input_args = [
        "--samplesheet",
        sheet,
        "--reads",
        tables_dir / "fastq_records.parquet",
    ]
    command(
        spark,
        "run",
        *input_args,
        "--outdir",
        tmp_path / "run",
        "--no-correct",
        "--no-summary",
    )
    assert_same_rows(
        read_results(spark, tmp_path / "run", "barcodes_freq_2"),
        [("a", CLONE, 3, 3, 1.0)],
    )
    command(
        spark,
        "query",
        "reads.insert_size_histogram",
        tables_dir,
        "--outdir",
        tmp_path / "sizes",
        "--format",
        "csv",
    )
    assert (
        read_part_files(tmp_path / "sizes")
        == "sample_id,insert_size,n_pairs,share\na,68,3,1.0\n"
    )
    assert read_part_files(tmp_path / "sizes") == read_part_files(
        tmp_path / "run/insert_sizes"
    )


def test_run_reads_from_store_and_reprocesses_reloaded_sample(spark, tmp_path):
    store_dir = tmp_path / "store"
    out = tmp_path / "run"
    for barcode in (CLONE, OTHER):
        sheet = write_run_inputs(tmp_path, {"a": {barcode: 3}, "empty": {}})
        command(spark, "load-reads", sheet, "--outdir", store_dir)
        input_args = ["--samplesheet", sheet, "--reads", store_dir]
        command(
            spark, "run", *input_args, "--outdir", out, "--no-correct", "--export-reads"
        )
        assert_same_rows(
            read_results(spark, out, "barcodes_freq_2"), [("a", barcode, 3, 3, 1.0)]
        )
    assert (
        sorted(read_part_files(out / "barcodes_filtered/v2").split(">"))[1]
        == f"read0 record_no=1\n{OTHER}\n"
    )
    command(spark, "identify", *input_args, "--outdir", tmp_path / "screen")
    assert (
        read_part_files(tmp_path / "screen").splitlines()[1]
        == f"a,{tmp_path}/vector.dna,3,1.0,true,true"
    )


def test_export_writes_single_files_and_overwrites_on_rerun(spark, tmp_path):
    samples = {
        "day 0": {CLONE: 5, ERROR: 1, OTHER: 2, "ACGT": 2},
        "..": {CLONE: 1},
        "all_stats.csv": {},
    }
    sheet = write_run_inputs(tmp_path, samples)
    run_dir = tmp_path / "run"
    out = tmp_path / "files"
    command(
        spark,
        "run",
        "--samplesheet",
        sheet,
        "--outdir",
        run_dir,
        "--no-correct",
        "--barcode-cutoff",
        2,
        5,
    )
    command(spark, "export", run_dir, "--outdir", out)
    assert {entry.name for entry in out.iterdir() if entry.is_dir()} == {
        "day 0",
        "~2E~2E",
        "all_stats~2Ecsv",
    }
    assert (
        out / "day 0/barcode_counts.tsv"
    ).read_text() == f"{CLONE}\t5\n{OTHER}\t2\n{ERROR}\t1\n"
    assert (
        out / "day 0/day 0_5_barcodes_freq.csv"
    ).read_text() == f"sample,barcode,n,freq\nday 0,{CLONE},5,0.625\n"
    assert (
        out / "~2E~2E/~2E~2E_2_uniq_barcodes.csv"
    ).read_text() == "sample,num_uniq_bc\n"
    assert (out / "all_stats~2Ecsv/barcode_stats.tsv").read_text().splitlines() == [
        "file\tnum_seqs\tsum_len\tmin_len\tavg_len\tmax_len",
        "barcodes.fastq\t0\t0\t0\t0.0\t0",
    ]
    stats_header = "Sample,Total reads,Barcodes extracted,Barcodes passed size filters,Percent with barcodes"
    stats_rows = ["..,1,1,1,100.0", "all_stats.csv,0,0,0,", "day 0,10,10,8,80.0"]
    assert (out / "all_stats.csv").read_text().splitlines() == [
        stats_header,
        *stats_rows,
    ]

    command(
        spark,
        "run",
        "--samplesheet",
        sheet,
        "--outdir",
        run_dir,
        "--barcode-cutoff",
        5,
        "--no-summary",
    )
    command(spark, "export", run_dir, "--outdir", out)
    assert (
        out / "all_barcodes_freq_5.csv"
    ).read_text() == f"sample,barcode,n,freq\nday 0,{CLONE},6,0.75\n"
    assert (out / "day 0/day 0_stats.csv").read_text().splitlines() == [
        f"{stats_header},Unique Barcodes,Num True Barcodes,Barcodes Corrected",
        "day 0,10,10,8,80.0,3,2,1",
    ]
    assert not list(out.rglob(".*"))
    with pytest.raises(FileNotFoundError, match="no completed run"):
        command(spark, "export", tmp_path, "--outdir", out)


def test_default_out_dir_uses_timestamp_and_sheet_name():
    assert re.fullmatch(r"\d{4}(_\d\d){5}_plate7", default_out_dir("sheets/plate7.csv"))


def test_cluster_uses_the_given_spacer(spark, tmp_path):
    spaced_barcode = CLONE[:20] + "GG" + OTHER[:20]
    sheet = write_run_inputs(
        tmp_path, {"a": {spaced_barcode: 3, "T" + spaced_barcode[1:]: 1, CLONE: 4}}
    )
    command(
        spark,
        "cluster",
        "--samplesheet",
        sheet,
        "--outdir",
        tmp_path / "out",
        "--spacer",
        "GG",
    )
    assert_same_rows(
        read_results(spark, tmp_path / "out", "clusters").drop("score"),
        [("a", spaced_barcode, spaced_barcode, 2, 4)],
    )


def test_count_correct_and_frequencies_chain_through_count_files(spark, tmp_path):
    (tmp_path / "a.fasta").write_text(
        "".join(f">read\n{barcode}\n" for barcode in [ERROR, OTHER, *[CLONE] * 6])
    )
    command(
        spark,
        "count",
        tmp_path / "a.fasta",
        "--sample",
        "a",
        "--outdir",
        tmp_path / "raw",
    )
    (count_file,) = tmp_path.glob("raw/barcode_counts/sample=a/*.tsv")
    command(
        spark,
        "correct",
        count_file,
        "--sample",
        "a",
        "--outdir",
        tmp_path / "corrected",
    )
    assert read_part_files(tmp_path / "corrected/barcodes_corrected") == f"{CLONE}\t7\n"
    with_low_counts_dir = tmp_path / "corrected/barcodes_corrected_low_count"
    command(
        spark,
        "frequencies",
        with_low_counts_dir,
        "--outdir",
        tmp_path / "freq",
        "--cutoff",
        1,
        5,
        "--pseudocount",
        1,
    )
    assert read_part_files(tmp_path / "freq/all_barcodes_freq_5").splitlines()[1:] == [
        f"a,{CLONE},8,10,0.8"
    ]
    assert (
        read_part_files(tmp_path / "freq/all_uniq_barcodes_1")
        == "sample_id,cutoff,num_uniq_bc\na,1,2\n"
    )


def test_correct_table_infers_column_roles_and_writes_log(spark, tmp_path):
    rows = [
        "bc.1,BC 2,Count,umi",
        "GGGG,CCCC,4,1",
        "AAAA,CCCC,50,9",
        "AAAT,CCCC,2,",
        "AAAA,CCCG,1,1",
        "AANA,CCCC,3,3",
    ]
    (tmp_path / "wide.csv").write_text("\n".join(rows))
    command(
        spark,
        "correct-table",
        tmp_path / "wide.csv",
        "--outdir",
        tmp_path / "out",
        "--audit",
    )
    expected_lines = [
        "bc.1_corrected,BC 2_corrected,Count,umi",
        "AAAA,CCCC,53,10",
        "GGGG,CCCC,4,1",
    ]
    assert read_part_files(tmp_path / "out/corrected").splitlines() == expected_lines
    assert "AANA,CCCC,,CCCC,3,3" in read_part_files(tmp_path / "out/audit")
    log = json.loads((tmp_path / "out/log.json").read_text())
    assert (
        log["thresholds"]["BC 2"]["max_edits"] == 3
        and log["stats"]["bc.1"]["n_reads_after_filtering"] == 57
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "cluster",
        "frequencies x --outdir y",
        "run --max-edits many",
        "query reads.unknown x --outdir y",
    ],
)
def test_rejects_missing_or_invalid_options(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
