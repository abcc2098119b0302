"""Assertions on the output files of each query, read back without Spark.

Each function named after a query takes the query's output directory, input directory and result rows.
The result rows themselves are validated elsewhere.
"""

import csv
import json
import re
from collections import Counter
from urllib.parse import unquote, unquote_plus

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows
from tests.models import (
    barcodes,
    files,
    group_by_key,
    long_reads,
    deduplicate_by,
    reads,
    table,
)


def _list_part_files(directory):
    assert (directory / "_SUCCESS").exists(), f"{directory} was not written"
    return sorted(directory.rglob("part-*"))


def _parse_partition_value(file, name="sample"):
    value = re.search(f"/{name}=([^/]*)", str(file))[1]
    return unquote_plus(value.replace("~", "%")).replace(
        "__HIVE_DEFAULT_PARTITION__", ""
    )


def _lines(file, delimiter):
    with file.open(newline="", encoding="utf-8") as stream:
        return list(csv.reader(stream, delimiter=delimiter))


def _format_value(value):
    """Format a value as it appears in a text file, rounding floats to ten significant digits."""
    text = "" if value is None else "NaN" if value != value else str(value)
    return (
        f"{float(text):.10g}"
        if re.fullmatch(r"-?\d+(\.\d+|(\.\d+)?[eE][-+]?\d+)", text)
        else text
    )


def read_output_rows(directory, *columns):
    """Read rows from CSV/TSV (with headers), JSON or Parquet part files, optionally selecting ``columns``."""
    rows = []
    for file in _list_part_files(directory):
        if file.suffix == ".parquet":
            rows += pq.ParquetFile(file).read().to_pylist()
        elif file.suffix == ".json":
            rows += map(json.loads, file.read_bytes().splitlines())
        else:
            header, *lines = _lines(file, "\t" if file.suffix == ".tsv" else ",")
            rows += (dict(zip(header, line, strict=True)) for line in lines)
    return [tuple(row[name] for name in columns or row) for row in rows]


def assert_output_rows(directory, expected, *columns):
    assert_same_rows(
        *(
            [tuple(map(_format_value, row)) for row in rows]
            for rows in (read_output_rows(directory, *columns), expected)
        )
    )


def assert_count_files(directory, expected):
    actual = [
        (_parse_partition_value(file), barcode, int(n))
        for file in _list_part_files(directory)
        for barcode, n in _lines(file, "\t")
    ]
    assert all(
        row[0] != next_row[0] or row[2] >= next_row[2]
        for row, next_row in zip(actual, actual[1:])
    )
    assert_same_rows(actual, expected)


def assert_fastq(directory, expected, *partition_columns):
    """Assert that the FASTQ output matches ``expected`` rows of (sample, *partition values, name, seq, qual)."""
    actual = []
    for file in _list_part_files(directory):
        assert file.suffix == ".fastq"
        lines, key = file.read_text().split("\n")[:-1], [
            _parse_partition_value(file, name)
            for name in ("sample", *partition_columns)
        ]
        actual += [
            (*key, *lines[start : start + 4]) for start in range(0, len(lines), 4)
        ]
    assert_same_rows(
        actual,
        [
            (*map(str, key), f"@{name}", seq, "+", qual)
            for *key, name, seq, qual in expected
        ],
    )


def read_committed_rows(out, name, *columns):
    """Read the rows of table ``name`` as of the store's latest commit."""
    commit_files = sorted(out.glob("commits/*.json"))
    directories = (
        json.loads(commit_files[-1].read_text())["folders"][name]
        if commit_files
        else []
    )
    return [
        row
        for directory in directories
        for row in read_output_rows(out / directory, *columns)
    ]


def _flatten_sample_counts(samples):
    return [
        (sample, *item) for sample, counts in samples.items() for item in counts.items()
    ]


def _get_invalid_records(data):
    invalid_records = (
        row for row in table(data, "fastq_records") if not reads.is_valid_record(row)
    )
    return [
        (row.sample_id, row.mate, row.record_no, row.seq) for row in invalid_records
    ]


def _assert_frequencies(get_path, rows, cutoff, prefixes=("", "all_")):
    unique_counts = [
        (sample, cutoff, n) for sample, n in Counter(row[0] for row in rows).items()
    ]
    for prefix in prefixes:
        assert_output_rows(get_path(f"{prefix}barcodes_freq_{cutoff}"), rows)
        assert_output_rows(get_path(f"{prefix}uniq_barcodes_{cutoff}"), unique_counts)
    assert set(
        map(
            _parse_partition_value,
            _list_part_files(get_path(f"barcodes_freq_{cutoff}")),
        )
    ) == {row[0] for row in rows}


def _assert_corrections(get_path, samples, labels):
    corrected_rows = _flatten_sample_counts(
        {
            sample: barcodes.folded(counts, labels[sample])
            for sample, counts in samples.items()
        }
    )
    low_count_rows = [
        row
        for row in _flatten_sample_counts(samples)
        if labels[row[0]][row[1]].status == "excluded_low_count"
    ]
    assert_count_files(get_path("barcodes_corrected"), corrected_rows)
    assert_count_files(
        get_path("barcodes_corrected_low_count"), corrected_rows + low_count_rows
    )
    totals = [
        (sample, len(counts), counts.total()) for sample, counts in samples.items()
    ]
    assert_output_rows(
        get_path("correct_stats"), totals, "sample_id", "n_unique", "n_reads"
    )


def _assert_run(out, data, rows, paired, minimum=None, cutoff=2, plain_only=False):
    """Check a pipeline run's outputs. ``minimum`` is the minimum centroid count, or None if correction is disabled."""

    def get_path(name):
        return out / name / "v1"

    accepted = reads.sample_flanks(data, paired)
    rejected = {row[0] or "" for row in read_output_rows(get_path("rejected_samples"))}
    assert rejected == {
        row.sample_id or "" for row in table(data, "sample_sheet")
    } - set(accepted)
    invalid_records = [
        row
        for row in _get_invalid_records(data)
        if row[0] in accepted and (paired or row[1] == 1)
    ]
    assert_output_rows(
        get_path("quarantine"), invalid_records, "sample_id", "mate", "record_no", "seq"
    )
    valid_counts = Counter(
        (row.sample_id, row.mate, row.file_path) for row in reads.valid_records(data)
    )
    read_counts = [
        (*key, n)
        for key, n in valid_counts.items()
        if key[0] in accepted and (paired or key[1] == 1)
    ]
    assert_output_rows(
        get_path("read_stats"),
        read_counts,
        "sample_id",
        "mate",
        "file_path",
        "num_seqs",
    )
    assert_output_rows(get_path("extraction_report"), zip(accepted), "sample_id")
    assert get_path("merge_report").exists() == paired

    samples = barcodes.tally(read_output_rows(get_path("counts")))
    assert_count_files(get_path("barcode_counts"), _flatten_sample_counts(samples))
    stats = read_output_rows(
        get_path("barcode_stats"), "sample_id", "stage", "num_seqs"
    )
    filtered_counts = {
        sample: int(n) for sample, stage, n in stats if stage == "filtered" and int(n)
    }
    assert plain_only or filtered_counts == {
        sample: counts.total() for sample, counts in samples.items()
    }
    if minimum:
        _assert_corrections(
            get_path,
            samples,
            {name: barcodes.correct(samples[name], minimum) for name in samples},
        )
    _assert_frequencies(get_path, rows, cutoff)


def run_paired_corrected(out, data, rows):
    _assert_run(out, data, rows, paired=True, minimum=2)


def run_export_reads(out, data, rows):
    _assert_run(
        out, data, list(barcodes.run_paired_corrected(data)), paired=True, minimum=2
    )
    records = [
        (stage, sample, f"{read_id} record_no={record_no}", *seq_and_qual)
        for sample, stage, record_no, read_id, *seq_and_qual in rows
    ]
    for stage in ("merged_reads", "barcodes"):
        assert_fastq(
            out / stage / "v1", [record[1:] for record in records if record[0] == stage]
        )
    fasta_files = _list_part_files(out / "barcodes_filtered/v1")
    expected_lines = [
        line
        for stage, _, name, seq, _ in records
        if stage == "barcodes_filtered"
        for line in (f">{name}", seq)
    ]
    assert all(file.suffix == ".fasta" for file in fasta_files)
    assert sorted(
        line for file in fasta_files for line in file.read_text().split("\n")[:-1]
    ) == sorted(expected_lines)


def export_result_files(out, data, rows):
    def unescape(name):
        return unquote(name.replace("~", "%"))

    exported_files = [
        file.relative_to(out / "export")
        for file in (out / "export").rglob("*")
        if file.is_file()
    ]
    assert_same_rows(
        [(unescape(file.parent.name), unescape(file.name)) for file in exported_files],
        [row[:2] for row in rows],
    )
    header, *lines = _lines(out / "export/all_barcodes_freq_2.csv", ",")
    frequencies = sorted(
        barcodes.run_paired_corrected(data),
        key=lambda row: (row[0].encode(), -row[2], row[1]),
    )
    assert header == ["sample", "barcode", "n", "freq"]
    assert [(line[0], int(line[2])) for line in lines] == [
        (row[0], row[2]) for row in frequencies
    ]
    assert_same_rows(
        [(line[1], float(line[3])) for line in lines],
        [(row[1], row[4]) for row in frequencies],
    )


def store_read_pairs(out, data, rows):
    counters = []
    for sample, pairs in group_by_key(rows, lambda row: row[0]).items():
        mate1_statuses, mate2_statuses = (
            [row[column] for row in pairs] for column in (6, 11)
        )
        invalid_counts = [
            len(pairs) - statuses.count("sound") - statuses.count(None)
            for statuses in (mate1_statuses, mate2_statuses)
        ]
        counters.append(
            (
                sample,
                mate2_statuses.count(None),
                mate1_statuses.count(None),
                *invalid_counts,
            )
        )
    columns = "sample_id", "only_mate1", "only_mate2", "unsound_mate1", "unsound_mate2"
    assert_output_rows(out / "reports/load-1", counters, *columns)


def run_paired_uncorrected(out, data, rows):
    _assert_run(out, data, rows, paired=True)


def run_single_corrected(out, data, rows):
    _assert_run(out, data, rows, paired=False, minimum=2)


def run_single_filtered(out, data, rows):
    _assert_run(out, data, rows, paired=False, minimum=2, plain_only=True)


def run_single_uncorrected(out, data, rows):
    _assert_run(out, data, rows, paired=False)


def run_keep_singletons(out, data, rows):
    _assert_run(out, data, rows, paired=True, minimum=1, cutoff=1)


def run_summary_report(out, data, rows):
    assert_output_rows(out / "sample_stats/v1", rows)
    assert_output_rows(out / "all_stats/v1", rows)


def run_quality_report(out, data, rows):
    reports = read_output_rows(
        out / "merge_report/v1", "sample_id", "n_pairs", "quality"
    )
    assert_same_rows(
        [
            (sample, *entry.values())
            for sample, _, entries in reports
            for entry in entries
        ],
        rows,
    )


def refuse_unusable_run(out, data, rows):
    assert out.exists() != bool(rows)


def report_across_runs(out, data, rows):
    assert_output_rows(out / "report/charts", rows)
    true_barcode_counts = {
        row[:2]: row[4] for row in rows if row[3] == "Num True Barcodes"
    }
    summary = [
        (*row[:2], row[4], true_barcode_counts.get(row[:2]))
        for row in rows
        if row[3] == "Total reads"
    ]
    assert_output_rows(
        out / "report/all_stats",
        summary,
        "run_name",
        "sample_id",
        "total_reads",
        "true_barcodes",
    )


def resume_stopped_run(out, data, rows):
    second_run, third_run = (
        json.loads(file.read_text())["stages"]
        for file in sorted(out.glob("run-*.json"))
    )
    assert (
        second_run["reads"] == second_run["counts"] == "reused"
        and second_run["corrections"] == "computed"
    )
    assert [name for name, status in third_run.items() if status == "computed"] == [
        "frequencies_5"
    ]
    for cutoff in (2, 5):
        _assert_frequencies(
            lambda name: out / name / "v1",
            [row[1:] for row in rows if row[0] == cutoff],
            cutoff,
        )


def run_pattern_clustering(out, data, rows):
    extracted = list(reads.extract_by_pattern(data))
    members = barcodes.cluster_members(
        barcodes.tally((row[0], row[2], 1) for row in extracted)
    )
    assert_output_rows(out / "extracted_barcodes/v1", extracted)
    assert_output_rows(out / "cluster_members/v1", members)
    assert_output_rows(out / "cluster_base_counts/v1", barcodes.base_counts(members))
    assert_output_rows(out / "clusters/v1", rows)


def check_sample_sheet(out, data, rows):
    rows_without_id = [
        vars(row).values() for row in table(data, "sample_sheet") if not row.sample_id
    ]
    assert_output_rows(out / "rows_without_id", rows_without_id)


def flank_templates(out, data, rows):
    assert_output_rows(out / "flanks", reads.construct_flanks(data))
    assert_output_rows(out / "templates", rows)
    assert_output_rows(
        out / "unusable_constructs", [row[:2] for row in rows if row[1] != "ok"]
    )


def check_fastq_records(out, data, rows):
    assert_output_rows(
        out / "quarantine",
        _get_invalid_records(data),
        "sample_id",
        "mate",
        "record_no",
        "seq",
    )
    status_counts = Counter(
        read_output_rows(out / "quarantine", "sample_id", "mate", "verdict")
    )
    assert status_counts == {row[:3]: row[3] for row in rows if row[2] != "sound"}


def filter_read_quality(out, data, rows):
    passing_keys = {row[:3] for row in rows if row[3] == "pass"}
    expected = []
    for row in table(data, "fastq_records"):
        if (row.sample_id, row.mate, row.record_no) in passing_keys:
            name = row.record_no if row.title is None else row.title.removeprefix("@")
            expected.append((row.sample_id, row.mate, name, row.seq, row.qual))
    assert_fastq(out / "filtered_reads", expected, "mate")


def merge_read_pairs(out, data, rows):
    assert_fastq(
        out / "merged_reads",
        [(*row[:2], *row[5:7]) for row in rows if row[7] == "pass"],
    )


def extract_barcodes(out, data, rows):
    assert_fastq(out / "barcodes", [row[:4] for row in rows])


def count_extracted_barcodes(out, data, rows):
    fasta_contents = [
        (_parse_partition_value(file), file.read_bytes().decode())
        for file in _list_part_files(out / "barcodes_filtered")
    ]
    actual = [
        (sample, record)
        for sample, text in fasta_contents
        for record in text.split(">")[1:]
    ]
    calls = barcodes.passing_calls(data)
    stats = read_output_rows(out / "barcode_stats", "stage", "num_seqs")
    assert_same_rows(
        actual,
        [(call.sample_id, f"{call.call_id}\n{call.barcode}\n") for call in calls],
    )
    assert sum(int(n) for stage, n in stats if stage == "filtered") == len(calls)
    assert_count_files(out / "barcode_counts", rows)


def barcode_length_stats(out, data, rows):
    assert_output_rows(
        out / "barcode_stats", [(sample, *metrics) for sample, _, *metrics in rows]
    )
    partitions = [
        (_parse_partition_value(file), _parse_partition_value(file, "stage"))
        for file in _list_part_files(out / "barcode_stats")
    ]
    assert_same_rows(partitions, [row[:2] for row in rows])


def correct_count_files(out, data, rows):
    _assert_corrections(
        out.joinpath, barcodes.sample_counts(data), barcodes.sample_labels(data)
    )


def publish_frequencies(out, data, rows):
    _assert_frequencies(out.joinpath, rows, 2, prefixes=[""])


def stack_frequency_tables(out, data, rows):
    for cutoff in (2, 5):
        _assert_frequencies(
            out.joinpath, [row[1:] for row in rows if row[0] == cutoff], cutoff
        )


def split_by_status(out, data, rows):
    for category in ("kept", "low", "error"):
        assert_output_rows(
            out / category,
            [row[:2] for row in rows if row[2] == category],
            "sample_id",
            "barcode",
        )


def count_known_barcodes(out, data, rows):
    unassigned = [
        (*row[:3], "tied" if row[3] else "unmatched")
        for row in barcodes.library_matches(data)
        if len(row[3]) != 1
    ]
    assert_output_rows(out / "unassigned", unassigned)


def parse_fastq_files(out, data, rows):
    assert_output_rows(out / "reads", rows)
    assert_output_rows(out / "bad_files", files.bad_files(data, ".fastq", ".fastq.gz"))


def parse_fasta_files(out, data, rows):
    assert_output_rows(out / "bad_files", files.bad_files(data, ".fasta", ".fasta.gz"))


def parse_count_files(out, data, rows):
    unreadable = [
        (path, sample, None, None, reason)
        for path, sample, reason in files.bad_files(data, ".tsv")
    ]
    assert_output_rows(out / "quarantine", [*unreadable, *files.bad_count_lines(data)])


def combine_stat_files(out, data, rows):
    assert_output_rows(out / "all_stats", rows)
    missing_metric_keys = [
        row[:2] for row in rows for metric in row[2:5] if metric is None
    ]
    assert_output_rows(out / "problems", missing_metric_keys, "run_name", "sample_id")


def project_alignments(out, data, rows):
    invalid = [
        row
        for row in deduplicate_by(table(data, "alignments"), "alignment_id")
        if not long_reads.place(row)
    ]
    assert_output_rows(
        out / "invalid_alignments",
        [(row.alignment_id,) for row in invalid],
        "alignment_id",
    )
    assert all(reason for _, reason in read_output_rows(out / "invalid_alignments"))


def correct_wide_table(out, data, rows):
    assert_output_rows(out / "corrected", rows)
    counts = [int(n) for (n,) in read_output_rows(out / "corrected", "read_count")]
    assert counts == sorted(counts, reverse=True)
    assert set(json.loads((out / "log.json").read_text())["thresholds"]) == {
        "bc1",
        "bc2",
    }


def wide_column_stats(out, data, rows):
    stats = json.loads((out / "log.json").read_text())["stats"]
    assert_same_rows(
        [(name, *counters.values()) for name, counters in stats.items()], rows
    )


def classify_true_barcodes(out, data, rows):
    held_out_counts = Counter(label for _, label, is_held_out, _ in rows if is_held_out)
    assert_output_rows(
        out / "held_out_quality",
        [(held_out_counts[True], held_out_counts[False])],
        "n_real",
        "n_artefacts",
    )


def merge_topup_counts(out, data, rows):
    assert_same_rows(
        read_committed_rows(out, "runs", "run_id"),
        {(line.run_id,) for line in barcodes.valid_count_lines(data)},
    )


def upsert_latest_frequencies(out, data, rows):
    assert {(*row[:2], row[3]) for row in rows} <= set(
        read_committed_rows(out, "frequencies", "sample_id", "barcode", "n")
    )


def recorrect_changed_samples(out, data, rows):
    rows_by_commit = group_by_key(
        read_committed_rows(out, "corrected"), lambda row: row[3]
    )
    latest_rows = rows_by_commit[max(rows_by_commit)] if rows_by_commit else []
    assert_same_rows(
        [row[:3] for row in latest_rows], [row[:3] for row in rows if row[3]]
    )


def _assert_multiple_batches(out, data, rows):
    assert len(list(out.glob("progress/commits/[0-9]*"))) > 1 or not rows


def stream_reads_to_frequencies(out, data, rows):
    _assert_multiple_batches(out, data, rows)
    assert_same_rows(
        read_committed_rows(out, "quarantine", "sample_id", "mate", "record_no", "seq"),
        _get_invalid_records(data),
    )


def stream_ingest_uploads(out, data, rows):
    _assert_multiple_batches(out, data, rows)
    assert_same_rows(
        [row[:-1] for row in read_committed_rows(out, "reads")],
        files.parse_fastq_files(data),
    )
    assert_same_rows(
        [row[:3] for row in read_committed_rows(out, "quarantine")],
        files.bad_files(data, ".fastq", ".fastq.gz"),
    )


def _make_output_check(name):
    return lambda out, data, rows: assert_output_rows(out / name, rows)


stream_barcode_counts = stream_hourly_yield = stream_barcode_discovery = (
    stream_merge_pairs
) = _assert_multiple_batches
read_length_stats = _make_output_check("read_stats")
merge_report = _make_output_check("merge_report")
extraction_report = _make_output_check("extraction_report")
wide_correction_audit = _make_output_check("audit")
