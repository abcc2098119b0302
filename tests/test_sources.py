"""Tests for file readers and writers, using synthetic files, some deliberately corrupted."""

import gzip

import pytest

from clonetally.operators.summaries import summarise_stat_lines
from clonetally.sources import uploads
from clonetally.sources.construct_files import read_construct_folder, set_anchors
from clonetally.sources.results import OutputSpec, count_output, read_csv_with_header
from clonetally.sources.sample_sheet import read_sample_sheet
from clonetally.sources.sequence_files import read_count_file, read_fasta
from clonetally.sources.stat_files import parse_stat_files, read_stat_folders
from clonetally.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    make_count_table,
    collect_rows,
    session_with,
    read_part_files,
)
from tests.lab_files import make_construct_file
from tests.odd_tables import EDGE_CASE_BARCODES, EDGE_CASE_NAMES

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "37",
    "spark.sql.files.openCostInBytes": "1",
}


def test_chunked_decompression_keeps_records_aligned_with_source_files(
    spark, monkeypatch
):
    monkeypatch.setattr(uploads, "UNPACKED_BYTES_AT_ONCE", 20)
    rows = [
        (f"{i}.fasta.gz", "s", gzip.compress(b">%d\nACGT" % i) if i % 7 else None, None)
        for i in range(30)
    ]
    records = uploads.extract_fasta_records(
        uploads.parse_fasta_uploads(
            spark.createDataFrame(rows, SCHEMAS["raw_files"]).coalesce(1)
        )
    )
    assert_same_rows(
        records.select("file_path", "read_id"),
        [(row[0], row[0][:-9]) for row in rows if row[2]],
    )


def test_read_fasta_rejects_non_fasta_files(spark, tmp_path):
    (tmp_path / "a.fasta").write_bytes(b" \n\n>a\nAC\n")
    (tmp_path / "b.fastq").write_bytes(b"@a\nACGT\n+\n>III\n")
    with pytest.raises(
        ValueError, match="1 of the files do not start with a FASTA header.*b.fastq"
    ):
        read_fasta(spark, str(tmp_path))


def test_read_fasta_concatenates_wrapped_lines_across_input_splits(spark, tmp_path):
    (tmp_path / "a.fasta").write_bytes(
        b"\r\n" + b"".join(b">r%d x>y\r\nAC \r\n\r\ngt\n" % i for i in range(20))
    )
    records = read_fasta(session_with(spark, TINY_SPLITS_CONF), str(tmp_path))
    assert_same_rows(records.drop("file_path"), [(f"r{i}", "ACgt") for i in range(20)])


@pytest.mark.parametrize("format", ["csv", "tsv", "headerless_tsv", "json", "parquet"])
def test_edge_case_strings_round_trip(spark, tmp_path, format):
    samples = [*EDGE_CASE_NAMES, "", "~~", "試" * 100, "試" * 101, "x" * 200, "x" * 201]
    counts = make_count_table(
        spark,
        dict.fromkeys(
            samples, dict.fromkeys([*EDGE_CASE_BARCODES, "A\rC", "A\0C"], 2**40)
        ),
    )
    assert_same_rows(
        OutputSpec(counts, format).write(f"{tmp_path}/out").read(spark),
        collect_rows(counts),
    )


def test_count_output_is_sorted_descending_across_part_files_and_never_overwritten(
    spark, tmp_path
):
    session = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    output = count_output(
        make_count_table(session, {"s": {f"B{n}": n for n in range(1, 200)}})
    )
    output.write(f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/sample=s/*.tsv"))) > 1
    assert read_part_files(tmp_path) == "".join(
        f"B{n}\t{n}\n" for n in range(199, 0, -1)
    )
    assert_same_rows(
        read_count_file(spark, f"{tmp_path}/out/sample=s", "x"),
        [("x", f"B{n}", n) for n in range(1, 200)],
    )
    with pytest.raises(Exception, match="already exists"):
        output.write(f"{tmp_path}/out")


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        '﻿construct,depth,r1,id\r\nv.dna,12,"a,b.fq",007\r\n'
    )
    assert collect_rows(read_sample_sheet(spark, f"{tmp_path}/sheet.csv")) == [
        ("007", "a,b.fq", None, "v.dna")
    ]
    assert collect_rows(
        read_csv_with_header(spark, f"{tmp_path}/sheet.csv", "id string, depth int")
    ) == [("007", 12)]
    (tmp_path / "other.csv").write_text("sample,r1\na,b\n")
    with pytest.raises(ValueError, match="no column id, construct"):
        read_sample_sheet(spark, f"{tmp_path}/other.csv")


def test_construct_reader_decodes_valid_files_and_flags_corrupt_files(spark, tmp_path):
    xml = """<?xml version="1.0"?><Features nextValidID="2">
        <Feature name=" a &amp; µ" directionality="2" type="CDS">
            <Segment range="2-3" color="#fff"/><Segment range="6-8"/><Q name="note"><V text="x"/></Q>
        </Feature>
        <Feature name="007"><Segment range="8-1"/></Feature></Features>"""
    valid_content = make_construct_file("acgtNNACGT", xml)
    files = {
        "good": valid_content,
        "cut": valid_content[:-3],
        "text": b"LOCUS",
        "xml": make_construct_file("A", xml[:150]),
    }
    for name, content in files.items():
        (tmp_path / f"{name}.dna").write_bytes(content)
    decoded = {
        row.construct: row
        for row in read_construct_folder(spark, str(tmp_path)).collect()
    }
    assert decoded["good.dna"].seq == "acgtNNACGT"
    assert decoded["good.dna"].features == [(" a & µ", 1, 8, "-"), ("007", 7, 1, None)]
    assert [decoded[f"{name}.dna"].fault for name in files] == [
        None,
        "cut_packet",
        "wrong_signature",
        "bad_features",
    ]


def test_anchor_is_set_only_from_annotation_or_explicit_value(spark, tmp_path):
    annotations = {
        "plain": ("2-4", 1),
        "wrapped": ("9-2", 1),
        "flipped": ("1-3", 2),
        "overlong": ("2-11", 1),
    }
    for name, (span, direction) in annotations.items():
        feature = f'<Feature name="ANCHOR" directionality="{direction}"><Segment range="{span}"/></Feature>'
        (tmp_path / f"{name}.dna").write_bytes(
            make_construct_file("aacgNNACGT", f"<Features>{feature}</Features>")
        )
    for name in ("bare", "given"):
        (tmp_path / f"{name}.dna").write_bytes(
            make_construct_file("ACGT" * 100, "<Features/>")
        )
    explicit_anchors = spark.createDataFrame(
        [("given.dna", "TTTT"), ("plain.dna", None)], "construct string, anchor string"
    )
    anchors = set_anchors(
        read_construct_folder(spark, str(tmp_path)), explicit_anchors
    ).select("construct", "anchor")
    expected = {
        "plain": "ACG",
        "wrapped": "GTAA",
        "flipped": "GTT",
        "overlong": None,
        "bare": None,
        "given": "TTTT",
    }
    assert_same_rows(
        anchors, [(f"{name}.dna", anchor) for name, anchor in expected.items()]
    )


def test_stat_folder_summary_reports_counts_and_problems(spark, tmp_path):
    folder = tmp_path / "run 1" / "A01"
    folder.mkdir(parents=True)
    (folder / "read_stats.tsv").write_text("file\tnum_seqs\nr1\t10\nr2\t9\n")
    (folder / "barcode_stats.tsv").write_text("num_seqs\tfile\n8\tfound\n")
    (summary,) = summarise_stat_lines(
        parse_stat_files(read_stat_folders(spark, str(tmp_path)))
    ).collect()
    assert summary[:4] == ("run 1", "A01", None, 8)
    assert summary.problems == [
        "unequal counts in read_stats.tsv",
        "no usable barcodes_filtered_stats.tsv",
    ]
