"""Single-pass processing of a run's reads.

Validation, merging and extraction run together and produce one narrow *outcome* row per read or pair.
Statistics, reports, the quarantine table and counts all derive from those rows, so sequences are scanned only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.functions.quality import PASS, VALID, quality_status
from clonetally.operators.counts import filter_by_length
from clonetally.operators.extraction import (
    extraction_counters,
    find_barcodes,
    flank_errors,
    filter_matched,
)
from clonetally.operators.merge_quality import with_quality
from clonetally.operators.pairs import (
    MATES,
    PAIR_KEY,
    mate_as_record,
    insert_sizes,
    merge_counters,
    merge_pairs,
    join_mates,
)
from clonetally.operators.records import validate_records, read_stats, trim_poly_g
from clonetally.operators.samples import sample_flanks
from clonetally.operators.split_barcodes import find_split_barcodes
from clonetally.params import LengthRange, RunParams
from clonetally.sources.results import (
    OutputSpec,
    fasta_output,
    fastq_output,
    sample_report_output,
)

SANITISED_COLUMNS = ["seq", "qual", "source", "read_id"]


def _sanitise_records(
    validated_records: DataFrame, should_trim_poly_g: bool = False
) -> DataFrame:
    """Null out invalid records' ``seq`` and ``qual`` and upper-case valid sequences. ``source`` keeps the report fields.

    ``read_id`` is the first word of the title, falling back to the record number.
    """
    is_valid = f"verdict = '{VALID}'"
    content_expr = f"if({is_valid}, NULL, struct(title, seq, qual)) AS content"
    source_expr = (
        f"struct(mate, file_path, verdict, octet_length(seq) AS length, {content_expr})"
    )
    column_exprs = {
        "seq": f"if({is_valid}, upper(seq), NULL)",
        "qual": f"if({is_valid}, qual, NULL)",
        "source": f"if(verdict IS NULL, NULL, {source_expr})",
        "read_id": r"coalesce(nullif(regexp_extract(title, r'\A@?([^ \t\r\n]*)'), ''), string(record_no))",
    }
    reads = validated_records.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    reads = reads.drop("file_path", "title", "verdict")
    return trim_poly_g(reads).drop("trimmed_bases") if should_trim_poly_g else reads


def _search(
    reads: DataFrame, flanks: DataFrame, params: RunParams, *extra_exprs: str
) -> DataFrame:
    """Return barcode search outcomes for reads with a quality ``verdict``. Read-level data is kept only for exports."""
    passes_quality = F.col("verdict") == PASS
    reads = reads.withColumns(
        {
            name: F.when(passes_quality, F.col(name))
            for name in ("seq", "qual", "read_id")
        }
    )
    reads = reads if params.export_reads else reads.drop("qual")
    result_exprs = [
        "octet_length(seq) AS read_length",
        "barcode",
        "strand",
        "up_errors",
        "dn_errors",
    ]
    if params.export_reads:
        result_exprs += [
            "read_id",
            "barcode_qual",
            *(["seq", "qual"] if params.paired else []),
        ]
    return find_barcodes(reads.join(flanks, "sample_id"), params.search).selectExpr(
        *PAIR_KEY, *extra_exprs, *result_exprs
    )


def _merge_and_search(
    pairs: DataFrame, flanks: DataFrame, params: RunParams
) -> DataFrame:
    merged = merge_pairs(
        pairs.withColumnRenamed("read_id1", "read_id"),
        params.merge,
        params.quality,
        sum_cycles=True,
    )
    extra_exprs = [
        "array_compact(array(source1, source2)) AS sources",
        f"source1.verdict = '{VALID}' AND source2.verdict = '{VALID}' AS is_pair",
        *("cycle_sums", "verdict", "insert_size", "trimmed_bases", "repaired_bases"),
    ]
    return _search(merged, flanks, params, *extra_exprs)


def search_outcomes(
    records: DataFrame, samples: DataFrame, params: RunParams
) -> DataFrame:
    """Return flank search outcomes for the reads of ``samples``; ``read_length`` is null if a read was not searched."""
    flanks = sample_flanks(samples)
    reads = _sanitise_records(
        validate_records(records.join(flanks, "sample_id", "left_semi")),
        params.trim_poly_g,
    )
    if params.paired:
        return _merge_and_search(
            join_mates(reads, SANITISED_COLUMNS, "full"), flanks, params
        )
    status = (
        quality_status(params.quality) if params.filter_single_reads else F.lit(PASS)
    )
    return _search(
        reads.filter("mate = 1").withColumn("verdict", status),
        flanks,
        params,
        "array(source) AS sources",
    )


def pair_outcomes(pairs: DataFrame, samples: DataFrame, params: RunParams) -> DataFrame:
    """Return ``search_outcomes`` for validated pairs that hold both mates in one row, so pairing needs no shuffle."""
    flanks = sample_flanks(samples)
    pairs = pairs.join(flanks, "sample_id", "left_semi")
    for mate in MATES:
        sanitised = _sanitise_records(mate_as_record(pairs, mate), params.trim_poly_g)
        pairs = sanitised.withColumnsRenamed(
            {name: f"{name}{mate}" for name in SANITISED_COLUMNS}
        )
    return _merge_and_search(pairs, flanks, params)


def pattern_outcomes(records: DataFrame, samples: DataFrame, spacer: str) -> DataFrame:
    """Return split-barcode search outcomes for the R1 reads of ``samples``."""
    outcomes = find_split_barcodes(
        _sanitise_records(validate_records(records.filter("mate = 1"))), samples, spacer
    )
    return outcomes.selectExpr(
        *PAIR_KEY, "array(source) AS sources", "barcode", "barcode_start", "mismatches"
    )


def sequence_exports(
    outcomes: DataFrame, lengths: LengthRange, gzip: bool
) -> dict[str, OutputSpec]:
    """Build exports for downstream tools: barcodes and any merged reads as FASTQ, length-filtered barcodes as FASTA."""
    header = F.expr("concat(read_id, ' record_no=', record_no)")
    barcodes = filter_matched(outcomes)
    barcode_reads = barcodes.withColumns(
        {"seq": F.col("barcode"), "qual": F.col("barcode_qual")}
    )
    exports = {
        "barcodes": fastq_output(barcode_reads, header, gzip=gzip),
        "barcodes_filtered": fasta_output(
            filter_by_length(barcodes, lengths), header, "barcode", gzip
        ),
    }
    if "seq" in outcomes.columns:
        exports["merged_reads"] = fastq_output(
            outcomes.filter("seq IS NOT NULL"), header, gzip=gzip
        )
    return exports


def split_export_names(records: DataFrame) -> DataFrame:
    """Parse the ``name`` column of exported records into ``read_id`` and ``record_no``, then drop it."""
    column_exprs = {
        "read_id": "substring_index(name, ' ', 1)",
        "record_no": "bigint(substring_index(name, '=', -1))",
    }
    return records.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("name")


def record_reports(outcomes: DataFrame) -> dict[str, OutputSpec]:
    """Build per-file statistics for valid records and a quarantine table of invalid records."""
    records = outcomes.select("sample_id", "record_no", F.inline("sources"))
    is_valid = F.col("verdict") == VALID
    invalid_records = records.filter(~is_valid).select(
        "sample_id", "mate", "record_no", "file_path", "content.*", "verdict"
    )
    return {
        "read_stats": sample_report_output(
            read_stats(records.filter(is_valid), F.col("length")), "tsv"
        ),
        "quarantine": OutputSpec(invalid_records, "parquet", per_sample=False),
    }


def search_reports(
    outcomes: DataFrame, samples: DataFrame, paired: bool
) -> dict[str, OutputSpec]:
    """Build ``record_reports`` plus each sample's extraction metrics and, for paired runs, merge metrics."""
    extraction_stats = extraction_counters(
        outcomes.filter("read_length IS NOT NULL"), samples, "read_length"
    )
    reports = record_reports(outcomes)
    reports["extraction_report"] = sample_report_output(extraction_stats, "json")
    reports["flank_errors"] = OutputSpec(flank_errors(outcomes), per_sample=False)
    if paired:
        merge_stats = merge_counters(outcomes.filter("is_pair"))
        reports["merge_report"] = sample_report_output(
            with_quality(merge_stats, outcomes), "json"
        )
        reports["insert_sizes"] = OutputSpec(insert_sizes(outcomes), per_sample=False)
    return reports
