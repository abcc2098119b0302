"""Queries for constructs, sample sheet validation and barcode extraction from single-end reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import materialize
from clonetally.functions.flank_letters import AMBIGUITY_CODES
from clonetally.operators import (
    constructs,
    extraction,
    samples,
    screening,
    split_barcodes,
)
from clonetally.operators.counts import filter_by_length
from clonetally.queries.inputs import (
    VALID_READS_SQL,
    SPACER,
    checked_samples,
    output_folder,
)
from clonetally.sources.results import (
    OutputSpec,
    fastq_output,
    publish,
    sample_report_output,
)
from clonetally.sources.tables import read_table

READ_KEY = ["sample_id", "record_no"]


def _single_end(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return all valid R1 reads, and the samples accepted for a single-end run."""
    reads = samples.prepare_single_end_reads(
        read_table(spark, data_dir, "fastq_records")
    )
    return reads, checked_samples(spark, data_dir).filter(samples.can_run(paired=False))


def _searched(
    spark: SparkSession, data_dir: str, both_strands: bool = True
) -> DataFrame:
    return extraction.find_barcodes(
        samples.attach_flanks(*_single_end(spark, data_dir)), both_strands=both_strands
    )


def construct_flanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each construct's flank annotations and their sequences."""
    return constructs.find_flanks(read_table(spark, data_dir, "constructs"))


def flank_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, spacer: str = SPACER
) -> DataFrame:
    """Return each construct's search templates, and publish the flanks, templates and invalid constructs."""
    constructs_df = read_table(spark, data_dir, "constructs")
    templates = split_barcodes.add_pattern_template(
        constructs.search_templates(constructs_df), spacer
    )
    invalid_df = templates.filter(F.col("status") != constructs.STATUS_OK).select(
        "construct", "status"
    )
    tables = {
        "flanks": constructs.find_flanks(constructs_df),
        "templates": templates,
        "unusable_constructs": invalid_df,
    }
    publish(
        output_folder(spark, out_dir),
        {name: OutputSpec(df, per_sample=False) for name, df in tables.items()},
    )
    return templates


def check_sample_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate each sample in the sheet for paired-end and single-end runs, and write out rows with no sample ID.

    With ``strict``, a missing read file raises ``MissingReadFiles`` instead of being reported in the status.
    """
    sheet = read_table(spark, data_dir, "sample_sheet")
    if strict:
        samples.require_read_files(
            sheet,
            samples.list_read_files(read_table(spark, data_dir, "fastq_records")),
            paired=True,
        )
    OutputSpec(samples.rows_without_id(sheet), per_sample=False).write(
        f"{output_folder(spark, out_dir)}/rows_without_id"
    )
    return checked_samples(spark, data_dir).select(
        "sample_id", "status", "single_end_ok", "construct"
    )


def match_flanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence between each read's flanks on the input strand, with its position, errors and score."""
    matches = extraction.filter_matched(_searched(spark, data_dir, both_strands=False))
    return matches.select(
        *READ_KEY, "barcode", "barcode_start", "up_errors", "dn_errors", "score"
    )


def extract_barcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each read's barcode from the strand with the better flank match, and write FASTQ per sample."""
    columns = [
        *READ_KEY,
        "barcode",
        "barcode_qual AS qual",
        "strand",
        "up_errors",
        "dn_errors",
    ]
    matches = materialize(
        extraction.filter_matched(_searched(spark, data_dir)).selectExpr(*columns)
    )
    export = fastq_output(
        matches.withColumnRenamed("barcode", "seq"), "record_no", spread="as_is"
    )
    export.write(f"{output_folder(spark, out_dir)}/barcodes")
    return matches


def count_exact_flank_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count barcodes using only reads with exact, full-length flank matches, as a fast initial check."""
    matches = filter_by_length(
        extraction.find_exact_barcodes(
            samples.attach_flanks(*_single_end(spark, data_dir))
        )
    )
    return matches.groupBy("sample_id", "barcode").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("strand") == extraction.REVERSE).alias("n_reverse"),
    )


def extract_by_pattern(
    spark: SparkSession, data_dir: str, spacer: str = SPACER
) -> DataFrame:
    """Extract split barcodes from reads matching the pattern: anchor, 20 bases, spacer, 20 bases, anchor."""
    search_results = split_barcodes.find_split_barcodes(
        *_single_end(spark, data_dir), spacer
    )
    return search_results.filter("barcode_start IS NOT NULL").select(
        *READ_KEY, "barcode", "barcode_start", "mismatches"
    )


def orient_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all R1 reads, oriented to the construct's strand where the flank match determines the orientation."""
    return extraction.orient(_searched(spark, data_dir)).select(
        *READ_KEY, "strand", "seq", "qual"
    )


def extraction_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each sample's input, matched, reversed and discarded reads, and write a JSON report per sample."""
    reads, accepted = _single_end(spark, data_dir)
    accepted = materialize(accepted)
    search_results = extraction.find_barcodes(samples.attach_flanks(reads, accepted))
    report = materialize(extraction.extraction_counters(search_results, accepted))
    sample_report_output(report, "json").write(
        f"{output_folder(spark, out_dir)}/extraction_report"
    )
    return report


def flank_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of match errors per flank, to detect a wrong construct or an overly strict error rate."""
    return extraction.flank_errors(_searched(spark, data_dir))


def top_unmatched_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's ten most frequent unmatched reads, to identify primer dimers and contamination."""
    return extraction.frequent_unmatched(_searched(spark, data_dir))


def identify_constructs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching R1 reads per sample and construct, and compare with the sample sheet to find incorrect entries."""
    reads = samples.prepare_single_end_reads(
        read_table(spark, data_dir, "fastq_records")
    )
    match_counts = screening.count_matching_reads(
        reads, constructs.usable_templates(read_table(spark, data_dir, "constructs"))
    )
    return screening.compare_with_sheet(
        match_counts, read_table(spark, data_dir, "sample_sheet")
    )


MATCHING_CONSTRUCTS_SQL = rf"""
    WITH marks AS (SELECT *, unnest(features) AS mark, generate_subscripts(features, 1) AS no FROM constructs),
    flanks AS (
        SELECT construct, f.start_pos, mention,
               if(0 <= f.start_pos AND f.start_pos < f.end_pos AND f.end_pos <= length(seq),
                  upper(seq[f.start_pos + 1:f.end_pos]), NULL) AS flank
        FROM (SELECT construct, seq, min(no) AS mention, arg_max(mark, no) AS f FROM marks
              WHERE regexp_matches(mark.label, '^{constructs.FLANK_LABEL_PATTERN}') GROUP BY construct, seq, mark.label)),
    patterns AS (
        SELECT *, list_max([(length(p), p) FOR p IN regexp_split_to_array(flank, '[NRYSWKMBDHV]')])[2] AS plain,
               array_to_string(
                   [if(c = 'N', '.', '[ ' || coalesce(MAP {AMBIGUITY_CODES}[c], regexp_escape(c)) || ']')
                    FOR c IN string_split(flank, '')], '') AS pattern
        FROM flanks),
    templates AS MATERIALIZED (
        SELECT construct, ends[1] AS up, ends[2] AS dn
        FROM (SELECT construct, list(p ORDER BY start_pos NULLS FIRST, mention) AS ends FROM patterns p GROUP BY ALL)
        WHERE ends[1].flank IS NOT NULL AND ends[2].flank IS NOT NULL),
    reads AS (SELECT sample_id, record_no, upper(seq) AS seq FROM ({VALID_READS_SQL}) WHERE mate = 1),
    likely AS MATERIALIZED (
        FROM (SELECT *, unnest([seq, translate(reverse(seq), 'ACGT', 'TGCA')]) AS strand FROM reads), templates
        WHERE contains(strand, up.plain) OR contains(strand, dn.plain)),
    fits AS (
        SELECT sample_id, construct, count(DISTINCT record_no) AS n FROM likely
        WHERE regexp_matches(
            repeat(' ', length(up.flank) - 3) || strand || chr(10) || strand || repeat(' ', length(dn.flank) - 3),
            up.pattern || '\S{{20,60}}' || dn.pattern)
        GROUP BY ALL),
    named AS (SELECT DISTINCT sample_id, construct, true AS is_named FROM sample_sheet WHERE construct <> '')
    SELECT sample_id, construct, coalesce(n, 0) AS n_reads, n_reads / total AS share, is_named IS NOT NULL AS in_sheet,
           coalesce(n = max(n) OVER (PARTITION BY sample_id), false) AS is_best
    FROM (FROM fits FULL JOIN named USING (sample_id, construct))
    JOIN (SELECT sample_id, count(*) AS total FROM reads GROUP BY ALL) USING (sample_id)
"""
