"""Standalone jobs for individual pipeline steps, for data that enters mid-pipeline. Each returns its published tables."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import run_concurrently, materialize
from clonetally.operators import counts as counting
from clonetally.operators.clustering import base_counts, cluster_profiles
from clonetally.operators.constructs import usable_templates
from clonetally.operators.correction import (
    correct_barcodes,
    corrected_counts,
    correction_counters,
    counts_with_low_abundance,
)
from clonetally.operators.samples import (
    HAS_ID,
    prepare_single_end_reads,
    require_read_files,
)
from clonetally.operators.screening import compare_with_sheet, count_matching_reads
from clonetally.operators.summaries import (
    RUN_SAMPLE_KEY,
    melt_summary,
    stack_tables,
    summarise_stat_lines,
)
from clonetally.operators.wide import WideCorrection, column_named, correct_table
from clonetally.params import CorrectionParams, LengthRange, normalise_cutoffs
from clonetally.plans.run_folder import read_results
from clonetally.sources.fastq_files import read_fastq
from clonetally.sources.filesystem import Folder
from clonetally.sources.results import (
    OutputSpec,
    PublishedTable,
    count_output,
    fasta_output,
    publish,
    read_csv_with_header,
    sample_report_output,
)
from clonetally.sources.sample_sheet import find_read_files
from clonetally.sources.stat_files import parse_stat_files


def publish_reads(sheet: DataFrame, out_dir: str) -> dict[str, PublishedTable]:
    """Ingest the FASTQ files listed in a sample sheet into ``fastq_records``, a table that can be read in parallel."""
    files = materialize(find_read_files(sheet.filter(HAS_ID)))
    require_read_files(sheet, files, paired=True)
    records = read_fastq(files).withColumn("landed_at", F.current_timestamp())
    return publish(
        out_dir,
        {"fastq_records.parquet": OutputSpec(records, "parquet", per_sample=False)},
    )


def publish_construct_screen(
    records: DataFrame, constructs: DataFrame, sheet: DataFrame, out_dir: str
) -> dict[str, PublishedTable]:
    """Publish ``construct_screen``: the constructs matching each sample's R1 reads, by descending read count."""
    match_counts = count_matching_reads(
        prepare_single_end_reads(records), usable_templates(constructs)
    )
    screen = materialize(compare_with_sheet(match_counts, sheet))
    sort_order = ["sample_id", F.desc("n_reads"), "construct"]
    return publish(
        out_dir,
        {"construct_screen": OutputSpec(screen, per_sample=False, order=sort_order)},
    )


def publish_counts(
    calls: DataFrame, out_dir: str, lengths: LengthRange = LengthRange()
) -> dict[str, PublishedTable]:
    """Deduplicate extracted barcodes by ``call_id`` and publish FASTA, length statistics and count files."""
    calls = materialize(counting.distinct_calls(calls))
    filtered_calls = counting.filter_by_length(calls, lengths)
    outputs = {
        "barcodes_filtered": fasta_output(filtered_calls, "call_id", "barcode"),
        "barcode_stats": sample_report_output(
            counting.barcode_stats(calls, lengths), "tsv"
        ),
        "barcode_counts": count_output(counting.count_barcodes(filtered_calls)),
    }
    return publish(out_dir, outputs)


def correction_outputs(corrections: DataFrame) -> dict[str, OutputSpec]:
    """Build outputs from materialized corrections: counts with and without low-count barcodes, and statistics."""
    return {
        "barcodes_corrected": count_output(corrected_counts(corrections)),
        "barcodes_corrected_low_count": count_output(
            counts_with_low_abundance(corrections)
        ),
        "correct_stats": sample_report_output(correction_counters(corrections)),
    }


def publish_corrections(
    counts: DataFrame, out_dir: str, params: CorrectionParams = CorrectionParams()
) -> dict[str, PublishedTable]:
    """Correct a count table and publish its ``correction_outputs``."""
    return publish(
        out_dir, correction_outputs(materialize(correct_barcodes(counts, params)))
    )


def frequency_outputs(frequencies: DataFrame, cutoff: int) -> dict[str, OutputSpec]:
    """Build per-sample outputs for the frequencies and number of unique barcodes at or above the cutoff."""
    return {
        f"barcodes_freq_{cutoff}": OutputSpec(
            counting.apply_cutoff(frequencies, cutoff), order=[F.desc("n"), "barcode"]
        ),
        f"uniq_barcodes_{cutoff}": sample_report_output(
            counting.unique_barcodes(counting.sweep_cutoffs(frequencies, cutoff))
        ),
    }


def stacked_output(df: DataFrame) -> OutputSpec:
    """Build a combined output for all samples, rebalanced into a few evenly sized files."""
    return OutputSpec(df.hint("rebalance"), per_sample=False)


def publish_frequency_tables(
    counts: DataFrame,
    out_dir: str,
    cutoffs: int | Iterable[int],
    pseudocount: float = 0,
    stack: bool = False,
) -> dict[str, PublishedTable]:
    """Publish ``frequency_outputs`` at every cutoff.

    With ``stack``, each output's per-sample files are read back and also published as a combined ``all_<name>`` table.
    """
    frequencies = counting.add_frequency(counts, pseudocount)
    outputs = {}
    for cutoff in normalise_cutoffs(cutoffs):
        outputs |= frequency_outputs(frequencies, cutoff)
    published = publish(out_dir, outputs)
    if stack:
        reloaded = {
            name: read_csv_with_header(counts.sparkSession, table.path, table.schema)
            for name, table in published.items()
        }
        published |= publish(
            out_dir,
            {f"all_{name}": stacked_output(df) for name, df in reloaded.items()},
        )
    return published


def cluster_outputs(members: DataFrame) -> dict[str, OutputSpec]:
    """Build outputs for the members, centres and base counts of materialized substitution clusters."""
    return {
        "cluster_members": OutputSpec(members),
        "clusters": OutputSpec(cluster_profiles(members)),
        "cluster_base_counts": OutputSpec(base_counts(members)),
    }


def write_wide_log(correction: WideCorrection, out_dir: str) -> None:
    """Write the column roles, thresholds and per-column statistics of a multi-column correction to ``log.json``."""
    stats = [row.asDict() for row in correction.column_stats().collect()]
    log = {
        "barcode_columns": correction.barcode_columns,
        "count_columns": correction.count_columns,
        "plain_bases_only": correction.plain_bases_only,
        "thresholds": {
            name: asdict(params) for name, params in correction.params.items()
        },
        "stats": {counters.pop("column_name"): counters for counters in stats},
    }
    Folder(correction.rows.sparkSession, out_dir).write_json("log.json", log)


def publish_wide_correction(
    spark: SparkSession,
    table: DataFrame | str,
    out_dir: str,
    audit: bool = False,
    **options: object,
) -> dict[str, PublishedTable]:
    """Run ``correct_table`` with ``options`` on a DataFrame or a CSV with a header, and publish the result and log."""
    if isinstance(table, str):
        table = spark.read.csv(table, header=True, inferSchema=True, escape='"')
    correction = correct_table(table, **options)
    sort_order = [column_named(correction.count_columns[0]).desc()]
    outputs = {
        "corrected": OutputSpec(correction.table(), per_sample=False, order=sort_order)
    }
    if audit:
        outputs["audit"] = OutputSpec(correction.audit(), per_sample=False)
    return run_concurrently(
        spark,
        lambda: publish(out_dir, outputs),
        lambda: write_wide_log(correction, out_dir),
    )[0]


def publish_stat_summary(files: DataFrame, out_dir: str) -> dict[str, PublishedTable]:
    """Publish the summaries of every run and sample as ``all_stats``, and any issues found as ``problems``."""
    summaries = materialize(
        summarise_stat_lines(parse_stat_files(files, keep_empty=True))
    )
    outputs = {
        "all_stats": OutputSpec(
            summaries.drop("problems"), per_sample=False, order=RUN_SAMPLE_KEY
        ),
        "problems": OutputSpec(
            summaries.select(*RUN_SAMPLE_KEY, F.explode("problems").alias("problem")),
            per_sample=False,
        ),
    }
    return publish(out_dir, outputs)


def publish_report(
    spark: SparkSession,
    run_dirs: Mapping[str, str],
    out_dir: str,
    cutoff: int,
    bin_width: int = 10,
) -> dict[str, PublishedTable]:
    """Publish report tables from the results of completed runs. ``run_dirs`` maps run names to folders.

    The tables are the summaries in wide and long format, unique barcode counts, count histograms, and ``charts``, which
    unions these metrics. Correction is optional, but each run must have a current summary and frequencies at ``cutoff``.
    """

    def union_across_runs(table_name: str) -> DataFrame:
        tables = {
            name: read_results(spark, run_dir, table_name)
            for name, run_dir in run_dirs.items()
        }
        return stack_tables(
            df.select(F.lit(name).alias("run_name"), "*") for name, df in tables.items()
        )

    summary = union_across_runs("all_stats")
    unique_counts = union_across_runs(f"all_uniq_barcodes_{cutoff}")
    summary_long = melt_summary(summary, RUN_SAMPLE_KEY)
    histogram = materialize(
        counting.count_histogram(
            union_across_runs(f"all_barcodes_freq_{cutoff}"), bin_width, RUN_SAMPLE_KEY
        )
    )
    histogram_exprs = (
        "'histogram' AS chart",
        "string(bin_start) AS metric",
        "n_barcodes AS amount",
        "bin_start",
        "n_reads",
    )
    charts = [
        summary_long.select(*RUN_SAMPLE_KEY, "chart", "metric", "amount"),
        unique_counts.selectExpr(
            *RUN_SAMPLE_KEY,
            "'unique' AS chart",
            "'num_uniq_bc' AS metric",
            "num_uniq_bc AS amount",
        ),
        histogram.selectExpr(*RUN_SAMPLE_KEY, *histogram_exprs),
    ]
    tables = {
        "all_stats": summary,
        "summary_long": summary_long,
        "unique_barcodes": unique_counts,
        "count_histogram": histogram,
        "charts": stack_tables(charts),
    }
    return publish(
        out_dir,
        {
            name: OutputSpec(df, per_sample=False, order=RUN_SAMPLE_KEY)
            for name, df in tables.items()
        },
    )
