"""Queries that parse uploaded sequence and count files, and statistics files from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from clonetally.execution import materialize
from clonetally.operators.summaries import (
    RUN_SAMPLE_KEY,
    melt_summary,
    summarise_stat_lines,
)
from clonetally.plans.commands import publish_stat_summary
from clonetally.queries.inputs import output_folder
from clonetally.sources import uploads
from clonetally.sources.results import OutputSpec, publish
from clonetally.sources.stat_files import parse_stat_files
from clonetally.sources.tables import read_table


def parse_fastq_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse valid FASTQ uploads, write their records per sample, and report the invalid files."""
    parsed = uploads.parse_fastq_uploads(read_table(spark, data_dir, "raw_files"))
    outputs = {
        "reads": OutputSpec(uploads.fastq_records(parsed), "parquet"),
        "bad_files": OutputSpec(uploads.bad_files(parsed), per_sample=False),
    }
    return publish(output_folder(spark, out_dir), outputs)["reads"].read(spark)


def parse_fasta_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse valid FASTA uploads into records and report the invalid files."""
    parsed = uploads.parse_fasta_uploads(read_table(spark, data_dir, "raw_files"))
    OutputSpec(uploads.bad_files(parsed), per_sample=False).write(
        f"{output_folder(spark, out_dir)}/bad_files"
    )
    return uploads.extract_fasta_records(parsed)


def parse_count_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate all uploaded count files into one table, quarantining invalid lines and unreadable files."""
    lines = materialize(
        uploads.parse_count_uploads(read_table(spark, data_dir, "raw_files"))
    )
    invalid_lines = lines.filter("fault IS NOT NULL").select(
        "file_path", "sample_id", "line_no", "line", "fault"
    )
    OutputSpec(invalid_lines, "parquet", per_sample=False).write(
        f"{output_folder(spark, out_dir)}/quarantine"
    )
    return uploads.aggregate_uploaded_counts(lines)


def load_stat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all statistics files into one typed table, matching columns by name."""
    return parse_stat_files(read_table(spark, data_dir, "stat_files"))


def combine_stat_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return funnel metrics per sample and previous run, and publish them as one CSV with a list of problems."""
    files = read_table(spark, data_dir, "stat_files")
    return publish_stat_summary(files, output_folder(spark, out_dir))["all_stats"].read(
        spark
    )


def report_summary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the funnel metrics of previous runs to one row per metric, for plotting read and barcode totals."""
    lines = parse_stat_files(read_table(spark, data_dir, "stat_files"), keep_empty=True)
    return melt_summary(summarise_stat_lines(lines), RUN_SAMPLE_KEY)
