"""Input DataFrames shared by many queries, with their equivalent SQL."""

from pyspark.sql import DataFrame, SparkSession

from clonetally.execution import new_scratch_path
from clonetally.operators.counts import aggregate_count_lines
from clonetally.operators.records import filter_valid_records
from clonetally.operators.samples import check_samples, list_read_files
from clonetally.sources.tables import read_table

# Default spacer sequence between the two halves of a split barcode.
SPACER = "TCAG"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new path in the shared checkpoint directory that is deleted on application exit."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "results")


def raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``count_lines`` into uncorrected counts per sample and barcode."""
    return aggregate_count_lines(read_table(spark, data_dir, "count_lines"))


RAW_COUNTS_SQL = """
    SELECT sample_id, barcode, sum(read_count)::BIGINT AS n
    FROM count_lines WHERE barcode <> '' AND read_count > 0 GROUP BY ALL
"""


def valid_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``fastq_records`` that pass validation."""
    return filter_valid_records(read_table(spark, data_dir, "fastq_records"))


VALID_READS_SQL = """
    SELECT * FROM fastq_records WHERE length(seq) = length(qual) AND regexp_full_match(seq || qual, '[!-~]*')
"""


def checked_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``sample_sheet`` and return each sample with its status and flanking sequences."""
    files_df = list_read_files(read_table(spark, data_dir, "fastq_records"))
    return check_samples(
        read_table(spark, data_dir, "sample_sheet"),
        read_table(spark, data_dir, "constructs"),
        files_df,
    )
