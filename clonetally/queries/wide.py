"""Error correction for ``wide_counts``: lineage barcode ``bc1``, strain barcode ``bc2`` and a fixed ``env_tag``."""

from pyspark.sql import DataFrame, SparkSession

from clonetally.execution import materialize
from clonetally.operators.wide import WideCorrection, chimeric_pairs, correct_table
from clonetally.plans.commands import publish_wide_correction, write_wide_log
from clonetally.queries.inputs import output_folder
from clonetally.sources.results import OutputSpec
from clonetally.sources.tables import read_table

COLUMN_ROLES = {"count_column": "read_count", "leave_uncorrected": ["env_tag"]}


def _correct_wide_counts(spark: SparkSession, data_dir: str) -> WideCorrection:
    return correct_table(read_table(spark, data_dir, "wide_counts"), **COLUMN_ROLES)


def correct_wide_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum all counts per corrected barcode pair and tag, and publish them as CSV with a JSON log."""
    counts_df = read_table(spark, data_dir, "wide_counts")
    return publish_wide_correction(
        spark, counts_df, output_folder(spark, out_dir), **COLUMN_ROLES
    )["corrected"].read(spark)


def wide_correction_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every row with its original and corrected barcodes; also write the result as CSV."""
    audit_df = materialize(_correct_wide_counts(spark, data_dir).audit())
    OutputSpec(audit_df, per_sample=False).write(
        f"{output_folder(spark, out_dir)}/audit"
    )
    return audit_df


def wide_column_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return correction metrics per barcode column and write them, with the parameters, to a JSON log."""
    correction = _correct_wide_counts(spark, data_dir)
    write_wide_log(correction, output_folder(spark, out_dir))
    return correction.column_stats()


def wide_per_column_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct barcodes using UMI counts, with stricter thresholds for the strain barcode."""
    correction = correct_table(
        read_table(spark, data_dir, "wide_counts"),
        "umi_count",
        barcode_columns=["bc1", "bc2"],
        other_counts=["read_count"],
        min_centroid={"bc1": 2, "bc2": 5},
        max_edits={"bc1": 3, "bc2": 1},
        error_rate={"bc1": 0.1, "bc2": 0.05},
    )
    return correction.table()


def wide_chimeric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant strain barcode and chimeric read fraction for each corrected lineage barcode."""
    partners_df = chimeric_pairs(
        _correct_wide_counts(spark, data_dir).table(),
        "bc1_corrected",
        "bc2_corrected",
        "read_count",
    )
    return partners_df.withColumnRenamed("main_partner", "main_bc2")
