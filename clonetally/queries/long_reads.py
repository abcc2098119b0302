"""Queries on whole-construct long reads: reorientation, pileups and per-clone variant calling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import join_by_size, materialize
from clonetally.operators import alignments
from clonetally.operators.circular import reorient
from clonetally.operators.constructs import usable_templates
from clonetally.operators.counts import filter_by_length
from clonetally.operators.extraction import find_barcodes
from clonetally.queries.inputs import output_folder
from clonetally.sources.results import OutputSpec
from clonetally.sources.tables import read_table


def _reoriented_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    reads_df = read_table(spark, data_dir, "circular_reads").distinct()
    return reorient(reads_df, read_table(spark, data_dir, "constructs"))


def _projected_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return alignments.parse_alignments(read_table(spark, data_dir, "alignments"))


def reorient_circular_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate and orient each circular read to start at its construct's anchor, if the anchor is found."""
    return _reoriented_reads(spark, data_dir).drop("construct")


def circular_read_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count barcodes per construct. Reads are rotated first to recover barcodes split across their ends."""
    rotated_df = (
        _reoriented_reads(spark, data_dir)
        .filter("rotation IS NOT NULL")
        .withColumn("seq", F.upper("seq"))
    )
    flanks_df = usable_templates(read_table(spark, data_dir, "constructs")).select(
        "construct", "up", "dn"
    )
    barcodes_df = find_barcodes(
        join_by_size(rotated_df, flanks_df, ["construct"]), both_strands=False
    )
    return (
        filter_by_length(barcodes_df)
        .groupBy("construct", "barcode")
        .agg(F.count("*").alias("n"))
    )


def project_alignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project the bases of valid alignments onto construct coordinates; write out invalid ones with a reason."""
    parsed_df = materialize(_projected_alignments(spark, data_dir))
    invalid_output = OutputSpec(
        alignments.invalid_alignments(parsed_df), per_sample=False
    )
    invalid_output.write(f"{output_folder(spark, out_dir)}/invalid_alignments")
    return alignments.project_bases(parsed_df)


def alignment_pileup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bases, deletions and insertions at each covered construct position."""
    return alignments.build_pileup(_projected_alignments(spark, data_dir))


def construct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call variants against the reference construct, requiring at least two alignments and 20% support."""
    return alignments.call_variants(
        alignment_pileup(spark, data_dir), read_table(spark, data_dir, "constructs")
    )


def link_barcodes_to_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each barcode seen in at least two alignments, with its clone's variants."""
    return alignments.clone_variants(
        _projected_alignments(spark, data_dir),
        read_table(spark, data_dir, "constructs"),
    )
