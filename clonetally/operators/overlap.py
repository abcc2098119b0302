"""Detect sample swaps and cross-contamination from barcodes shared between samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import (
    look_up,
    materialize,
    materialize_with_sum,
    estimate_num_partitions,
)


def sample_similarity(counts: DataFrame) -> DataFrame:
    """Compute the shared barcode count and Jaccard index for each pair of samples with a barcode in common.

    Bitmaps avoid enumerating sample pairs per barcode. Barcodes unique to one sample are filtered out; the rest
    are packed into 64-bit words, grouped by the first sample they occur in and therefore mostly by
    experiment. One bitwise AND then compares two samples on a whole word.
    """
    sample_barcodes, n_rows = materialize_with_sum(
        counts.select("sample_id", "barcode")
    )
    n_buckets = 4 * estimate_num_partitions(counts.sparkSession, n_rows)
    window_sql = "OVER (PARTITION BY bucket, barcode)"
    word_key = ["bucket", "first_sample", "word_no"]
    bitmaps = materialize(
        sample_barcodes.selectExpr(
            "*", f"pmod(xxhash64(barcode), {n_buckets}) AS bucket"
        )
        .repartition("bucket")
        .selectExpr(
            "*",
            f"min(sample_id) {window_sql} AS first_sample",
            f"count(*) {window_sql} AS holders",
        )
        .filter("holders > 1")
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY bucket, first_sample ORDER BY barcode) AS slot",
        )
        .selectExpr("*", "slot div 64 AS word_no")
        .groupBy(*word_key, "sample_id")
        .agg(F.expr("bit_or(shiftleft(1L, slot & 63)) AS bits"))
    )
    shared = (
        bitmaps.toDF(*word_key, "sample_a", "bits_a")
        .join(bitmaps.toDF(*word_key, "sample_b", "bits_b"), word_key)
        .filter("sample_a < sample_b AND bits_a & bits_b != 0")
        .groupBy("sample_a", "sample_b")
        .agg(F.expr("sum(bit_count(bits_a & bits_b)) AS n_shared"))
    )
    sample_sizes = sample_barcodes.groupBy("sample_id").count()
    return (
        shared.join(sample_sizes.toDF("sample_a", "n_a"), "sample_a")
        .join(sample_sizes.toDF("sample_b", "n_b"), "sample_b")
        .selectExpr(
            "sample_a",
            "sample_b",
            "n_a",
            "n_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
        )
    )


def count_contaminant_reads(counts: DataFrame) -> DataFrame:
    """Count each sample's barcodes and reads that originate from another ``experiment``.

    A barcode's source (``home_experiment``) is the experiment in which it has the most reads; ties have no source.
    """
    counts = materialize(counts)
    pooled = counts.groupBy("barcode", "experiment").agg(
        F.sum("n").alias("n"), F.count("*").alias("samples")
    )
    source_experiments = (
        pooled.groupBy("barcode")
        .agg(
            F.expr("max_by(experiment, struct(n, experiment)) AS home_experiment"),
            F.expr("min_by(experiment, struct(-n, experiment)) AS rival"),
            F.count("*").alias("experiments"),
            F.sum("samples").alias("samples"),
        )
        .filter("experiments > 1 AND home_experiment = rival")
        .select("barcode", "home_experiment", "samples")
    )
    return (
        look_up(counts, source_experiments, ["barcode"], weight="samples")
        .groupBy(
            "sample_id",
            F.expr("nullif(home_experiment, experiment) AS home_experiment"),
        )
        .agg(F.count("*").alias("n_barcodes"), F.sum("n").alias("n_reads"))
        .selectExpr(
            "*", "n_reads / sum(n_reads) OVER (PARTITION BY sample_id) AS share"
        )
        .filter("home_experiment IS NOT NULL")
    )
