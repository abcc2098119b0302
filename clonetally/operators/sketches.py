"""Approximate aggregations that use small, mergeable sketches instead of exact per-barcode counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error of 0.8%.
LOG_REGISTERS = 14
QUANTILE_ACCURACY = 2000
# The error of a frequent-items sketch with m counters is at most FREQUENT_ITEMS_ERROR * total / m.
FREQUENT_ITEMS_ERROR = 3.5


def estimate_unique_barcodes(counts: DataFrame) -> DataFrame:
    """Count reads and estimate distinct barcodes per sample, per run and overall, in a single pass."""
    sketches = counts.groupBy("sample_id", "run_id").agg(
        F.sum("read_count").alias("n_reads"),
        F.hll_sketch_agg("barcode", LOG_REGISTERS).alias("sketch"),
    )
    scopes_sql = "stack(3, 'sample', sample_id, 'run', string(run_id), 'all', 'all') AS (scope, scope_id)"
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.selectExpr(scopes_sql, "n_reads", "sketch")
        .groupBy("scope", "scope_id")
        .agg(F.sum("n_reads").alias("n_reads"), estimate.alias("unique_estimate"))
    )


def estimate_duplication(reads: DataFrame) -> DataFrame:
    """Estimate the distinct sequence count and duplication rate of each read file."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(F.upper("seq")), LOG_REGISTERS)
    )
    return (
        reads.groupBy("sample_id", "mate")
        .agg(
            F.count("*").alias("n_reads"),
            F.least(estimate, F.count("*")).alias("distinct_estimate"),
        )
        .selectExpr("*", "1 - distinct_estimate / n_reads AS duplication_rate")
    )


def estimate_count_quantiles(
    counts: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of reads per barcode. Each estimate is a count observed in the sample."""
    quantiles = F.percentile_approx(
        "n", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        counts.groupBy("sample_id")
        .agg(
            F.count("*").alias("n_barcodes"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("pct", "count_estimate"))
        .select("sample_id", "pct", "n_barcodes", "count_estimate")
    )


def estimate_dominant_barcodes(
    barcodes: DataFrame, min_share: float = 0.01, tolerance: float = 0.0025
) -> DataFrame:
    """Return the barcodes that account for at least ``min_share`` of their sample's rows, with estimated counts.

    Each task keeps a fixed number of counters per sample. Counts are never underestimated, and are overestimated by
    less than ``tolerance * total``. Barcodes more than ``tolerance`` below ``min_share`` are not reported.
    """
    if not 0 < 2 * tolerance <= min_share:
        raise ValueError("the tolerance must be positive and at most half of min_share")
    top_k = math.ceil(1 / (min_share - tolerance))
    n_counters = math.ceil(FREQUENT_ITEMS_ERROR / tolerance)
    return (
        barcodes.groupBy("sample_id")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(barcode, {top_k}, {n_counters}) AS leading"),
        )
        .selectExpr("sample_id", "total", "inline(leading) AS (barcode, n_estimate)")
        .filter(F.col("n_estimate") / F.col("total") >= min_share)
        .select("sample_id", "barcode", "total", "n_estimate")
    )
