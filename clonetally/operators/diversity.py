"""Per-sample evenness metrics, rarefaction and downsampling."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import broadcast_if_small, join_by_size, materialize
from clonetally.operators.counts import count_spectrum

BARCODES_PER_BUCKET = 10_000


def evenness(counts: DataFrame) -> DataFrame:
    """Compute entropy, Gini coefficient and barcodes needed for half the reads from each sample's count spectrum."""
    preceding_window = "OVER (PARTITION BY sample_id ORDER BY n DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spectrum = count_spectrum(counts).selectExpr(
        "*",
        "sum(n * barcodes) OVER (PARTITION BY sample_id) AS total",
        f"coalesce(sum(barcodes) {preceding_window}, 0) AS barcodes_above",
        f"coalesce(sum(n * barcodes) {preceding_window}, 0) AS reads_above",
    )
    reads_to_half = "greatest((total + 1) div 2 - reads_above, 0)"
    agg_exprs = (
        "sum(barcodes) AS n_barcodes",
        "max(total) AS n_reads",
        "sum(if(n = 1, barcodes, 0)) AS n_singletons",
        "sum(barcodes * n / total * log2(total / n)) AS entropy_bits",
        "sum(double(barcodes) * (reads_above - n * barcodes_above)) / sum(barcodes) / max(total) AS gini",
        f"sum(least(barcodes, ({reads_to_half} + n - 1) div n)) AS barcodes_for_half",
    )
    return spectrum.groupBy("sample_id").agg(*map(F.expr, agg_exprs))


def rarefaction(
    counts: DataFrame, depth_pcts: Sequence[int] = range(10, 101, 10)
) -> DataFrame:
    """Compute the expected number of barcodes with at least one and at least two reads at each sampling depth."""

    def build_depth_expr(pct: int) -> str:
        p_keep = f"{pct / 100}D"
        p_drop = f"{(100 - pct) / 100}D"
        p_below_two = f"pow({p_drop}, n - 1) * (1 + (n - 1) * {p_keep})"
        return (
            f"struct({pct:d} AS depth_pct, sum(barcodes * (1 - pow({p_drop}, n))) AS expected_barcodes, "
            f"sum(barcodes * (1 - {p_below_two})) AS expected_at_cutoff)"
        )

    depths = F.expr(f"array({', '.join(map(build_depth_expr, depth_pcts))}) AS depths")
    return (
        count_spectrum(counts)
        .groupBy("sample_id")
        .agg(depths)
        .select("sample_id", F.inline("depths"))
    )


def draw_without_replacement(sizes: np.ndarray, quota: int, seed: int) -> np.ndarray:
    """Sample ``quota`` items uniformly without replacement and return the number drawn from each group.

    Each iteration takes a Bernoulli sample of the pool. A sample within the remaining quota is accepted; a larger
    one becomes the new pool. Unlike NumPy's hypergeometric sampler, this is not limited to a billion items.
    """
    rng = np.random.default_rng(seed % 2**64)
    pool = np.asarray(sizes, np.int64)
    drawn = np.zeros(len(sizes), np.int64)
    while quota > 0:
        selected = rng.binomial(pool, quota / pool.sum())
        if selected.sum() > quota:
            pool = selected
        else:
            drawn = drawn + selected
            pool = pool - selected
            quota = quota - selected.sum()
    return drawn


def _allocate_quota(
    df: DataFrame, keys: Sequence[str], subgroup_col: str, seed: int
) -> DataFrame:
    """Allocate each group's ``quota`` among its subgroups by sampling from their ``n`` reads."""

    @F.pandas_udf("array<bigint>")
    def draw_quotas(sizes: pd.Series, quotas: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(list(map(draw_without_replacement, sizes, quotas, seeds)))

    grouped = df.groupBy(*keys, "quota").agg(
        F.sort_array(F.collect_list(F.struct(subgroup_col, "n"))).alias("part")
    )
    allocated = grouped.withColumn(
        "quota", draw_quotas("part.n", "quota", F.xxhash64(F.lit(seed), *keys))
    )
    return allocated.select(*keys, F.inline(F.arrays_zip("part", "quota"))).select(
        *keys, "part.*", "quota"
    )


def downsample(
    counts: DataFrame,
    target: int | None = None,
    seed: int = 0,
    bucket_size: int = BARCODES_PER_BUCKET,
) -> DataFrame:
    """Downsample each sample to exactly ``target`` reads and add each barcode's sampled count as ``n_sampled``.

    The default target is the lower median of the sample totals; samples below the target keep all reads. Sampling
    is exact and runs in two stages, first across hash buckets of barcodes and then within each bucket. This avoids
    loading a whole sample into one task or exploding to one row per read.
    """
    counts = materialize(counts)
    sizes = counts.groupBy("sample_id").agg(
        F.sum("n").alias("total"), F.ceil(F.count("*") / bucket_size).alias("n_buckets")
    )
    if target is None:
        target = (
            sizes.selectExpr(
                "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY total))"
            ).first()[0]
            or 0
        )
    bucketed = join_by_size(counts, sizes, ["sample_id"])
    bucketed = bucketed.selectExpr("*", "pmod(xxhash64(barcode), n_buckets) AS bucket")
    buckets = bucketed.groupBy(
        "sample_id", "bucket", F.least("total", F.lit(target)).alias("quota")
    )
    quotas = _allocate_quota(
        buckets.agg(F.sum("n").alias("n")), ["sample_id"], "bucket", seed
    ).drop("n")
    with_quotas = bucketed.join(broadcast_if_small(quotas), ["sample_id", "bucket"])
    sampled = _allocate_quota(with_quotas, ["sample_id", "bucket"], "barcode", seed)
    return sampled.selectExpr("sample_id", "barcode", "n", "quota AS n_sampled")
