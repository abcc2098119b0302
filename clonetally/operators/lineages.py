"""Track lineages through selection experiments.

The sample metadata maps each ``sample_id`` to its ``experiment``, ``treatment``, ``replicate`` and ``day_no``.
A *series* is the time series of one experiment, treatment and replicate. Counts are sparse, as most lineages are
absent on most days, so the statistics use only the observed counts and account for the zeros algebraically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_by_size, materialize
from clonetally.operators.correction import (
    apply_corrections,
    correct_barcodes,
    corrected_counts,
)
from clonetally.params import CorrectionParams

SERIES_KEY = ["experiment", "treatment", "replicate"]


def join_sample_metadata(
    df: DataFrame, metadata: DataFrame, *columns: str
) -> DataFrame:
    """Join the given metadata columns on ``sample_id``, dropping samples with a null in any of them."""
    return join_by_size(
        df, metadata.select("sample_id", *columns).dropna(), ["sample_id"]
    )


def correct_pooled(
    counts: DataFrame,
    metadata: DataFrame,
    params: CorrectionParams = CorrectionParams(),
) -> DataFrame:
    """Correct barcodes on each experiment's pooled counts and return per-sample counts with ``experiment``."""
    counts = materialize(join_sample_metadata(counts, metadata, "experiment"))
    pooled = counts.groupBy("experiment", "barcode").agg(F.sum("n").alias("n"))
    mapped = apply_corrections(
        counts, correct_barcodes(pooled, params, ["experiment"]), ["experiment"]
    )
    return corrected_counts(mapped, ["sample_id", "experiment"])


def daily_counts(pooled: DataFrame, metadata: DataFrame) -> DataFrame:
    """Sum the positive counts ``n`` across samples per series, day and barcode, and materialize the result."""
    annotated = join_sample_metadata(
        pooled, metadata, "treatment", "replicate", "day_no"
    )
    return materialize(
        annotated.groupBy(*SERIES_KEY, "day_no", "barcode").agg(F.sum("n").alias("n"))
    )


def _day_totals(daily: DataFrame) -> DataFrame:
    return daily.groupBy(*SERIES_KEY, "day_no").agg(F.sum("n").alias("total"))


def trajectories(daily: DataFrame) -> DataFrame:
    """Return each lineage's count and frequency on every day of its series, filling missing days with 0."""
    by_day = F.expr("map_from_entries(collect_list(struct(day_no, n))) AS by_day")
    count_sql = "coalesce(try_element_at(by_day, day_no), 0)"
    return (
        daily.groupBy("barcode", *SERIES_KEY)
        .agg(by_day)
        .transform(join_by_size, _day_totals(daily), SERIES_KEY)
        .selectExpr(
            *SERIES_KEY,
            "day_no",
            "barcode",
            f"{count_sql} AS n",
            "total",
            f"{count_sql} / total AS freq",
        )
    )


def fit_fitness(daily: DataFrame) -> DataFrame:
    """Regress ln((n + 1) / total) on the day by least squares, for each lineage observed on at least two days.

    The fit is linear in the response variable. The ln(total) term is the same for a whole series, and ln(n + 1) is
    0 on days without reads, so those days need no rows.
    """
    series_stats = (
        _day_totals(daily)
        .groupBy(SERIES_KEY)
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr("avg(day_no) AS mean_day"),
            F.expr("var_pop(day_no) * count(*) AS day_spread"),
            F.expr("avg(ln(total)) AS mean_depth"),
            F.expr("regr_slope(ln(total), day_no) AS depth_slope"),
        )
    )
    stat_columns = ["n_days", "mean_day", "day_spread", "mean_depth", "depth_slope"]
    lineages = (
        join_by_size(daily, series_stats.filter("n_days > 1"), SERIES_KEY)
        .groupBy(*SERIES_KEY, "barcode")
        .agg(
            *[F.first(name).alias(name) for name in stat_columns],
            F.expr("count(*) AS days_seen"),
            F.expr("sum(n) AS n_reads"),
            F.expr("sum(log1p(n)) AS level"),
            F.expr("sum(log1p(n) * (day_no - mean_day)) AS trend"),
        )
    )
    return (
        lineages.filter("days_seen > 1")
        .withColumn("fitness", F.expr("trend / day_spread - depth_slope"))
        .withColumn(
            "intercept", F.expr("level / n_days - mean_depth - fitness * mean_day")
        )
        .select(*SERIES_KEY, "barcode", "n_days", "n_reads", "fitness", "intercept")
    )


def enrichment(
    pooled: DataFrame,
    metadata: DataFrame,
    stress: str = "stress",
    control: str = "control",
    pseudocount: float = 1,
) -> DataFrame:
    """Compute each lineage's log2 fold change in frequency between two treatments, on days that have both."""
    day_key = ["experiment", "day_no"]
    treatment = F.col("treatment")
    arms = {"n_stress": stress, "n_control": control}
    counts = materialize(
        join_sample_metadata(
            pooled,
            metadata.filter(treatment.isin(stress, control)),
            "treatment",
            "day_no",
        )
        .groupBy(*day_key, "barcode")
        .agg(
            *[
                F.sum(F.when(treatment == value, F.col("n")).otherwise(0)).alias(name)
                for name, value in arms.items()
            ]
        )
    )
    stress_count, control_count = (F.col(name) + pseudocount for name in arms)
    depths = counts.groupBy(day_key).agg(
        (F.sum(control_count) / F.sum(stress_count)).alias("depth_ratio"),
        F.expr("max(n_stress) > 0 AND max(n_control) > 0 AS has_both"),
    )
    log2_ratio = F.log2(stress_count / control_count * F.col("depth_ratio"))
    joined = join_by_size(counts, depths.filter("has_both"), day_key)
    return joined.select(*counts.columns, log2_ratio.alias("log2_ratio"))


def concordance(daily: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of ln(n + 1) between same-day replicates, over lineages observed in either.

    Sums and sums of squares are computed per replicate; only the cross term needs the lineages observed in both.
    """
    day_key = ["experiment", "treatment", "day_no"]

    def pair_replicates(df: DataFrame, keys: list[str]) -> DataFrame:
        sides = (
            df.toDF(
                *[name if name in keys else f"{name}_{side}" for name in df.columns]
            )
            for side in "ab"
        )
        return DataFrame.join(*sides, keys).filter("replicate_a < replicate_b")

    log_counts = daily.selectExpr(*day_key, "replicate", "barcode", "log1p(n) AS x")
    moments = (
        "count(*) AS seen",
        "sum(x) AS sum",
        "sum(x * x) AS squares",
        "min(x) < max(x) AS varies",
    )
    replicate_stats = log_counts.groupBy(*day_key, "replicate").agg(
        *map(F.expr, moments)
    )
    pair_key = [*day_key, "replicate_a", "replicate_b"]
    shared = pair_replicates(log_counts, ["barcode", *day_key]).groupBy(pair_key)
    shared = shared.agg(
        F.count("*").alias("n_shared"), F.expr("sum(x_a * x_b) AS products")
    )
    correlation_sql = """
        CASE WHEN (varies_a OR seen_a < n_barcodes) AND (varies_b OR seen_b < n_barcodes)
        THEN greatest(-1D, least(1D, try_divide(
            products - sum_a * sum_b / n_barcodes,
            sqrt((squares_a - sum_a * sum_a / n_barcodes) * (squares_b - sum_b * sum_b / n_barcodes)))))
        END AS correlation
    """
    return (
        pair_replicates(replicate_stats, day_key)
        .join(shared, pair_key, "left")
        .fillna(0, ["n_shared", "products"])
        .withColumn("n_barcodes", F.expr("seen_a + seen_b - n_shared"))
        .selectExpr(*pair_key, "n_barcodes", "n_shared", correlation_sql)
    )
