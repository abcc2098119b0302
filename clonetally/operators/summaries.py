"""Per-sample summary metrics, from total reads to true barcodes."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_SAMPLE_KEY = ["run_name", "sample_id"]


class Metric(NamedTuple):
    """A summary metric's source statistics file and column, and its chart and caption."""

    file_name: str
    column: str
    chart: str
    caption: str


READ_METRICS = {
    "total_reads": Metric("read_stats.tsv", "num_seqs", "totals", "Total reads"),
    "barcodes_extracted": Metric(
        "barcode_stats.tsv", "num_seqs", "totals", "Barcodes extracted"
    ),
    "barcodes_passed": Metric(
        "barcodes_filtered_stats.tsv",
        "num_seqs",
        "totals",
        "Barcodes passed size filters",
    ),
}
CORRECTION_METRICS = {
    "unique_barcodes": Metric(
        "correct_stats.csv", "n_unique", "barcodes", "Unique Barcodes"
    ),
    "true_barcodes": Metric(
        "correct_stats.csv", "n_true_bcs", "barcodes", "Num True Barcodes"
    ),
    "corrected_barcodes": Metric(
        "correct_stats.csv", "n_corrected", "barcodes", "Barcodes Corrected"
    ),
}
METRICS = READ_METRICS | CORRECTION_METRICS
PCT_WITH_BARCODES_SQL = (
    "try_divide(100D * barcodes_passed, total_reads) AS pct_with_barcodes"
)


def sample_summary(
    samples: DataFrame,
    read_stats: DataFrame,
    barcode_stats: DataFrame,
    correction_stats: DataFrame | None = None,
) -> DataFrame:
    """Return one summary row per sample, filling missing counts with zero. A read pair counts once."""
    tables = [
        samples.select("sample_id"),
        read_stats.filter("mate = 1").selectExpr(
            "sample_id", "num_seqs AS total_reads"
        ),
        barcode_stats.filter("stage = 'extracted'").selectExpr(
            "sample_id", "num_seqs AS barcodes_extracted"
        ),
        barcode_stats.filter("stage = 'filtered'").selectExpr(
            "sample_id", "num_seqs AS barcodes_passed"
        ),
    ]
    optional_metrics = {} if correction_stats is None else CORRECTION_METRICS
    if optional_metrics:
        tables.append(
            correction_stats.withColumnsRenamed(
                {m.column: name for name, m in optional_metrics.items()}
            )
        )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in READ_METRICS | optional_metrics
    ]
    summary = stack_tables(tables).groupBy("sample_id").agg(*sum_exprs)
    return summary.selectExpr(
        "sample_id", *READ_METRICS, PCT_WITH_BARCODES_SQL, *optional_metrics
    )


def summarise_stat_lines(lines: DataFrame) -> DataFrame:
    """Aggregate statistics file rows into one summary per run and sample, with a list of ``problems``.

    A metric is null unless all rows of its file have the same non-null value. Two mates therefore count once.
    """
    metric_exprs, problem_exprs = [], []
    for name, metric in METRICS.items():
        file_filter = f"FILTER (WHERE file_name = '{metric.file_name}')"
        min_sql = f"min({metric.column}) {file_filter}"
        max_sql = f"max({metric.column}) {file_filter}"
        is_valid = f"{min_sql} = {max_sql} AND bool_and({metric.column} IS NOT NULL) {file_filter}"
        metric_exprs.append(F.expr(f"if({is_valid}, {min_sql}, NULL) AS {name}"))
        if name in READ_METRICS:
            problem_exprs.append(
                f"CASE WHEN {is_valid} THEN NULL WHEN {min_sql} < {max_sql} THEN 'unequal counts in {metric.file_name}' "
                f"ELSE 'no usable {metric.file_name}' END"
            )
    problems = F.expr(f"array_compact(array({', '.join(problem_exprs)})) AS problems")
    summaries = lines.groupBy(RUN_SAMPLE_KEY).agg(*metric_exprs, problems)
    return summaries.selectExpr(
        *RUN_SAMPLE_KEY,
        *READ_METRICS,
        PCT_WITH_BARCODES_SQL,
        *CORRECTION_METRICS,
        "problems",
    )


def melt_summary(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a summary to one row per non-null metric, with its caption (``metric``) and ``chart``."""
    metrics = {
        name: metric for name, metric in METRICS.items() if name in summary.columns
    }
    stack_rows = [
        f"'{metric.caption}', '{metric.chart}', {name}"
        for name, metric in metrics.items()
    ]
    melted = summary.selectExpr(
        *keys,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric, chart, amount)",
    )
    return melted.filter("amount IS NOT NULL")


def stack_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
