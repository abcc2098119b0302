"""Count barcodes and compute summary statistics.

A count table has ``sample_id``, ``barcode`` and a positive ``n``, with one row per sample and barcode.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_by_size, materialize
from clonetally.functions.dna import has_length, is_plain_dna
from clonetally.operators.records import length_aggregates
from clonetally.params import LengthRange, normalise_cutoffs

PER_SAMPLE = ("sample_id",)


def distinct_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Select ``call_id``, ``sample_id``, ``barcode`` and any extra ``columns``, and deduplicate the rows."""
    return calls.select("call_id", "sample_id", "barcode", *columns).distinct()


def filter_by_length(
    barcodes: DataFrame, lengths: LengthRange = LengthRange()
) -> DataFrame:
    """Keep barcodes whose length is within the allowed range."""
    return barcodes.filter(has_length("barcode", lengths))


def filter_alphabet(barcodes: DataFrame) -> DataFrame:
    """Keep barcodes that contain only A, C, G and T."""
    return barcodes.filter(is_plain_dna("barcode"))


def count_barcodes(barcodes: DataFrame) -> DataFrame:
    """Build a count table from a DataFrame with one row per read."""
    return barcodes.groupBy("sample_id", "barcode").agg(F.count("*").alias("n"))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep count-file lines with a non-empty barcode and at least one read."""
    return lines.filter("barcode != '' AND read_count > 0")


def aggregate_count_lines(lines: DataFrame) -> DataFrame:
    """Build a count table by summing valid count-file lines per sample and barcode."""
    return (
        filter_valid_lines(lines)
        .groupBy("sample_id", "barcode")
        .agg(F.sum("read_count").alias("n"))
    )


def barcode_stats(
    barcodes: DataFrame, lengths: LengthRange = LengthRange()
) -> DataFrame:
    """Compute length statistics per sample before (``extracted``) and after (``filtered``) the length filter."""
    length = F.length("barcode")
    stages = {
        "extracted": length,
        "filtered": F.when(has_length("barcode", lengths), length),
    }
    stats = [
        F.struct(F.lit(stage).alias("stage"), *length_aggregates(column))
        for stage, column in stages.items()
    ]
    return (
        barcodes.groupBy("sample_id")
        .agg(F.array(*stats).alias("stages"))
        .select("sample_id", F.inline("stages"))
    )


def add_frequency(
    counts: DataFrame, pseudocount: float = 0, scope: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Add the pseudocount to ``n``, then compute the ``total`` per scope and the relative frequency ``freq``.

    Totals are aggregated and joined back; a window would shuffle a whole sample into one partition.
    """
    counts = materialize(counts.withColumn("n", F.col("n") + pseudocount))
    totals = counts.groupBy(*scope).agg(F.sum("n").alias("total"))
    return join_by_size(counts, totals, scope).selectExpr(
        *counts.columns, "total", "n / total AS freq"
    )


def apply_cutoff(frequencies: DataFrame, cutoff: int) -> DataFrame:
    """Keep barcodes with at least ``cutoff`` reads. Frequencies remain relative to the unfiltered sample."""
    return frequencies.filter(F.col("n") >= cutoff)


def sweep_cutoffs(frequencies: DataFrame, cutoffs: int | Iterable[int]) -> DataFrame:
    """Explode each barcode into one row per ``cutoff`` that its count meets."""
    cutoff_col = F.explode(F.lit(list(normalise_cutoffs(cutoffs)))).alias("cutoff")
    return frequencies.select(cutoff_col, "*").filter("n >= cutoff")


def stack_cutoffs(frequencies: Mapping[int, DataFrame]) -> DataFrame:
    """Union the per-cutoff DataFrames, adding a leading ``cutoff`` column."""
    cutoff_dfs = [
        df.select(F.lit(cutoff).alias("cutoff"), "*")
        for cutoff, df in frequencies.items()
    ]
    return reduce(DataFrame.unionByName, cutoff_dfs)


def unique_barcodes(counts_by_cutoff: DataFrame) -> DataFrame:
    """Count the barcodes retained per sample and cutoff."""
    return counts_by_cutoff.groupBy("sample_id", "cutoff").agg(
        F.count("*").alias("num_uniq_bc")
    )


def count_spectrum(counts: DataFrame) -> DataFrame:
    """Count the ``barcodes`` per sample and read count ``n``.

    A sample of R reads has fewer than sqrt(2R) distinct counts, so its spectrum always fits in one partition.
    """
    return counts.groupBy("sample_id", "n").agg(F.count("*").alias("barcodes"))


def cutoff_survival(counts: DataFrame, cutoffs: int | Iterable[int]) -> DataFrame:
    """Count the barcodes and reads retained per sample and cutoff."""
    total = F.expr("sum(n * barcodes) OVER (PARTITION BY sample_id)")
    agg_exprs = (
        "sum(barcodes) AS num_uniq_bc",
        "sum(n * barcodes) AS reads_kept",
        "sum(n * barcodes) / max(total) AS share_kept",
    )
    spectrum_by_cutoff = sweep_cutoffs(
        count_spectrum(counts).withColumn("total", total), cutoffs
    )
    return spectrum_by_cutoff.groupBy("sample_id", "cutoff").agg(
        *map(F.expr, agg_exprs)
    )


def count_histogram(
    counts: DataFrame, bin_width: int = 10, scope: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Count barcodes and reads per ``scope`` group and read-count bin."""
    return counts.groupBy(
        *scope, F.expr(f"n div {bin_width:d} * {bin_width:d} AS bin_start")
    ).agg(F.count("*").alias("n_barcodes"), F.sum("n").alias("n_reads"))


def rank_barcodes(counts: DataFrame) -> DataFrame:
    """Add each barcode's ``abundance_rank`` within its sample and the ``cumulative_share`` of reads at that rank.

    A range-partitioned sort distributes each sample across partitions, and rows are numbered within each partition.
    Equal counts within a partition form a run; the window operates on these runs rather than on individual barcodes.
    """
    sorted_counts = counts.orderBy("sample_id", F.desc("n"), "barcode")
    with_row_ids = materialize(
        sorted_counts.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS row_id",
        )
    )
    run_keys = ["sample_id", "n", "slice"]
    cumulative_window = (
        "OVER (PARTITION BY sample_id ORDER BY first_id ROWS UNBOUNDED PRECEDING)"
    )
    runs = (
        with_row_ids.groupBy(run_keys)
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("barcodes"))
        .selectExpr(
            *run_keys,
            "first_id",
            f"sum(barcodes) {cumulative_window} - barcodes AS barcodes_before",
            f"sum(n * barcodes) {cumulative_window} - n * barcodes AS reads_before",
            "sum(n * barcodes) OVER (PARTITION BY sample_id) AS total",
        )
    )
    return join_by_size(with_row_ids, runs, run_keys).selectExpr(
        *counts.columns,
        "barcodes_before + (row_id - first_id + 1) AS abundance_rank",
        "(reads_before + n * (row_id - first_id + 1)) / total AS cumulative_share",
    )
