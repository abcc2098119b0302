"""Validation, cleaning and statistics for individual read records.

A record has ``sample_id``, ``mate``, ``record_no``, ``file_path``, ``title``, ``seq`` and ``qual``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.functions.dna import BASES
from clonetally.functions.letters import to_char_matrix, group_by_length, text_lengths
from clonetally.functions.quality import (
    PASS,
    PHRED_OFFSET,
    VALID,
    count_low_quality_bases,
    count_chars,
    quality_status,
    record_status,
)
from clonetally.params import QualityParams

BASE_COUNT_COLUMNS = [f"n_{base.lower()}" for base in BASES]


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``verdict``: ``sound``, ``missing``, ``unequal_length`` or ``bad_character``."""
    return records.withColumn("verdict", record_status())


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records whose bases and qualities are present, of equal length and printable ASCII."""
    return records.filter(record_status() == VALID)


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their ``verdict``."""
    return validate_records(records).filter(F.col("verdict") != VALID)


def validate_records_compact(records: DataFrame) -> DataFrame:
    """Return each record's key and ``verdict``. To limit storage, only invalid records are kept, as ``unsound``."""
    invalid_record = F.when(F.col("verdict") != VALID, F.struct("*")).alias("unsound")
    return validate_records(records).select(
        "sample_id", "mate", "record_no", "verdict", invalid_record
    )


def verdict_counts(validated: DataFrame) -> DataFrame:
    """Return the record count and first record number per read file and verdict."""
    return validated.groupBy("sample_id", "mate", "verdict").agg(
        F.count("*").alias("n_records"), F.min("record_no").alias("first_record_no")
    )


def length_aggregates(length: Column) -> list[Column]:
    """Build count, sum, minimum, mean and maximum aggregates of the non-null lengths; all 0 if there are none."""
    agg_funcs = {"sum_len": F.sum, "min_len": F.min, "avg_len": F.avg, "max_len": F.max}
    aggregates = [
        F.coalesce(agg_func(length), F.lit(0)).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    return [F.count(length).alias("num_seqs"), *aggregates]


def read_stats(reads: DataFrame, length: Column | None = None) -> DataFrame:
    """Compute the record count and length statistics of each read file."""
    length = F.length("seq") if length is None else length
    return reads.groupBy("sample_id", "mate", "file_path").agg(
        *length_aggregates(length)
    )


def trim_poly_g(reads: DataFrame, min_run: int = 10) -> DataFrame:
    """Trim poly-G tails of at least ``min_run`` bases, which two-colour sequencers report when there is no signal."""
    run_length = "length(seq) - length(trim(TRAILING 'Gg' FROM seq))"
    new_length = F.length("seq") - F.col("trimmed_bases")
    annotated = reads.withColumn(
        "trimmed_bases", F.expr(f"if({run_length} >= {min_run:d}, {run_length}, 0)")
    )
    return annotated.withColumns(
        {"seq": F.left("seq", new_length), "qual": F.left("qual", new_length)}
    )


def add_quality_verdict(
    reads: DataFrame, params: QualityParams = QualityParams()
) -> DataFrame:
    """Add ``verdict``: ``pass``, ``too_short``, ``low_quality`` or ``too_many_n``."""
    return reads.withColumn("verdict", quality_status(params))


def filter_by_quality(
    reads: DataFrame, params: QualityParams = QualityParams()
) -> DataFrame:
    """Drop short, low-quality and N-rich reads."""
    return reads.filter(quality_status(params) == PASS)


def base_yield(reads: DataFrame, *group_columns: str) -> DataFrame:
    """Compute read and base counts and the Q20, Q30 and GC rates per group of valid reads."""
    totals = reads.groupBy(*group_columns).agg(
        F.count("*").alias("n_reads"),
        F.sum(F.octet_length("seq")).alias("n_bases"),
        F.sum(count_low_quality_bases(20)).alias("below_q20"),
        F.sum(count_low_quality_bases(30)).alias("below_q30"),
        F.sum(count_chars("seq", "GCgc")).alias("gc"),
    )
    return totals.selectExpr(
        *group_columns,
        "n_reads",
        "n_bases",
        "try_divide(n_bases - below_q20, n_bases) AS q20_rate",
        "try_divide(n_bases - below_q30, n_bases) AS q30_rate",
        "try_divide(gc, n_bases) AS gc_rate",
    )


def _cycle_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch of reads by cycle, to avoid exploding to one Spark row per base."""
    for batch in batches:
        lengths = text_lengths(batch["seq"])
        sample_idx, mate_idx = (
            pc.dictionary_encode(batch[name]).indices.to_numpy()
            for name in ("sample_id", "mate")
        )
        for row_indices in group_by_length(
            lengths, sample_idx.astype(np.int64) * len(batch) + mate_idx
        ):
            reads, width = batch.take(row_indices), lengths[row_indices].max()
            bases, qualities = to_char_matrix(reads["seq"], width), to_char_matrix(
                reads["qual"], width
            )
            matrices = {"n_bases": bases > 0, "quality_codes": qualities}
            matrices |= {
                name: bases == ord(base)
                for name, base in zip(BASE_COUNT_COLUMNS, BASES)
            }
            yield pa.record_batch(
                {
                    name: pa.repeat(reads[name][0], width)
                    for name in ("sample_id", "mate")
                }
                | {"cycle_no": np.arange(1, width + 1, dtype=np.int32)}
                | {
                    name: matrix.sum(axis=0, dtype=np.int32)
                    for name, matrix in matrices.items()
                }
            )


def cycle_profile(reads: DataFrame) -> DataFrame:
    """Compute the mean quality and base composition of valid reads per sample, mate and sequencing cycle."""
    sum_columns = ["n_bases", "quality_codes", *BASE_COUNT_COLUMNS]
    schema = "sample_id string, mate int, cycle_no int, " + ", ".join(
        f"{name} int" for name in sum_columns
    )
    return (
        reads.selectExpr("sample_id", "int(mate) AS mate", "upper(seq) AS seq", "qual")
        .mapInArrow(_cycle_sums, schema)
        .groupBy("sample_id", "mate", "cycle_no")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .selectExpr(
            "sample_id",
            "mate",
            "cycle_no",
            "n_bases",
            f"(quality_codes - {PHRED_OFFSET} * n_bases) / n_bases AS mean_quality",
            *BASE_COUNT_COLUMNS,
            f"n_bases - ({' + '.join(BASE_COUNT_COLUMNS)}) AS n_other",
        )
    )
