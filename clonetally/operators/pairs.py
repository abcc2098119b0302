"""Pair, repair, trim and merge the mates of paired-end reads."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import estimate_num_partitions
from clonetally.functions.mate_merge import merged_mates
from clonetally.functions.mate_overlap import (
    MATE_TEXTS,
    REPAIRED_COLUMNS,
    find_mate_overlap,
)
from clonetally.functions.quality import PASS, VALID, record_status
from clonetally.functions.structs import expand_struct
from clonetally.operators.records import filter_valid_records
from clonetally.params import MergeParams, QualityParams

MATES = (1, 2)
PAIR_KEY = ["sample_id", "record_no"]
# Maps wide-format column names, which take the mate number as a suffix, to their names in a single record.
MATE_COLUMNS = {
    "file": "file_path",
    "title": "title",
    "seq": "seq",
    "qual": "qual",
    "verdict": "verdict",
}
PAIR_COLUMNS = [f"{name}{mate}" for mate in MATES for name in MATE_COLUMNS]
PAIR_SCHEMA = "sample_id string, record_no bigint, " + ", ".join(
    f"{name} string" for name in PAIR_COLUMNS
)
PAIRS_PER_CHUNK = 2**17


def join_mates(
    records: DataFrame, columns: Sequence[str] = ("seq", "qual"), how: str = "inner"
) -> DataFrame:
    """Join mates on sample and record number, suffixing each of ``columns`` with 1 and 2.

    The join key is unique, so the shuffle is not skewed however large one sample is.
    """

    def select_mate(mate: int) -> DataFrame:
        renamed = [F.col(name).alias(f"{name}{mate}") for name in columns]
        return records.filter(F.col("mate") == mate).select(*PAIR_KEY, *renamed)

    return select_mate(1).join(select_mate(2), PAIR_KEY, how)


def pivot_mates(records: DataFrame) -> DataFrame:
    """Pivot to one row per sample and record number, with both mates' ``file``, ``title``, ``seq`` and ``qual``.

    A single shuffle range-partitions the data into one chunk of consecutive records per task. Partition size stays
    bounded as the table or a sample grows, and each partition holds long runs from few samples, ready to be written.
    """
    fields = {
        name: column for name, column in MATE_COLUMNS.items() if name != "verdict"
    }
    record_struct = F.struct(*fields.values())
    n_records = records.count()
    n_partitions = max(
        estimate_num_partitions(records.sparkSession, n_records),
        math.ceil(n_records / (len(MATES) * PAIRS_PER_CHUNK)),
    )
    return (
        records.repartitionByRange(n_partitions, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                F.max(F.when(F.col("mate") == mate, record_struct)).alias(f"mate{mate}")
                for mate in MATES
            )
        )
        .selectExpr(
            *PAIR_KEY,
            *(
                f"mate{mate}.{fields[name]} AS {name}{mate}"
                for mate in MATES
                for name in fields
            ),
        )
    )


def validate_mates(pairs: DataFrame) -> DataFrame:
    """Add each mate's validation ``verdict`` to wide-format pairs, or null if the mate is missing."""
    verdicts = {
        f"verdict{mate}": F.when(F.isnotnull(f"file{mate}"), record_status(str(mate)))
        for mate in MATES
    }
    return pairs.withColumns(verdicts).select(*PAIR_KEY, *PAIR_COLUMNS)


def mate_as_record(pairs: DataFrame, mate: int) -> DataFrame:
    """Rename one mate's wide-format columns to match the record schema. They are null if the mate is missing."""
    renames = {f"{name}{mate}": column for name, column in MATE_COLUMNS.items()}
    return pairs.withColumnsRenamed(renames).withColumn("mate", F.lit(mate))


def pair_counters(validated: DataFrame) -> DataFrame:
    """Count complete pairs, valid pairs, orphan mates and invalid records per sample in ``validate_mates`` output."""
    counters = (
        "count(verdict1, verdict2) AS n_pairs",
        f"count_if(verdict1 = '{VALID}' AND verdict2 = '{VALID}') AS sound_pairs",
        "count_if(verdict2 IS NULL) AS only_mate1",
        "count_if(verdict1 IS NULL) AS only_mate2",
        *(
            f"count_if(verdict{mate} != '{VALID}') AS unsound_mate{mate}"
            for mate in MATES
        ),
    )
    return validated.groupBy("sample_id").agg(*map(F.expr, counters))


def sound_pairs(records: DataFrame) -> DataFrame:
    """Return the pairs whose mates are both valid, with sequences in upper case."""
    return join_mates(filter_valid_records(records).withColumn("seq", F.upper("seq")))


def overlap_pairs(pairs: DataFrame, params: MergeParams = MergeParams()) -> DataFrame:
    """Find each pair's overlap, repair low-quality bases in it and trim adapter read-through.

    Replaces the four mate columns with their cleaned values. Adds ``mate_offset``, ``overlap_len``,
    ``mismatches`` and ``insert_size``, all null without an overlap, as well as ``repaired_bases`` and
    ``trimmed_bases``.
    """
    aligned = pairs.select("*", expand_struct(find_mate_overlap(params)))
    with_size = aligned.withColumn(
        "insert_size", F.expr("mate_offset + octet_length(seq2)")
    )
    exprs = {
        name: f"if(insert_size < octet_length({name}), left(coalesce({repaired}, {name}), insert_size), "
        f"coalesce({repaired}, {name}))"
        for name, repaired in zip(MATE_TEXTS, REPAIRED_COLUMNS)
    }
    exprs["repaired_bases"] = "coalesce(repaired_bases, 0)"
    exprs["trimmed_bases"] = " + ".join(
        f"greatest(octet_length(seq{mate}) - insert_size, 0)" for mate in (1, 2)
    )
    return with_size.withColumns(
        {name: F.expr(sql) for name, sql in exprs.items()}
    ).drop(*REPAIRED_COLUMNS)


def merge_pairs(
    pairs: DataFrame,
    params: MergeParams = MergeParams(),
    quality: QualityParams = QualityParams(),
    sum_cycles: bool = False,
) -> DataFrame:
    """Merge overlapping mates into one read (``seq`` and ``qual``) and add its quality ``verdict``.

    The read is cleaned mate 1, followed by the part of mate 2 that extends beyond it. The metrics from
    ``overlap_pairs`` are added. Pairs without an overlap are kept, with nulls, so that reports can count them.
    With ``sum_cycles``, the same pass computes the ``cycle_sums`` that ``merge_quality`` reports.
    """
    return pairs.select(
        "*", expand_struct(merged_mates(params, quality, sum_cycles))
    ).drop(*MATE_TEXTS)


def filter_passing_reads(merged: DataFrame) -> DataFrame:
    """Return the merged reads that pass the quality filter."""
    return merged.filter(F.col("verdict") == PASS)


def merge_counters(merged: DataFrame) -> DataFrame:
    """Count merge outcomes and trimmed and repaired bases per sample."""
    counters = (
        "count(*) AS n_pairs",
        "count_if(verdict IS NULL) AS unmerged",
        f"count_if(verdict = '{PASS}') AS passed",
        "count_if(verdict = 'too_short') AS too_short",
        "count_if(verdict = 'low_quality') AS low_quality",
        "count_if(verdict = 'too_many_n') AS too_many_n",
        "count_if(trimmed_bases > 0) AS trimmed_pairs",
        "sum(trimmed_bases) AS trimmed_bases",
        "sum(repaired_bases) AS repaired_bases",
    )
    return merged.groupBy("sample_id").agg(*map(F.expr, counters))


def insert_sizes(overlapped: DataFrame) -> DataFrame:
    """Count pairs per sample and insert size. The window runs over one row per size, not per pair."""
    grouped = overlapped.filter("insert_size IS NOT NULL").groupBy(
        "sample_id", "insert_size"
    )
    fraction = F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("sample_id"))
    return grouped.agg(F.count("*").alias("n_pairs")).withColumn("share", fraction)


def _with_read_id(records: DataFrame) -> DataFrame:
    """Add ``read_id``: the title's first word, without a trailing ``/1`` or ``/2``."""
    first_word = F.regexp_extract("title", r"\A[^ \t]*", 0)
    return records.withColumn("read_id", F.regexp_replace(first_word, r"/[12]\z", ""))


def find_pairing_errors(records: DataFrame) -> DataFrame:
    """Return one row per sample and record number, flagging missing mates and mismatched read IDs.

    ``fault`` is ``only_mate1``, ``only_mate2``, ``id_mismatch`` or null.
    """
    error_sql = """
        CASE WHEN mate2 IS NULL THEN 'only_mate1' WHEN mate1 IS NULL THEN 'only_mate2'
             WHEN (read_id1 = read_id2) IS NOT TRUE THEN 'id_mismatch' END AS fault
    """
    pairs = join_mates(_with_read_id(records), ["mate", "read_id"], "full")
    return pairs.selectExpr(*PAIR_KEY, error_sql, "read_id1", "read_id2")


def audit_pairs(records: DataFrame) -> DataFrame:
    """Count pairs, orphan mates, mismatched IDs and duplicate IDs for each sample with mate 2 records."""
    counters = (
        "count_if(fault IS NULL OR fault = 'id_mismatch') AS n_pairs",
        "count_if(fault = 'only_mate1') AS only_mate1",
        "count_if(fault = 'only_mate2') AS only_mate2",
        "count_if(fault = 'id_mismatch') AS id_mismatches",
    )
    audit = (
        find_pairing_errors(records).groupBy("sample_id").agg(*map(F.expr, counters))
    )
    id_counts = (
        _with_read_id(records.filter("mate = 1 AND title IS NOT NULL"))
        .groupBy("sample_id", "read_id")
        .count()
    )
    duplicates = (
        id_counts.filter("count > 1")
        .groupBy("sample_id")
        .agg(F.count("*").alias("repeated_ids"))
    )
    return (
        audit.filter("n_pairs + only_mate2 > 0")
        .join(duplicates, "sample_id", "left")
        .fillna({"repeated_ids": 0})
    )
