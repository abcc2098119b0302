"""Read single or paired four-line FASTQ files of any size without copying or shuffling the sequence data.

Record boundaries cannot be found from a byte range alone: its line number is unknown, and a quality line may look like
a header. Large files are therefore indexed first by counting line feeds in place. Each index entry (*mark*) is a byte
offset with a known line number. The index is used to divide files into record-aligned splits and to locate the same
records in the mate file. ``sequence_source`` then reads each split.

This works for uncompressed files and for BGZF, which is indexed at block starts. Other gzip files are not splittable,
so each forms a single split with its mate; if that split exceeds one core's share of the input, its records are
repartitioned immediately after reading.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import new_scratch_path
from clonetally.params import require
from clonetally.sources import block_gzip
from clonetally.sources.filesystem import Folder, resolve_arrow_path
from clonetally.sources.sequence_source import MATE_COLUMNS, register_sequence_source

FILE_COLUMNS = ("sample_id", "file_path", "address", "size")
OFFSETS_PER_SPLIT = 8
MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Estimated gzip compression ratio for reads, and the cost of opening a file in equivalent bytes read.
COMPRESSION_RATIO = 4
OPEN_COST_BYTES = 64 * 1024
EXPANSION_FACTOR_SQL = f"if(endswith(address, '.gz'), {COMPRESSION_RATIO}, 1)"
UNCOMPRESSED_BYTES_SQL = f"size * {EXPANSION_FACTOR_SQL}"
LINE_COUNT_COLUMNS = ("counted_from", "first_byte", "line_feeds")


def _max_split_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes``."""
    size = (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
    )


def _count_line_feeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append ``LINE_COUNT_COLUMNS`` for the ``step`` bytes before each index entry; null for unsplittable gzip."""

    def count_range(entry: dict) -> tuple[int | None, ...]:
        (fs, path), end = (
            resolve_arrow_path(entry["address"]),
            entry["mark_no"] * entry["step"],
        )
        start = end - entry["step"]
        with fs.open_input_file(path) as file:
            if path.endswith(".gz"):
                return block_gzip.count_line_feeds(file, start, end) or (None,) * len(
                    LINE_COUNT_COLUMNS
                )
            return start, end, file.read_at(entry["step"], start).count(b"\n")

    for batch in filter(len, batches):
        count_arrays = [
            pa.array(column, pa.int64())
            for column in zip(*map(count_range, batch.to_pylist()))
        ]
        yield pa.record_batch(
            [*batch.columns, *count_arrays], [*batch.schema.names, *LINE_COUNT_COLUMNS]
        )


def _build_line_index(files_df: DataFrame, step: int) -> DataFrame:
    """Compute ``lines_before`` at each file's start and, in large units, about every ``step`` uncompressed bytes.

    If its counted ranges are not contiguous, a unit is unsplittable (``is_solid``) and only file starts are indexed.
    """
    ranges_df = (
        files_df.selectExpr(
            "*", f"greatest({step}L div {EXPANSION_FACTOR_SQL}, 1) AS step"
        )
        .filter(f"n_bytes > {step * OFFSETS_PER_SPLIT} AND size > step")
        .selectExpr("*", "explode(sequence(1L, (size - 1) div step)) AS mark_no")
        .repartition(
            int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "address",
            "mark_no",
        )
    )
    schema = ", ".join(
        [
            ranges_df.schema.toNullable().toDDL(),
            *(f"{name} bigint" for name in LINE_COUNT_COLUMNS),
        ]
    )
    file_window = "OVER (PARTITION BY unit, side ORDER BY mark_no)"
    line_counts_df = ranges_df.mapInArrow(_count_line_feeds, schema).selectExpr(
        *files_df.columns,
        "mark_no",
        "first_byte",
        f"sum(line_feeds) {file_window} AS lines_before",
        f"(counted_from = lag(first_byte, 1, 0L) {file_window}) IS TRUE AS takes_over",
    )
    return (
        files_df.selectExpr(
            "*",
            "0L AS mark_no",
            "0L AS first_byte",
            "0L AS lines_before",
            "true AS takes_over",
        )
        .union(line_counts_df)
        .selectExpr(
            "*", "NOT bool_and(takes_over) OVER (PARTITION BY unit) AS is_solid"
        )
        .filter("mark_no = 0 OR NOT is_solid")
    )


def _plan_splits(
    files_df: DataFrame, sides: Sequence[int], split_bytes: int, bytes_per_core: int
) -> DataFrame:
    """Split each ``unit`` (files read together) at the first complete record in each byte range of side 1."""
    step = max(1, split_bytes // OFFSETS_PER_SPLIT)
    unit_window = "OVER (PARTITION BY unit)"
    sized_df = files_df.selectExpr(
        "*", f"sum({UNCOMPRESSED_BYTES_SQL}) {unit_window} AS n_bytes"
    )
    is_split_start = (
        f"mark_no = 0 OR side = 1 AND mark_no % {OFFSETS_PER_SPLIT // len(sides)} = 0"
    )
    # An index entry covers lines guaranteed to start after it, and sorts before a split boundary on the first of them.
    events_sql = f"""
        stack(2, if(first_byte = 0, 0, lines_before + 1), false,
                 if({is_split_start}, if(first_byte = 0, 0, lines_before div 4 * 4 + 4), NULL), true) AS (line, is_cut)
    """
    entry_sql = "struct(address, file_path, first_byte, lines_before)"
    running_window = "OVER (PARTITION BY unit ORDER BY line, is_cut, first_byte ROWS UNBOUNDED PRECEDING)"
    latest_entries_sql = ", ".join(
        f"last(if(side = {side} AND NOT is_cut, {entry_sql}, NULL), true) {running_window}"
        for side in sides
    )
    position_template = "struct(m.address AS address, m.file_path AS file_path, m.first_byte AS first_byte, {} AS lines_to_skip)"
    return (
        _build_line_index(sized_df, step)
        .selectExpr("*", events_sql)
        .filter("line IS NOT NULL")
        .selectExpr(
            "*",
            f"array({latest_entries_sql}) AS marks",
            "line div 4 + 1 AS first_record",
        )
        .filter("is_cut")
        .selectExpr(
            "*",
            "lead(first_record) OVER (PARTITION BY unit ORDER BY line) AS next_record",
        )
        .filter("NOT first_record <=> next_record")
        .selectExpr(
            f"2 * lane + int(is_solid AND n_bytes > {bytes_per_core}) AS scan",
            "sample_id",
            "first_record",
            "next_record",
            f"n_bytes div count(*) {unit_window} + {OPEN_COST_BYTES} AS n_bytes",
            f"transform(marks, m -> if(m IS NULL, NULL, {position_template.format('line - m.lines_before')})) AS places",
        )
    )


def _scan(
    files: DataFrame,
    sides: Sequence[int],
    file_format: str = "fastq",
    whole_files: bool = False,
) -> DataFrame:
    """Read ``lane``, ``sample_id``, ``record_no`` and each side's ``MATE_COLUMNS``. A ``lane`` filter prunes files."""
    spark = files.sparkSession
    observation = Observation()
    plan_path = new_scratch_path(files.sparkSession, "stretches")
    split_bytes = bytes_per_core = 2**62
    if not whole_files:
        is_unique, total_bytes = files.selectExpr(
            "count(*) = count(DISTINCT unit, side)", f"sum({UNCOMPRESSED_BYTES_SQL})"
        ).first()
        require(is_unique, "a sample can have only one file for each mate")
        avg_bytes_per_core = (total_bytes or 0) // spark.sparkContext.defaultParallelism
        split_bytes = min(
            _max_split_bytes(spark), max(avg_bytes_per_core, MIN_SPLIT_BYTES)
        )
        bytes_per_core = max(avg_bytes_per_core, split_bytes)
    splits_df = _plan_splits(files, sides, split_bytes, bytes_per_core)
    splits_df.observe(
        observation,
        F.collect_set("scan").alias("scans"),
        F.sum("n_bytes").alias("size"),
    ).write.parquet(plan_path)

    mate_fields = ", ".join(
        f"{name}{side} string" for side in sides for name in MATE_COLUMNS
    )
    schema = f"sample_id string, record_no bigint, {mate_fields}"
    task_bytes = min(
        _max_split_bytes(spark),
        (observation.get["size"] or 0) // spark.sparkContext.defaultParallelism + 1,
    )
    reader = spark.read.format(register_sequence_source(spark)).schema(schema)
    reader = reader.options(
        kind=file_format, plan=Folder(spark, plan_path).uri, split_bytes=task_bytes
    )
    scan_dfs = [spark.createDataFrame([], f"{schema}, lane int").limit(0)]
    for scan_id in observation.get["scans"]:
        (lane, is_oversized), records_df = divmod(scan_id, 2), reader.load(scan=scan_id)
        records_df = (
            records_df.repartition("sample_id", "record_no")
            if is_oversized
            else records_df
        )
        scan_dfs.append(records_df.withColumn("lane", F.lit(lane)))
    return reduce(DataFrame.union, scan_dfs)


def read_fastq(files: DataFrame) -> DataFrame:
    """Read FASTQ records from the files listed by ``sample_sheet.find_read_files``.

    ``record_no`` is the position in the file. A truncated record, a bad separator or invalid UTF-8 fails the job.
    """
    units_df = files.selectExpr(
        *FILE_COLUMNS, "struct(sample_id, mate) AS unit", "mate AS lane", "1 AS side"
    )
    record_columns = [f"{name}1 AS {name}" for name in ("title", "seq", "qual")]
    return _scan(units_df, [1]).selectExpr(
        "sample_id", "lane AS mate", "record_no", "file1 AS file_path", *record_columns
    )


def read_fastq_pairs(files: DataFrame) -> DataFrame:
    """Like ``read_fastq``, but with one row per pair. A mate's columns are null if its file is missing or exhausted."""
    units_df = files.selectExpr(
        *FILE_COLUMNS, "sample_id AS unit", "0 AS lane", "mate AS side"
    )
    return _scan(units_df, [1, 2]).drop("lane")


def read_sequence_parts(parts_df: DataFrame, file_format: str) -> DataFrame:
    """Read ``sample_id``, ``name``, ``seq`` and ``qual`` from part files, given their ``address`` and ``size``."""
    units_df = parts_df.selectExpr(
        "*", "address AS file_path", "address AS unit", "0 AS lane", "1 AS side"
    )
    records_df = _scan(units_df, [1], file_format, whole_files=True)
    return records_df.selectExpr(
        "sample_id", "substr(title1, 2) AS name", "seq1 AS seq", "qual1 AS qual"
    )
