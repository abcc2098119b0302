"""Validate a sample sheet (``sample_id``, ``r1``, ``r2``, ``construct``) and join it to reads."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clonetally.execution import broadcast_if_small
from clonetally.operators.constructs import STATUS_OK, search_templates
from clonetally.operators.records import filter_valid_records

HAS_ID = "coalesce(sample_id, '') != ''"
MAX_LISTED_IN_ERROR = 20


class MissingReadFiles(FileNotFoundError):
    """Raised when the sample sheet references read files that do not exist."""


class UnusableInput(ValueError):
    """Raised when a strict run has invalid samples. ``faults`` holds all of their validation errors."""

    def __init__(self, faults: DataFrame, n_faults: int):
        self.faults = faults
        lines = map(
            describe_fault,
            faults.orderBy("sample_id", "fault").take(MAX_LISTED_IN_ERROR),
        )
        super().__init__(
            "\n".join(
                [f"the run was not started; faults in its input: {n_faults}", *lines]
            )
        )


def describe_fault(fault: Row) -> str:
    """Format a ``sample_faults`` row as a one-line message."""
    return f"{fault.sample_id}: {fault.fault} {fault.file_name!r}" + (
        f" ({fault.reason})" if fault.reason else ""
    )


def list_read_files(records: DataFrame) -> DataFrame:
    """Return the distinct source files of a read table: ``sample_id``, ``mate`` and ``file_path``."""
    return records.select("sample_id", "mate", "file_path").distinct()


def rows_without_id(sheet: DataFrame) -> DataFrame:
    """Return the sheet rows that are unusable because ``sample_id`` is null or empty."""
    return sheet.filter(f"NOT ({HAS_ID})")


def _validate_constructs(constructs: DataFrame) -> DataFrame:
    """Return each construct's flanks, its status as ``condition``, and any decoder error as ``reason``."""
    reason = (
        F.col("fault") if "fault" in constructs.columns else F.lit(None).cast("string")
    )
    templates = search_templates(
        constructs.withColumn("reason", reason), carried=["seq", "reason"]
    )
    condition_sql = "if(seq IS NULL OR reason IS NOT NULL, 'unreadable_construct', status) AS condition"
    return templates.selectExpr("construct", "up", "dn", condition_sql, "reason")


def check_samples(
    sheet: DataFrame, constructs: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per sample with its sheet entry, its flanks ``up`` and ``dn``, and a validation ``status``.

    The status is the first match among ``conflict`` (conflicting rows), ``missing_r1``,
    ``bad_construct``, ``single`` (no r2 specified), ``missing_r2`` and ``paired``. A single-end run ignores r2,
    so ``single_end_ok`` is true for the last three.
    """
    flanks = _validate_constructs(constructs)
    files = files.selectExpr("sample_id AS owner", "mate", "file_path")
    join_condition = F.expr(
        "sample_id = owner AND (mate = 1 AND file_path = r1 OR mate = 2 AND file_path = r2)"
    )
    entry = F.struct("r1", "r2", "construct", "up", "dn", "condition", "reason")
    samples = (
        sheet.filter(HAS_ID)
        .join(flanks, "construct", "left")
        .join(files, join_condition, "left")
        .groupBy("sample_id")
        .agg(
            F.when(F.min(entry) == F.max(entry), F.min(entry)).alias("entry"),
            F.expr("bool_or(mate <=> 1) AS has_r1"),
            F.expr("bool_or(mate <=> 2) AS has_r2"),
        )
    )
    status_sql = """
        CASE WHEN entry IS NULL THEN 'conflict' WHEN NOT has_r1 THEN 'missing_r1'
             WHEN entry.up IS NULL THEN 'bad_construct' WHEN coalesce(entry.r2, '') = '' THEN 'single'
             WHEN NOT has_r2 THEN 'missing_r2' ELSE 'paired' END
    """
    single_end_ok_sql = "status IN ('single', 'missing_r2', 'paired') AS single_end_ok"
    checked = samples.withColumn("status", F.expr(status_sql))
    return checked.selectExpr(
        "sample_id", "status", single_end_ok_sql, "entry.*", "has_r1", "has_r2"
    )


def sample_faults(checked: DataFrame, paired: bool) -> DataFrame:
    """Return one row per ``fault`` that excludes a sample from a run, with its ``file_name`` and any ``reason``.

    A sample with conflicting sheet rows reports only ``conflict``. Others may report ``missing_r1``, ``missing_r2``
    (paired runs), and one of ``missing_construct``, ``unreadable_construct``, ``too_few_flanks`` and ``bad_flank``.
    """
    faults_sql = f"""
        stack(4,
            status = 'conflict', 'conflict', NULL, NULL,
            NOT has_r1, 'missing_r1', r1, NULL,
            NOT has_r2 AND {paired}, 'missing_r2', r2, NULL,
            NOT condition <=> '{STATUS_OK}', coalesce(condition, 'missing_construct'), construct, reason
        ) AS (applies, fault, file_name, detail)
    """
    return (
        checked.selectExpr("sample_id", "status", faults_sql)
        .filter("applies AND (status != 'conflict' OR fault = status)")
        .selectExpr("sample_id", "fault", "file_name", "detail AS reason")
    )


def can_run(paired: bool) -> Column:
    """Return a predicate for checked samples that are valid for a paired-end or single-end run."""
    return F.col("status") == "paired" if paired else F.col("single_end_ok")


def rejected_samples(sheet: DataFrame, checked: DataFrame, paired: bool) -> DataFrame:
    """Return the rejected samples with their status, including sheet rows without an ID (status ``no_id``)."""
    columns = ["sample_id", "status", "r1", "r2", "construct"]
    missing_id_rows = rows_without_id(sheet).withColumn("status", F.lit("no_id"))
    return (
        checked.filter(~can_run(paired))
        .select(columns)
        .unionByName(missing_id_rows.select(columns))
    )


def require_read_files(sheet: DataFrame, files: DataFrame, paired: bool) -> None:
    """Raise ``MissingReadFiles`` if a sample's r1 file or, in a paired run, a specified r2 file is missing."""
    listed_files = sheet.filter(HAS_ID).selectExpr(
        "sample_id", "stack(2, 1, r1, 2, r2) AS (mate, file_path)"
    )
    required_files = listed_files.filter(
        "mate = 1 OR file_path != ''" if paired else "mate = 1"
    )
    missing_files = required_files.join(
        files, ["sample_id", "mate", "file_path"], "left_anti"
    ).distinct()
    examples = missing_files.orderBy("sample_id", "mate").take(MAX_LISTED_IN_ERROR)
    if examples:
        details = ", ".join(
            f"{row.sample_id} r{row.mate} {row.file_path!r}" for row in examples
        )
        raise MissingReadFiles(f"read files are missing, among them: {details}")


def sample_flanks(samples: DataFrame) -> DataFrame:
    """Return a reusable lookup table of each checked sample's ``up`` and ``dn`` flanks, broadcast if small."""
    return broadcast_if_small(samples.select("sample_id", "up", "dn"))


def attach_flanks(reads: DataFrame, samples: DataFrame) -> DataFrame:
    """Inner-join reads to their sample's flanks, broadcasting a small lookup table to avoid shuffling the reads."""
    return reads.join(sample_flanks(samples), "sample_id")


def prepare_single_end_reads(records: DataFrame) -> DataFrame:
    """Return the valid mate 1 records with upper-case sequences, as input for a single-end search."""
    return filter_valid_records(records.filter("mate = 1")).withColumn(
        "seq", F.upper("seq")
    )


def drop_empty_samples(samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Keep only the samples that have at least one barcode."""
    return samples.join(counts.select("sample_id").distinct(), "sample_id", "left_semi")
