"""Correct sequencing errors by mapping erroneous barcodes to their true barcodes (centroids).

Barcodes are ranked by descending count, then by byte order. A barcode is *registered* if it has a parent
or at least ``min_centroid`` reads. Its parent is the highest-ranked registered neighbour that outranks it, provided
its own count is consistent with a Poisson error model of that neighbour's count. Each barcode is classified as

* ``centroid`` if it is registered and has no parent;
* ``corrected`` to its root ancestor if both its depth and its edit distance from the root are within
  ``max_edits``, and ``excluded_error`` otherwise;
* ``excluded_low_count`` if it is not registered.

Correction has three steps, none of which needs a whole sample in one partition: ``neighbours`` finds each barcode's
most abundant neighbour, ``parents`` assigns parents, and ``forest`` resolves the roots.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.execution import look_up, materialize
from clonetally.functions.dna import has_length
from clonetally.functions.structs import expand_struct
from clonetally.operators.counts import PER_SAMPLE, count_barcodes, filter_by_length
from clonetally.operators.forest import resolve_roots
from clonetally.operators.neighbours import most_abundant_neighbours
from clonetally.operators.parents import assign_parents
from clonetally.params import CorrectionParams, LengthRange

CENTROID = "centroid"
CORRECTED = "corrected"
EXCLUDED_ERROR = "excluded_error"
EXCLUDED_LOW_COUNT = "excluded_low_count"


def classify_barcodes(
    nodes: DataFrame, max_edits: Column | int, edit_bound: int
) -> DataFrame:
    """Add ``status`` and ``centroid``. ``edit_bound`` is the maximum value of ``max_edits``."""
    # Each parent edge spans at most two edits, so short chains can skip the edit distance check.
    status = f"""
        CASE WHEN depth = 0 THEN if(n >= min_centroid, '{CENTROID}', '{EXCLUDED_LOW_COUNT}')
             WHEN 2 * depth <= max_edits THEN '{CORRECTED}'
             WHEN depth <= max_edits AND levenshtein(root, barcode, {edit_bound:d}) BETWEEN 0 AND max_edits
                  THEN '{CORRECTED}'
             ELSE '{EXCLUDED_ERROR}' END AS status
    """
    centroid = f"if(status IN ('{CENTROID}', '{CORRECTED}'), root, NULL) AS centroid"
    with_max_edits = nodes.withColumn("max_edits", F.lit(max_edits))
    return with_max_edits.select(
        "*", expand_struct(F.struct(F.expr(status)))
    ).selectExpr("*", centroid)


def _build_error_forest(
    counts: DataFrame, scope: Sequence[str], min_centroid: Column, error_rate: Column
) -> DataFrame:
    nodes = most_abundant_neighbours(counts, scope, rare_below=min_centroid)
    return assign_parents(
        nodes.withColumns({"min_centroid": min_centroid, "error_rate": error_rate}),
        scope,
    )


def correct_barcodes(
    counts: DataFrame,
    params: CorrectionParams = CorrectionParams(),
    scope: Sequence[str] = PER_SAMPLE,
) -> DataFrame:
    """Return the count table with each barcode's ``status`` and ``centroid`` (null if excluded)."""
    forest = _build_error_forest(
        counts, scope, F.lit(params.min_centroid), F.lit(params.error_rate)
    )
    classified = classify_barcodes(
        resolve_roots(forest, scope, params.max_edits),
        params.max_edits,
        params.max_edits,
    )
    return classified.select(*scope, "barcode", "n", "status", "centroid")


def trace_corrections(
    counts: DataFrame,
    params: CorrectionParams = CorrectionParams(),
    scope: Sequence[str] = PER_SAMPLE,
) -> DataFrame:
    """Like ``correct_barcodes``, but also return each barcode's ``parent`` and full ``depth`` from the root."""
    forest = _build_error_forest(
        counts, scope, F.lit(params.min_centroid), F.lit(params.error_rate)
    )
    classified = classify_barcodes(
        resolve_roots(forest, scope), params.max_edits, params.max_edits
    )
    depth = "if(depth > 0 OR n >= min_centroid, depth, NULL) AS depth"
    return classified.selectExpr(
        *scope, "barcode", "n", "status", "parent", depth, "centroid"
    )


def correct_by_group(
    counts: DataFrame, group_col: str, params: Mapping[str, CorrectionParams]
) -> DataFrame:
    """Correct barcodes in a single job, using separate parameters for each value of ``group_col``."""

    def get_param(name: str) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(group_col) == key, getattr(value, name))
                for key, value in params.items()
            ]
        )

    edit_bound = max(value.max_edits for value in params.values())
    forest = _build_error_forest(
        counts, [group_col], get_param("min_centroid"), get_param("error_rate")
    )
    classified = classify_barcodes(
        resolve_roots(forest, [group_col], edit_bound),
        get_param("max_edits"),
        edit_bound,
    )
    return classified.select(group_col, "barcode", "n", "status", "centroid")


def sweep_corrections(
    counts: DataFrame,
    min_centroids: Sequence[int],
    edit_limits: Sequence[int],
    error_rates: Iterable[float],
) -> DataFrame:
    """Correct barcodes for every combination of ``min_centroid``, ``max_edits`` and ``error_rate``.

    The neighbour search runs once, and each forest is reused across all edit limits.
    """
    param_grid = [
        F.struct(
            F.lit(min_centroid).alias("min_centroid"),
            F.lit(float(error_rate)).alias("error_rate"),
        )
        for min_centroid, error_rate in product(set(min_centroids), set(error_rates))
    ]
    scope = [*PER_SAMPLE, "min_centroid", "error_rate"]
    nodes = most_abundant_neighbours(counts, rare_below=max(min_centroids)).select(
        "*", F.inline(F.array(*param_grid))
    )
    resolved = resolve_roots(assign_parents(nodes, scope), scope, max(edit_limits))
    classified = classify_barcodes(
        resolved, F.explode(F.lit(sorted(set(edit_limits)))), max(edit_limits)
    )
    return classified.select(*scope, "max_edits", "barcode", "n", "status", "centroid")


def split_by_status(corrections: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split corrections into usable barcodes, low-count exclusions and error exclusions."""
    status = F.col("status")
    return (
        corrections.filter(status.isin(CENTROID, CORRECTED)),
        corrections.filter(status == EXCLUDED_LOW_COUNT),
        corrections.filter(status == EXCLUDED_ERROR),
    )


def corrected_counts(
    corrections: DataFrame, scope: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Return a count table of centroids, including the reads of the barcodes corrected to them."""
    assigned = corrections.filter("centroid IS NOT NULL")
    return assigned.groupBy(*scope, F.col("centroid").alias("barcode")).agg(
        F.sum("n").alias("n")
    )


def counts_with_low_abundance(
    corrections: DataFrame, scope: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Return corrected counts plus the low-abundance barcodes with no parent, flagged as ``low_count``."""
    retained = corrections.filter(F.col("status") != EXCLUDED_ERROR).selectExpr(
        *scope,
        "coalesce(centroid, barcode) AS barcode",
        "n",
        "centroid IS NULL AS low_count",
    )
    return retained.groupBy(*scope, "barcode").agg(
        F.sum("n").alias("n"), F.bool_or("low_count").alias("low_count")
    )


def status_counters(rows: str = "1") -> list[Column]:
    """Build aggregate expressions that count barcodes and reads by status.

    ``rows`` is a SQL expression for how many times a corrected or excluded barcode counts; a centroid counts once.
    """

    def sum_by_status(value_expr: str, *statuses: str) -> str:
        return f"sum(if(status IN ({', '.join(map(repr, statuses))}), {value_expr}, 0))"

    counters = {
        "n_true_bcs": sum_by_status("1", CENTROID),
        "n_corrected": sum_by_status(rows, CORRECTED),
        "reads_used": sum_by_status("n", CENTROID, CORRECTED),
        "reads_true_bcs": sum_by_status("n", CENTROID),
        "reads_corrected": sum_by_status("n", CORRECTED),
        "n_excluded_low_count": sum_by_status(rows, EXCLUDED_LOW_COUNT),
        "reads_excluded_low_count": sum_by_status("n", EXCLUDED_LOW_COUNT),
        "n_excluded_error": sum_by_status(rows, EXCLUDED_ERROR),
        "reads_excluded_error": sum_by_status("n", EXCLUDED_ERROR),
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in counters.items()]


def correction_counters(
    corrections: DataFrame, scope: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Compute the eleven correction summary counters for each ``scope`` group."""
    return corrections.groupBy(*scope).agg(
        F.count("*").alias("n_unique"), F.sum("n").alias("n_reads"), *status_counters()
    )


def apply_corrections(
    rows: DataFrame, corrections: DataFrame, scope: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Join ``status`` and ``centroid`` onto the source rows of the corrected counts; unmatched rows get nulls."""
    lookup_table = corrections.selectExpr(
        *scope, "barcode", "n AS weight", "status", "centroid"
    )
    return look_up(rows, lookup_table, ["barcode", *scope], "weight").select(
        *rows.columns, "status", "centroid"
    )


def correct_calls(
    calls: DataFrame,
    params: CorrectionParams = CorrectionParams(),
    lengths: LengthRange = LengthRange(),
) -> DataFrame:
    """Count and correct per-read barcode calls, then add ``status`` and ``centroid`` to each read.

    Reads without a valid-length barcode get nulls. They bypass the join to avoid skew, since most share a join key.
    """
    calls = materialize(calls)
    valid_calls = filter_by_length(calls, lengths)
    invalid_calls = calls.filter(
        ~has_length("barcode", lengths) | F.col("barcode").isNull()
    )
    classified = apply_corrections(
        valid_calls, correct_barcodes(count_barcodes(valid_calls), params)
    )
    return classified.unionByName(invalid_calls, allowMissingColumns=True)
