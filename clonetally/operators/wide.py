"""Barcode error correction for wide tables with multiple barcode and count columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from clonetally.execution import look_up, materialize
from clonetally.operators.correction import (
    EXCLUDED_ERROR,
    EXCLUDED_LOW_COUNT,
    correct_by_group,
    status_counters,
)
from clonetally.operators.counts import filter_alphabet
from clonetally.params import CorrectionParams, require

# Placeholders written to a corrected column for barcodes that have no centroid.
EXCLUDED_LABELS = {
    EXCLUDED_ERROR: "excluded error",
    EXCLUDED_LOW_COUNT: "excluded low count",
}


def column_named(name: str) -> Column:
    """Return a backtick-quoted column reference, since user-supplied names may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _corrected_name(name: str) -> str:
    return f"{name}_corrected"


@dataclass(frozen=True)
class WideCorrection:
    """A table and the corrections for its barcode columns, from which the outputs are derived.

    ``values`` has one row per corrected column and distinct value, with its ``status`` and ``centroid``.
    """

    rows: DataFrame
    values: DataFrame
    barcode_columns: Sequence[str]
    count_columns: Sequence[str]
    params: Mapping[str, CorrectionParams]
    plain_bases_only: bool

    def audit(self) -> DataFrame:
        """Return every row with its original barcodes and ``<column>_corrected``, which is null if filtered out."""
        labels = [
            F.when(F.col("status") == status, label)
            for status, label in EXCLUDED_LABELS.items()
        ]
        input_columns = [*self.barcode_columns, *self.count_columns]
        # Join on temporary aliases, because user-supplied column names are arbitrary.
        aliases = {name: f"column{i}" for i, name in enumerate(input_columns)}
        audit = self.rows.toDF(*aliases.values())
        for name in self.params:
            aliases[_corrected_name(name)] = _corrected_name(aliases[name])
            lookup = self.values.filter(F.col("column_name") == name)
            lookup = lookup.select("barcode", F.coalesce("centroid", *labels), "n_rows")
            lookup = lookup.toDF(
                aliases[name], aliases[_corrected_name(name)], "n_rows"
            )
            audit = look_up(audit, lookup, [aliases[name]], weight="n_rows")
        output_columns = [
            *self.barcode_columns,
            *map(_corrected_name, self.params),
            *self.count_columns,
        ]
        return audit.select(
            [F.col(aliases[name]).alias(name) for name in output_columns]
        )

    def table(self) -> DataFrame:
        """Sum all count columns per combination of corrected barcodes, dropping rows with any null key."""
        keys = [
            column_named(_corrected_name(name) if name in self.params else name)
            for name in self.barcode_columns
        ]
        sum_exprs = []
        for name in self.count_columns:
            count_col = column_named(name)
            if isinstance(self.rows.schema[name].dataType, (FloatType, DoubleType)):
                count_col = F.nanvl(count_col, F.lit(0.0))
            sum_exprs.append(F.coalesce(F.sum(count_col), F.lit(0)).alias(name))
        return (
            self.audit()
            .filter(F.concat(*keys).isNotNull())
            .groupBy(keys)
            .agg(*sum_exprs)
        )

    def column_stats(self) -> DataFrame:
        """Return correction statistics per column. Corrected and excluded barcodes are counted as table rows."""
        agg_exprs = (
            "count(barcode) AS n_unique",
            "sum(n) AS n_reads",
            "count(status) AS n_unique_after_filtering",
            "sum(if(status IS NULL, 0, n)) AS n_reads_after_filtering",
        )
        stats = self.values.groupBy("column_name").agg(
            *map(F.expr, agg_exprs), *status_counters(rows="n_rows")
        )
        column_names = self.rows.sparkSession.tvf.explode(
            F.lit(list(self.params))
        ).toDF("column_name")
        return column_names.join(stats, "column_name", "left").fillna(0)


def correct_table(
    table: DataFrame,
    count_column: str = "Count",
    *,
    barcode_columns: Sequence[str] | None = None,
    other_counts: Sequence[str] | None = None,
    leave_uncorrected: Sequence[str] = (),
    plain_bases_only: bool = True,
    min_centroid: int | Mapping[str, int] = CorrectionParams.min_centroid,
    max_edits: int | Mapping[str, int] = CorrectionParams.max_edits,
    error_rate: float | Mapping[str, float] = CorrectionParams.error_rate,
) -> WideCorrection:
    """Correct each barcode column independently using its ``count_column`` totals, all in one job.

    By default, string columns are barcodes and numeric columns are counts. Each threshold is a scalar or
    a per-column mapping; columns missing from a mapping use the default. Rows without a positive
    ``count_column`` are ignored. With ``plain_bases_only``, so are values containing non-ACGT characters.
    """

    def columns_of_type(data_type: type) -> list[str]:
        return [
            field.name
            for field in table.schema
            if isinstance(field.dataType, data_type)
        ]

    def resolve_params(column: str) -> CorrectionParams:
        kwargs = {
            key: value.get(column) if isinstance(value, Mapping) else value
            for key, value in thresholds.items()
        }
        return CorrectionParams(
            **{key: value for key, value in kwargs.items() if value is not None}
        )

    thresholds = {
        "min_centroid": min_centroid,
        "max_edits": max_edits,
        "error_rate": error_rate,
    }
    barcodes = list(
        columns_of_type(StringType) if barcode_columns is None else barcode_columns
    )
    counts = list(
        dict.fromkeys(
            [
                count_column,
                *(
                    columns_of_type(NumericType)
                    if other_counts is None
                    else other_counts
                ),
            ]
        )
    )
    override_columns = [
        name
        for value in thresholds.values()
        if isinstance(value, Mapping)
        for name in value
    ]
    missing_columns = {*barcodes, *counts, *leave_uncorrected, *override_columns} - set(
        table.columns
    )
    require(not missing_columns, f"the table has no columns {sorted(missing_columns)}")
    params = {
        column: resolve_params(column)
        for column in barcodes
        if column not in leave_uncorrected
    }
    require(bool(params), "there is no barcode column to correct")

    main_count = column_named(count_column)
    rows = table.filter((main_count > 0) & ~F.isnan(main_count)).select(
        list(map(column_named, barcodes + counts))
    )
    melted = [
        F.struct(F.lit(name).alias("column_name"), column_named(name).alias("barcode"))
        for name in params
    ]
    melted = rows.select(F.inline(F.array(*melted)), main_count.alias("n"))
    sums = materialize(
        melted.groupBy("column_name", "barcode").agg(
            F.sum("n").alias("n"), F.count("*").alias("n_rows")
        )
    )
    valid_barcodes = (
        filter_alphabet(sums)
        if plain_bases_only
        else sums.filter("barcode IS NOT NULL")
    )
    corrections = correct_by_group(valid_barcodes, "column_name", params)
    values = sums.join(corrections.drop("n"), ["barcode", "column_name"], "left")
    return WideCorrection(
        rows, materialize(values), barcodes, counts, params, plain_bases_only
    )


def chimeric_pairs(
    table: DataFrame, barcode: str, partner: str, count: str
) -> DataFrame:
    """Find each corrected barcode's ``main_partner`` and count reads with any other partner as chimeric."""
    pairs = table.select(
        column_named(barcode), column_named(partner), column_named(count)
    ).toDF("own", "partner", "n")
    excluded_labels = list(EXCLUDED_LABELS.values())
    pairs = pairs.filter(
        ~F.col("own").isin(excluded_labels) & ~F.col("partner").isin(excluded_labels)
    )
    agg_exprs = (
        "min_by(partner, struct(-n, partner)) AS main_partner",
        "count(*) AS n_partners",
        "sum(n) AS n_reads",
        "sum(n) - max(n) AS chimeric_reads",
        "(sum(n) - max(n)) / sum(n) AS chimeric_share",
    )
    pair_counts = pairs.groupBy("own", "partner").agg(F.sum("n").alias("n"))
    return pair_counts.groupBy(F.col("own").alias(barcode)).agg(*map(F.expr, agg_exprs))
