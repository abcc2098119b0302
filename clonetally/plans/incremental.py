"""Stored tables that are updated incrementally as new sequencing runs arrive.

A batch holds the count lines (``sample_id``, ``run_id``, ``barcode``, ``read_count``, ``counted_at``) of complete
runs. Only the affected samples are read and rewritten, in a single commit. Loading is idempotent: replaying a batch
has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import (
    broadcast_if_small,
    join_by_size,
    materialize,
    materialize_with_sum,
)
from clonetally.operators.correction import correct_barcodes, corrected_counts
from clonetally.operators.counts import (
    apply_cutoff,
    aggregate_count_lines,
    filter_valid_lines,
)
from clonetally.params import CorrectionParams
from clonetally.sources.store import SampleStore

COUNTS_SCHEMA = "sample_id string, barcode string, n bigint"


class CumulativeCounts:
    """Cumulative raw counts per sample, with a table that tracks the processed runs.

    With ``correction``, corrected counts are also recomputed from the cumulative counts of each affected sample.
    Always open a store with the same ``correction``.
    """

    SCHEMAS = {
        "samples": "sample_id string",
        "runs": "run_id bigint",
        "counts": f"{COUNTS_SCHEMA}, n_runs bigint, first_counted_at timestamp, last_counted_at timestamp",
        "corrected": COUNTS_SCHEMA,
    }

    def __init__(
        self, spark: SparkSession, path: str, correction: CorrectionParams | None = None
    ):
        self.store = SampleStore(
            spark, path, self.SCHEMAS, per_sample=("counts", "corrected")
        )
        self.correction = correction

    def deliver(self, lines: DataFrame) -> None:
        """Merge a batch into the stored counts, skipping runs that have already been processed."""
        lines = filter_valid_lines(lines)
        sample_runs = lines.select("sample_id", "run_id").distinct()
        sample_runs, n_new = materialize_with_sum(
            sample_runs.join(self.store.rows("runs"), "run_id", "left_anti")
        )
        if not n_new:
            return
        affected_samples = sample_runs.select("sample_id").distinct()
        new_runs = sample_runs.select("run_id").distinct()
        new_counts = (
            join_by_size(lines, new_runs, ["run_id"], "left_semi")
            .groupBy("sample_id", "barcode", "run_id")
            .agg(
                F.sum("read_count").alias("n"),
                F.lit(1).alias("n_runs"),
                F.min("counted_at").alias("first_counted_at"),
                F.max("counted_at").alias("last_counted_at"),
            )
        )
        aggregations = {
            "n": F.sum,
            "n_runs": F.sum,
            "first_counted_at": F.min,
            "last_counted_at": F.max,
        }
        counts = (
            self.store.current("counts", only=affected_samples)
            .unionByName(new_counts, allowMissingColumns=True)
            .groupBy("sample_id", "barcode")
            .agg(
                *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
            )
        )
        tables = {"runs": new_runs, "counts": counts}
        if self.correction:
            tables["counts"] = materialize(counts)
            tables["corrected"] = corrected_counts(
                correct_barcodes(tables["counts"], self.correction)
            )
        self.store.replace_samples(affected_samples, tables)

    def counts(self) -> DataFrame:
        """Return the raw counts, each with its number of contributing runs and its first and last timestamps."""
        return self.store.current("counts").drop("commit_no")

    def corrected(self) -> DataFrame:
        """Return the corrected counts; ``refreshed`` flags the samples updated by the latest commit."""
        is_refreshed = F.col("commit_no") == self.store.state()["commit_no"]
        return self.store.current("corrected").select(
            "sample_id", "barcode", "n", is_refreshed.alias("refreshed")
        )


class LatestFrequencies:
    """Barcode frequencies from each sample's latest run. Timestamp ties are broken by the highest ``run_id``."""

    SCHEMAS = {
        "samples": "sample_id string, run_id bigint, counted_at timestamp, total bigint",
        "frequencies": f"{COUNTS_SCHEMA}, freq double",
    }

    def __init__(self, spark: SparkSession, path: str, cutoff: int = 2):
        self.store = SampleStore(spark, path, self.SCHEMAS, per_sample=("frequencies",))
        self.cutoff = cutoff

    def deliver(self, lines: DataFrame) -> None:
        """Upsert the samples that are new or have a more recent run in the batch than in the store."""
        lines = filter_valid_lines(lines)
        updates = (
            lines.groupBy("sample_id", "run_id")
            .agg(
                F.max("counted_at").alias("counted_at"),
                F.sum("read_count").alias("total"),
            )
            .groupBy("sample_id")
            .agg(F.max(F.struct("counted_at", "run_id", "total")).alias("new"))
            .join(self.store.rows("samples"), "sample_id", "left")
            .filter(
                "run_id IS NULL OR (new.counted_at, new.run_id) > (counted_at, run_id)"
            )
            .select("sample_id", "new.*")
        )
        updates, n_updates = materialize_with_sum(updates)
        if not n_updates:
            return
        run_totals = broadcast_if_small(updates.select("sample_id", "run_id", "total"))
        counts = apply_cutoff(
            aggregate_count_lines(
                lines.join(run_totals, ["sample_id", "run_id"], "left_semi")
            ),
            self.cutoff,
        )
        frequencies = counts.join(run_totals, "sample_id").selectExpr(
            "sample_id", "barcode", "n", "n / total AS freq"
        )
        self.store.replace_samples(updates, {"frequencies": frequencies})

    def frequencies(self) -> DataFrame:
        """Return the stored frequencies with their source ``run_id``."""
        return self.store.current("frequencies").select(
            "sample_id", "barcode", "run_id", "n", "freq"
        )


def split_latest_run(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the valid lines into those of earlier runs and those of the run with the highest ``run_id``."""
    lines = filter_valid_lines(lines)
    latest_run_id = F.lit(lines.agg(F.max("run_id")).first()[0])
    return lines.filter(F.col("run_id") < latest_run_id), lines.filter(
        F.col("run_id") == latest_run_id
    )
