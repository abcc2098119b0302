"""Streaming aggregations over extracted barcodes (``barcode_calls``), tolerating late and duplicate events."""

from abc import abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.functions.dna import has_length, is_plain_dna
from clonetally.operators.counts import filter_by_length
from clonetally.params import LengthRange
from clonetally.streaming.job import StreamJob

MICROS_PER_HOUR = 3_600_000_000


def _hour_start() -> Column:
    """Truncate ``called_at`` to the UTC hour, regardless of the session time zone."""
    micros = "unix_micros(called_at)"
    return F.expr(
        f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_HOUR})) AS hour_start"
    )


def deduplicate_within_batches(calls: DataFrame) -> DataFrame:
    """Deduplicate by ``call_id`` within each Arrow batch, without a shuffle. Only the IDs are sent to Python.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates from a stuck producer would go to one task.
    """

    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    return calls.filter(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()("call_id")
    )


class CallAggregationJob(StreamJob):
    """Maintains a running aggregate per ``KEY`` over deduplicated calls. Each batch writes only updated rows.

    By default every ``call_id`` stays in state, so calls may arrive in any order. If no call first arrives more
    than ``max_disorder`` (e.g. ``"1 hour"``) behind the latest ``landed_at``, set it to bound state with a watermark.
    A duplicate has the same ``landed_at`` as its original, so any older row can then be dropped as a duplicate.
    """

    KEY: tuple[str, ...]
    OUTPUT_MODE = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lengths: LengthRange = LengthRange(),
        max_disorder: str | None = None,
    ):
        super().__init__(spark, path)
        self.lengths = lengths
        self.max_disorder = max_disorder

    @abstractmethod
    def relevant(self, calls: DataFrame) -> DataFrame:
        """Filter to the calls to aggregate; the rest are never shuffled or kept in state."""

    @abstractmethod
    def aggregate(self, calls: DataFrame) -> DataFrame:
        """Aggregate the calls to one row per ``KEY``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        calls = deduplicate_within_batches(self.relevant(stream).drop("qual"))
        if self.max_disorder is None:
            return self.aggregate(calls.dropDuplicates(["call_id"]))
        watermarked = calls.withWatermark("landed_at", self.max_disorder)
        return self.aggregate(watermarked.dropDuplicates(["call_id", "landed_at"]))

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"tally": batch}

    def folded(self) -> dict[str, DataFrame]:
        return {"tally": self.tally()}

    def tally(self) -> DataFrame:
        """Return the latest committed row for each key."""
        rows = self.store.rows("tally")
        metric_cols = [
            name for name in rows.columns if name not in (*self.KEY, "commit_no")
        ]
        return rows.groupBy(*self.KEY).agg(
            *[F.max_by(name, "commit_no").alias(name) for name in metric_cols]
        )


class BarcodeCounts(CallAggregationJob):
    """Counts calls per sample and valid-length barcode, and tracks the first and last call timestamps."""

    KEY = ("sample_id", "barcode")
    SCHEMAS = {
        "tally": "sample_id string, barcode string, n bigint, first_called_at timestamp, last_called_at timestamp"
    }

    def relevant(self, calls: DataFrame) -> DataFrame:
        return filter_by_length(calls, self.lengths)

    def aggregate(self, calls: DataFrame) -> DataFrame:
        agg_exprs = (
            "count(*) AS n",
            "min(called_at) AS first_called_at",
            "max(called_at) AS last_called_at",
        )
        return calls.groupBy(*self.KEY).agg(*map(F.expr, agg_exprs))


class HourlyYield(CallAggregationJob):
    """Counts calls per sample and hour: total, valid-length, valid-length ACGT-only, and over an hour late."""

    KEY = ("sample_id", "hour_start")
    SCHEMAS = {
        "tally": "sample_id string, hour_start timestamp, "
        "n_calls bigint, n_passed bigint, n_clean bigint, n_late bigint"
    }

    def relevant(self, calls: DataFrame) -> DataFrame:
        return calls.filter("called_at IS NOT NULL")

    def aggregate(self, calls: DataFrame) -> DataFrame:
        has_valid_length = has_length("barcode", self.lengths)
        return calls.groupBy("sample_id", _hour_start()).agg(
            F.count("*").alias("n_calls"),
            F.count_if(has_valid_length).alias("n_passed"),
            F.count_if(has_valid_length & is_plain_dna("barcode")).alias("n_clean"),
            F.expr("count_if(landed_at > called_at + INTERVAL 1 HOUR) AS n_late"),
        )


class BarcodeDiscovery(CallAggregationJob):
    """Tracks when barcodes reach the cutoff. Counts are kept per hour, so a late call can move that time earlier."""

    KEY = ("sample_id", "barcode", "hour_start")
    SCHEMAS = {
        "tally": "sample_id string, barcode string, hour_start timestamp, n bigint"
    }

    def relevant(self, calls: DataFrame) -> DataFrame:
        return filter_by_length(calls, self.lengths).filter("called_at IS NOT NULL")

    def aggregate(self, calls: DataFrame) -> DataFrame:
        return calls.groupBy("sample_id", "barcode", _hour_start()).agg(
            F.count("*").alias("n")
        )

    def confirmations(self, cutoff: int = 2) -> DataFrame:
        """Count the barcodes that first reach the cutoff in each sample and hour, with a running total."""
        return (
            self.tally()
            .selectExpr(
                "*",
                "sum(n) OVER (PARTITION BY barcode, sample_id ORDER BY hour_start) AS reached",
            )
            .filter(f"reached >= {cutoff:d} AND reached - n < {cutoff:d}")
            .groupBy("sample_id", "hour_start")
            .agg(F.count("*").alias("n_new"))
            .selectExpr(
                "*",
                "sum(n_new) OVER (PARTITION BY sample_id ORDER BY hour_start) AS n_so_far",
            )
        )
