"""Merge read pairs and count barcodes from a stream of read records (``fastq_records``)."""

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clonetally.operators.counts import (
    add_frequency,
    apply_cutoff,
    count_barcodes,
    filter_by_length,
)
from clonetally.operators.extraction import find_barcodes
from clonetally.operators.pairs import PAIR_KEY, merge_pairs, filter_passing_reads
from clonetally.operators.records import filter_valid_records, filter_invalid_records
from clonetally.operators.samples import prepare_single_end_reads, sample_flanks
from clonetally.params import LengthRange, MergeParams, QualityParams, SearchParams
from clonetally.sources.tables import SCHEMAS as TABLE_SCHEMAS
from clonetally.streaming.job import StreamJob

RECORDS_PER_BUCKET = 4096
MATE_COLUMNS = {"seq": "string", "qual": "string", "landed": "bigint"}
PAIRS_SCHEMA = "sample_id string, record_no bigint, " + ", ".join(
    f"{name}{mate} {data_type}"
    for mate in (1, 2)
    for name, data_type in MATE_COLUMNS.items()
)


def _pair_mates_in_bucket(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Pair the incoming and buffered mates in one bucket of a sample, keeping unmatched mates in state."""
    buffered = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
    mates = pd.concat([*buffered, *arrivals]).drop_duplicates(
        ["record_no", "mate"], ignore_index=True
    )
    unmatched = mates.drop_duplicates("record_no", keep=False, ignore_index=True)
    if len(unmatched):
        unmatched.to_feather(serialized := io.BytesIO())
        state.update((serialized.getvalue(),))
    else:
        state.remove()
    r1, r2 = (
        mates[mates["mate"] == mate].drop(columns=["mate", "stretch"])
        for mate in (1, 2)
    )
    yield r1.merge(r2, on=PAIR_KEY, suffixes=("1", "2"))


class MergedPairs(StreamJob):
    """Merges each read pair once both mates have arrived.

    An unbounded stream-stream join would retain every read forever. Here a mate stays in state only until it is
    paired. State is keyed by sample and bucket of ``RECORDS_PER_BUCKET`` consecutive record numbers.
    """

    SCHEMAS = {
        "merged": "sample_id string, record_no bigint, seq string, qual string, completed_at timestamp"
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        params: MergeParams = MergeParams(),
        quality: QualityParams = QualityParams(),
    ):
        super().__init__(spark, path)
        self.params, self.quality = params, quality

    def transform(self, stream: DataFrame) -> DataFrame:
        mates = filter_valid_records(stream.filter("mate IN (1, 2)")).selectExpr(
            *PAIR_KEY,
            f"record_no div {RECORDS_PER_BUCKET} AS stretch",
            "mate",
            "upper(seq) AS seq",
            "qual",
            "unix_micros(landed_at) AS landed",
        )
        return mates.groupBy("sample_id", "stretch").applyInPandasWithState(
            _pair_mates_in_bucket,
            PAIRS_SCHEMA,
            "waiting binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        merged = filter_passing_reads(merge_pairs(batch, self.params, self.quality))
        completed_at = "timestamp_micros(greatest(landed1, landed2)) AS completed_at"
        return {
            "merged": merged.selectExpr(
                "sample_id", "record_no", "seq", "qual", completed_at
            )
        }

    def merged(self) -> DataFrame:
        """Return the merged reads that passed the quality filter."""
        return self.store.rows("merged").drop("commit_no")


class ReadCounts(StreamJob):
    """Counts the barcodes in the R1 reads of ``samples`` (``sample_id``, ``up``, ``dn``).

    The job is stateless: each batch appends partial counts that are summed on read. Invalid records are quarantined.
    """

    SCHEMAS = {
        "counts": "sample_id string, barcode string, n bigint",
        "quarantine": f"{TABLE_SCHEMAS['fastq_records']}, verdict string",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        samples: DataFrame,
        params: SearchParams = SearchParams(),
        lengths: LengthRange = LengthRange(),
    ):
        super().__init__(spark, path)
        self.flanks = sample_flanks(samples)
        self.params, self.lengths = params, lengths

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        barcodes = find_barcodes(
            prepare_single_end_reads(batch).join(self.flanks, "sample_id"), self.params
        )
        counts = count_barcodes(filter_by_length(barcodes, self.lengths))
        return {"counts": counts, "quarantine": filter_invalid_records(batch)}

    def folded(self) -> dict[str, DataFrame]:
        return {"counts": self.counts()}

    def counts(self) -> DataFrame:
        """Return total counts per sample and barcode across all committed batches."""
        return (
            self.store.rows("counts")
            .groupBy("sample_id", "barcode")
            .agg(F.sum("n").alias("n"))
        )

    def frequencies(self, cutoff: int = 2) -> DataFrame:
        """Return the raw frequencies of the barcodes that have reached the cutoff."""
        return apply_cutoff(add_frequency(self.counts()), cutoff)
