"""Shared streaming infrastructure: a landing directory source and exactly-once commits to stored tables.

Watermarks are opt-in, because a duplicate or a mate may arrive arbitrarily late and must not be lost.
State can therefore grow large, so it is kept in RocksDB.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clonetally.sources.store import TableStore

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land under ``path`` using an explicit schema, e.g. from ``tables.SCHEMAS``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a query can capture them at startup."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob(ABC):
    """Maintains the tables in ``SCHEMAS`` under ``path``, which also holds the streaming checkpoint.

    Each batch appends only its own changes. Every ``FOLD_EVERY`` batches, the tables returned by ``folded``
    are replaced with their compacted versions.
    """

    SCHEMAS: Mapping[str, str]
    PER_SAMPLE: tuple[str, ...] = ()
    OUTPUT_MODE = "append"
    FOLD_EVERY = 32

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, self.SCHEMAS, self.PER_SAMPLE)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations."""
        return stream

    @abstractmethod
    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to append to each table for a micro-batch of the transformed stream."""

    def folded(self) -> dict[str, DataFrame]:
        """Return compacted snapshots of the tables in which later rows update earlier ones."""
        return {}

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval`` (e.g. ``"1 minute"``), process available input and stop.

        ``state_partitions`` is fixed at the first start and defaults to the session's shuffle partitions.
        """
        settings = dict(STATE_STORE_CONF)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(self.commit_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf(stream.sparkSession, settings):
            return writer.start(checkpointLocation=f"{self.store.path}/progress")

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently, skipping the write if Spark replays a committed batch after a crash."""
        state = self.store.state()
        if state["batch_id"] is not None and batch_id < state["batch_id"]:
            raise RuntimeError(
                f"the progress saved under {self.store.path} is older than its tables"
            )
        if batch_id == state["batch_id"]:
            # The batch must still run to rebuild the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        self.store.commit(self.changes(batch), batch_id=batch_id)
        if (batch_id + 1) % self.FOLD_EVERY == 0 and (compacted := self.folded()):
            self.store.commit({}, replace=compacted, batch_id=batch_id)
