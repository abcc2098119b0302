"""Backfill a streaming job from a table of historical data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.sources.filesystem import Folder
from clonetally.streaming.job import StreamJob, read_landing_stream

MIN_ROWS_PER_STATE_PARTITION = 20_000
MAX_ROWS_PER_STATE_PARTITION = 5_000_000


def choose_state_partition_count(n_rows: int, cores: int) -> int:
    """Choose enough partitions to keep per-partition state small, using all cores if the row count justifies it."""
    parallelism = min(cores, math.ceil(n_rows / MIN_ROWS_PER_STATE_PARTITION))
    return max(parallelism, math.ceil(n_rows / MAX_ROWS_PER_STATE_PARTITION))


def replay(job: StreamJob, df: DataFrame, n_batches: int = 3) -> None:
    """Replay ``df`` through a new job in ``landed_at`` order, in batches of roughly equal size.

    Rows with a null timestamp come first, and rows exactly on a batch boundary are distributed by hash.
    Each batch is moved into the job's ``landing`` directory. The job then resumes from its checkpoint and
    stops once it has caught up, as it would under a scheduler; files that land later continue the stream.
    """
    spark = df.sparkSession
    landed_micros = F.coalesce(F.unix_micros("landed_at"), F.lit(-(2**62)))
    probabilities = [i / n_batches for i in range(n_batches)]
    n_rows, quantiles = df.agg(
        F.count("*"), F.percentile_approx(landed_micros, probabilities)
    ).first()
    if not n_rows:
        return
    first_batch_index = sum(
        ((landed_micros > boundary).cast("int") for boundary in quantiles[1:]), F.lit(0)
    )
    n_tied_boundaries = sum(
        ((landed_micros == boundary).cast("int") for boundary in quantiles[1:]),
        F.lit(0),
    )
    staging, landing = (
        Folder(spark, f"{job.store.path}/{name}") for name in ("waiting", "landing")
    )
    batch_index = first_batch_index + F.pmod(
        F.xxhash64(*df.columns), n_tied_boundaries + 1
    )
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging.path
    )
    landing.create()
    partitions = choose_state_partition_count(
        n_rows, spark.sparkContext.defaultParallelism
    )
    for name in filter(staging.has, (f"delivery={i}" for i in range(n_batches))):
        staging.move(name, landing)
        job.start(
            read_landing_stream(spark, landing.path, df.schema),
            state_partitions=partitions,
        ).awaitTermination()
