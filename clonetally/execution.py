"""Helpers for materializing intermediate tables, size-checked broadcasts and skewed joins.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor
loss, support column pruning, and give the optimizer accurate size statistics.
"""

import math
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clonetally.sources.filesystem import TemporaryFolder

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 8_000_000


class Scratch:
    """Context manager that tracks scratch directories created by the current thread, allowing early cleanup."""

    current: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def __enter__(self) -> "Scratch":
        self._outer = self.current.set(self._folders)
        return self

    def __exit__(self, *_: object) -> None:
        self.current.reset(self._outer)

    def release(self) -> None:
        """Delete the tracked directories. Any results derived from their tables must already be written."""
        while self._folders:
            self._folders.pop().remove()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new path on shared storage, valid until the application ends or its ``Scratch`` is released."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clonetally-"))
        checkpoint_dir = sc.getCheckpointDir()
    temp_dir = TemporaryFolder(spark, f"{checkpoint_dir.rstrip('/')}/clonetally")
    Scratch.current.get([]).append(temp_dir)
    return f"{temp_dir.path}/{label}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back. The table lasts until the application ends."""
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_sum(
    frame: DataFrame, value: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and sum ``value`` (numeric or boolean) over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, F.sum(F.lit(value).cast("long")).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


def _estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the size of each row in a broadcast hash table, in bytes."""
    row_bytes = F.lit(16 * len(frame.columns))
    for col_name, dtype in frame.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(col_name), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += F.coalesce(F.octet_length(F.to_json(col_name)), F.lit(0))
    return row_bytes


def materialize_with_size_check(frame: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``frame`` and also return whether it is small enough to broadcast."""
    materialized_df, size_bytes = materialize_with_sum(
        frame, _estimate_row_bytes(frame)
    )
    return materialized_df, size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the size threshold.

    Larger tables use a regular shuffle join. Use ``join_by_size`` if the other side may be skewed.
    """
    materialized_df, can_broadcast = materialize_with_size_check(frame)
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def may_have_hot_key(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows could overload a single task if they all had the same key."""
    return n_rows >= HOT_KEY_ROWS


def _find_hot_key_rows(table: DataFrame, weight: str) -> DataFrame | None:
    """Return the rows whose ``weight`` marks a hot key, with a broadcast hint if small enough.

    Returns None if no row reaches ``HOT_KEY_ROWS``. The threshold scales with the data to cap the result
    at ``MAX_HOT_KEYS`` rows.
    """
    candidates_df, total = materialize_with_sum(
        table.filter(F.col(weight) >= HOT_KEY_ROWS), F.col(weight)
    )
    return (
        broadcast_if_small(candidates_df.filter(F.col(weight) >= total / MAX_HOT_KEYS))
        if total
        else None
    )


def join_skewed(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join against a table with few rows per key, without shuffling hot keys.

    A first pass counts ``rows`` by join key, including null keys. Rows with hot keys are then broadcast-joined
    to the matching subset of ``table``, and only the remaining rows are shuffled.
    """
    keys, join_key = list(keys), F.struct(*keys)
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("rows_of_key"))
    hot_keys = _find_hot_key_rows(
        key_counts.select(join_key.alias("hot_key"), "rows_of_key"), "rows_of_key"
    )
    if hot_keys is None:
        return rows.join(table, keys, how)
    is_hot = join_key == F.col("hot_key")
    hot_table = broadcast_if_small(table.join(hot_keys, is_hot, "left_semi"))
    non_skewed_df = rows.join(hot_keys, is_hot, "left_anti").join(table, keys, how)
    return (
        rows.join(hot_keys, is_hot, "left_semi")
        .join(hot_table, keys, how)
        .unionByName(non_skewed_df)
    )


def join_by_size(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``table`` and broadcast-join it if small enough; otherwise fall back to ``join_skewed``."""
    table, can_broadcast = materialize_with_size_check(table)
    if can_broadcast:
        return rows.join(F.broadcast(table), list(keys), how)
    return join_skewed(rows, table, keys, how)


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with few rows per key, using a null-safe, skew-aware join.

    The table's ``weight`` column holds the row count for each key, including null keys, and is dropped from the result.
    If the table is too large to broadcast, its hot keys are still broadcast and only the remaining rows are shuffled.
    """
    table, can_broadcast = materialize_with_size_check(table)
    key_aliases = {key: f"table_{key}" for key in keys}
    table = table.withColumnsRenamed(key_aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    hot_table = None if can_broadcast else _find_hot_key_rows(table, weight)
    if hot_table is None:
        joined_df = rows.join(
            F.broadcast(table) if can_broadcast else table, join_condition, "left"
        )
    else:
        non_skewed_df = rows.join(hot_table, join_condition, "left_anti").join(
            table, join_condition, "left"
        )
        joined_df = rows.join(hot_table, join_condition).unionByName(non_skewed_df)
    return joined_df.drop(weight, *key_aliases.values())


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for ``rows`` narrow rows.

    Uses all cores when there is enough data, and adds partitions as needed for each task to fit in memory.
    """
    parallelism = spark.sparkContext.defaultParallelism
    target_partitions = parallelism * math.ceil(
        rows / (parallelism * MAX_ROWS_PER_TASK)
    )
    return max(1, min(target_partitions, math.ceil(rows / MIN_ROWS_PER_TASK)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
