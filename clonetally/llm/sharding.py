"""Size-balanced sharding using longest-processing-time (LPT) scheduling of groups that must be co-located.

Groups are assigned to the least-loaded shard in descending order of size. Groups of equal size are
interchangeable, so the heap needs only the histogram of sizes and still gives the exact schedule. A corpus of
B bytes has fewer than sqrt(2 B) distinct group sizes, regardless of its document count.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_skewed, look_up, materialize
from clonetally.llm.corpus import serialize_non_text_columns, text_or_empty
from clonetally.llm.ordering import with_exclusive_prefix_sum

ROW_KEY = ["id_hash", "row_hash"]
MEMBER_ORDER = ["doc_id", "row_hash", "serial"]


def balance_shards(
    histogram: Iterable[tuple[int, int]], shards: int
) -> Iterator[Counter]:
    """Yield group counts per shard for each (size, count) bin, largest size first. Ties go to the lower shard.

    Shards within one group size of the minimum load are filled round-robin until they catch up with the next shard.
    Those rounds are assigned in bulk, so the runtime does not depend on the number of groups.
    """
    heap = [(0, shard) for shard in range(shards)]
    for size, remaining in histogram:
        shard_counts = Counter()
        while remaining:
            least_loaded = [heapq.heappop(heap)]
            while (
                heap
                and len(least_loaded) < remaining
                and heap[0][0] < least_loaded[0][0] + size
            ):
                least_loaded.append(heapq.heappop(heap))
            rounds = remaining // len(least_loaded)
            if heap:
                rounds = min(rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size))
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + rounds * size, shard))
                shard_counts[shard] += rounds
            remaining -= rounds * len(least_loaded)
        yield shard_counts


def _assign_group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``group_hash`` in the materialized ``groups``, based on its ``group_size``."""
    histogram = (
        groups.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    shard_ids, cumulative_counts = [], []
    for shard_counts in balance_shards(zip(*histogram.to_pydict().values()), shards):
        shard_ids.append(list(shard_counts))
        cumulative_counts.append(list(accumulate(shard_counts.values())))
    plan = histogram.append_column("takers", pa.array(shard_ids, pa.list_(pa.int32())))
    plan = plan.append_column(
        "limits", pa.array(cumulative_counts, pa.list_(pa.int64()))
    )
    ranked = with_exclusive_prefix_sum(
        groups, "rank", F.lit(1), ["group_size"], ["group_hash"]
    )
    joined = look_up(
        ranked, groups.sparkSession.createDataFrame(plan), ["group_size"], "count"
    )
    return joined.selectExpr(
        *groups.columns, "takers[size(filter(limits, bound -> bound <= rank))] AS shard"
    )


def _row_key() -> list[Column]:
    """Return the ``ROW_KEY`` hash columns. Exact duplicate rows share the same key."""
    hashes = F.xxhash64("doc_id"), F.xxhash64("text", serialize_non_text_columns())
    return [column.alias(name) for column, name in zip(hashes, ROW_KEY)]


def _with_interleaved_position(sharded_rows: DataFrame) -> DataFrame:
    """Add a ``position`` in [0, 1]: row k of a group's m rows falls pseudorandomly in the k-th of m equal strata."""
    numbered = with_exclusive_prefix_sum(
        sharded_rows, "copy_no", F.lit(1), ["group_hash"], MEMBER_ORDER
    )
    jitter = F.xxhash64("group_hash", "copy_no") / 2.0**64 + 0.5
    return materialize(
        numbered.withColumn("position", (F.col("copy_no") + jitter) / F.col("n_copies"))
    )


def _assign_row_slots(
    docs: DataFrame, shards: int, together: Column | str, interleave: bool = False
) -> DataFrame:
    if shards < 1:
        raise ValueError("shards must be positive")
    rows = materialize(
        docs.select(
            "doc_id",
            *_row_key(),
            F.monotonically_increasing_id().alias("serial"),
            F.xxhash64(together).alias("group_hash"),
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        )
    )
    groups = rows.groupBy("group_hash").agg(
        F.sum("size").alias("group_size"), F.count("*").alias("members")
    )
    groups = _assign_group_shards(materialize(groups), shards).drop("group_size")
    groups = groups.withColumn("n_copies", F.col("members")) if interleave else groups
    sharded_rows = look_up(rows, groups, ["group_hash"], "members")
    if interleave:
        return with_exclusive_prefix_sum(
            _with_interleaved_position(sharded_rows),
            "slot",
            F.lit(1),
            ["shard"],
            ["position", "group_hash", "copy_no"],
        )
    return with_exclusive_prefix_sum(
        sharded_rows, "slot", F.lit(1), ["shard"], ["group_hash", *MEMBER_ORDER]
    )


def build_shard_manifest(
    docs: DataFrame, shards: int = 16, together: Column | str = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and zero-based ``slot`` within the shard.

    A row's size is its text's UTF-8 byte length plus 1; a null text has length 0 and checksum 0. Rows with the same
    ``together`` value, including null, get consecutive slots in one shard; duplicate rows each get their own slot.
    Shard sizes differ by at most the size of the largest group, and some shards stay empty if there are too few
    groups. Groups of equal size are ordered by hash, so the result is independent of input row order.
    """
    return _assign_row_slots(docs, shards, together).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    together: Column | str = "text",
    interleave: bool = False,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, as assigned by ``build_shard_manifest``.

    With ``interleave``, each shard is pseudorandomly ordered for training, with the rows of each group (such as the
    epochs of an upsampled document) spread evenly across the shard.
    Texts go through one shuffle. A skew-aware join prevents one task from writing all copies of a heavily repeated row.
    """
    assignments = _assign_row_slots(docs, shards, together, interleave)
    document = F.struct("*").dropFields("shard", "slot").alias("document")
    distinct_docs = docs.select(*_row_key(), document).dropDuplicates(ROW_KEY)
    return join_skewed(assignments, distinct_docs, ROW_KEY).select(
        "document.*", "shard", "slot"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory. Reading a shard's files by name gives slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
