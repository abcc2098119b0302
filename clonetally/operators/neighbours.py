"""Find near-identical barcodes without an all-pairs comparison.

A barcode's keys are the barcode itself and its single-character deletions. Two barcodes that share a key are
neighbours, which covers every substitution, insertion and deletion, and some double edits such as a transposition.
A key of length L is shared by at most (L + 1) * alphabet size barcodes, however large or skewed the sample, so
grouping by key has no hot keys.

``scope`` names the columns within which barcodes are compared, by default the sample.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import (
    look_up,
    materialize,
    materialize_with_sum,
    estimate_num_partitions,
)
from clonetally.functions.dna import abundance_sort_key
from clonetally.operators.counts import PER_SAMPLE

# SQL templates over a string {0}: the key with the character at ``cut`` deleted, and whether ``cut`` starts a run.
KEY = "if(cut = 0, {0}, concat(substr({0}, 1, cut - 1), substr({0}, cut + 1)))"
RUN_START_SQL = "substr({0}, cut, 1) != substr({0}, cut - 1, 1)"
# Prefix length hashed with the scope into the partition key ``route``, and the key count above which it is skewed.
ROUTE_LETTERS = 4
KEYS_PER_ROUTE = 1_000_000
# Memory footprint of a row with a key and its barcode, relative to a narrow row.
KEY_ROW_WIDTH = 4


def _with_ascii_fast_path(template: str) -> str:
    """Build SQL that applies a template to the barcode or, if it is ASCII, to its bytes, which slice twice as fast."""
    return f"if(ascii_bytes IS NULL, {template.format('barcode')}, {template.format('ascii_bytes')})"


def _explode_deletion_positions(
    counts: DataFrame, first: str = "0", last: str = "length(barcode)"
) -> DataFrame:
    """Explode to one row per distinct key, with deletion position ``cut``: 0 for none, or the start of a run."""
    return (
        counts.selectExpr(
            "*",
            "if(length(barcode) = octet_length(barcode), binary(barcode), NULL) AS ascii_bytes",
        )
        .selectExpr("*", f"explode(sequence({first}, {last})) AS cut")
        .filter(f"cut < 2 OR {_with_ascii_fast_path(RUN_START_SQL)}")
    )


def deletion_keys(counts: DataFrame) -> DataFrame:
    """Return one row per barcode and distinct ``key``."""
    return _explode_deletion_positions(counts).selectExpr(
        *counts.columns, f"{KEY.format('barcode')} AS key"
    )


def _with_partition_keys(counts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Explode each barcode by ``first_cut`` and add the partition key ``route``.

    ``first_cut`` is a deletion position within the prefix, or 0 for the row that represents all remaining keys.
    """
    prefix = F.expr(f"left({KEY.format('barcode')}, {ROUTE_LETTERS})")
    deletions = _explode_deletion_positions(
        counts, last=f"length(left(barcode, {ROUTE_LETTERS}))"
    )
    return deletions.select(
        *counts.columns,
        F.col("cut").alias("first_cut"),
        F.hash(*scope, prefix).alias("route"),
    )


def _with_key_hashes(keyed: DataFrame) -> DataFrame:
    """Expand each ``_with_partition_keys`` row into the ``cut`` and ``key_hash`` of every key it represents."""
    deletions = _explode_deletion_positions(
        keyed, "first_cut", "if(first_cut = 0, length(barcode), first_cut)"
    )
    in_partition = deletions.filter(f"cut = first_cut OR cut > {ROUTE_LETTERS}")
    return in_partition.selectExpr(
        "*", f"{_with_ascii_fast_path(f'xxhash64(route, {KEY})')} AS key_hash"
    )


def _match_keys_by_partition(keyed: DataFrame, n_keys: int) -> DataFrame:
    """Return the keys with a duplicate hash, generating them only after repartitioning the barcodes by ``route``."""
    keys = _with_key_hashes(
        keyed.repartition(
            estimate_num_partitions(keyed.sparkSession, KEY_ROW_WIDTH * n_keys), "route"
        )
    )
    return keys.selectExpr(
        "*", "count(*) OVER (PARTITION BY key_hash, route) AS alike"
    ).filter("alike > 1")


def _match_keys_by_hash(keyed: DataFrame, n_keys: int) -> DataFrame:
    """Return the keys with a duplicate hash, shuffling each key's hash and row ID to avoid partition skew."""
    n_partitions = estimate_num_partitions(keyed.sparkSession, n_keys)
    indexed = materialize(
        keyed.selectExpr("*", "monotonically_increasing_id() AS row_id")
    ).repartition(n_partitions, "row_id")
    return (
        _with_key_hashes(indexed)
        .select("row_id", "cut", "key_hash")
        .repartition(n_partitions, "key_hash")
        .selectExpr("*", "count(*) OVER (PARTITION BY key_hash) AS alike")
        .filter("alike > 1")
        .repartition(n_partitions, "row_id")
        .join(indexed.hint("shuffle_hash"), "row_id")
        .repartition(n_partitions, "key_hash")
    )


def key_owners(counts: DataFrame, scope: Sequence[str] = PER_SAMPLE) -> DataFrame:
    """Return each barcode's shared keys, with each key's barcode count (``holders``) and ``owner``.

    The owner is the key's most abundant barcode, as an ``abundance_sort_key`` value. Every barcode also gets one
    row with a null key, a count of 1 and itself as the owner.

    Equal keys share a prefix, and most keys have the same prefix as their barcode. Partitioning by prefix therefore
    shuffles a barcode a few times instead of once per key. Only keys in skewed partitions are shuffled individually.

    About 90% of keys are not shared. Only those with a duplicate hash are built as strings and grouped by value,
    so hash collisions do not affect the result.
    """
    columns = [*scope, "barcode", "n"]
    counts, n_keys = materialize_with_sum(counts.select(columns), F.length("barcode"))
    keyed = _with_partition_keys(counts, scope)
    candidates = []
    if n_keys > KEYS_PER_ROUTE:
        partition_sizes = keyed.groupBy("route").agg(
            F.expr("sum(if(first_cut = 0, length(barcode), 1)) AS load")
        )
        skewed = partition_sizes.filter(F.col("load") > KEYS_PER_ROUTE).withColumn(
            "crowded", F.lit(True)
        )
        skewed, n_skewed_keys = materialize_with_sum(skewed, F.col("load"))
        # A scan task can hold millions of barcodes and would spill once they are exploded. Sorting aids compression.
        repartitioned = counts.repartitionByRange(
            estimate_num_partitions(counts.sparkSession, n_keys), *scope, "barcode"
        )
        keyed = _with_partition_keys(
            repartitioned.sortWithinPartitions(*scope, "barcode"), scope
        )
        if n_skewed_keys:
            flagged = look_up(keyed, skewed, ["route"], "load")
            candidates.append(
                _match_keys_by_hash(flagged.filter("crowded"), n_skewed_keys)
            )
            keyed = flagged.filter("crowded IS NULL")
    candidates.append(_match_keys_by_partition(keyed, n_keys))
    key_window = Window.partitionBy("key_hash", "route", "key", *scope)
    key_stats = F.count("*").over(key_window), F.min(abundance_sort_key()).over(
        key_window
    )
    with_key_strings = (
        df.selectExpr("*", f"{KEY.format('barcode')} AS key") for df in candidates
    )
    shared = [df.select(*columns, "key", *key_stats) for df in with_key_strings]
    null_key_rows = counts.select(*columns, F.lit(None), F.lit(1), abundance_sort_key())
    return reduce(DataFrame.union, [*shared, null_key_rows]).toDF(
        *columns, "key", "holders", "owner"
    )


def most_abundant_neighbours(
    counts: DataFrame, scope: Sequence[str] = PER_SAMPLE, rare_below: Column | int = 0
) -> DataFrame:
    """Return one row per barcode with its most abundant neighbour as ``leader``, or null if none outranks it.

    ``rare_keys`` lists the keys that it shares only with barcodes of fewer than ``rare_below`` reads.
    """
    is_rare = F.expr("holders > 1") & (F.expr("-owner.minus_n") < rare_below)
    return (
        key_owners(counts, scope)
        .groupBy("barcode", *scope, "n")
        .agg(
            F.expr("min(owner) FILTER (WHERE owner.barcode != barcode) AS leader"),
            F.collect_list(F.when(is_rare, F.col("key"))).alias("rare_keys"),
        )
    )


def list_neighbours(counts: DataFrame, scope: Sequence[str] = PER_SAMPLE) -> DataFrame:
    """Return each distinct pair of neighbours with its edit ``distance``; ``neighbour`` is the more abundant one."""
    shared_keys = key_owners(counts, scope).filter("holders > 1")
    shared_keys = materialize(
        shared_keys.select("key", *scope, abundance_sort_key().alias("own"))
    )
    others = shared_keys.withColumnRenamed("own", "other")
    pairs = shared_keys.join(others, ["key", *scope]).filter("other < own")
    return (
        pairs.selectExpr(
            *scope,
            "own.barcode",
            "other.barcode AS neighbour",
            "-own.minus_n AS n",
            "-other.minus_n AS neighbour_n",
        )
        .distinct()
        .withColumn("distance", F.levenshtein("barcode", "neighbour", 2))
    )
