"""The second clustering method: group barcodes by Hamming distance.

A barcode's candidate parent is the top-ranked barcode that outranks it, has the same length and has at most
``max_distance`` mismatches. The candidate becomes the parent unless a z-test shows that the barcode is too
abundant to be a sequencing error of it. Parent links define the clusters.

If two barcodes within that distance are split into ``max_distance + 1`` segments, at least one segment matches.
Each segment is therefore used in turn as a blocking key, and barcodes are compared within blocks of bounded size,
keeping their best candidate between passes. Oversized blocks are split again on their remaining (``free``) bases,
which preserves every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import (
    look_up,
    materialize,
    materialize_with_sum,
    estimate_num_partitions,
)
from clonetally.functions.count_tests import exceeds_expected_errors
from clonetally.functions.dna import abundance_sort_key, base_count_conditions
from clonetally.functions.hamming import find_first_neighbour
from clonetally.operators.correction import CENTROID
from clonetally.operators.counts import PER_SAMPLE
from clonetally.operators.forest import resolve_roots
from clonetally.params import ClusterParams

MAX_BLOCK_SIZE = 1024
MIN_TALLIES = 2**16
BLOCK_KEY = ["block", "sample_id"]
CLUSTER_KEY = ["sample_id", "root"]


@dataclass(frozen=True)
class _OversizedBuckets:
    """The oversized hash buckets (``tallies``) and the total number of buckets that blocks hash into (``n_tallies``)."""

    tallies: DataFrame
    n_tallies: int

    def mark(
        self, members: DataFrame, block_hash: Column | str = "block_hash"
    ) -> DataFrame:
        """Add a ``crowded`` flag: true for rows in oversized buckets, null where the block is known to be small."""
        members = members.withColumn("tally", F.pmod(block_hash, self.n_tallies))
        return look_up(members, self.tallies, ["tally"], "count").drop("tally")


def _find_oversized_buckets(
    members: DataFrame, n_bases: int, block_size: int
) -> _OversizedBuckets | None:
    """Return the hash buckets with more than ``block_size`` members, or ``None`` if there are none.

    Most blocks are tiny, so counting by bucket avoids shuffling a row per block. This can only overestimate a block's size.
    """
    n_buckets = max(MIN_TALLIES, n_bases // block_size)
    bucket_counts = members.groupBy(
        F.pmod("block_hash", n_buckets).alias("tally")
    ).count()
    oversized, n_oversized = materialize_with_sum(
        bucket_counts.filter(F.col("count") > block_size)
    )
    return (
        _OversizedBuckets(oversized.withColumn("crowded", F.lit(True)), n_buckets)
        if n_oversized
        else None
    )


def _sub_block_exprs(
    max_distance: int, block_sql: str = "block", free_col: str = "free"
) -> dict[str, str]:
    """For each segment of ``free_col``, map SQL for its sub-block key (segment and parent block) to SQL for the other bases."""
    n_segments = max_distance + 1
    bounds = [
        f"int({i}L * length({free_col}) div {n_segments})"
        for i in range(n_segments + 1)
    ]
    return {
        f"concat(substr({free_col}, {start} + 1, {end} - {start}), ':{i}/', {block_sql})": (
            f"concat(left({free_col}, {start}), substr({free_col}, {end} + 1))"
        )
        for i, (start, end) in enumerate(pairwise(bounds))
    }


def _split_blocks(members: DataFrame, sub_blocks: dict[str, str]) -> DataFrame:
    """Explode each member into one row per sub-block, with its remaining ``free`` bases."""
    stack_sql = f"stack({len(sub_blocks)}, {', '.join(map(', '.join, sub_blocks.items()))}) AS (block, free)"
    return members.selectExpr("sample_id", "barcode", "n", stack_sql).withColumn(
        "block_hash", F.xxhash64(*BLOCK_KEY)
    )


def _with_null_candidate(members: DataFrame) -> DataFrame:
    return members.withColumn("candidate", F.when(F.lit(False), abundance_sort_key()))


def _compare_within_blocks(
    members: DataFrame, block_hash: Column, max_distance: int, n_bases: int
) -> DataFrame:
    """Update each member's ``candidate`` if its block contains a better one. Blocks must be small.

    Full barcodes are compared, so hash collisions do not affect the result.
    """
    ranked_sql = (
        "sort_array(collect_list(struct(-n AS minus_n, barcode, candidate))) AS members"
    )
    blocks = (
        members.repartition(
            estimate_num_partitions(members.sparkSession, n_bases), block_hash
        )
        .groupBy(block_hash, "sample_id", F.length("barcode"))
        .agg(F.expr(ranked_sql))
    )
    neighbour_sql = "struct(members[places[i]].minus_n AS minus_n, members[places[i]].barcode AS barcode)"
    candidates_sql = f"""
        inline(transform(members, (own, i) -> struct(own.barcode AS barcode, -own.minus_n AS n,
            if(get(places, i) < i, least(own.candidate, {neighbour_sql}), own.candidate) AS candidate)))
    """
    barcodes = F.expr("if(size(members) > 1, members.barcode, array())")
    return blocks.withColumn(
        "places", find_first_neighbour(barcodes, max_distance)
    ).selectExpr("sample_id", candidates_sql)


def _oversized_block_candidates(
    members: DataFrame, max_distance: int, block_size: int
) -> Iterator[DataFrame]:
    """Yield candidate DataFrames for oversized blocks; the caller must take each barcode's best ``candidate`` across them."""
    while True:
        members, n_bases = materialize_with_sum(members, F.length("barcode"))
        # With at most max_distance free bases, every pair in the block is within the distance limit.
        all_within_distance = F.length("free") <= max_distance
        top_ranked = F.min(abundance_sort_key()).over(Window.partitionBy(BLOCK_KEY))
        yield members.filter(all_within_distance).select(
            "sample_id", "barcode", "n", top_ranked.alias("candidate")
        )
        small_blocks = _split_blocks(
            members.filter(~all_within_distance), _sub_block_exprs(max_distance)
        )
        if oversized := _find_oversized_buckets(small_blocks, n_bases, block_size):
            flagged = oversized.mark(small_blocks)
            small_blocks = flagged.filter("crowded IS NULL")
            members = flagged.filter("crowded")
        yield _compare_within_blocks(
            _with_null_candidate(small_blocks),
            F.col("block_hash"),
            max_distance,
            n_bases,
        )
        if not oversized:
            return


def _with_candidates(
    counts: DataFrame, n_bases: int, max_distance: int, block_size: int
) -> DataFrame:
    """Add each barcode's ``candidate``, or null. Keeping one row per barcode avoids aggregating across its blocks."""
    sub_blocks = _sub_block_exprs(max_distance, "string(length(barcode))", "barcode")
    members = _split_blocks(counts, sub_blocks)
    best = _with_null_candidate(counts)
    if oversized := _find_oversized_buckets(members, n_bases, block_size):
        candidates = _oversized_block_candidates(
            oversized.mark(members).filter("crowded"), max_distance, block_size
        )
        candidates = reduce(DataFrame.unionByName, candidates).filter(
            "candidate.barcode != barcode"
        )
        top_candidates = candidates.groupBy("barcode", "sample_id").agg(
            F.min("candidate").alias("candidate")
        )
        best = look_up(
            counts,
            top_candidates.withColumn("rows", F.lit(1)),
            ["barcode", "sample_id"],
            "rows",
        )
    for block_sql in sub_blocks:
        block_hash = F.xxhash64(F.expr(block_sql), "sample_id")
        if oversized:
            # Oversized blocks were already searched, so skip them by giving each member a singleton block.
            best = oversized.mark(best, block_hash)
            block_hash = F.when(
                F.col("crowded"), F.xxhash64("barcode", "sample_id")
            ).otherwise(block_hash)
        best = _compare_within_blocks(best, block_hash, max_distance, n_bases)
    return best


def cluster_by_hamming(
    counts: DataFrame,
    params: ClusterParams = ClusterParams(),
    block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return the rows of a count table with their ``parent`` (null if none) and their cluster's ``root``.

    ``block_size`` only trades comparisons against shuffled rows; the result does not depend on it.
    """
    counts, n_bases = materialize_with_sum(
        counts.select("sample_id", "barcode", "n"), F.length("barcode")
    )
    candidates = _with_candidates(counts, n_bases, params.max_distance, block_size)
    has_parent = F.expr("candidate.barcode != barcode") & ~exceeds_expected_errors(
        F.col("n"), F.expr("-candidate.minus_n"), params
    )
    forest = candidates.select(
        "sample_id",
        "barcode",
        "n",
        F.when(has_parent, F.col("candidate.barcode")).alias("parent"),
    )
    return resolve_roots(materialize(forest), PER_SAMPLE).drop("depth")


def _count_cluster_variants(members: DataFrame) -> DataFrame:
    """Return one row per cluster with its size and the read count ``n`` of each ``letter`` at variant positions.

    Members differ from their root by only a base or two, so only mismatches are aggregated; the remaining reads are
    assigned to the root's base. Each member is added to the totals once, at its first mismatch. This reduces a
    cluster of any size to a few rows before the union with its root row.
    """
    with_root_base_sql = """
        array_append(others, struct(
            pos, substr(root, pos, 1) AS letter, n_reads - aggregate(others.n, 0L, (total, n) -> total + n) AS n))
    """
    variants_sql = f"""
        transform_values(
            map_from_entries(transform(array_distinct(changes.pos), p -> (p, filter(changes, c -> c.pos = p)))),
            (pos, others) -> {with_root_base_sql}) AS varying
    """
    is_first_mismatch = "left(barcode, pos - 1) = left(root, pos - 1)"
    agg_exprs = (
        "sum(n) AS n",
        f"count_if({is_first_mismatch}) AS barcodes",
        f"sum(if({is_first_mismatch}, n, 0)) AS reads",
    )
    mismatches = (
        members.filter("barcode != root")
        .selectExpr("*", "split(root, '') AS original")
        .selectExpr("*", "posexplode(split(barcode, '')) AS (i, letter)")
        .filter("letter != get(original, i)")
        .withColumn("pos", F.expr("i + 1"))
        .groupBy(*CLUSTER_KEY, "pos", "letter")
        .agg(*map(F.expr, agg_exprs))
    )
    roots = members.filter("barcode <=> root").selectExpr(
        *CLUSTER_KEY, "1L AS barcodes", "n AS reads"
    )
    return (
        mismatches.unionByName(roots, allowMissingColumns=True)
        .repartition("root", "sample_id")
        .groupBy("root", "sample_id")
        .agg(
            F.sum("barcodes").alias("n_barcodes"),
            F.sum("reads").alias("n_reads"),
            F.expr(
                "sort_array(collect_list(struct(pos, letter, n)) FILTER (WHERE pos IS NOT NULL)) AS changes"
            ),
        )
        .selectExpr(*CLUSTER_KEY, "n_barcodes", "n_reads", variants_sql)
    )


def base_counts(members: DataFrame) -> DataFrame:
    """Count the reads with each base at every 1-based position of every cluster."""
    sum_exprs, count_exprs = [], []
    for name, condition in base_count_conditions().items():
        sum_exprs.append(
            f"aggregate(filter(letters, x -> x.letter {condition}).n, 0L, (total, n) -> total + n) AS {name}"
        )
        count_exprs.append(
            f"coalesce(varying[i + 1].{name}, if(letter {condition}, n_reads, 0)) AS {name}"
        )
    return (
        _count_cluster_variants(members)
        .withColumn(
            "varying",
            F.expr(
                f"transform_values(varying, (pos, letters) -> struct({', '.join(sum_exprs)}))"
            ),
        )
        .selectExpr("*", "posexplode(split(root, '')) AS (i, letter)")
        .selectExpr(*CLUSTER_KEY, "i + 1 AS pos", *count_exprs)
    )


def cluster_profiles(members: DataFrame) -> DataFrame:
    """Return each cluster's read-weighted consensus (``centre``), size, and maximum per-position entropy (``score``)."""
    top_base_sql = "array_min(transform(varying[i + 1], x -> struct(-x.n, x.letter AS letter))).letter"
    consensus_sql = f"array_join(transform(split(root, ''), (letter, i) -> coalesce({top_base_sql}, letter)), '')"
    entropy_sql = (
        "aggregate(letters.n, 0D, (bits, n) -> bits + n / n_reads * log2(n_reads / n))"
    )
    return _count_cluster_variants(members).selectExpr(
        *CLUSTER_KEY,
        f"if(n_barcodes = 1, root, {consensus_sql}) AS centre",
        "n_barcodes",
        "n_reads",
        f"coalesce(array_max(transform(map_values(varying), letters -> {entropy_sql})), 0) AS score",
    )


def method_agreement(corrections: DataFrame, members: DataFrame) -> DataFrame:
    """Measure per-sample agreement between correction centroids and cluster roots computed from the same counts."""
    metric_exprs = (
        f"count_if(status = '{CENTROID}') AS n_centroids",
        "count_if(barcode = root) AS n_roots",
        f"count_if(status = '{CENTROID}' AND barcode = root) AS n_both",
        "sum(if(centroid = root, n, 0)) AS reads_agreeing",
        "sum(if(centroid != root, n, 0)) AS reads_differing",
        "sum(if(centroid IS NULL, n, 0)) AS reads_excluded",
    )
    joined = corrections.join(
        members.select("sample_id", "barcode", "root"), ["barcode", "sample_id"]
    )
    return joined.groupBy("sample_id").agg(*map(F.expr, metric_exprs))
