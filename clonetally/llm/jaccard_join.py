"""Exact Jaccard similarity self-join on document shingles, using grouped prefix filtering.

With shingles ordered from rare to frequent, two similar sets must share one of their first few, their *prefixes*. Sets
with the same prefix and size pass the same filters, so they are filtered as one *group* (Bouros et al., 2012).

1. Deduplicate identical shingle sets. A set whose prefix contains only shingles unique to it cannot match any other.
   This prunes most of a corpus, and only the remaining sets are materialized.
2. Compute the prefixes of the remaining sets and group them. Groups that share a prefix shingle with the same leader
   group form a *pool*, which is split into *blocks* of bounded size.
3. Compare two blocks if their pools share a prefix shingle. Group pairs are filtered within the task, and those that
   remain are expanded to their members and verified. Candidate pairs are never materialized as rows.

When finding connected components, the blocks of a large pool are first compared only with adjacent blocks. A cluster of
near-duplicates is then already connected and can skip the all-pairs comparison, so its cost is linear in its size.
This does not lose any connections.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import (
    join_by_size,
    look_up,
    materialize,
    materialize_with_sum,
    estimate_num_partitions,
)
from clonetally.functions.structs import expand_struct
from clonetally.llm.components import STAR_SCHEMA, connected_components, contract_edges
from clonetally.llm.corpus import document_key
from clonetally.llm.shingle_sets import Block, build_shingle_sets, find_similar_pairs
from clonetally.llm.words import map_texts, lengths_to_offsets, scramble, segment_sums

# Size of the probe sample first checked for unique shingles, as a multiple of the prefix length.
PROBE_PREFIX_FACTOR = 1.5
MAX_BLOCK_MEMBERS = 512
# A pool's blocks are sent to a host block in batches of this size, with one task per batch.
BLOCKS_PER_BATCH = 16
LINK_COLUMNS = ["set_no", "other_no", "intersection", "union"]


@dataclass(frozen=True)
class JaccardJoinParams:
    """Shingle length (``shingle_words``), similarity threshold (``percent``) and target block size (``block_shingles``)."""

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 2**16

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_shingles < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle_words and block_shingles must be positive, and percent from 1 to 100"
            )

    @property
    def suffix_size(self) -> str:
        """SQL expression for the suffix length of a set of ``size`` shingles: the minimum required overlap minus one."""
        return f"((size * {self.percent:d} + 99) div 100 - 1)"


def _compute_signatures(docs: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Return each row's ``key`` with the ``size``, 128-bit ``digest`` and lowest hashes (``probes``) of its shingle set.

    All sets draw their probes from the same hash range, so a probe is sampled in every set that contains it.
    """
    max_probe_hash = (
        int(min(PROBE_PREFIX_FACTOR * (100 - params.percent) / 100, 1) * 2**64)
        - 2**63
        - 1
    )

    def build_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, params.shingle_words)
        sums = [
            segment_sums(values, offsets)
            for values in (hashes, scramble(hashes.view(np.uint64)).view(np.int64))
        ]
        is_probe = hashes <= max_probe_hash
        probes = pa.ListArray.from_arrays(
            lengths_to_offsets(is_probe)[offsets], hashes[is_probe]
        )
        digests = pa.StructArray.from_arrays(sums, ["high", "low"])
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, probes], ["size", "digest", "probes"]
        )

    signature = map_texts(
        build_signatures,
        "size bigint, digest struct<high: bigint, low: bigint>, probes array<bigint>",
    )
    return docs.select(document_key().alias("key"), expand_struct(signature))


def _deduplicate_sets(signatures: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Return ``set_no``, ``first`` key and ``copies`` for each set that is duplicated or may match another (``is_open``)."""
    unique_shingle_counts = (
        signatures.select(
            F.col("digest.high").alias("owner"), F.explode("probes").alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    return (
        signatures.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("key").alias("first"), F.count("*").alias("copies"))
        .join(unique_shingle_counts, F.expr("digest.high = owner"), "left")
        .selectExpr(
            "digest",
            "first",
            "copies",
            f"coalesce(unshared, 0) < size - {params.suffix_size} AS is_open",
        )
        .filter("is_open OR copies > 1")
        .withColumn("set_no", F.monotonically_increasing_id())
    )


def _get_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, params: JaccardJoinParams
) -> DataFrame:
    """Return the ``set_no`` and all ``shingles`` of each ``is_open`` set, computed from the text of its first row."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, params.shingle_words)
        return pa.ListArray.from_arrays(offsets, hashes)

    candidate_keys = distinct_sets.filter("is_open").selectExpr(
        "first AS key", "set_no"
    )
    texts = join_by_size(
        docs.select(document_key().alias("key"), "text"), candidate_keys, ["key"]
    )
    deduplicated = texts.select("set_no", "text").dropDuplicates(["set_no"])
    return deduplicated.select(
        "set_no", map_texts(hash_shingles, "array<bigint>").alias("shingles")
    )


def _compute_prefixes(sets: DataFrame, params: JaccardJoinParams) -> DataFrame:
    """Return ``size``, shared ``prefix`` shingles and a ``group`` hash of both, for sets with a shared prefix shingle."""
    postings = sets.selectExpr(
        "set_no", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .count()
        .filter("count > 1")
        .withColumn("holders", F.col("count"))
    )
    # Pack each shingle into one integer that sorts rarest first: its log frequency, followed by most of its hash.
    rank = "shiftleft(bigint(least(4 * log2(holders), 127)), 56) | shiftrightunsigned(shingle, 8) AS rank"
    return (
        look_up(postings, shared_shingles, ["shingle"], "count")
        .filter("holders IS NOT NULL")
        .selectExpr("set_no", "size", rank)
        .repartition("set_no")
        .groupBy("set_no", "size")
        .agg(F.sort_array(F.collect_list("rank")).alias("shared"))
        .filter(f"size(shared) > {params.suffix_size}")
        .selectExpr(
            "set_no",
            "size",
            f"slice(shared, 1, int(size(shared) - {params.suffix_size})) AS prefix",
        )
        .withColumn("group", F.xxhash64("size", "prefix"))
    )


def _assign_pools(members: DataFrame) -> DataFrame:
    """Add a ``pool`` column: the minimum group id among groups that share a prefix shingle with the member's group."""
    groups = members.groupBy("group", "prefix").agg(F.count("*").alias("n_members"))
    postings = groups.select("group", "n_members", F.explode("prefix").alias("shingle"))
    shingle_pools = postings.groupBy("shingle").agg(
        F.min("group").alias("pool"), F.count("*").alias("n_groups")
    )
    pooled_postings = look_up(postings, shingle_pools, ["shingle"], "n_groups")
    group_pools = pooled_postings.groupBy("group").agg(
        F.min("pool").alias("pool"), F.max("n_members").alias("n_members")
    )
    return look_up(members, group_pools, ["group"], "n_members")


def _assign_blocks(
    members: DataFrame, params: JaccardJoinParams
) -> tuple[DataFrame, int]:
    """Materialize members with their pool's ``n_blocks`` and a ``block_no``, and count those in multi-block pools."""
    weight = F.greatest("size", F.lit(params.block_shingles // MAX_BLOCK_MEMBERS))
    n_blocks = F.least(F.ceil(F.sum(weight) / params.block_shingles), F.count("*"))
    pool_sizes = members.groupBy("pool").agg(
        n_blocks.alias("n_blocks"), F.count("*").alias("n_members")
    )
    with_pool_sizes = look_up(
        members.drop("n_blocks"), pool_sizes, ["pool"], "n_members"
    )
    with_blocks = with_pool_sizes.withColumn(
        "block_no", F.pmod(F.xxhash64("set_no"), "n_blocks")
    )
    return materialize_with_sum(with_blocks, F.col("n_blocks") > 1)


def _block_key_sql(pool: str, block_no: str) -> str:
    return f"named_struct('pool', {pool}, 'block_no', {block_no})"


def _adjacent_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``block`` of a multi-block pool with two ``host`` blocks: itself and the next one, wrapping around."""
    blocks = (
        members.filter("n_blocks > 1").select("pool", "block_no", "n_blocks").distinct()
    )
    block_key = _block_key_sql("pool", "block_no")
    next_key = _block_key_sql("pool", "(block_no + 1) % n_blocks")
    return blocks.selectExpr(
        f"{block_key} AS block", f"explode(array({block_key}, {next_key})) AS host"
    )


def _candidate_block_pairs(members: DataFrame) -> DataFrame:
    """Return all (``block``, ``host``) pairs whose pools share a prefix shingle, except within a connected pool.

    The smaller pool's block is shuffled to the host, so a large pool is not replicated for every small one it overlaps.
    """
    pools = members.selectExpr(
        "struct(n_blocks, pool, is_connected) AS own", "explode(prefix) AS shingle"
    ).distinct()
    return (
        pools.join(pools.withColumnRenamed("own", "other"), "shingle")
        .filter("own < other OR own = other AND NOT own.is_connected")
        .select("own", "other")
        .distinct()
        .selectExpr("*", "explode(sequence(0, own.n_blocks - 1)) AS block_no")
        .repartition("own", "block_no")
        .selectExpr(
            "*",
            "explode(sequence(if(own = other, block_no, 0), other.n_blocks - 1)) AS host_no",
        )
        .selectExpr(
            f"{_block_key_sql('own.pool', 'block_no')} AS block",
            f"{_block_key_sql('other.pool', 'host_no')} AS host",
        )
    )


class _Candidates:
    """Materialized join state: signature ``rows``, their ``distinct`` sets, and group ``members`` assigned to blocks."""

    def __init__(self, docs: DataFrame, params: JaccardJoinParams):
        self._join = params
        self.rows = materialize(_compute_signatures(docs, params))
        self.distinct = materialize(_deduplicate_sets(self.rows, params))
        self._sets = materialize(_get_candidate_sets(docs, self.distinct, params))
        pooled = _assign_pools(
            materialize(_compute_prefixes(self._sets, params))
        ).withColumn("is_connected", F.lit(False))
        self.members, self.n_crowded = _assign_blocks(pooled, params)

    def verify(
        self,
        block_pairs: DataFrame,
        to_batches: Callable[[Iterator[np.ndarray]], Iterator],
        schema: str,
    ) -> DataFrame:
        """Shuffle blocks to their hosts and stream each task's ``find_similar_pairs`` results through ``to_batches``."""
        threshold = Fraction(self._join.percent, 100)

        def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            host_key = host = None
            for row in (row for batch in batches for row in batch.to_struct_array()):
                block = Block.of(row["groups"].values)
                if row["block"] == row["host"]:
                    host_key, host = row["host"], block
                if row["host"] == host_key and row["is_visit"].as_py():
                    yield find_similar_pairs(host, block, threshold)

        batch_expr = f"block.block_no div {BLOCKS_PER_BATCH} AS party"
        assignments = (
            block_pairs.selectExpr(
                "host",
                batch_expr,
                "stack(2, block, true, host, false) AS (block, is_visit)",
            )
            .groupBy("host", "party", "block")
            .agg(F.bool_or("is_visit").alias("is_visit"))
        )
        members = self.members.selectExpr(
            "set_no", "size", "prefix", f"{_block_key_sql('pool', 'block_no')} AS block"
        )
        block_sizes = members.groupBy("block").agg(F.sum("size").alias("load"))
        assignments, n_shingles = materialize_with_sum(
            assignments.join(block_sizes, "block"), F.col("load")
        )
        group = F.expr(
            f"struct(size, prefix, {self._join.suffix_size} AS suffix_size, members)"
        )
        return (
            members.join(self._sets, "set_no")
            .join(assignments, "block")
            .repartition(
                estimate_num_partitions(block_pairs.sparkSession, n_shingles),
                "host",
                "party",
            )
            .groupBy("host", "party", "block", "is_visit", "size", "prefix")
            .agg(F.collect_list(F.struct("set_no", "shingles")).alias("members"))
            .groupBy("host", "party", "block", "is_visit")
            .agg(F.collect_list(group).alias("groups"))
            .sortWithinPartitions("host", "party", F.expr("block != host"))
            .mapInArrow(lambda batches: to_batches(compare_blocks(batches)), schema)
        )

    def stars(self, block_pairs: DataFrame) -> DataFrame:
        """Verify the block pairs and contract their links into a smaller edge set with the same connectivity."""
        return self.verify(
            block_pairs,
            lambda results: contract_edges(links[:2] for links in results),
            STAR_SCHEMA,
        )

    def connect_crowds(self) -> DataFrame:
        """Link adjacent blocks of large pools, and move each component that fills a block into its own connected pool."""
        roots = materialize(
            connected_components(self.stars(_adjacent_block_pairs(self.members))).toDF(
                "set_no", "root"
            )
        )
        with_roots = self.members.join(roots, "set_no", "left")
        components = with_roots.groupBy("root").agg(
            F.sum("size").alias("load"), F.count("*").alias("n_members")
        )
        is_large = f"root IS NOT NULL AND (load >= {self._join.block_shingles:d} OR n_members >= {MAX_BLOCK_MEMBERS})"
        components = components.selectExpr(
            "root", "n_members", f"{is_large} AS is_connected"
        )
        flagged_members = look_up(
            with_roots.drop("is_connected"), components, ["root"], "n_members"
        )
        pool = F.expr("if(is_connected, root * 2, pool | 1)")
        self.members, _ = _assign_blocks(
            flagged_members.withColumn("pool", pool).drop("root"), self._join
        )
        return roots


def find_jaccard_components(
    docs: DataFrame, params: JaccardJoinParams = JaccardJoinParams()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on whitespace with A to Z lowercased, and a text shorter than a shingle counts as one shingle.
    Shingles are compared by 64-bit hashes. The similarity threshold is inclusive. A null or blank text has an empty
    set and matches nothing, and long texts are never truncated. Duplicate rows are all returned. Rows with a null id
    are linked too, but ``component_id`` is null only if the component has no other id. No other column is read.
    """
    candidates = _Candidates(docs, params)
    initial_roots = candidates.connect_crowds() if candidates.n_crowded else None
    links = candidates.stars(_candidate_block_pairs(candidates.members))
    roots = connected_components(
        links if initial_roots is None else links.union(initial_roots)
    ).toDF("set_no", "root")
    with_roots = materialize(
        candidates.distinct.join(roots, "set_no", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "set_no"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first.doc_id").alias("leader"), F.count("*").alias("n_sets")
    )
    set_components = look_up(with_roots, component_ids, ["root"], "n_sets").select(
        "digest", "leader", "copies"
    )
    rows = candidates.rows.drop("probes")
    row_components = look_up(
        rows.filter("size > 0"), set_components, ["digest"], "copies"
    )
    return row_components.unionByName(
        rows.filter("size = 0"), allowMissingColumns=True
    ).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "coalesce(leader, key.doc_id) AS component_id",
    )


def find_jaccard_links(
    docs: DataFrame, params: JaccardJoinParams = JaccardJoinParams()
) -> DataFrame:
    """Return every similar pair of distinct sets: ``doc_id``, ``other_id``, and ``intersection`` and ``union`` sizes.

    A set is identified by the smallest id of its rows, and the smaller id comes first. A cluster of near-duplicates
    has quadratically many links; ``find_jaccard_components`` avoids them, and also documents edge-case handling.
    """
    candidates = _Candidates(docs, params)
    links = candidates.verify(
        _candidate_block_pairs(candidates.members),
        lambda results: (
            pa.record_batch(list(links), LINK_COLUMNS) for links in results
        ),
        ", ".join(f"`{name}` bigint" for name in LINK_COLUMNS),
    )
    links = materialize(links)
    for join_key, alias in (("set_no", "one"), ("other_no", "other")):
        doc_keys = candidates.distinct.filter("is_open").selectExpr(
            f"set_no AS {join_key}", f"first AS {alias}"
        )
        links = join_by_size(links, doc_keys, [join_key])
    id_exprs = (
        "least(one, other).doc_id AS doc_id",
        "greatest(one, other).doc_id AS other_id",
    )
    return links.selectExpr(*id_exprs, "intersection", "`union`")
