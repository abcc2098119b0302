"""Assign each erroneous barcode to its parent, using the rule described in ``correction``.

That rule is phrased as a sequential scan of each sample in rank order, but does not require one. Every barcode ranked
above an abundant barcode is also abundant and therefore registered (eligible as a parent), which resolves most parents
in one pass. Only *rare* barcodes, those below ``min_centroid``, depend on each other, through keys that no abundant
barcode shares. These few barcode-key *links* are iterated to a fixed point: in memory for scopes with at most
``LINKS_PER_BLOCK`` links, and otherwise in distributed passes over a shrinking frontier.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clonetally.execution import (
    broadcast_if_small,
    join_by_size,
    materialize,
    materialize_with_sum,
)
from clonetally.functions.count_tests import critical_mean
from clonetally.functions.dna import abundance_sort_key
from clonetally.functions.worker_memory import release_unused_memory
from clonetally.operators.forest import resolve_roots

LINKS_PER_BLOCK = 250_000


def _propagate_registration(block: pa.Table) -> pa.Array:
    """Test each key's top-ranked registered barcode as a parent, repeating until no new barcode is registered.

    Returns the row index of each barcode's best accepted parent, or null. Each link is encoded as two integers,
    the ranks of its barcode and its key, to avoid duplicating or sorting strings per link.
    """
    order = pc.sort_indices(
        block, [("n", "descending"), ("barcode", "ascending")]
    ).to_numpy()
    ranks = np.argsort(order).astype(np.int32)
    keys = block["rare_keys"]
    link_ranks = np.repeat(ranks, pc.list_value_length(keys).to_numpy())
    link_keys = (
        pc.rank(pc.list_flatten(keys), tiebreaker="dense").to_numpy().astype(np.int32)
        - 1
    )
    error_mean, threshold = (
        block[name].to_numpy()[order] for name in ("error_mean", "critical_mean")
    )
    registered = block["parent"].is_valid().to_numpy()[order]
    while True:
        best_by_key = np.full(len(link_keys), len(block) - 1, np.int32)
        np.minimum.at(
            best_by_key,
            link_keys[registered[link_ranks]],
            link_ranks[registered[link_ranks]],
        )
        candidates = best_by_key[link_keys]
        accepted = (candidates < link_ranks) & (
            error_mean[candidates] > threshold[link_ranks]
        )
        if registered[link_ranks[accepted]].all():
            parent_ranks = np.arange(len(block), dtype=np.int32)
            np.minimum.at(parent_ranks, link_ranks[accepted], candidates[accepted])
            return pa.array(
                order[parent_ranks[ranks]], mask=parent_ranks[ranks] == ranks
            )
        registered[link_ranks[accepted]] = True


def _with_parent_candidates(rare: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace ``rare_keys`` with the barcode (``offer``) and count (``offer_n``) of their best candidate parent."""
    schema = (
        rare.drop("rare_keys")
        .selectExpr("*", "barcode AS offer", "n AS offer_n")
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def find_candidates(block: pa.Table) -> pa.Table:
        candidates = block.select(["barcode", "n"]).take(_propagate_registration(block))
        # Workers are reused, and each would otherwise retain the scratch memory of its largest block.
        release_unused_memory()
        return pa.table(
            [*block.drop_columns("rare_keys").columns, *candidates.columns],
            schema=arrow_schema,
        )

    return rare.groupBy(*scope).applyInArrow(find_candidates, schema)


def _resolve_small_scopes(rare: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Resolve the final ``parent`` of rare barcodes in scopes whose links fit in one in-memory block."""
    candidate = F.when(
        F.expr("offer IS NOT NULL"), abundance_sort_key("offer_n", "offer")
    )
    resolved = _with_parent_candidates(rare, scope).withColumn(
        "parent", F.least("parent", candidate)
    )
    return materialize(resolved.drop("offer", "offer_n"))


def _offer_owners(frontier: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Update each barcode's ``parent``, using the top-ranked ``registered`` barcode of each of its keys as candidates.

    A key whose top-ranked barcode is already registered cannot yield a better candidate and is dropped. For a barcode
    without a parent, ``hope`` is the best candidate that would be accepted if it were registered.
    """

    def accepted_parent_sql(column: str) -> str:
        return f"if({column}.place < own.place AND {column}.error_mean > critical_mean, {column}.place, NULL)"

    group_columns = [
        name for name in frontier.columns if name not in ("parent", "rare_keys")
    ]
    key_window = Window.partitionBy("key", *scope)
    node_struct = F.struct(abundance_sort_key().alias("place"), "error_mean")
    return (
        frontier.select(
            *group_columns,
            "parent",
            node_struct.alias("own"),
            F.explode("rare_keys").alias("key"),
        )
        .withColumn("first", F.min("own").over(key_window))
        .withColumn(
            "owner", F.min(F.expr("if(registered, own, NULL)")).over(key_window)
        )
        .groupBy(group_columns)
        .agg(
            F.expr(f"min(least(parent, {accepted_parent_sql('owner')})) AS parent"),
            F.expr(f"min({accepted_parent_sql('first')}).barcode AS hope"),
            F.expr("collect_list(key) FILTER (WHERE NOT first <=> owner) AS rare_keys"),
        )
        .withColumn("hope", F.expr("if(parent IS NULL, hope, NULL)"))
    )


def _resolve_large_scopes(rare: DataFrame, scope: Sequence[str]) -> Iterator[DataFrame]:
    """Resolve the final ``parent`` of rare barcodes in scopes of any size, yielding one DataFrame per pass.

    A chain of pending candidates (``hope``) that ends in a newly registered barcode is registered at once by pointer
    doubling, so long chains need no extra passes. A barcode leaves the frontier once its keys are dropped or it has
    neither a parent nor a pending candidate, and a scope leaves once a pass registers no new barcode in it.
    """
    frontier = rare.withColumn("registered", F.isnotnull("parent"))
    is_new = "parent IS NOT NULL AND NOT registered"
    scope_key = F.struct(F.lit(0), *scope)
    while True:
        updated, n_new = materialize_with_sum(
            _offer_owners(frontier, scope), F.expr(is_new)
        )
        if not n_new:
            yield updated
            return
        active_scopes = broadcast_if_small(
            updated.filter(is_new).select(scope_key.alias("moving")).distinct()
        )
        flagged = updated.join(active_scopes, scope_key == F.col("moving"), "left")
        is_active = F.expr(
            "moving IS NOT NULL AND size(rare_keys) > 0 AND (parent IS NOT NULL OR hope IS NOT NULL)"
        )
        yield flagged.filter(~is_active)
        chains = (
            flagged.filter(is_active)
            .withColumnRenamed("parent", "found")
            .withColumnRenamed("hope", "parent")
        )
        new_roots = updated.filter(is_new).selectExpr(
            *scope, "barcode AS root", "true AS reached"
        )
        frontier = (
            join_by_size(
                resolve_roots(chains, scope), new_roots, ["root", *scope], "left"
            )
            .withColumns(
                {
                    "parent": F.col("found"),
                    "registered": F.expr("found IS NOT NULL OR reached IS NOT NULL"),
                }
            )
            .select(frontier.columns)
        )


def assign_parents(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Assign a ``parent`` to ``most_abundant_neighbours`` rows, using the ``min_centroid`` and ``error_rate`` columns.

    The Poisson test is monotonic in the parent's count, so a barcode that fails against its most abundant neighbour
    fails against all of them. The registered set only grows: once it converges, the parents chosen from it are final.
    """
    id_columns = list(dict.fromkeys(["barcode", *scope, "n", "min_centroid"]))
    is_plausible_error = "-leader.minus_n * error_rate > critical_mean"
    nodes = nodes.withColumn("critical_mean", critical_mean("floor(n)")).selectExpr(
        *id_columns,
        "n * error_rate AS error_mean",
        "critical_mean",
        f"if({is_plausible_error} AND -leader.minus_n >= min_centroid, leader, NULL) AS parent",
        f"if({is_plausible_error} AND size(rare_keys) > 0, rare_keys, NULL) AS rare_keys",
    )
    nodes, n_links = materialize_with_sum(nodes, F.array_size("rare_keys"))
    parts, rare = [nodes.filter("rare_keys IS NULL")], nodes.filter(
        "rare_keys IS NOT NULL"
    )
    if n_links > LINKS_PER_BLOCK:
        scope_key = F.struct(F.lit(0), *scope)
        scope_sizes = rare.groupBy(scope_key.alias("large")).agg(
            F.expr("sum(size(rare_keys)) AS links")
        )
        large_scopes = broadcast_if_small(
            scope_sizes.filter(F.col("links") > LINKS_PER_BLOCK)
        )
        parts.append(
            _resolve_small_scopes(
                rare.join(large_scopes, scope_key == F.col("large"), "left_anti"), scope
            )
        )
        parts += _resolve_large_scopes(
            rare.join(large_scopes, scope_key == F.col("large"), "left_semi"), scope
        )
    elif n_links:
        parts.append(_resolve_small_scopes(rare, scope))
    return reduce(
        DataFrame.union,
        [part.selectExpr(*id_columns, "parent.barcode AS parent") for part in parts],
    )
