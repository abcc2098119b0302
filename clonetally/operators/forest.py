"""Resolve the root of each node in a forest by pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import (
    join_skewed,
    materialize_with_sum,
    materialize_with_size_check,
    may_have_hot_key,
)

HOPS_PER_PASS = 3
# In a large forest, prune shortcuts once unresolved rows fall below this fraction of the rows with a parent.
UNRESOLVED_SHARE_THRESHOLD = 0.25


def _hop(
    rows: DataFrame, shortcuts: DataFrame, scope: Sequence[str], crowded: bool
) -> DataFrame:
    """Advance each row along its current ancestor's shortcut. An ancestor without a shortcut is a root."""
    update_exprs = {
        "root": "if(rooted OR stride IS NULL, root, target)",
        "depth": "if(rooted OR stride IS NULL, depth, depth + stride)",
        "rooted": "rooted OR coalesce(reaches_root, true)",
    }
    # Resolved rows use their own barcode as the join key, so the root of a large tree does not become a hot key.
    probes = rows.selectExpr("*", "if(rooted, barcode, root) AS source")
    keys = ["source", *scope]
    joined = (
        join_skewed(probes, shortcuts, keys, "left")
        if crowded
        else probes.join(shortcuts, keys, "left")
    )
    return joined.selectExpr(
        *[f"{update_exprs.get(name, name)} AS {name}" for name in rows.columns]
    )


def _prune_shortcuts(
    shortcuts: DataFrame, rows: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return a superset of the shortcuts needed for the next hop, pruning only if the keys can be broadcast."""
    key_hashes, is_small = materialize_with_size_check(
        rows.select(F.xxhash64("root", *scope).alias("asked")).distinct()
    )
    join_condition = F.xxhash64("source", *scope) == F.col("asked")
    return (
        shortcuts.join(F.broadcast(key_hashes), join_condition, "left_semi")
        if is_small
        else shortcuts
    )


def resolve_roots(
    nodes: DataFrame, scope: Sequence[str], max_depth: int | None = None
) -> DataFrame:
    """Add ``root`` and ``depth`` to a materialized forest of ``barcode`` and nullable ``parent``.

    Each pass advances only unresolved rows and at least doubles the distance covered, so the number of passes is
    logarithmic in the chain length. While many rows are unresolved, a pass is a single skew join that avoids
    shuffling the descendants of hot ancestors; once few remain, it is several regular joins.
    For the last unresolved rows of a large forest, shortcuts are pruned to avoid reshuffling the whole forest.

    If ``max_depth`` is set, deeper rows may stop early: their ``depth`` then exceeds it and their ``root``
    may be an intermediate ancestor.
    """
    state = nodes.selectExpr(
        "*",
        "coalesce(parent, barcode) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS rooted",
    )
    max_hops = HOPS_PER_PASS if max_depth is None else min(HOPS_PER_PASS, max_depth)
    resolved = state.filter("rooted")
    unresolved = state.filter("NOT rooted")
    covered_depth = 1
    n_edges = n_unresolved = unresolved.count()
    while True:
        may_be_skewed = may_have_hot_key(n_unresolved)
        shortcuts = state.filter("parent IS NOT NULL").selectExpr(
            *scope,
            "barcode AS source",
            "root AS target",
            "depth AS stride",
            "rooted AS reaches_root",
        )
        should_prune = (
            may_have_hot_key(n_edges)
            and n_unresolved < UNRESOLVED_SHARE_THRESHOLD * n_edges
        )
        if should_prune:
            shortcuts = _prune_shortcuts(shortcuts, unresolved, scope)
        hops = min(max_hops, 1) if may_be_skewed or should_prune else max_hops
        for _ in range(hops):
            unresolved = _hop(unresolved, shortcuts, scope, may_be_skewed)
        covered_depth *= hops + 1
        if max_depth is not None and covered_depth > max_depth:
            return resolved.union(unresolved).drop("rooted")
        updated, n_unresolved = materialize_with_sum(unresolved, F.expr("NOT rooted"))
        state = resolved.union(updated)
        if not n_unresolved:
            return state.drop("rooted")
        resolved = state.filter("rooted")
        unresolved = updated.filter("NOT rooted")
