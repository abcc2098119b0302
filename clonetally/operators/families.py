"""Connected components of the neighbour graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import (
    join_by_size,
    look_up,
    materialize,
    materialize_with_sum,
)
from clonetally.functions.dna import abundance_sort_key
from clonetally.operators.counts import PER_SAMPLE
from clonetally.operators.forest import resolve_roots
from clonetally.operators.neighbours import key_owners


def _merge_trees(
    forest: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Merge a materialized forest's trees along ``edges`` (``barcode``, ``other``), with one ``root`` per component.

    Each tree is contracted to a node and attached to its first neighbour in byte order. The resulting forest is
    much smaller and is merged recursively; the number of trees halves at least every two rounds.
    """
    resolved = resolve_roots(forest, scope)
    roots = resolved.select(*scope, "barcode", "root")
    cross_edges = (
        edges.join(roots, ["barcode", *scope])
        .join(roots.toDF(*scope, "other", "other_root"), ["other", *scope])
        .filter("root != other_root")
        .selectExpr(
            *scope,
            "greatest(root, other_root) AS barcode",
            "least(root, other_root) AS other"
        )
    )
    cross_edges, n_cross_edges = materialize_with_sum(cross_edges.distinct())
    if not n_cross_edges:
        return resolved
    endpoints = cross_edges.selectExpr(
        *scope, "stack(2, barcode, other, other, NULL) AS (barcode, parent)"
    )
    contracted = materialize(
        endpoints.groupBy("barcode", *scope).agg(F.min("parent").alias("parent"))
    )
    root_map = _merge_trees(contracted, cross_edges, scope).selectExpr(
        *scope, "barcode AS root", "root AS new_root"
    )
    with_new_roots = join_by_size(resolved, root_map, ["root", *scope], "left")
    return with_new_roots.withColumn("root", F.coalesce("new_root", "root")).drop(
        "new_root"
    )


def neighbour_families(
    counts: DataFrame, scope: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Label each barcode with its component's most abundant barcode (``family``), size and total reads.

    Barcodes sharing a key are linked only to the key's owner, which gives the same components as linking all pairs.
    The edges from each barcode to its most abundant neighbour already form spanning trees for most families.
    """
    owners = "sort_array(collect_set(owner) FILTER (WHERE owner.barcode != barcode)).barcode AS owners"
    nodes = (
        key_owners(counts, scope).groupBy("barcode", *scope, "n").agg(F.expr(owners))
    )
    nodes = materialize(nodes.withColumn("parent", F.get("owners", 0)))
    non_tree_edges = nodes.selectExpr(
        *scope, "barcode", "explode(array_remove(owners, parent)) AS other"
    )
    members = _merge_trees(nodes.drop("owners"), non_tree_edges, scope)
    families = members.groupBy("root", *scope).agg(
        F.min(abundance_sort_key())["barcode"].alias("family"),
        F.count("*").alias("family_size"),
        F.sum("n").alias("family_reads"),
    )
    labelled = look_up(
        members,
        families.withColumn("weight", F.col("family_size")),
        ["root", *scope],
        "weight",
    )
    return labelled.select(*scope, "barcode", "family", "family_size", "family_reads")
