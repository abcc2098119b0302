"""Connected components of a graph with 64-bit node IDs, computed by blockwise edge contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import look_up, materialize_with_sum
from clonetally.llm.words import scramble

EDGES_PER_BLOCK = 250_000
STAR_SCHEMA = "node bigint, centre bigint"


def _build_stars(links: np.ndarray, seed: int) -> np.ndarray:
    """Link every node to the first node of its component, in a pseudorandom order that is consistent across blocks."""
    endpoints = links.ravel()
    _, first_idx, inverse = np.unique(
        scramble(endpoints.view(np.uint64) + seed),
        return_index=True,
        return_inverse=True,
    )
    parent = np.arange(len(first_idx))
    active_edges = inverse.reshape(2, -1)
    while active_edges.size:
        np.minimum.at(parent, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        active_edges = parent[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    return np.stack([endpoints[first_idx], endpoints[first_idx[parent]]])


def contract_edges(
    chunks: Iterable[np.ndarray], block_links: int = EDGES_PER_BLOCK, seed: int = 0
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of (2, n) edge arrays into star graphs with the same connectivity, using bounded memory."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= block_links:
            stars = _build_stars(np.hstack(buffer), seed)
            buffer, n_buffered = [stars], stars.shape[1]
            if 2 * n_buffered >= block_links:
                yield pa.record_batch(list(stars), ["node", "centre"])
                buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.record_batch(
            list(_build_stars(np.hstack(buffer), seed)), ["node", "centre"]
        )


def _components(
    links: DataFrame, n_links: int, block_links: int, depth: int
) -> DataFrame:
    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, block_links)
            for batch in batches
            for start in range(0, len(batch), block_links)
        )
        return contract_edges(
            (np.stack(block.columns) for block in blocks), block_links, depth
        )

    stars = links.coalesce(max(1, math.ceil(n_links / block_links))).mapInArrow(
        contract_blocks, STAR_SCHEMA
    )
    nodes = stars.groupBy("node").agg(
        F.sort_array(F.collect_set("centre")).alias("centres")
    )
    nodes, n_centre_edges = materialize_with_sum(nodes, F.size("centres") - 1)
    node_roots = nodes.selectExpr("node", "centres[0] AS root")
    if not n_centre_edges:
        return node_roots
    centre_edges = nodes.selectExpr(
        "centres[0] AS one", "explode(slice(centres, 2, size(centres))) AS other"
    )
    root_mapping = _components(
        centre_edges, n_centre_edges, block_links, depth + 1
    ).toDF("root", "new_root")
    root_mapping = root_mapping.join(node_roots.groupBy("root").count(), "root")
    return look_up(node_roots, root_mapping, ["root"], "count").selectExpr(
        "node", "coalesce(new_root, root) AS root"
    )


def connected_components(
    links: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` of the two-column edge list ``links`` with the ``root`` that identifies its component.

    Each block of edges is contracted into star graphs. A node has at most one centre per block regardless of its degree,
    and centres that share a node form the next, smaller graph. Chains take a logarithmic number of passes.
    """
    return _components(*materialize_with_sum(links), block_links, depth=1)
