"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

Anchors are the codewords of a covering code: every point lies within the covering radius of one, its *home* anchor.
Replicating a point to every anchor within that radius plus the threshold co-locates it with each neighbour at
that neighbour's home anchor, so points only need to be compared per anchor (Afrati et al., ICDT 2014).

This module uses the Hamming code, which is perfect and has covering radius 1. Over all 64 bits, a threshold of 3
would need about 10,000 replicas per fingerprint. However, one half must then differ in at most 1 bit, so each half is
covered separately with threshold 1: 32 replicas in total, over 2**27 anchors. Larger distances use more parts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import broadcast_if_small
from clonetally.llm.components import STAR_SCHEMA, contract_edges

MAX_DISTANCE = 15
TILE_ROWS = 8192
MAX_BATCH_COMPARISONS = 2**18


def code_length(max_distance: int) -> int:
    """Return the Hamming code length (part width minus one) such that some part differs in at most one bit."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    return next(
        64 // n_parts - 1 for n_parts in (2, 4, 8) if max_distance < 2 * n_parts
    )


def _split_fingerprints(fingerprints: DataFrame, code_bits: int) -> DataFrame:
    part_exprs = [
        f"shiftright(fingerprint, {shift}) & {2**code_bits - 1}L"
        for shift in range(0, 64, code_bits + 1)
    ]
    return fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({', '.join(part_exprs)})) AS (part, point)"
    )


def explode_anchors(points: DataFrame, code_bits: int) -> DataFrame:
    """Explode each ``point`` into one row per ``anchor`` within Hamming distance 2, flagging its ``home`` anchor.

    Flipping bit i (1-based) XORs the syndrome with i, so the flips that produce a codeword are
    the pairs (i, i XOR syndrome), where 0 means no flip.
    """
    parity_masks = [
        sum(1 << bit for bit in range(code_bits) if bit + 1 >> i & 1)
        for i in range(code_bits.bit_length())
    ]
    syndrome = " + ".join(
        f"bit_count(point & {mask}L) % 2 * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    return (
        points.selectExpr("*", f"{syndrome} AS syndrome")
        .selectExpr("*", f"explode(sequence(0, {code_bits})) AS flip")
        .filter("flip = 0 OR flip < flip ^ syndrome")
        .selectExpr(
            *points.columns,
            "point ^ shiftright(shiftleft(1L, flip) ^ shiftleft(1L, flip ^ syndrome), 1) AS anchor",
            "flip = 0 AS home",
        )
    )


def _find_hot_anchors(points: DataFrame, code_bits: int, tile_rows: int) -> DataFrame:
    """Return the skewed anchors that exceed ``tile_rows`` and the number of ``blocks`` to split each into.

    Only frequent points are counted; the rest add at most ``tile_rows`` rows to an anchor in total.
    """
    points_per_anchor = 1 + code_bits * (code_bits + 1) // 2
    frequent_points = (
        points.groupBy("part", "point")
        .count()
        .filter(F.col("count") > tile_rows // points_per_anchor)
    )
    anchors = explode_anchors(frequent_points, code_bits).groupBy("part", "anchor")
    return anchors.agg(F.ceil(F.sum("count") / tile_rows).alias("blocks")).filter(
        "blocks > 1"
    )


def replicate_to_cells(
    fingerprints: DataFrame, code_bits: int, tile_rows: int
) -> DataFrame:
    """Replicate each fingerprint by ``cell``, which identifies an anchor or one block pair of a skewed anchor."""
    points = _split_fingerprints(fingerprints, code_bits)
    return (
        explode_anchors(points, code_bits)
        .join(
            broadcast_if_small(_find_hot_anchors(points, code_bits, tile_rows)),
            ["part", "anchor"],
            "left",
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(part, anchor, least(own, other), greatest(own, other)) AS cell",
            "fingerprint",
            "home",
        )
    )


def _cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (home fingerprints, all fingerprints) for each cell with candidate pairs. Input must be sorted by cell."""
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                rows,
                np.stack(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                ),
            ]
        )
        cells, fingerprints, is_home = rows
        starts = np.append(0, np.flatnonzero(cells[1:] != cells[:-1]) + 1)
        has_candidates = (np.diff(starts) > 1) & (
            np.add.reduceat(is_home, starts)[:-1] > 0
        )
        for start, end in zip(starts[:-1][has_candidates], starts[1:][has_candidates]):
            yield fingerprints[start:end][is_home[start:end] > 0], fingerprints[
                start:end
            ]
        rows = rows[:, starts[-1] :]
    yield rows[1][rows[2] > 0], rows[1]


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for home_fingerprints, candidates in _cells(batches):
        chunk_size = 1 + MAX_BATCH_COMPARISONS // (1 + len(candidates))
        for start in range(0, len(home_fingerprints), chunk_size):
            chunk = home_fingerprints[start : start + chunk_size, None]
            is_close = (
                np.bitwise_count((chunk ^ candidates).view(np.uint64)) <= max_distance
            )
            home_idx, candidate_idx = np.nonzero(is_close & (chunk < candidates))
            if len(home_idx):
                yield np.stack([chunk[home_idx, 0], candidates[candidate_idx]])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (``node``, ``centre``) edges with the same connectivity as all distinct pairs within ``max_distance``.

    Each task immediately contracts its pairs into star graphs, so dense clusters do not produce quadratic output.
    """
    cells = replicate_to_cells(fingerprints, code_length(max_distance), tile_rows)
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            lambda batches: contract_edges(_find_close_pairs(batches, max_distance)),
            STAR_SCHEMA,
        )
        .filter("node != centre")
    )
