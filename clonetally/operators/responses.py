"""Cluster lineages by control and stress fitness, running k-means for all experiments in parallel.

Each pass assigns all lineages to their nearest centre and aggregates them into a bounded grid of cells per
cluster. The k-means iterations then run on the cells, which minimises the number of passes over the lineages.
An experiment has converged, and is excluded from later passes, once its cluster means match its current centres.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_by_size, materialize, materialize_with_sum
from clonetally.functions.structs import expand_struct

GRID_SIZE = 512
NUM_STARTS = 4
MAX_CELL_STEPS = 300
MAX_SHIFT = 1e-7
AXES = ("control_fitness", "stress_fitness")
CENTRES_SCHEMA = (
    "experiment string, centres array<array<double>>, cell_size double, settled boolean"
)


def response_points(
    fitness: DataFrame, stress: str = "stress", control: str = "control"
) -> DataFrame:
    """Return mean control and stress fitness across replicates, for lineages fitted under both treatments."""
    # Round to 12 decimals so that identical lineages compare equal regardless of summation order.
    means = [
        F.round(
            F.avg(F.when(F.col("treatment") == treatment, F.col("fitness"))), 12
        ).alias(axis)
        for axis, treatment in zip(AXES, (control, stress))
    ]
    return (
        fitness.groupBy("experiment", "barcode").agg(*means).dropna(subset=list(AXES))
    )


def _group_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each non-empty cluster's weighted mean, clipped to its range so that a single point's mean is exact."""
    masks = (labels == label for label in np.unique(labels))
    return np.array(
        [
            np.average(points[m], 0, weights[m]).clip(
                points[m].min(axis=0), points[m].max(axis=0)
            )
            for m in masks
        ]
    )


def _k_means(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from ``centres``, adding missing ones with k-means++. Return the cost and centres."""
    for _ in range(MAX_CELL_STEPS):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        costs = weights * distances.min(axis=1)
        previous_centres = centres
        if len(centres) < k and costs.any():
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        else:
            centres = _group_means(points, weights, distances.argmin(axis=1))
        if np.array_equal(centres, previous_centres):
            break
    return costs.sum(), centres


def _next_centres(cells: pd.DataFrame, k: int, seed: int) -> pd.DataFrame:
    """Compute an experiment's next centres from its grid cells and flag whether they have converged."""
    cells = cells.sort_values(["group_no", "x_cell", "y_cell"])
    low = cells[["x_min", "y_min"]].to_numpy()
    high = cells[["x_max", "y_max"]].to_numpy()
    points = cells[["x_mean", "y_mean"]].to_numpy().clip(low, high)
    weights = cells["lineages"].to_numpy()
    means = _group_means(points, weights, cells["group_no"].to_numpy())
    current_centres = (
        cells.groupby("group_no")[["x_centre", "y_centre"]].first().to_numpy()
    )
    extent = (high - low).max()
    has_all_clusters = len(means) == k or (len(means) == len(cells) and extent == 0)
    converged = has_all_clusters and np.abs(means - current_centres).max() <= MAX_SHIFT
    if converged:
        centres = current_centres[np.lexsort(means.T)]
    elif len(cells) < k and extent > 0:
        # Outliers made the grid too coarse, so distinct lineages share a cell. Split the widest cell.
        cell, axis = np.unravel_index((high - low).argmax(), low.shape)
        centres = np.vstack([points, points[cell]])
        centres[[cell, -1], axis] = low[cell, axis], high[cell, axis]
    else:
        rng = np.random.default_rng(seed)
        results = [
            _k_means(points, weights, means, k, rng)
            for _ in range(1 if has_all_clusters else NUM_STARTS)
        ]
        centres = min(results, key=lambda result: result[0])[1]
    return (
        cells[["experiment", "cell_size"]]
        .head(1)
        .assign(centres=[centres.tolist()], settled=converged)
    )


def _assign_nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest centre and its ``group_no``. Break ties by coordinates so renumbering preserves membership."""
    nearest_sql = """
        array_min(transform(centres, (c, i) -> struct(
            pow(control_fitness - c[0], 2) + pow(stress_fitness - c[1], 2) AS distance,
            c[0] AS x_centre, c[1] AS y_centre, i + 1 AS group_no)))
    """
    return join_by_size(points, centres, ["experiment"]).select(
        "*", expand_struct(F.expr(nearest_sql))
    )


def _cells(assigned: DataFrame) -> DataFrame:
    """Aggregate the lineage count and the min, mean and max fitness per cluster and grid cell."""
    grid_keys = []
    agg_exprs = [F.count("*").alias("lineages")]
    for name, axis in zip("xy", AXES):
        grid_keys.append(F.expr(f"floor({axis} / cell_size) AS {name}_cell"))
        agg_exprs += [
            F.expr(f"{stat}({axis}) AS {name}_{stat}")
            for stat in ("min", "mean", "max")
        ]
    return assigned.groupBy(
        "experiment", "cell_size", "group_no", "x_centre", "y_centre", *grid_keys
    ).agg(*agg_exprs)


def group_responses(points: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add ``group_no``: one of ``k`` clusters per experiment, numbered by ascending mean stress fitness.

    Every lineage is assigned to the cluster with the nearest mean.
    """

    def update_centres(cells: pd.DataFrame) -> pd.DataFrame:
        return _next_centres(cells, k, seed)

    points = materialize(points)
    extent_sql = f"greatest({', '.join(f'max({axis}) - min({axis})' for axis in AXES)})"
    centres = points.groupBy("experiment").agg(
        F.array(F.array(*map(F.min, AXES))).alias("centres"),
        F.expr(f"greatest({extent_sql} / {GRID_SIZE}, 1e-13) AS cell_size"),
    )
    active, converged, n_active = points, [], None
    while n_active != 0:
        updates = (
            _cells(_assign_nearest_centre(active, centres))
            .groupBy("experiment")
            .applyInPandas(update_centres, CENTRES_SCHEMA)
        )
        updates, n_unconverged = materialize_with_sum(updates, F.expr("NOT settled"))
        converged.append(updates.filter("settled"))
        centres = updates.filter("NOT settled")
        if n_active and 0 < n_unconverged < n_active:
            active = materialize(
                join_by_size(
                    active, centres.select("experiment"), ["experiment"], "left_semi"
                )
            )
        n_active = n_unconverged
    return _assign_nearest_centre(points, reduce(DataFrame.union, converged)).select(
        *points.columns, "group_no"
    )
