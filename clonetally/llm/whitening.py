"""PCA whitening: project embeddings onto their top principal components, each scaled to unit variance.

The covariance matrix is never materialized. Vectors are stored once as dense blocks, and each ``chebyshev`` step is
one pass in which every task centres its blocks X and sums X'(XQ). Only these partial sums (dimensions by the width
of Q) are shuffled and collected, regardless of row count. Losing an executor only requires recomputing its share of
one pass. Because there are dozens of passes, each block is stored in the smallest dtype that represents it exactly.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clonetally.execution import materialize, estimate_num_partitions
from clonetally.llm.chebyshev import compute_top_eigenpairs
from clonetally.llm.words import concat_ranges

BLOCK_CELLS = 2**17
# Number of matrix cells that count as one narrow row when estimating the partition count for a pass.
CELLS_PER_ROW = 16
FAN_IN = 32
# Components below this fraction of the largest variance are treated as rounding error.
MIN_VARIANCE = 1e-11
NARROW_TYPES = ("<i1", "<i2", "<f4")


def _iter_padded_matrices(
    vectors: pa.ListArray, min_width: int = 0, dtype: type = float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of vectors as zero-padded matrices at least ``min_width`` wide, each with a mask of valid rows."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    chunk_size = max(1, BLOCK_CELLS // max(lengths.max(initial=1), min_width))
    for start in range(0, len(vectors), chunk_size):
        chunk = vectors[start : start + chunk_size]
        sizes = lengths[start : start + chunk_size]
        matrix = np.zeros((len(chunk), max(sizes.max(), min_width)), dtype)
        matrix.ravel()[
            concat_ranges(np.arange(len(chunk)) * matrix.shape[1], sizes)
        ] = chunk.flatten().to_numpy(False)
        yield matrix, chunk.is_valid().to_numpy(False) & np.isfinite(matrix).all(axis=1)


def _downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    """Cast the matrix to the first of ``NARROW_TYPES`` that preserves every value, or return it unchanged."""
    with np.errstate(invalid="ignore", over="ignore"):
        return next(
            (
                cast
                for cast in map(matrix.astype, NARROW_TYPES)
                if np.array_equal(cast, matrix)
            ),
            matrix,
        )


def _decode_block(block: pa.StructScalar, dimensions: int) -> np.ndarray:
    """Decode a stored block into a float64 matrix, zero-padded to ``dimensions`` columns."""
    cells = np.frombuffer(block["cells"].as_buffer(), block["type"].as_py()).reshape(
        block["height"].as_py(), -1
    )
    matrix = np.zeros((len(cells), dimensions))
    matrix[:, : cells.shape[1]] = cells
    return matrix


class _VectorBlocks:
    """A column's valid vectors materialized as dense matrices, with their count ``n`` and their ``dimensions``."""

    def __init__(self, rows: DataFrame, vector_col: Column):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for matrix, is_valid in _iter_padded_matrices(batch[0]):
                    if is_valid.any():
                        block = _downcast_lossless(matrix[is_valid])
                        row = *block.shape, block.dtype.str, block.tobytes()
                        yield pa.record_batch(
                            [[value] for value in row],
                            ["height", "width", "type", "cells"],
                        )

        metrics = Observation()
        blocks_df = rows.select(vector_col).mapInArrow(
            pack_blocks, "height bigint, width bigint, type string, cells binary"
        )
        self._stored = materialize(
            blocks_df.observe(
                metrics, F.sum("height").alias("n"), F.max("width").alias("width")
            )
        )
        self.n = metrics.get["n"] or 0
        self.dimensions = metrics.get["width"] or 0

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``block_fn`` over all blocks, using tree aggregation with fan-in ``FAN_IN``."""
        dimensions = self.dimensions

        def sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            total = sum(arrays)
            if np.ndim(total):
                yield pa.record_batch([[total.tobytes()]], ["cells"])

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_arrays(
                block_fn(_decode_block(row, dimensions))
                for batch in batches
                for row in batch.to_struct_array()
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_arrays(
                np.frombuffer(cells.as_buffer())
                for batch in batches
                for cells in batch["cells"]
            )

        n_partitions = estimate_num_partitions(
            self._stored.sparkSession, math.ceil(self.n * dimensions / CELLS_PER_ROW)
        )
        partial_sums_df = self._stored.coalesce(n_partitions).mapInArrow(
            sum_partition, "cells binary"
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partial_sums_df = partial_sums_df.repartition(n_partitions).mapInArrow(
                merge_partial_sums, "cells binary"
            )
        return sum(np.frombuffer(row.cells) for row in partial_sums_df.collect())


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A model fitted on ``n`` vectors: their ``mean``, unit-norm ``components`` (as columns) and ``variances``.

    ``trace`` is the total variance. ``identity_error`` is the maximum absolute difference between the covariance
    of all whitened training vectors and the identity matrix. ``passes`` is the number of eigensolver passes.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.trace

    def project(self, vectors: pa.ListArray) -> pa.Array:
        """Return each vector's whitened coordinates, or null if the vector is invalid."""
        projection = self.components / np.sqrt(self.variances)
        chunks = [pa.array([], pa.list_(pa.float64()))]
        for matrix, is_valid in _iter_padded_matrices(vectors, len(self.mean)):
            coordinates = (matrix[is_valid, : len(self.mean)] - self.mean) @ projection
            offsets = np.append(0, np.cumsum(is_valid)) * len(self.variances)
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, coordinates.ravel(), mask=pa.array(~is_valid)
                )
            )
        return pa.concat_arrays(chunks)


def _to_double_array(vector_col: Column | str) -> Column:
    return (
        (F.col(vector_col) if isinstance(vector_col, str) else vector_col)
        .cast("array<double>")
        .alias("vector")
    )


def fit_whitening(
    rows: DataFrame,
    vector_col: Column | str,
    n_components: int,
    guards: int = 28,
    tolerance: float = 1e-13,
    max_passes: int = 1000,
) -> WhiteningModel:
    """Fit the top principal components of ``vector_col``, using the population covariance.

    Null vectors and vectors with null or non-finite entries are skipped, shorter vectors are zero-padded, and
    duplicates are counted each time. Zero-variance directions are dropped, so fewer than ``n_components`` are
    returned if the vectors are too few, too short or all equal. Components with equal variance form an arbitrary
    orthonormal basis of their subspace. Signs are chosen so that each component's largest-magnitude entry is
    positive. See ``compute_top_eigenpairs`` for the other arguments.
    """
    if n_components < 1 or guards < 1:
        raise ValueError("n_components and guards must be positive")
    blocks = _VectorBlocks(rows, _to_double_array(vector_col))
    n, dimensions = blocks.n, blocks.dimensions
    mean = (
        blocks.total(lambda block: block.sum(axis=0)) / n if dimensions else np.zeros(0)
    )
    trace = (
        blocks.total(lambda block: np.square(block - mean).sum(axis=0)).sum() / n
        if dimensions
        else 0.0
    )
    if trace <= np.square(mean * np.finfo(float).eps * 16).sum():
        return WhiteningModel(n, mean, np.zeros((dimensions, 0)), np.zeros(0))

    def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
        def multiply_block(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return centred.T @ (centred @ basis)

        return blocks.total(multiply_block).reshape(basis.shape) / n

    k = min(n_components, dimensions)
    eigenpairs = compute_top_eigenpairs(
        multiply_by_covariance, dimensions, trace, k, guards, tolerance, max_passes
    )
    k = np.count_nonzero(eigenpairs.values > MIN_VARIANCE * eigenpairs.values[0])
    variances, components = eigenpairs.values[:k], eigenpairs.vectors[:, :k]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(k)]
    )

    def compute_whitened_gram(block: np.ndarray) -> np.ndarray:
        whitened = (block - mean) @ (components / np.sqrt(variances))
        return whitened.T @ whitened

    identity_error = np.abs(
        blocks.total(compute_whitened_gram) / n - np.eye(k).ravel()
    ).max()
    return WhiteningModel(
        n,
        mean,
        components,
        variances,
        float(trace),
        float(identity_error),
        eigenpairs.passes,
    )


def whiten(
    rows: DataFrame, vector_col: Column | str, model: WhiteningModel
) -> DataFrame:
    """Add a ``whitened`` column with one coordinate per component (null for invalid vectors), without a shuffle."""
    return rows.withColumn(
        "whitened",
        F.arrow_udf(lambda vectors: model.project(vectors), "array<double>")(
            _to_double_array(vector_col)
        ),
    )


def quantize_embeddings(embeddings: DataFrame, steps: int) -> DataFrame:
    """Return ``vec_id`` and ``point``, the element-wise ``floor(steps * embedding)``, for each valid embedding.

    Near-duplicate vectors map to the same point, so fitting on distinct points keeps them from biasing the result.
    """
    quantize_expr = (
        f"if(abs(c) < double('Infinity'), floor({steps:d} * double(c)), NULL)"
    )
    points_df = embeddings.selectExpr(
        "vec_id", f"explode(array(transform(embedding, c -> {quantize_expr}))) AS point"
    )
    return points_df.filter("size(array_compact(point)) = array_size(point)")


def scaled_squared_deviation(points_df: DataFrame) -> Column:
    """Return each ``point``'s squared distance from the mean of the n rows in ``points_df``, scaled by n squared.

    The result is an integer and is computed exactly. It is null on 64-bit overflow.
    """
    entries_df = points_df.select(F.posexplode(F.array_prepend("point", 1)))
    totals = (
        entries_df.groupBy("pos")
        .agg(F.try_sum("col"))
        .toArrow()
        .sort_by("pos")[1]
        .to_pylist()
    )
    n, *sums = totals or [0]
    if None in sums:
        return F.lit(None).cast("long")

    def compute_deviations(vectors: pa.Array) -> pa.Array:
        scaled_mean = np.array(sums, np.int64)
        chunks = [pa.array([], pa.int64())]
        for matrix, _ in _iter_padded_matrices(vectors, len(scaled_mean), np.int64):
            # Integers wrap around at 2**64. The float estimate detects that; the sign check catches smaller overflows.
            exact, approx = (
                np.square(factor * matrix - scaled_mean).sum(axis=1)
                for factor in (n, float(n))
            )
            chunks.append(pa.array(exact, mask=(exact < 0) | (approx > 1.5 * 2**63)))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(compute_deviations, "bigint")("point")
