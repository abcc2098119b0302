"""Test whitening against an eigendecomposition of the full covariance matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clonetally import execution
from clonetally.llm import queries, whitening
from clonetally.llm.chebyshev import EigenConvergenceError, compute_top_eigenpairs
from clonetally.llm.whitening import fit_whitening, whiten
from tests.helpers import collect_rows

SPECTRA = {
    "flat": np.linspace(1.05, 0.95, 200),
    "flat over dead dimensions": np.append(np.linspace(1.05, 0.95, 197), np.zeros(3)),
    "flat over a few weak dimensions": np.append(
        np.linspace(1.05, 0.95, 195), np.full(5, 0.6)
    ),
    "power law": 1 / np.arange(1, 201),
    "one giant": np.append(1e7, np.linspace(2, 1, 199)),
    "steep": 10.0 ** -np.arange(200),
    "tied": np.repeat([3.0, 2.0, 1.0], [2, 50, 148]),
    "more tied than the block holds": np.repeat([2.0, 1.0, 0.0], [70, 60, 70]),
    "all equal": np.ones(200),
    "low rank": np.append([5.0, 4.0], np.zeros(198)),
}


def solve(spectrum, max_passes=200):
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[
        0
    ]
    matrix = rotation * spectrum @ rotation.T
    return matrix, compute_top_eigenpairs(
        matrix.__matmul__, len(matrix), spectrum.sum(), 4, 28, 1e-13, max_passes
    )


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).select(
        "*", *(F.lit("own").alias(name) for name in ("point", "whitened", "n", "c"))
    )


def brute_force(rows):
    """Yield the expected query rows, excluding the ``identity_error`` column."""
    valid_rows = [
        (vec_id, v)
        for vec_id, v in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    n_dims = max((len(vector) for _, vector in valid_rows), default=0)
    points = [
        (vec_id, (*(math.floor(256 * c) for c in v), *[0] * (n_dims - len(v))))
        for vec_id, v in valid_rows
    ]
    distinct_points = np.array(list({point for _, point in points}))
    if len(distinct_points) < 2:
        return
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.atleast_2d(np.cov(distinct_points.T, bias=True)))
    )
    for vec_id, point in points:
        deviation = sum(
            (len(distinct_points) * x - int(total)) ** 2
            for x, total in zip(point, distinct_points.sum(axis=0))
        )
        for i in np.flatnonzero(eigenvalues[:4] > 1e-11 * eigenvalues[0]):
            axis = eigenvectors[:, i] * np.sign(
                eigenvectors[np.abs(eigenvectors[:, i]).argmax(), i]
            )
            whitened_and_explained = (
                point - distinct_points.mean(axis=0)
            ) @ axis / math.sqrt(eigenvalues[i]), eigenvalues[i] / eigenvalues.sum()
            yield vec_id, int(i) + 1, len(distinct_points), (
                deviation if deviation < 2**63 else None
            ), *whitened_and_explained


def assert_whitened(actual, input_rows):
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:4]), row[4]))
        for rows in (actual, brute_force(input_rows))
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.allclose(
        [row[4:6] for row in actual],
        [row[4:] for row in expected],
        rtol=1e-8,
        atol=1e-8,
    )
    assert all(row[6] < 1e-9 for row in actual)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_within_tolerance_for_all_spectra(name):
    matrix, pairs = solve(SPECTRA[name])
    scale = SPECTRA[name][0]
    assert np.allclose(pairs.values, SPECTRA[name][:4], rtol=0, atol=1e-12 * scale)
    assert np.allclose(
        matrix @ pairs.vectors, pairs.vectors * pairs.values, rtol=0, atol=1e-12 * scale
    )
    assert np.allclose(pairs.vectors.T @ pairs.vectors, np.eye(4))


def test_chebyshev_filter_outperforms_power_iteration_and_raises_on_non_convergence():
    spectrum = SPECTRA["flat"]
    assert 20 * solve(spectrum)[1].passes < math.log(1e-13) / math.log(
        spectrum[32] / spectrum[3]
    )
    with pytest.raises(EigenConvergenceError, match="after 9 passes"):
        solve(spectrum, max_passes=9)


def test_whitens_vectors_with_large_mean_using_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(execution, "MIN_ROWS_PER_TASK", 10)
    vectors = 1e6 + np.random.default_rng(2).normal(size=(300, 20)) * 0.5 ** np.arange(
        20
    )
    embeddings_df = embeddings(
        spark, [*enumerate(vectors.tolist()), (300, None), (301, [math.nan] * 20)]
    )
    model = fit_whitening(embeddings_df, "embedding", 3, guards=5)
    assert model.n == 300 and model.passes > 1
    assert np.allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-4:-1],
        rtol=1e-9,
    )
    rows = sorted(
        collect_rows(
            whiten(embeddings_df, "embedding", model).select("vec_id", "whitened")
        )
    )
    *whitened, null_result, nan_result = (coordinates for _, coordinates in rows)
    assert (
        np.allclose(np.cov(np.array(whitened).T, bias=True), np.eye(3), atol=1e-9)
        and null_result is nan_result is None
    )


@pytest.mark.parametrize(
    "entry, size",
    [(-128, 1), (128, 2), (2**15, 4), (0.5, 4), (2**24 + 1, 8), (1e300, 8)],
)
def test_block_is_downcast_to_smallest_lossless_dtype(entry, size):
    downcast = whitening._downcast_lossless(np.array([[1.0, entry]]))
    assert downcast.itemsize == size and downcast.tolist() == [[1.0, entry]]


REGULAR_ROWS = list(
    enumerate(
        (np.random.default_rng(3).normal(size=(90, 40)) * 0.9 ** np.arange(40)).tolist()
    )
)
MAX_BEFORE_OVERFLOW = math.isqrt(2**63 - 1) // 5
TABLES = {
    "odd rows": [
        *REGULAR_ROWS,
        *[REGULAR_ROWS[0]] * 40,
        (None, REGULAR_ROWS[1][1]),
        (1, [0.5, -0.25]),
        (100, []),
        *enumerate(
            [None, [None] * 40, [1.0, math.nan], [math.inf] * 50, [-math.inf]], 101
        ),
    ],
    "a line": [(i, [float(i), 2.0 * i, 1.0]) for i in range(5)],
    "beyond 64 bits": [(1, [1e9]), (2, [-1e9]), (3, [0.0])],
    "either side of 63 bits": [
        (x, [x / 256])
        for x in (
            0,
            MAX_BEFORE_OVERFLOW,
            -MAX_BEFORE_OVERFLOW,
            MAX_BEFORE_OVERFLOW + 1,
            -MAX_BEFORE_OVERFLOW - 1,
        )
    ],
    "far from the origin": [(i, [2.0**20 + i]) for i in range(5)],
    "one point": [(1, [0.1, 0.2]), (2, [0.1001, 0.2])],
    "nothing usable": [(1, None)],
    "empty": [],
}


@pytest.mark.parametrize("name", TABLES)
def test_query_matches_brute_force(spark, tmp_path, name):
    embeddings(spark, TABLES[name]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_whitened(
        collect_rows(queries.whitened_embeddings(spark, str(tmp_path))), TABLES[name]
    )
