"""Separate noise from signal in a sample's counts by fitting a mixture of two geometric distributions."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clonetally.operators.counts import count_spectrum

FIT_SCHEMA = (
    "sample_id string, n_barcodes bigint, noise_share double, noise_mean double, signal_mean double, "
    "log_likelihood double, suggested_cutoff bigint"
)
NUM_STARTS = 12
MAX_STEPS = 1_000_000
TOLERANCE = 1e-10


def _weighted_log_probs(
    n: np.ndarray, proportions: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return the log of each component's weighted probability of each count. A mean of 1 is a point mass at 1."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.log(proportions / means) + np.where(
            n > 1, (n - 1) * np.log1p(-1 / means), 0
        )


def _fit_spectrum(spectrum: pd.DataFrame) -> pd.DataFrame:
    """Run expectation-maximisation from several initial splits at once. Array axes: component, start, count."""
    if len(spectrum) < 2:
        return pd.DataFrame()
    spectrum = spectrum.sort_values("n")
    n = spectrum["n"].to_numpy(float)
    n_barcodes = spectrum["barcodes"].to_numpy(float)
    is_low = (
        np.arange(len(n))
        < np.unique(np.rint(np.geomspace(1, len(n) - 1, NUM_STARTS)))[:, None]
    )
    posteriors = np.stack([is_low, ~is_low]) * 0.998 + 0.001
    log_lik = np.full(len(is_low), -np.inf)
    for _ in range(MAX_STEPS):
        weights = np.maximum(posteriors, np.finfo(float).tiny) * n_barcodes
        mass = weights.sum(axis=2, keepdims=True)
        proportions = mass / mass.sum(axis=0)
        means = np.maximum((weights * n).sum(axis=2, keepdims=True) / mass, 1)
        log_probs = _weighted_log_probs(n, proportions, means)
        log_marginal = np.logaddexp(*log_probs)
        posteriors = np.exp(log_probs - log_marginal)
        prev_log_lik = log_lik
        log_lik = log_marginal @ n_barcodes
        if np.all(log_lik - prev_log_lik <= -TOLERANCE * log_lik):
            break
    else:
        raise ArithmeticError(
            f"the mixture of {spectrum['sample_id'].iloc[0]!r} did not converge in {MAX_STEPS} steps"
        )
    best_start = log_lik.argmax()
    noise, signal = np.argsort(means[:, best_start, 0])
    signal_counts = spectrum["n"][
        log_probs[signal, best_start] > log_probs[noise, best_start]
    ]
    fit = {
        "sample_id": spectrum["sample_id"].iloc[0],
        "n_barcodes": spectrum["barcodes"].sum(),
        "noise_share": proportions[noise, best_start, 0],
        "noise_mean": means[noise, best_start, 0],
        "signal_mean": means[signal, best_start, 0],
        "log_likelihood": log_lik[best_start],
        "suggested_cutoff": min(signal_counts, default=None),
    }
    return pd.DataFrame([fit])


def fit_noise_and_signal(counts: DataFrame) -> DataFrame:
    """Fit the mixture to each sample with at least two distinct counts.

    ``suggested_cutoff`` is the lowest observed count that is more likely signal than noise.
    The likelihood depends only on how many barcodes have each count, so the fit uses just the count spectrum.
    A fit that does not converge within ``MAX_STEPS`` fails the job.
    """
    return (
        count_spectrum(counts)
        .groupBy("sample_id")
        .applyInPandas(_fit_spectrum, FIT_SCHEMA)
    )
