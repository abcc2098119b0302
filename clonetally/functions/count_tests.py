"""Statistical tests for whether a barcode could be a sequencing error of a more abundant barcode."""

import json
import math
from fractions import Fraction
from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from clonetally.params import ClusterParams

SIGNIFICANCE_LEVEL = 0.05
TABULATED_COUNTS = 256


@cache
def _critical_means_json() -> str:
    """Return a JSON array of the Poisson means at which P(X >= c) equals the significance level, for c = 1, 2, ..."""
    counts = np.arange(1, TABULATED_COUNTS + 1)
    outcomes = counts - 1
    log_factorials = np.array([math.lgamma(count) for count in counts])
    low = np.zeros(len(counts))
    high = counts.astype(float)
    for _ in range(60):
        mean = (low + high) / 2
        pmf = np.exp(np.outer(np.log(mean), outcomes) - mean[:, None] - log_factorials)
        too_high = 1 - np.tril(pmf).sum(axis=1) > SIGNIFICANCE_LEVEL
        low = np.where(too_high, low, mean)
        high = np.where(too_high, mean, high)
    return json.dumps(low.tolist())


def critical_mean(count_col: str) -> Column:
    """Return the Poisson mean above which observing at least ``count_col`` events is not significant.

    P(Poisson(m) >= c) is the CDF of Gamma(c) at m, so this is a gamma quantile. Small counts use a lookup
    table. Larger counts use the Cornish-Fisher expansion, which is accurate to eleven digits in that range.
    This reduces the test to one comparison in generated code instead of a sum of c terms.
    """
    z = NormalDist().inv_cdf(SIGNIFICANCE_LEVEL)
    coefficients = (
        1.0,
        z,
        (z**2 - 1) / 3,
        (z**3 - 7 * z) / 36,
        -(3 * z**4 + 7 * z**2 - 16) / 810,
        (9 * z**5 + 256 * z**3 - 433 * z) / 38880,
        (12 * z**6 - 243 * z**4 - 923 * z**2 + 1472) / 204120,
        -(3753 * z**7 + 4353 * z**5 - 289517 * z**3 - 289717 * z) / 146966400,
    )
    series_sql = "0D"
    for coefficient in reversed(coefficients):
        series_sql = f"({coefficient!r}D + {series_sql} / sqrt({count_col}))"
    lookup_sql = f"element_at(from_json('{_critical_means_json()}', 'array<double>'), int({count_col}))"
    return F.expr(
        f"CASE WHEN {count_col} < 1 THEN -1D WHEN {count_col} <= {TABULATED_COUNTS} THEN {lookup_sql} "
        f"ELSE {count_col} * {series_sql} END"
    )


def exceeds_expected_errors(
    count: Column, parent_count: Column, params: ClusterParams
) -> Column:
    """Check that ``count`` exceeds 1 and is over ``z_score`` binomial standard deviations above the expected errors.

    The inequality is squared and scaled to integers so that floating-point error cannot affect counts
    on the boundary.
    """
    rate = Fraction(str(params.error_rate))
    z = Fraction(str(params.z_score))
    child = count.cast("decimal(20,0)")
    parent = parent_count.cast("decimal(20,0)")
    excess = (child * rate.denominator - parent * rate.numerator) * z.denominator
    threshold = parent * (
        z.numerator**2 * rate.numerator * (rate.denominator - rate.numerator)
    )
    return (
        (count > 1)
        & (excess > 0)
        & F.coalesce(F.try_multiply(excess, excess) > threshold, F.lit(True))
    )
