"""Closed-form approximations of tail probabilities for significance tests in Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, log, when

# Constants from Abramowitz and Stegun formula 26.2.17 (absolute error below 7.5e-8).
_NORMAL_SCALE = 0.2316419
_NORMAL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    t = 1 / (1 + _NORMAL_SCALE * F.abs(z))
    polynomial = sum(
        coeff * F.pow(t, power)
        for power, coeff in enumerate(_NORMAL_COEFFICIENTS, start=1)
    )
    return 2 * polynomial * exp(-z * z / 2) / math.sqrt(2 * math.pi)


def log_poisson_tail(observed: Column, expected: Column) -> Column:
    """Approximate log P(X >= observed) for X ~ Poisson(expected); 0 if observed <= expected.

    The result is an upper bound derived from Stirling's formula and a geometric series. It is
    tight for the small probabilities of interest, and log space allows ranking probabilities that
    would underflow a double.
    """
    log_ratio = observed * log(observed / expected) - (observed - expected)
    log_pmf = -log_ratio - log(2 * math.pi * observed) / 2
    log_tail = log_pmf + log((observed + 1) / (observed + 1 - expected))
    return when(observed > expected, least(log_tail, lit(0.0))).otherwise(0.0)
