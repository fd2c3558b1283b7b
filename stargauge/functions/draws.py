"""Deterministic random sampling based on hashes of the data, independent of partitioning and task retries."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# CDF of Poisson(1), truncated to twelve terms; the remaining tail probability is below 1e-9.
_UNIT_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)

# The acceptance rate is at least 44%, so the probability that every attempt is rejected is below 1e-9.
_MAX_ATTEMPTS = 36


def uniform(*seed_cols: str | Column) -> Column:
    """Return a pseudorandom value in the open interval (0, 1), determined by ``seed_cols``."""
    return (F.shiftrightunsigned(F.xxhash64(*seed_cols), 12) + 0.5) / 2.0**52


def log_normal(variance: Column, *seed_cols: str | Column) -> Column:
    """Sample a log-normal distribution with mean 1 and the given variance; nearly normal for small variances."""
    radius, angle = (uniform(*seed_cols, F.lit(salt)) for salt in ("radius", "angle"))
    normal = F.sqrt(-2 * F.ln(radius)) * F.cos(2 * math.pi * angle)
    log_variance = F.log1p(variance)
    return F.exp(F.sqrt(log_variance) * normal - log_variance / 2)


def poisson(mean: Column, *seed_cols: str | Column) -> Column:
    """Sample a Poisson distribution with an integer mean of at least 1, at a cost independent of the mean.

    Uses the ratio-of-uniforms method (Stadlober, 1990). The most common mean, 1, uses a CDF lookup
    table instead.
    """
    center = mean + 0.5
    half_width = F.sqrt(center * (2 / math.e)) + (1.5 - math.sqrt(3 / math.e))

    def try_sample(acc: Column, attempt: Column) -> Column:
        u = uniform(*seed_cols, attempt)
        v = uniform(*seed_cols, -attempt)
        proposed = F.array(F.floor(center + half_width * (2 * v - 1) / u))
        accepted = F.filter(
            proposed,
            lambda count: (count >= 0) & (2 * F.ln(u) <= _log_pmf_ratio(count, mean)),
        )
        return F.coalesce(acc, F.get(accepted, 0))

    lookup_sample = F.size(
        F.filter(F.lit(list(_UNIT_POISSON_CDF)), lambda cdf: cdf < uniform(*seed_cols))
    )
    ratio_sample = F.aggregate(
        F.lit(list(range(1, _MAX_ATTEMPTS + 1))), F.lit(None).cast("long"), try_sample
    )
    return F.when(mean == 1, lookup_sample).otherwise(F.coalesce(ratio_sample, mean))


def _log_pmf_ratio(count: Column, mean: Column) -> Column:
    """Compute ``ln(P(count) / P(mean))`` with Stirling's series, rearranged to avoid catastrophic cancellation."""

    def correction_terms(z: Column) -> Column:
        return (
            1 / (12 * z)
            - 1 / (360 * z**3)
            + 1 / (1260 * z**5)
            - F.ln((z - 1) * (z - 2))
        )

    delta = count - mean
    z = count + 3.0
    z_mean = mean + 3.0
    leading_terms = delta * (1 + F.ln(mean / z_mean)) - (z - 0.5) * F.log1p(
        delta / z_mean
    )
    return leading_terms - correction_terms(z) + correction_terms(z_mean)
