"""Column expressions for validating, clamping and rounding doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.settings import MAX_STARS, MIN_STARS, SCORE_DECIMALS

# Doubles of this magnitude or greater have no fractional part.
DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def clamp(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp a value to ``[low, high]``. Preserves null and NaN, which ``least`` and ``greatest`` would mask."""
    return (
        F.when(value < low, low)
        .when((value > high) & ~F.isnan(value), high)
        .otherwise(value)
    )


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero to remove floating-point noise.

    Uses plain arithmetic because ``round`` allocates a ``BigDecimal`` for every row.
    """
    scale = 10.0**decimals
    magnitude = F.abs(value) * scale
    rounded = F.signum(value).try_cast("long") * F.floor(magnitude + 0.5)
    return F.when(magnitude < DOUBLE_INTEGRAL_THRESHOLD, rounded / scale).otherwise(
        value
    )


def whole_stars(score: Column) -> Column:
    """Round a score to whole stars, half to even; 3.4999999999999996 is treated as 3.5."""
    return F.rint(round_half_away(score, SCORE_DECIMALS)) + 0.0


def round_exactly(value: Column, decimals: int) -> Column:
    """Round using the exact binary value, as Python does: 2.675 becomes 2.67 and 2.125 becomes 2.12.

    ``bround`` uses the shortest decimal representation instead and would round 2.675 to 2.68.
    """
    formatted = F.replace(F.format_number(value, decimals), F.lit(","))
    return F.when(is_finite(value), formatted.cast("double")).otherwise(value)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, returning 0 if the divisor is zero or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))
