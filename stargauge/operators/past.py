"""Point-in-time features for each rating, computed only from earlier ratings to prevent data leakage."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import safe_divide
from stargauge.operators.grouping import (
    skew_join,
    add_preceding_maxima,
    add_preceding_totals,
)
from stargauge.operators.ratings import PAIR_KEYS, filter_valid_ratings
from stargauge.workspace import materialize

# Ratings are summed as fixed-point digits of this many bits, so a long can sum 100 billion of them without overflow.
_DIGIT_BITS = 26

# Place value of every digit a double can have, starting from the least significant bit.
_UNITS = [math.ldexp(1, exponent) for exponent in range(-1074, 1024, _DIGIT_BITS)]


def build_point_in_time_features(ratings: DataFrame) -> DataFrame:
    """Return each valid, timestamped rating with its user's and business's count and mean of strictly earlier ratings.

    Business statistics include all earlier ratings. User statistics are deduplicated by business, keeping the pair's
    earlier rating with the highest ``line_no``. The mean is 0 if there are no earlier ratings. To avoid joining each
    rating to its history, each timestamp adds a signed delta to running sums. The sums are stored as integer digits,
    so a superseded rating cancels out exactly, regardless of its magnitude.
    """
    timestamped = filter_valid_ratings(ratings).filter(F.col("rated_at").isNotNull())
    rating = F.col("rating")
    units = _find_used_digit_units(timestamped)
    timestamp_totals = materialize(
        timestamped.groupBy(*PAIR_KEYS, "rated_at").agg(
            F.count("*").alias("n"),
            F.max(F.struct("line_no", "rating")).alias("last"),
            *[
                F.sum(_extract_digit(rating, unit)).alias(name)
                for name, unit in units.items()
            ],
        )
    )
    current = F.greatest("last", "standing")["rating"]
    previous = F.coalesce("standing.rating", F.lit(0.0))
    user_deltas = add_preceding_maxima(
        timestamp_totals, PAIR_KEYS, ["rated_at"], {"standing": F.col("last")}
    ).withColumns(
        {"n": F.col("standing").isNull().cast("long")}
        | {
            name: _extract_digit(current, unit) - _extract_digit(previous, unit)
            for name, unit in units.items()
        }
    )
    for side, deltas in {"user": user_deltas, "business": timestamp_totals}.items():
        timestamped = skew_join(
            timestamped,
            _compute_prior_stats(deltas, side, units),
            [f"{side}_id", "rated_at"],
        )
    return timestamped.select(
        "line_no",
        *PAIR_KEYS,
        "user_n",
        "user_mean",
        "business_n",
        "business_mean",
        "rating",
    )


def _extract_digit(value: Column, unit: float | Column) -> Column:
    return (value % (unit * 2.0**_DIGIT_BITS) / unit).cast("long")


def _find_used_digit_units(ratings: DataFrame) -> dict[str, float]:
    """Map column names to the place values of the digits in use, highest first. Whole and half stars need only one."""
    used_units = F.filter(
        F.lit(_UNITS), lambda unit: _extract_digit(F.col("rating"), unit) != 0
    )
    units = (
        ratings.select("rating")
        .distinct()
        .select(F.explode(used_units))
        .distinct()
        .collect()
    )
    return {
        f"digit_{index}": unit
        for index, (unit,) in enumerate(sorted(units, reverse=True))
    }


def _compute_prior_stats(
    deltas: DataFrame, side: str, units: dict[str, float]
) -> DataFrame:
    key, value_columns = f"{side}_id", ["n", *units]
    deltas = deltas.groupBy(key, "rated_at").agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )
    prior_totals = add_preceding_totals(
        deltas,
        [key],
        ["rated_at"],
        {f"{side}_{name}": F.col(name) for name in value_columns},
    )
    total = reduce(
        add,
        [F.col(f"{side}_{name}") * unit for name, unit in units.items()],
        F.lit(0.0),
    )
    return prior_totals.select(
        key,
        "rated_at",
        f"{side}_n",
        safe_divide(total, F.col(f"{side}_n")).alias(f"{side}_mean"),
    )
