"""Tests for column expressions, using Python arithmetic as the reference."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from stargauge.functions.numbers import (
    clamp,
    is_finite,
    round_exactly,
    round_half_away,
    whole_stars,
)
from stargauge.functions.scoring import hybrid_prediction
from stargauge.functions.similarity import pearson, sum_pearson_terms, pearson_terms
from stargauge.settings import BlendSettings, CfSettings, FactorSettings, TreeSettings
from tests.building import make_df, collect_in_line_order


def apply_column_function(spark, function, values):
    df = make_df(spark, "line_no bigint, x double", enumerate(values))
    return collect_in_line_order(df.withColumn("y", function(F.col("x"))), "y")


def test_is_finite_is_false_for_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert apply_column_function(spark, is_finite, values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_clamp_preserves_null_and_nan(spark):
    *clamped, nan = apply_column_function(
        spark, clamp, [0.2, 3.5, 7.0, -math.inf, None, math.nan]
    )
    assert clamped == [1.0, 3.5, 5.0, 1.0, None]
    assert math.isnan(nan)


def test_whole_stars_rounds_half_to_even_ignoring_float_error(spark):
    scores = [
        2.5,
        3.5,
        3.4999999999999996,
        2.5000000000000004,
        2.500001,
        -0.2,
        10.5,
        1e300,
    ]
    stars = apply_column_function(spark, whole_stars, scores)
    assert list(map(repr, stars)) == [
        "2.0",
        "4.0",
        "4.0",
        "2.0",
        "3.0",
        "0.0",
        "10.0",
        "1e+300",
    ]


def test_round_half_away_matches_python_at_nine_decimals(spark):
    values = [i / 7 for i in range(-500, 500)] + [1e18, -1e-15, math.inf]
    assert apply_column_function(spark, lambda x: round_half_away(x, 9), values) == [
        round(value, 9) for value in values
    ]


def test_round_exactly_matches_python_on_thousandths(spark):
    values = [i / 1000 for i in range(-1000, 5001)] + [1234567.125]
    assert apply_column_function(spark, lambda x: round_exactly(x, 2), values) == [
        round(value, 2) for value in values
    ]


def test_hybrid_prediction_clamps_before_rounding(spark):
    scores = [(0, 2.0, 4.0), (1, 3.0, 4.25), (2, 5.0, 5.5), (3, 1.0, 0.25)]
    scores_df = make_df(spark, "line_no bigint, cf double, model double", scores)
    blended_df = scores_df.withColumn(
        "blend", hybrid_prediction(F.col("cf"), F.col("model"), BlendSettings())
    )
    assert collect_in_line_order(blended_df, "blend") == [3.98, 4.24, 5.0, 1.0]


def compute_correlations(spark, samples):
    rows = [
        (sample_id, x, y)
        for sample_id, (xs, ys) in enumerate(samples)
        for x, y in zip(xs, ys, strict=True)
    ]
    terms_df = make_df(spark, "line_no bigint, x double, y double", rows).withColumns(
        pearson_terms(F.col("x"), F.col("y"))
    )
    return collect_in_line_order(
        terms_df.groupBy("line_no")
        .agg(*sum_pearson_terms())
        .withColumn("r", pearson()),
        "r",
    )


def test_pearson_matches_standard_library(spark):
    rng = random.Random(0)
    samples = [
        [[rng.uniform(1, 5) for _ in range(size)] for _ in "xy"]
        for size in range(3, 60)
    ]
    expected = [statistics.correlation(*sample) for sample in samples]
    assert compute_correlations(spark, samples) == pytest.approx(expected, abs=1e-11)


def test_pearson_is_exactly_zero_for_uncorrelated_or_constant_inputs(spark):
    varying = [float(i % 5 + 1) for i in range(3000)]
    constant_samples = [
        ([value] * size, varying[:size])
        for value in (0.0, 3.0, 3.7, 0.1)
        for size in (3, 7, 3000)
    ]
    samples = [
        ([5.0, 3.0, 1.0], [2.0, 5.0, 2.0]),
        *constant_samples,
        *[(ys, xs) for xs, ys in constant_samples],
    ]
    assert set(compute_correlations(spark, samples)) == {0.0}


def test_pearson_stays_in_range_when_sums_overflow(spark):
    (correlation,) = compute_correlations(
        spark, [([1e200, 2.0, 3.0], [1.0, 2.0, 1e200])]
    )
    assert -1 <= correlation <= 1


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (CfSettings, {"neighbors": 0}),
        (CfSettings, {"min_similarity": -0.5}),
        (CfSettings, {"cold_start": "warm"}),
        (TreeSettings, {"learning_rate": 0}),
        (BlendSettings, {"cf_weight": 2}),
        (FactorSettings, {"rank": 0}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        kind(**values)
