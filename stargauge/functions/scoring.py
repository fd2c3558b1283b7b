"""Column expressions for scoring prediction requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.numbers import clamp, round_exactly, whole_stars
from stargauge.settings import BlendSettings, CfSettings


def blend_scores(
    weight: Column | float, first: Column, second: Column | float
) -> Column:
    """Return the weighted average of two scores, with ``weight`` applied to the first."""
    return weight * first + (1 - weight) * second


def fallback_score(
    user_mean: Column,
    business_mean: Column,
    policy: Column | str,
    default_rating: Column | float,
    user_weight: Column | float,
) -> Column:
    """Return the score for a request with no usable neighbors. A null mean marks a cold-start user or business.

    If both are known, the score is the user's mean shrunk toward the default. Otherwise the ``flat`` policy
    returns the default, and the ``tiered`` policy uses whichever side is known.
    """
    is_tiered = F.lit(policy) == "tiered"
    user_known = user_mean.isNotNull()
    business_known = business_mean.isNotNull()
    return (
        F.when(
            user_known & (business_known | is_tiered),
            blend_scores(user_weight, user_mean, default_rating),
        )
        .when(business_known & is_tiered, business_mean)
        .otherwise(default_rating)
    )


def cf_prediction(
    neighbor_score: Column, fallback: Column, settings: CfSettings
) -> Column:
    """Round the neighbor score to whole stars, using the fallback where that score is null.

    Only the neighbor score is clamped to the rating scale.
    """
    return whole_stars(
        F.coalesce(
            clamp(neighbor_score, settings.lowest_stars, settings.highest_stars),
            fallback,
        )
    )


def hybrid_prediction(
    cf_score: Column, model_score: Column, settings: BlendSettings
) -> Column:
    """Blend the two predictors' scores, clamp the result to the rating scale, then round it."""
    blend = blend_scores(settings.cf_weight, cf_score, model_score)
    return round_exactly(
        clamp(blend, settings.lowest_blend, settings.highest_blend), settings.decimals
    )
