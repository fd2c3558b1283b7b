"""Per-feature attribution of the rating model's scores using Shapley values."""

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.features import FEATURES, MISSING_FEATURE
from stargauge.operators.grouping import (
    skew_join,
    add_running_totals,
    repartition_by_keys,
)
from stargauge.operators.trees import RatingModel
from stargauge.workspace import materialize

_ALL_FEATURES_MASK = 2 ** len(FEATURES) - 1


def compute_feature_medians(training: DataFrame) -> dict[str, float]:
    """Return each feature's exact lower median, or ``MISSING_FEATURE`` if there are no training rows."""
    value_counts = materialize(
        training.unpivot([], list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    n_rows = (value_counts.select(F.sum("count")).first()[0] or 0) // len(FEATURES)
    cumulative_counts = add_running_totals(
        value_counts, ["feature"], ["value"], {"reached": F.col("count")}
    )
    medians = (
        cumulative_counts.filter(2 * F.col("reached") >= n_rows)
        .groupBy("feature")
        .agg(F.min("value"))
    )
    return dict.fromkeys(FEATURES, MISSING_FEATURE) | dict(medians.collect())


def explain_scores(
    model: RatingModel, df: DataFrame, baseline: dict[str, float]
) -> DataFrame:
    """Replace the feature columns with ``model_score``, ``base_score`` and one ``_effect`` column per feature.

    ``base_score`` is the prediction for the ``baseline`` values. The effects are exact Shapley values and sum to
    ``model_score - base_score``. Each distinct feature vector is scored once per feature subset, with the features
    outside the subset set to their baseline values.
    """
    subset = F.col("subset")
    score = F.col("prediction")
    df = materialize(df.withColumn("own", F.struct(*FEATURES)).drop(*FEATURES))
    in_subset = {
        name: F.getbit(subset, F.lit(bit)) == 1 for bit, name in enumerate(FEATURES)
    }
    masked_inputs = (
        repartition_by_keys(df.select("own").distinct(), "own")
        .withColumn(
            "subset", F.explode(F.sequence(F.lit(0), F.lit(_ALL_FEATURES_MASK)))
        )
        .withColumns(
            {
                name: F.when(in_subset[name], F.col("own")[name]).otherwise(
                    baseline[name]
                )
                for name in FEATURES
            }
        )
    )
    subset_scores = F.sort_array(F.collect_list(F.struct(subset, score)))["prediction"]
    attributions = (
        model.score(masked_inputs)
        .groupBy("own")
        .agg(subset_scores.alias("scores"))
        .select(
            "own",
            F.col("scores")[_ALL_FEATURES_MASK].alias("model_score"),
            F.col("scores")[0].alias("base_score"),
            *[
                _shapley_value(1 << bit).alias(f"{name}_effect")
                for bit, name in enumerate(FEATURES)
            ],
        )
    )
    return skew_join(df, attributions, "own").drop("own")


def _shapley_value(feature_mask: int) -> Column:
    """Average a feature's marginal contributions to the subset ``scores``, weighting each subset size equally."""
    n = len(FEATURES)
    subsets_without_feature = [
        subset for subset in range(_ALL_FEATURES_MASK) if not subset & feature_mask
    ]
    contributions = [
        f"(scores[{subset | feature_mask}] - scores[{subset}]) / {n * comb(n - 1, subset.bit_count())}"
        for subset in subsets_without_feature
    ]
    return F.expr(" + ".join(contributions))
