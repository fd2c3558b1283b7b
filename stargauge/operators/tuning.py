"""Hyperparameter tuning on labelled requests. Each search reuses its expensive computation across the grid."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.metrics import rmse, squared_error
from stargauge.functions.numbers import clamp, safe_divide, round_half_away, whole_stars
from stargauge.functions.scoring import cf_prediction, fallback_score, blend_scores
from stargauge.operators.features import FEATURES, ProfileFeatures
from stargauge.operators.grids import (
    explode_param_grid,
    compute_rmse_by_params,
    build_param_grid,
    flag_best_result,
)
from stargauge.operators.grouping import skew_join
from stargauge.operators.item_cf import ItemCf, select_top_neighbors, score_requests
from stargauge.operators.matching import (
    match_count,
    join_scores_to_label_stats,
    pooled_rmse,
    pooled_squared_error,
    aggregate_label_stats,
    join_label_stats,
)
from stargauge.operators.matrix import INDEX_COLUMNS
from stargauge.operators.ratings import PAIR_KEYS, filter_labelled_requests
from stargauge.operators.trees import TrainingCells
from stargauge.session import run_in_parallel
from stargauge.settings import (
    COLD_START_POLICIES,
    DEFAULT_RATING,
    SCORE_DECIMALS,
    BlendSettings,
    CfSettings,
    TreeSettings,
)
from stargauge.workspace import materialize


def tune_item_cf(
    ratings: DataFrame,
    requests: DataFrame,
    neighbor_counts: Sequence[int] = (5, 10, 18, 30, 50),
    min_overlaps: Sequence[int] = (2, 3, 5, 10),
    settings: CfSettings = CfSettings(),
) -> DataFrame:
    """Compute the collaborative filtering RMSE for each neighbor count ``k`` and ``min_overlap``.

    A single fit with the least restrictive settings yields every candidate that a stricter setting could select.
    """
    relaxed_settings = replace(
        settings, neighbors=max(neighbor_counts), min_overlap=min(min_overlaps)
    )
    labelled = filter_labelled_requests(requests).select(*PAIR_KEYS, "rating")
    cf = ItemCf.fit(
        ratings, relaxed_settings, only_for=labelled, stricter_overlaps=min_overlaps
    )
    encoded = materialize(cf.matrix.encode(labelled).drop(*PAIR_KEYS))

    similarity = F.when(
        F.col("n_common") >= F.col("min_overlap"), F.col("correlation")
    ).otherwise(F.col("gap"))
    keys = (*INDEX_COLUMNS, "min_overlap")

    def weighted_mean_rating(k: int) -> Column:
        weight = F.when(F.col("neighbor_rank") <= k, F.col("similarity"))
        return F.sum(weight * F.col("rating")) / F.sum(weight)

    def aggregate_votes(candidates: DataFrame) -> DataFrame:
        scored = candidates.select(
            "*", explode_param_grid(min_overlap=min_overlaps)
        ).withColumn("similarity", similarity)
        top_neighbors = select_top_neighbors(scored, keys, relaxed_settings)
        return top_neighbors.groupBy(*keys).agg(
            F.array(*map(weighted_mean_rating, neighbor_counts)).alias("votes")
        )

    votes = reduce(DataFrame.union, map(aggregate_votes, cf.candidate_tables(encoded)))
    grid_rows = skew_join(
        encoded.select("*", explode_param_grid(min_overlap=min_overlaps)), votes, keys
    )
    grid_rows = grid_rows.select(
        "*", F.posexplode(F.lit(list(neighbor_counts))).alias("position", "k")
    )
    prediction = cf_prediction(F.get("votes", "position"), cf.fallback(), settings)
    param_grid = build_param_grid(
        ratings.sparkSession, k=neighbor_counts, min_overlap=min_overlaps
    )
    results = compute_rmse_by_params(
        grid_rows, param_grid, squared_error(prediction, F.col("rating"))
    )
    return flag_best_result(results, _rounded_rmse(), "k", "min_overlap")


def tune_fallbacks(
    ratings: DataFrame,
    requests: DataFrame,
    default_ratings: Sequence[float] = (3.0, 3.5, 4.0),
    user_weights: Sequence[float] = (0.6, 0.8, 1.0),
    settings: CfSettings = CfSettings(),
) -> DataFrame:
    """Compute the RMSE of each cold-start policy, default rating and user weight on requests with no neighbors."""
    labelled = filter_labelled_requests(requests).select(*PAIR_KEYS, "rating")
    mean_columns = ["user_mean", "business_mean"]
    fallback_requests = score_requests(
        ratings, labelled, settings, keep=["rating", *mean_columns]
    ).filter(F.col("n_neighbors") == 0)
    param_values = {
        "policy": COLD_START_POLICIES,
        "default_rating": default_ratings,
        "user_weight": user_weights,
    }
    prediction = whole_stars(
        fallback_score(*map(F.col, [*mean_columns, *param_values]))
    )
    grid_rows = fallback_requests.select("*", explode_param_grid(**param_values))
    return compute_rmse_by_params(
        grid_rows,
        build_param_grid(ratings.sparkSession, **param_values),
        squared_error(prediction, F.col("rating")),
    )


def tune_blend_weight(blended: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the RMSE of blending ``cf_score`` with ``model_score`` for each integer ``alpha_percent``."""
    alpha_percents = range(101)
    grid_rows = join_scores_to_label_stats(blended, labels, "model_score").select(
        "*", explode_param_grid(alpha_percent=alpha_percents)
    )
    prediction = clamp(
        blend_scores(
            F.col("alpha_percent") / 100, F.col("cf_score"), F.col("model_score")
        )
    )
    param_grid = build_param_grid(blended.sparkSession, alpha_percent=alpha_percents)
    results = compute_rmse_by_params(
        grid_rows, param_grid, pooled_squared_error(prediction), F.col("weight")
    )
    return flag_best_result(results, _rounded_rmse(), "alpha_percent")


def fit_blend_weight(
    scores: DataFrame,
    labels: DataFrame,
    ratings: DataFrame,
    cf_settings: CfSettings = CfSettings(),
    blend_settings: BlendSettings = BlendSettings(),
) -> DataFrame:
    """Fit the least-squares collaborative filtering weight ``alpha`` per scorer, and report fitted and default RMSE.

    Each ``evidence`` level is fitted separately: ``none``, ``some`` or a ``full`` list of neighbors.
    """
    n_neighbors = F.col("n_neighbors")
    cf_stars = F.col("prediction")
    score = F.col("score")
    evidence = (
        F.when(n_neighbors == 0, "none")
        .when(n_neighbors < cf_settings.neighbors, "some")
        .otherwise("full")
    )
    label_stats = aggregate_label_stats(labels)
    predictions = score_requests(ratings, label_stats, cf_settings).select(
        *label_stats.columns, cf_stars, evidence.alias("evidence")
    )
    group_keys = ["scorer", "evidence"]
    matches = join_label_stats(scores, predictions)
    matches = materialize(
        matches.select(
            *group_keys, cf_stars, score, "rating", "rating_variance", "weight"
        )
    )

    weighted_diff = F.col("weight") * (cf_stars - score)
    slope = safe_divide(
        F.sum(weighted_diff * (F.col("rating") - score)),
        F.sum(weighted_diff * (cf_stars - score)),
    )
    weights = matches.groupBy(group_keys).agg(clamp(slope, 0.0, 1.0).alias("alpha"))
    return (
        skew_join(matches, weights, group_keys)
        .groupBy(group_keys)
        .agg(
            match_count(),
            F.max("alpha").alias("alpha"),
            pooled_rmse(blend_scores(F.col("alpha"), cf_stars, score)).alias(
                "rmse_fitted"
            ),
            pooled_rmse(blend_scores(blend_settings.cf_weight, cf_stars, score)).alias(
                "rmse_default"
            ),
        )
    )


def tune_model(
    ratings: DataFrame,
    requests: DataFrame,
    features: ProfileFeatures,
    depths: Sequence[int] = (2, 4, 6),
    tree_counts: Sequence[int] = (5, 10, 20),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute the rating model's training and validation RMSE for each ``max_depth`` and ``n_trees``.

    A smaller ensemble is a prefix of a larger one, so each depth is fitted only once.
    """
    spark = ratings.sparkSession
    training = materialize(features.training_set(ratings).select(*FEATURES, "rating"))
    validation = materialize(_build_validation_set(requests, features))
    cells = TrainingCells.of(training, settings=settings)
    n_train = training.count()
    n_valid = validation.count()

    def compute_learning_curves(depth: int) -> Column:
        model = cells.fit(replace(settings, max_depth=depth, n_trees=max(tree_counts)))
        curves = [
            (
                F.element_at(F.lit(model.rmse_by_tree_count(df)), F.col("n_trees"))
                if n_rows
                else F.lit(0.0)
            )
            for df, n_rows in ((training, n_train), (validation, n_valid))
        ]
        return F.when(F.col("max_depth") == depth, F.array(*curves))

    errors = F.coalesce(
        *run_in_parallel(
            spark, *[partial(compute_learning_curves, depth) for depth in depths]
        )
    )
    results = build_param_grid(
        spark, max_depth=depths, n_trees=tree_counts
    ).withColumns(
        {
            "n_train": F.lit(n_train).cast("long"),
            "n_valid": F.lit(n_valid).cast("long"),
            "train_rmse": errors[0],
            "valid_rmse": errors[1],
        }
    )
    return flag_best_result(results, "valid_rmse", "n_trees", "max_depth")


def run_feature_ablation(
    ratings: DataFrame,
    requests: DataFrame,
    features: ProfileFeatures,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Measure each feature's importance by the validation RMSE of a model trained with that feature ``dropped``."""
    cells = TrainingCells.of(features.training_set(ratings), settings=settings)
    ablations = ("none", *FEATURES)
    models = run_in_parallel(
        ratings.sparkSession,
        *[partial(cells.fit, settings, name) for name in ablations],
    )

    mean_rating = cells.cells.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    validation = _build_validation_set(requests, features)
    for name, model in zip(ablations, models, strict=True):
        validation = model.score(validation, f"without_{name}")
    validation = validation.withColumn(
        "baseline", F.coalesce(mean_rating, F.lit(DEFAULT_RATING))
    )

    def compute_rmse(prediction_column: str) -> Column:
        return rmse(F.col(prediction_column), F.col("rating"))

    reports = [
        F.struct(
            F.lit(name).alias("dropped"),
            F.count("*").alias("n"),
            compute_rmse("baseline").alias("baseline_rmse"),
            compute_rmse(f"without_{name}").alias("rmse"),
            (compute_rmse(f"without_{name}") - compute_rmse("without_none")).alias(
                "rmse_increase"
            ),
        )
        for name in ablations
    ]
    return validation.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def _build_validation_set(requests: DataFrame, features: ProfileFeatures) -> DataFrame:
    return features.attach(filter_labelled_requests(requests)).select(
        *FEATURES, "rating"
    )


def _rounded_rmse() -> Column:
    return round_half_away(F.col("rmse"), SCORE_DECIMALS)
