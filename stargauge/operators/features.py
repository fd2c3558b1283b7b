"""The rating model's five profile features, with summary statistics and drift reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.numbers import clamp, safe_divide
from stargauge.operators.grids import build_param_grid
from stargauge.operators.grouping import skew_join, semi_join, add_running_totals
from stargauge.operators.profiles import BUSINESS_PROFILE_KIND, USER_PROFILE_KIND
from stargauge.operators.ratings import PAIR_KEYS, filter_valid_ratings
from stargauge.workspace import materialize

USER_FEATURES = ("user_avg_stars", "user_review_count", "user_fans")
BUSINESS_FEATURES = ("business_stars", "business_review_count")
FEATURES = USER_FEATURES + BUSINESS_FEATURES
MISSING_FEATURE = 0.0


@dataclass(frozen=True)
class ProfileFeatures:
    """User and business feature tables, derived only from profiles and never from the ratings."""

    users: DataFrame
    businesses: DataFrame
    missing: float = MISSING_FEATURE

    @classmethod
    def of(
        cls,
        user_profiles: DataFrame,
        business_profiles: DataFrame,
        missing: float = MISSING_FEATURE,
    ) -> "ProfileFeatures":
        """Build the feature tables from profile tables, which may contain duplicate ids."""
        users = (
            USER_PROFILE_KIND.current(user_profiles)
            .drop("line_no")
            .toDF(USER_PROFILE_KIND.key, *USER_FEATURES)
        )
        businesses = BUSINESS_PROFILE_KIND.current(business_profiles).drop("line_no")
        return cls(
            users,
            businesses.toDF(BUSINESS_PROFILE_KIND.key, *BUSINESS_FEATURES),
            missing,
        )

    def for_batch(self, pairs: DataFrame) -> "ProfileFeatures":
        """Filter the features to the ids in a small batch, so the other profiles are scanned but not shuffled."""
        users = semi_join(self.users, pairs, USER_PROFILE_KIND.key)
        businesses = semi_join(self.businesses, pairs, BUSINESS_PROFILE_KIND.key)
        return ProfileFeatures(users, businesses, self.missing)

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` to every row; a user or business without a profile gets the ``missing`` value."""
        joined = skew_join(
            skew_join(pairs, self.users, USER_PROFILE_KIND.key),
            self.businesses,
            BUSINESS_PROFILE_KIND.key,
        )
        return joined.fillna(self.missing, subset=FEATURES)

    def training_set(self, ratings: DataFrame) -> DataFrame:
        """Return one labeled feature row per valid rating, without deduplicating."""
        return self.attach(filter_valid_ratings(ratings)).select(
            "line_no", *PAIR_KEYS, *FEATURES, "rating"
        )

    def scoring_set(self, requests: DataFrame) -> DataFrame:
        """Return one unlabeled feature row per request."""
        return self.attach(requests.select("line_no", *PAIR_KEYS))


def feature_summary(training: DataFrame) -> DataFrame:
    """Compute each feature's counts, range, mean, population standard deviation and correlation with the rating."""
    rating = F.col("rating")
    summaries = []
    for name in FEATURES:
        value = F.col(name)
        correlation = safe_divide(
            F.covar_pop(value, rating), F.stddev_pop(value) * F.stddev_pop(rating)
        )
        is_constant = (F.min(value) == F.max(value)) | (F.min(rating) == F.max(rating))
        summaries.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count("*").alias("n"),
                F.count_if(value == 0).alias("n_zero"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.avg(value).alias("mean_value"),
                F.stddev_pop(value).alias("stddev_value"),
                F.when(is_constant, 0.0)
                .when(~is_constant, clamp(correlation, -1.0, 1.0))
                .alias("label_corr"),
            )
        )
    return training.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def feature_drift(
    training: DataFrame, scoring: DataFrame, n_quantiles: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between the scoring and training rows.

    Bins have the exact training quantiles as upper edges, and add-one smoothing keeps them non-empty.
    The result is empty if there are no training rows to compare against.
    """
    combined = training.select(*FEATURES, F.lit(True).alias("trains")).unionByName(
        scoring.select(*FEATURES, F.lit(False).alias("trains"))
    )
    value_counts = materialize(
        combined.unpivot("trains", list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if("trains").alias("n_train"),
            F.count_if(~F.col("trains")).alias("n_score"),
        )
    )
    n_rows = (
        value_counts.filter(F.col("feature") == FEATURES[0])
        .agg(F.sum("n_train"))
        .scalar()
    )

    # A quantile is strictly below a value if and only if the count of smaller training values is at least its rank.
    cumulative_counts = add_running_totals(
        value_counts, ["feature"], ["value"], {"n_up_to": F.col("n_train")}
    )
    cumulative_counts = cumulative_counts.withColumn(
        "n_rows", F.greatest(n_rows, F.lit(1))
    )
    bin_index = F.expr(
        f"least((n_up_to - n_train) * {n_quantiles} div n_rows, {n_quantiles - 1})"
    )
    top_bins = build_param_grid(
        training.sparkSession,
        feature=FEATURES,
        bin=[n_quantiles - 1],
        n_train=[0],
        n_score=[0],
    )
    bins = (
        cumulative_counts.select(
            "feature", bin_index.alias("bin"), "n_train", "n_score"
        )
        .unionByName(top_bins)
        .groupBy("feature", "bin")
        .agg(
            (F.sum("n_train") + 1).alias("n_train"),
            (F.sum("n_score") + 1).alias("n_score"),
        )
    )
    feature_window = Window.partitionBy("feature")
    p, q = (
        F.col(count_col) / F.sum(count_col).over(feature_window)
        for count_col in ("n_train", "n_score")
    )
    return (
        bins.withColumn("term", (q - p) * F.log(q / p))
        .groupBy("feature")
        .agg(F.count("*").cast("int").alias("n_bins"), F.sum("term").alias("psi"))
        .filter(n_rows > 0)
    )
