"""Item-item similarity tables, computed from the users who rated both businesses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.similarity import SUM_COLUMNS, pearson
from stargauge.operators.grouping import skew_join, top_k_per_group
from stargauge.operators.listings import corated_pairs
from stargauge.operators.matrix import RatingMatrix
from stargauge.operators.overlaps import to_directed_edges, compute_overlap_sums
from stargauge.settings import CfSettings

BUSINESS_PAIR_KEYS = ("business_a", "business_b")


def correlations(
    matrix: RatingMatrix,
    settings: CfSettings,
    target_businesses: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_common`` and ``correlation`` for the encoded pairs ``a <= b`` that have enough common raters."""
    return compute_overlap_sums(matrix, settings, target_businesses).select(
        "a", "b", "n_common", pearson().alias("correlation")
    )


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Drop the rows that pair a business with itself."""
    return pairs.filter(F.col("a") != F.col("b"))


def build_neighbor_lists(
    pair_correlations: DataFrame, settings: CfSettings
) -> DataFrame:
    """Return the top positively correlated ``neighbor`` indices per ``business``, ranked by ``neighbor_rank``."""
    positive_pairs = drop_self_pairs(pair_correlations).filter(
        F.col("correlation") > settings.min_similarity
    )
    edges = to_directed_edges(positive_pairs).withColumnRenamed(
        "correlation", "similarity"
    )
    sort_order = [F.desc("similarity"), F.desc("n_common"), "neighbor"]
    return top_k_per_group(
        edges, ["business"], sort_order, settings.neighbors, "neighbor_rank"
    )


def compute_corating_stats(
    ratings: DataFrame, settings: CfSettings = CfSettings()
) -> DataFrame:
    """Compute the additive ``SUM_COLUMNS`` for every business pair with a common rater.

    The output is quadratic in the length of the longest history, but shuffle size and intermediate storage are
    not. The predictors avoid this cost altogether by requesting only pairs with several common raters.
    """
    pairs = corated_pairs(RatingMatrix.build(ratings), settings.page_size)
    return drop_self_pairs(pairs).select(*BUSINESS_PAIR_KEYS, *SUM_COLUMNS)


def compute_pearson_similarities(
    ratings: DataFrame, settings: CfSettings = CfSettings()
) -> DataFrame:
    """Compute ``n_common`` and Pearson ``similarity`` for every business pair with enough common raters."""
    matrix = RatingMatrix.build(ratings)
    pairs = correlations(matrix, settings).withColumnRenamed(
        "correlation", "similarity"
    )
    return _decode_business_ids(matrix, pairs, "n_common", "similarity")


def find_shared_audiences(
    ratings: DataFrame, min_jaccard: float = 0.5, settings: CfSettings = CfSettings()
) -> DataFrame:
    """Find the business pairs whose rater sets have a Jaccard similarity of at least ``min_jaccard``."""
    matrix = RatingMatrix.build(ratings)
    rater_counts = matrix.cells.groupBy("business").count()
    pairs = compute_overlap_sums(matrix, settings)
    for side in "ab":
        pairs = skew_join(pairs, rater_counts.toDF(side, f"raters_{side}"), side)
    jaccard = F.col("n_common") / (
        F.col("raters_a") + F.col("raters_b") - F.col("n_common")
    )
    similar_pairs = pairs.withColumn("jaccard", jaccard).filter(
        F.col("jaccard") >= min_jaccard
    )
    return _decode_business_ids(matrix, similar_pairs, "n_common", "jaccard")


def _decode_business_ids(
    matrix: RatingMatrix, pairs: DataFrame, *columns: str
) -> DataFrame:
    decoded = matrix.with_business_ids(
        drop_self_pairs(pairs), business_a="a", business_b="b"
    )
    return decoded.select(*BUSINESS_PAIR_KEYS, *columns)
