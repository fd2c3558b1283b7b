"""Hard negative mining for contrastive training: find rows with another label that score almost as high as a positive.

Negatives that score above the positive are excluded because they are often mislabelled. Both the search for positives
and the search in the score window below each positive use an exact ``ScoreIndex``, so no matches are missed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.score_index import IndexSettings, ScoreIndex
from stargauge.llm.vectors import is_valid_vector, quantize_vector
from stargauge.workspace import materialize


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each anchor gets up to ``n_positives`` positives, and each positive up to ``n_negatives`` negatives that reach at
    least ``min_percent`` of its score. Vector components are multiplied by ``scale`` and floored, so scores are exact.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    scale: float = 256
    index: IndexSettings = IndexSettings()

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.min_percent <= 100
        ):
            raise ValueError(
                "Both counts must be at least 1, and min_percent must lie between 0 and 100."
            )


def mine_hard_negatives(
    embeddings_df: DataFrame,
    anchors_df: DataFrame,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine hard negatives for each ``vec_id`` in ``anchors_df``.

    Returns the columns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings_df`` must have ``vec_id``, ``embedding`` and a ``label`` of any type; other columns are ignored. Rows
    are scored by inner product with the anchor and ordered by descending score, then ascending id. An anchor's
    positives are the top rows with the same label and a different id. A positive's negatives, ranked from 1, are the
    top rows with a different label that score between ``min_percent`` and 100% of its score, so a positive that scores
    below zero has none.

    Rows are dropped if the id, label or vector is null, or if any component is null or non-finite. Short or empty
    vectors are zero-padded. Rows with duplicate ids are treated separately, including as anchors, but are never paired
    with each other. Duplicates in ``anchors_df`` are ignored. If either input is empty, the result is empty.
    """
    vector = F.col("embedding")
    valid_df = embeddings_df.filter(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector(vector)
    )
    quantized_df = valid_df.select(
        "vec_id", F.xxhash64("label"), quantize_vector(vector, settings.scale)
    )
    index = ScoreIndex.build(quantized_df.toDF("id", "label", "vector"), settings.index)
    queries_df = materialize(
        index.rows.join(
            anchors_df.select(F.col("vec_id").alias("id")), "id", "left_semi"
        )
    )

    positives_df = index.best(queries_df, settings.n_positives, same_label=True)
    positives_df = materialize(
        positives_df.selectExpr(
            "number",
            "rank - 1 as window",
            "id as positive_id",
            "score as positive_score",
        )
    )
    upper_bounds = F.sort_array(F.collect_list("positive_score"), asc=False)
    windows_df = positives_df.groupBy("number").agg(upper_bounds.alias("highs"))
    windows_df = windows_df.withColumn(
        "lows",
        F.transform(
            "highs", lambda high: _min_score_threshold(high, settings.min_percent)
        ),
    )
    negatives_df = index.best_within(
        queries_df.join(windows_df, "number"), settings.n_negatives, same_label=False
    )

    anchor_positives_df = positives_df.join(
        queries_df.select("number", F.col("id").alias("anchor_id")), "number"
    )
    return negatives_df.join(anchor_positives_df, ["number", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id as negative_id",
        "positive_score",
        "score as negative_score",
    )


def _min_score_threshold(score: Column, percent: int) -> Column:
    """Return the given percentage of a score, rounded up to an integer."""
    return F.ceil(score.cast("decimal(19, 0)") * percent / 100).cast("bigint")
