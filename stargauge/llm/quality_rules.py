"""Quality filtering of documents whose text statistics are outliers for their language and source.

Two base rules reject texts that are too short or too repetitive. Beyond those, there are no hand-tuned thresholds
per language or source: each group's baseline is a robust estimate computed from the documents themselves.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.robust import (
    McdSettings,
    fit_mcd,
    shrink_estimates,
    squared_mahalanobis,
)
from stargauge.llm.rows import (
    digest,
    filter_by_key,
    nest_columns,
    row_key,
    unnest_columns,
)
from stargauge.llm.text import text_or_empty
from stargauge.llm.text_statistics import STATISTICS, with_statistics
from stargauge.operators.grouping import skew_join
from stargauge.workspace import materialize

# Ratio features as (numerator, denominator, scale). Each ratio is arcsine-square-root transformed and divided by its
# scale, which sets a floor on the spread when a feature is nearly constant (e.g. almost no document has digits).
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_punctuation", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_digits", "word_chars", 0.10),
    ("n_dup_lines", "n_lines", 0.15),
    ("n_stutters", "n_words", 0.07),
)
_LOG_WORD_LENGTH_UNIT = 0.10
_N_DIMS = len(_RATIO_FEATURES) + 1
_GLOBAL_GROUP = "*"


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, grouping columns, and the Mahalanobis distance above which a document is an outlier."""

    min_words: int = 10
    max_repeat_percent: int = 20
    group_by: tuple[str, ...] = ("lang", "source")
    max_distance: float = 6.0
    estimate: McdSettings = McdSettings()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Replace ``text`` with the ``STATISTICS`` columns, ``base_failed``, ``distance`` and ``kept``.

    Each group's estimate is fitted on all of its documents that pass the base rules. Feature vectors are deduplicated
    first so that heavily duplicated documents cannot dominate. Estimates are shrunk toward the corpus-wide estimate,
    with less shrinkage for larger groups; a group with no passing documents falls back to the corpus-wide estimate.
    ``distance`` is null only if no document passes the base rules or the text has no words.

    Texts are not truncated. Null text is treated as empty and fails. A null language or source is grouped like any
    other value. Every row is evaluated, including duplicates, and empty input produces empty output. Output columns
    overwrite existing columns of the same name.
    """
    group_key = F.to_json(
        F.array(*[F.col(name).cast("string") for name in rules.group_by])
    )
    stats = materialize(
        with_statistics(
            nest_columns(docs, without=["text"], text=text_or_empty(), group=group_key)
        )
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    featurized = stats.withColumns(
        {"base_failed": base_failed, "point": _feature_vector()}
    )

    base_passed = featurized.filter(~F.col("base_failed") & (n_words > 0))
    points = base_passed.select(
        F.explode(F.array("group", F.lit(_GLOBAL_GROUP))).alias("group"), "point"
    )
    estimates = fit_mcd(materialize(points.distinct()), _N_DIMS, rules.estimate)
    models = shrink_estimates(estimates, _GLOBAL_GROUP, _N_DIMS, rules.estimate)

    with_model_key = skew_join(
        featurized, models.select("group", F.col("group").alias("own")), "group"
    )
    with_model = skew_join(
        with_model_key.withColumn("group", F.coalesce("own", F.lit(_GLOBAL_GROUP))),
        models,
        "group",
    )
    is_outlier = F.coalesce(F.col("distance") > rules.max_distance, F.lit(False))
    evaluated = with_model.withColumn(
        "distance", F.sqrt(squared_mahalanobis(_N_DIMS))
    ).withColumn("kept", ~F.col("base_failed") & ~is_outlier)
    return unnest_columns(evaluated, *STATISTICS, "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    key = row_key(F.col("doc_id"), *map(F.col, rules.group_by), digest(F.col("text")))
    evaluated = evaluate_quality(
        docs.select(key.alias("doc_id"), "text", *rules.group_by), rules
    )
    return filter_by_key(
        docs,
        key,
        evaluated.filter(~F.col("kept")).select("doc_id").distinct(),
        "left_anti",
    )


def _feature_vector() -> Column:
    """Return the variance-stabilized text statistics as an array; its elements are null for blank text."""
    ratios = [
        F.asin(F.sqrt(F.try_divide(numerator, denominator))) / scale
        for numerator, denominator, scale in _RATIO_FEATURES
    ]
    return F.array(
        F.ln(F.try_divide("word_chars", "n_words")) / _LOG_WORD_LENGTH_UNIT, *ratios
    )
