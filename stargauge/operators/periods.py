"""Walk-forward scoring: predict each rating from the ratings of earlier periods, such as years.

Business pairs are generated from user histories once for all periods. A rater contributes to a pair from the period
after the later of their two ratings, and that contribution is carried forward. A user's history is revisited only for
the periods in which they rated something. Periods are indexed from 0 in the ``turn`` column, and time-varying values
are stored as arrays of states, newest first.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.similarity import pearson, sum_pearson_terms, pearson_terms
from stargauge.operators.grouping import skew_join
from stargauge.operators.item_cf import ItemCf, score_by_scenario
from stargauge.operators.matrix import INDEX_COLUMNS, RatingMatrix, is_long_history
from stargauge.operators.overlaps import compute_overlap_sums
from stargauge.operators.ratings import PAIR_KEYS, filter_valid_ratings
from stargauge.session import run_in_parallel
from stargauge.settings import CfSettings
from stargauge.workspace import materialize

# Up to this average number of copies per rating, fitting each period separately is cheaper than carrying sums forward.
_CHEAP_COPIES = 2


def score_walk_forward(
    ratings: DataFrame,
    period_col: str,
    settings: CfSettings = CfSettings(),
    keep_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Score each valid row of a rating log with ``ItemCf.score``, training on the rows from earlier periods.

    ``period_col`` is a low-cardinality integer column; rows where it is null are ignored. Among a pair's earlier rows,
    the one with the highest ``line_no`` is current, regardless of its period. The input columns in ``keep_columns``
    are returned alongside the scores.

    Periods are fitted separately, with the same result, in two cases: when there are only a few, and when several very
    long histories would correlate most of the catalog, since separate fits store only each row's top neighbors.
    """
    valid_ratings = filter_valid_ratings(ratings).filter(F.col(period_col).isNotNull())
    period_index = F.col("turn")
    period_counts = dict(sorted(valid_ratings.groupBy(period_col).count().collect()))
    index_expr = (
        F.array_position(
            F.lit(list(period_counts)).cast("array<bigint>"), F.col(period_col)
        ).cast("int")
        - 1
    )
    indexed = valid_ratings.select(
        "line_no",
        *PAIR_KEYS,
        "rating",
        index_expr.alias("turn"),
        F.struct(*keep_columns).alias("row")
    )
    n_turns = len(period_counts)
    training = indexed.filter(period_index < n_turns - 1).drop("row")

    n_copies = sum(
        n_later * size for n_later, size in enumerate(reversed(period_counts.values()))
    )
    if n_copies > _CHEAP_COPIES * sum(period_counts.values()):
        by_turn = materialize(_get_latest_per_period(training))
        versions = _collect_newest_first("line_no", F.struct("turn", "rating"))
        whole = RatingMatrix.build(by_turn, since=F.min("turn"), versions=versions)
        if not _exceeds_pair_budget(whole, settings):
            return _score_all_periods(indexed, whole, by_turn, n_turns, settings)
    replicated = training.withColumn(
        "turn", _explode_later_periods(period_index, n_turns)
    )
    return _flatten_scored_rows(
        score_by_scenario(
            replicated, indexed.select(*PAIR_KEYS, "turn", "row"), "turn", settings
        )
    )


def _score_all_periods(
    ratings: DataFrame,
    whole: RatingMatrix,
    by_turn: DataFrame,
    n_turns: int,
    settings: CfSettings,
) -> DataFrame:
    requests = materialize(whole.encode(ratings).select(*INDEX_COLUMNS, "turn", "row"))
    matrix, correlations = run_in_parallel(
        ratings.sparkSession,
        partial(_build_period_matrices, whole, by_turn, requests, n_turns),
        partial(_compute_period_correlations, whole, n_turns, settings),
    )
    return _flatten_scored_rows(
        ItemCf(matrix, correlations, settings).score(
            _encode_period_in_indices(requests, n_turns, *INDEX_COLUMNS).toDF(
                *PAIR_KEYS, "row"
            )
        )
    )


def _flatten_scored_rows(scored: DataFrame) -> DataFrame:
    return scored.select("row.*", *scored.drop(*PAIR_KEYS, "turn", "row").columns)


def _get_latest_per_period(training: DataFrame) -> DataFrame:
    return training.groupBy(*PAIR_KEYS, "turn").agg(
        F.max_by("rating", "line_no").alias("rating"),
        F.max("line_no").alias("line_no"),
        F.count("*").alias("n_rows"),
        F.sum("rating").alias("total"),
    )


def _exceeds_pair_budget(whole: RatingMatrix, settings: CfSettings) -> bool:
    """Whether the long histories that are not held back have more pairs than all ratings have neighbors."""
    history_size = F.col("history_size")
    n_pairs = F.when(
        is_long_history(settings.page_size), history_size**2 / 2
    ).otherwise(0.0)
    excess = (
        whole.users.select(F.sum(n_pairs - history_size * settings.neighbors)).first()[
            0
        ]
        or 0
    )
    prefix_users = whole.users.orderBy(history_size.desc()).limit(
        settings.min_overlap - 1
    )
    return excess > 0 and excess > (prefix_users.select(F.sum(n_pairs)).first()[0] or 0)


def _collect_newest_first(order_col: str, state: Column) -> Column:
    return F.sort_array(
        F.collect_list(F.struct(order_col, state.alias("state"))), asc=False
    )["state"]


def _state_before_period(states: Column) -> Column:
    """Return the state as of the start of the row's period (``turn``), or null if there is none."""
    return F.get(F.filter(states, lambda state: state["turn"] < F.col("turn")), 0)


def _explode_later_periods(period_index: Column, n_turns: int) -> Column:
    return F.explode(F.sequence(period_index + 1, F.lit(n_turns - 1)))


def _encode_period_in_indices(
    df: DataFrame, n_turns: int, *index_columns: str
) -> DataFrame:
    """Encode ``turn`` into the index columns to isolate each training set, preserving index order within each."""
    return df.withColumns(
        {name: F.col(name) * n_turns + F.col("turn") for name in index_columns}
    ).drop("turn")


def _build_business_snapshots(whole: RatingMatrix, by_turn: DataFrame) -> DataFrame:
    """Build each ``business``'s ``record``: its cumulative statistics after every period in which it was rated."""
    totals = by_turn.groupBy("business_id", "turn").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "total")]
    )
    running_window = Window.partitionBy("business_id").orderBy("turn")
    n_rows = F.sum("n_rows").over(running_window)
    total = F.sum("total").over(running_window)
    running_stats = totals.withColumns(
        {"n_ratings": n_rows, "business_mean": total / n_rows}
    )
    snapshots = _collect_newest_first(
        "turn", F.struct("turn", "n_ratings", "business_mean")
    ).alias("record")
    return (
        running_stats.groupBy("business_id")
        .agg(snapshots)
        .join(whole.businesses, "business_id")
        .select("business", "record")
    )


def _build_period_matrices(
    whole: RatingMatrix, by_turn: DataFrame, asked: DataFrame, n_turns: int
) -> RatingMatrix:
    """Build the training subset needed by each period's requests. ``history_size`` still reflects the full history."""
    snapshots = materialize(_build_business_snapshots(whole, by_turn))

    def with_business_stats(df: DataFrame) -> DataFrame:
        joined = skew_join(df, snapshots, "business", "inner").withColumn(
            "figures", _state_before_period(F.col("record"))
        )
        return joined.select(*df.columns, "figures.n_ratings", "figures.business_mean")

    cells = skew_join(
        whole.cells, asked.select("user", "turn").distinct(), "user", "inner"
    ).filter("since < turn")
    cells = cells.select(
        *INDEX_COLUMNS,
        "turn",
        _state_before_period(F.col("versions"))["rating"].alias("rating"),
        "history_size"
    )
    cells = materialize(
        _encode_period_in_indices(with_business_stats(cells), n_turns, *INDEX_COLUMNS)
    )
    users = cells.groupBy("user").agg(
        F.max("history_size").alias("history_size"), F.avg("rating").alias("user_mean")
    )
    businesses = with_business_stats(
        asked.select("business", "turn").distinct()
    ).dropna(subset="n_ratings")
    return RatingMatrix(
        materialize(users.withColumn("user_id", F.col("user"))),
        _encode_period_in_indices(businesses, n_turns, "business").withColumn(
            "business_id", F.col("business")
        ),
        cells,
    )


def _compute_period_correlations(
    whole: RatingMatrix, n_turns: int, settings: CfSettings
) -> DataFrame:
    """Compute correlations per period. If a rater ``revised`` either rating, recompute the terms from their versions."""
    versions = F.array("x.versions", "y.versions")
    ordered_versions = F.when(
        F.col("x.business") <= F.col("y.business"), versions
    ).otherwise(F.reverse(versions))
    revised = F.when(F.size("x.versions") + F.size("y.versions") > 2, ordered_versions)
    partial_sums = compute_overlap_sums(
        whole, settings, since=F.greatest("x.since", "y.since"), revised=revised
    )

    is_unchanged = F.col("revised").isNull()
    n_raters = F.col("n_common")
    terms = pearson_terms(
        *[_state_before_period(F.col("revised")[side])["rating"] for side in range(2)]
    )
    period_terms = partial_sums.withColumn(
        "turn", _explode_later_periods(F.col("since"), n_turns)
    ).withColumns(
        {
            name: F.when(is_unchanged, F.col(name)).otherwise(n_raters * term)
            for name, term in terms.items()
        }
    )
    sums = (
        period_terms.groupBy("a", "b", "turn")
        .agg(*sum_pearson_terms())
        .filter(n_raters >= settings.min_overlap)
    )
    return materialize(
        _encode_period_in_indices(sums, n_turns, "a", "b").select(
            "a", "b", "n_common", pearson().alias("correlation")
        )
    )
