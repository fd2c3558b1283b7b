"""Candidate generation: selecting which of a user's rated businesses to compare with a requested business.

A request has ``user``, ``history_size``, ``business`` and ``business_mean``. A candidate adds ``neighbor``,
``neighbor_mean`` and the user's ``rating`` of the neighbor.

By default, the user's full history is compared. That would be quadratic for a user with a long history and many
requests, so such requests get a shortlist that is guaranteed to contain their top neighbors: the businesses
correlated with the target, plus those nearest to it by mean rating, since all others are ranked only by the
difference in means.

Each request is routed to one of four join strategies:

* ``bundled``: The request is shuffled by business as a single row containing the user's packed history, and joined
  to that business's correlation list. Candidates are generated in that partition and can be ranked without another
  shuffle.
* ``crowded``: The business has more than ``page_size`` correlations or requests, so correlations are joined per
  candidate.
* ``paged``: The user has more than ``page_size`` ratings or requests, so candidates are generated across several
  tasks with a salted join. Correlations are again joined per candidate.
* ``shortlisted``: A long history is reduced to a shortlist, unless the business has at least as many correlations as
  the user has ratings.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.similarity import gap_similarity, pair_key
from stargauge.operators.bundles import RatingBundles
from stargauge.operators.grouping import (
    bundle,
    explode_range,
    skew_join,
    salt_join_sides,
    add_running_totals,
    repartition_by_keys,
)
from stargauge.operators.matrix import RatingMatrix, is_long_history
from stargauge.operators.overlaps import to_directed_edges
from stargauge.session import run_in_parallel
from stargauge.settings import SIMILARITY_DECIMALS, CfSettings
from stargauge.workspace import materialize

REQUEST_COLUMNS = ("user", "business", "business_mean")
HISTORY_COLUMNS = ("neighbor", "neighbor_mean", "rating")
CANDIDATE_COLUMNS = (
    "user",
    "business",
    "neighbor",
    "rating",
    "gap",
    "n_common",
    "correlation",
)


def candidate_gap_similarity(settings: CfSettings) -> Column:
    """Return a candidate's similarity based only on the difference in mean ratings, aliased as ``gap``."""
    return gap_similarity(
        F.col("business_mean"), F.col("neighbor_mean"), settings.gap_scale
    ).alias("gap")


def candidate_sort_order() -> list[Column | str]:
    """Return the sort order of a request's candidates: descending ``similarity``, with ties broken by higher rating."""
    return [F.desc("similarity"), F.desc("rating"), "neighbor"]


def normalize_for_voting(correlations: DataFrame, settings: CfSettings) -> DataFrame:
    """Set overlap counts to a constant and clip negative correlations to zero.

    Neither change can affect a vote, and repeated values compress well in a shuffle.
    """
    normalized_cols = {
        "n_common": F.lit(settings.min_overlap),
        "correlation": F.greatest("correlation", F.lit(0)),
    }
    return correlations.withColumns(normalized_cols)


def join_full_histories(
    requests: DataFrame,
    matrix: RatingMatrix,
    page_size: int,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Join each request to its user's full rating history, optionally restricted to the given matrix ``cells``.

    The join is salted for users with more than ``page_size`` requests or ratings.
    """
    history, join_keys = to_user_histories(matrix.cells if cells is None else cells), [
        "user"
    ]
    skewed_users = _find_skewed_keys(requests, "user", "n_requests", page_size)
    if not skewed_users.isEmpty():
        skewed_users = materialize(skewed_users)
        sides_with_counts = skew_join(requests, skewed_users, "user"), skew_join(
            history, skewed_users, "user"
        )
        requests, history = salt_join_sides(
            *sides_with_counts,
            "business",
            F.coalesce("n_requests", F.lit(1)),
            page_size,
            "request_page",
        )
        join_keys.append("request_page")
    if matrix.longest_history > page_size:
        history, requests = salt_join_sides(
            history,
            requests,
            "neighbor",
            F.col("history_size"),
            page_size,
            "history_page",
        )
        join_keys.append("history_page")
    requests, history = (
        repartition_by_keys(df, *join_keys, n_rows=matrix.n_cells)
        for df in (requests, history)
    )
    return requests.join(history.hint("merge"), join_keys).select(
        *REQUEST_COLUMNS, *HISTORY_COLUMNS
    )


def neighbor_candidates(
    requests: DataFrame,
    matrix: RatingMatrix,
    correlations: DataFrame,
    settings: CfSettings,
) -> list[DataFrame]:
    """Generate ``CANDIDATE_COLUMNS`` rows that include the top ``settings.neighbors`` neighbors of each request.

    ``requests`` must be distinct and materialized. All candidates of a request are in the same returned DataFrame,
    and it is cheapest to rank each DataFrame separately.
    """
    page_size = settings.page_size
    edges = to_directed_edges(correlations)
    skewed_businesses = _find_skewed_keys(edges, "business", "n_links", page_size)
    skewed_businesses = skewed_businesses.join(
        _find_skewed_keys(requests, "business", "n_askers", page_size),
        "business",
        "full",
    ).fillna(0)
    skewed_users = _find_skewed_keys(requests, "user", "n_asked", page_size)
    skewed_businesses, skewed_users = run_in_parallel(
        requests.sparkSession,
        partial(materialize, skewed_businesses),
        partial(materialize, skewed_users),
    )
    routed = skew_join(
        skew_join(requests, skewed_businesses, "business"), skewed_users, "user"
    ).withColumn("route", _choose_join_strategy(page_size))
    route_sizes = dict(routed.groupBy("route").sum("history_size").collect())

    def filter_by_route(*routes: str) -> DataFrame:
        return routed.filter(F.col("route").isin(*routes)).select(
            *REQUEST_COLUMNS, "history_size"
        )

    n_rows = max(
        route_sizes.get("bundled", 0) + route_sizes.get("crowded", 0), matrix.n_cells
    )
    packing = RatingBundles.of(to_user_histories(matrix.cells), "neighbor")
    with_history = partial(
        _with_history,
        matrix=matrix,
        packing=packing,
        page_size=page_size,
        n_rows=n_rows,
    )
    non_skewed_edges = skew_join(edges, skewed_businesses, "business", "left_anti")
    bundled = _candidates_from_bundles(
        with_history(filter_by_route("bundled")),
        non_skewed_edges,
        packing,
        settings,
        n_rows,
    )
    if not (other_routes := route_sizes.keys() - {"bundled"}):
        return [bundled]

    edges = materialize(
        _filter_to_request_keys(edges, filter_by_route(*other_routes), "business")
    )
    candidate_dfs = []
    if "crowded" in other_routes:
        candidate_dfs.append(
            packing.unbundled(
                with_history(filter_by_route("crowded")), ["neighbor_mean"]
            )
        )
    if "paged" in other_routes:
        cells = _filter_to_request_keys(matrix.cells, filter_by_route("paged"), "user")
        candidate_dfs.append(
            join_full_histories(filter_by_route("paged"), matrix, page_size, cells)
        )
    if "shortlisted" in other_routes:
        shortlisted = materialize(
            filter_by_route("shortlisted").select(*REQUEST_COLUMNS)
        )
        history = to_user_histories(
            _filter_to_request_keys(
                matrix.cells.filter(is_long_history(page_size)), shortlisted, "user"
            )
        )
        candidate_dfs.append(
            build_shortlists(
                shortlisted, history.select("user", *HISTORY_COLUMNS), edges, settings
            )
        )
    candidates = reduce(DataFrame.unionByName, candidate_dfs).select(
        "*", candidate_gap_similarity(settings)
    )
    return [
        bundled,
        skew_join(candidates, edges, ["business", "neighbor"]).select(
            *CANDIDATE_COLUMNS
        ),
    ]


def with_similarities(
    candidates: DataFrame, correlations: DataFrame, settings: CfSettings
) -> DataFrame:
    """Add gap similarities and correlations to request-neighbor pairs, returning ``CANDIDATE_COLUMNS``."""
    keyed = candidates.select("*", candidate_gap_similarity(settings)).withColumns(
        pair_key(F.col("business"), F.col("neighbor"))
    )
    return skew_join(keyed, correlations, ["a", "b"]).select(*CANDIDATE_COLUMNS)


def to_user_histories(cells: DataFrame) -> DataFrame:
    """Convert matrix cells to user history rows, renaming the rated business to ``neighbor``."""
    renamed = cells.withColumnsRenamed(
        {"business": "neighbor", "business_mean": "neighbor_mean"}
    )
    return renamed.select("user", "history_size", *HISTORY_COLUMNS)


def build_shortlists(
    requests: DataFrame, history: DataFrame, edges: DataFrame, settings: CfSettings
) -> DataFrame:
    """Build each request's shortlist. ``edges`` must link its ``business`` to every correlated ``neighbor``."""
    correlated = skew_join(requests, edges, "business", "inner")
    correlated = materialize(
        skew_join(correlated, history, ["user", "neighbor"], "inner").select(
            *REQUEST_COLUMNS, *HISTORY_COLUMNS
        )
    )

    # Scanning outward from the target's mean, a top-k neighbor can only be preceded by other top-k neighbors,
    # by correlated businesses (which are not ranked by their mean) and by businesses that nearly tie with it.
    correlated_counts = correlated.groupBy("user", "business").agg(
        F.count("*").alias("n_linked")
    )
    with_counts = skew_join(
        requests.join(correlated_counts, ["user", "business"], "left"),
        _estimate_max_ties(history, settings),
        "user",
    )
    scan_limit = (
        settings.neighbors
        + F.coalesce("n_linked", F.lit(0))
        + F.coalesce("n_tied", F.lit(0))
    )
    nearest = _nearest_by_mean(
        with_counts.select(*REQUEST_COLUMNS, scan_limit.alias("reach")), history
    )
    return correlated.unionByName(nearest).distinct()


def _find_skewed_keys(
    df: DataFrame, key: str, count_col: str, page_size: int
) -> DataFrame:
    """Return the values of ``key`` that have more than ``page_size`` rows, with their row count in ``count_col``."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > page_size)
    )


def _choose_join_strategy(page_size: int) -> Column:
    return (
        F.when(
            F.col("history_size") > F.greatest(F.lit(page_size), "n_links"),
            "shortlisted",
        )
        .when(is_long_history(page_size) | F.col("n_asked").isNotNull(), "paged")
        .when(F.col("n_links").isNotNull(), "crowded")
        .otherwise("bundled")
    )


def _filter_to_request_keys(df: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the request keys, which are materialized so Spark can tell whether to broadcast them."""
    return skew_join(df, materialize(requests.select(key).distinct()), key, "left_semi")


def _with_history(
    requests: DataFrame,
    matrix: RatingMatrix,
    packing: RatingBundles,
    page_size: int,
    n_rows: int,
) -> DataFrame:
    """Attach the user's packed history (``HISTORY_COLUMNS``) to each request. Only short histories are supported."""
    short_histories = repartition_by_keys(
        to_user_histories(matrix.cells).filter(~is_long_history(page_size)),
        "user",
        n_rows=n_rows,
    )
    bundles = short_histories.groupBy("user").agg(
        F.collect_list(F.struct("neighbor_mean", *packing.fields())).alias("rated")
    )
    bundles = bundles.select(
        "user", *packing.bundle("rated"), *bundle("rated", ["neighbor_mean"])
    )
    return repartition_by_keys(
        requests.select(*REQUEST_COLUMNS), "user", n_rows=n_rows
    ).join(bundles.hint("merge"), "user")


def _candidates_from_bundles(
    requests: DataFrame,
    edges: DataFrame,
    packing: RatingBundles,
    settings: CfSettings,
    n_rows: int,
) -> DataFrame:
    """Generate candidates from requests with packed histories. Each business must have at most ``page_size`` edges."""
    edge = F.struct(F.col("neighbor").alias("linked"), "n_common", "correlation")
    adjacency_lists = (
        repartition_by_keys(edges, "business", n_rows=n_rows)
        .groupBy("business")
        .agg(F.collect_list(edge).alias("links"))
    )
    adjacency_lists = adjacency_lists.select(
        "business", *bundle("links", ["linked", "n_common", "correlation"])
    )
    joined = repartition_by_keys(requests, "business", n_rows=n_rows).join(
        adjacency_lists.hint("merge"), "business", "left"
    )
    candidates = packing.unbundled(joined, ["neighbor_mean"])
    indexed = candidates.select(
        "*",
        candidate_gap_similarity(settings),
        (F.array_position("linked", F.col("neighbor")) - 1).alias("place"),
    )
    edge_cols = {
        name: F.get(name, F.col("place").cast("int"))
        for name in ("n_common", "correlation")
    }
    return indexed.withColumns(edge_cols).select(*CANDIDATE_COLUMNS)


def _estimate_max_ties(history: DataFrame, settings: CfSettings) -> DataFrame:
    """Compute ``n_tied``, a per-user upper bound on how many businesses with unequal means round to one similarity."""
    bucket_width = 4 * settings.gap_scale * 10.0**-SIMILARITY_DECIMALS
    bucket = F.rint(F.col("neighbor_mean") / bucket_width)
    return (
        history.select(
            "user",
            "neighbor_mean",
            F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        )
        .groupBy("user", "slot")
        .agg(
            F.count("*").alias("n"),
            (F.min("neighbor_mean") < F.max("neighbor_mean")).alias("unequal"),
        )
        .filter("unequal")
        .groupBy("user")
        .agg(F.max("n").alias("n_tied"))
    )


def _nearest_by_mean(requests: DataFrame, history: DataFrame) -> DataFrame:
    """For each request, return the ``reach`` nearest rated businesses on each side of its mean.

    Requests are unioned with the user's businesses and sorted by mean, once ascending and once descending. A running
    count of businesses then gives the positions that follow each request. Equal means count toward the ascending side.
    """
    is_request = F.col("neighbor").isNull()
    combined = (
        requests.unionByName(history, allowMissingColumns=True)
        .withColumn("direction", F.explode(F.array(F.lit(1), F.lit(-1))))
        .withColumn(
            "place", F.col("direction") * F.coalesce("business_mean", "neighbor_mean")
        )
        .withColumn("turn", F.when(is_request, -F.col("direction")).otherwise(0))
    )
    sort_order = ["place", "turn", F.desc("rating"), "neighbor", "business"]
    ranked = add_running_totals(
        combined,
        ["user", "direction"],
        sort_order,
        {"passed": (~is_request).cast("long")},
    )
    ranked = materialize(ranked)

    request_offsets = ranked.filter(is_request).select(
        *REQUEST_COLUMNS, "direction", "passed", "reach"
    )
    probes = explode_range(
        request_offsets,
        F.col("passed") + 1,
        F.col("passed") + F.col("reach"),
        "position",
    )
    ranked_history = ranked.filter(~is_request).select(
        "user", "direction", F.col("passed").alias("position"), *HISTORY_COLUMNS
    )
    return skew_join(
        probes, ranked_history, ["user", "direction", "position"], "inner"
    ).select(*REQUEST_COLUMNS, *HISTORY_COLUMNS)
