"""Top-k neighbor selection for a batch of requests in which some users have long histories.

Three users who have rated the whole catalogue give every business pair a correlation, so a table of the required
correlations would grow with requests times history length. To avoid it, each request's similarities are computed and
pruned to the top ``neighbors`` in one task, and only those are stored. Each request uses one of three exact strategies:

* *Direct join* (``is_listed``). The request is joined to the user's full history, as in ``candidates``. This applies to
  short histories, and to long ones if the requested business has at least as many pairs with unpacked sums (see
  ``PackedRaters.loose_sums``). For a user with more than a page of requests, any history beyond ``neighbors`` is long.
* *Block join.* Pages of a user's requests are crossed with pages of their long history to form tiles. A task processes
  a strip of many tiles, and emits only the top rows for each request.
* *Shortlist.* If such a user also makes many requests, blocks are limited to the businesses with enough packed raters
  for a correlation. Any other pair has one only if it has unpacked sums, and is otherwise ranked by its means. One or
  two heavy users therefore cost linear work, regardless of their number of ratings and requests.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.similarity import SUM_COLUMNS, pair_key, pearson
from stargauge.functions.tiles import TOP_CANDIDATES_SCHEMA, select_tile_top_k
from stargauge.operators.candidates import (
    CANDIDATE_COLUMNS,
    HISTORY_COLUMNS,
    REQUEST_COLUMNS,
    candidate_sort_order,
    normalize_for_voting,
    to_user_histories,
    neighbor_candidates,
    build_shortlists,
    join_full_histories,
    with_similarities,
)
from stargauge.operators.grids import explode_param_grid
from stargauge.operators.grouping import skew_join, repartition_by_keys, top_k_per_group
from stargauge.operators.matrix import INDEX_COLUMNS, RatingMatrix, is_long_history
from stargauge.operators.overlaps import PackedRaters, to_directed_edges
from stargauge.settings import CfSettings
from stargauge.workspace import materialize

_SWAPPED_SUM_COLUMNS = {
    "sum_x": "sum_y",
    "sum_y": "sum_x",
    "sum_xx": "sum_yy",
    "sum_yy": "sum_xx",
}

# With full pages of the default size, a strip of this many tiles takes about 20 seconds on one core.
_TILES_PER_STRIP = 100


def winning_candidates(
    requests: DataFrame,
    matrix: RatingMatrix,
    settings: CfSettings,
    stricter_overlaps: Sequence[int] = (),
    votes_only: bool = False,
) -> DataFrame:
    """Return the top candidates per distinct warm request, with ``gap`` and nullable ``n_common`` and ``correlation``.

    Candidates that qualify only when ``min_overlap`` is one of the ``stricter_overlaps`` are included with a null
    ``neighbor_rank``. With ``votes_only``, the statistics are only as exact as voting under ``settings`` requires.
    """
    min_overlaps = sorted({settings.min_overlap, *stricter_overlaps})
    packed = PackedRaters.of(matrix, settings, requests.select("business").distinct())
    unpacked_sums = materialize(packed.loose_sums(), compact=True)
    requests = materialize(
        _routed(requests, to_directed_edges(unpacked_sums), settings)
    )

    direct_requests = requests.filter("is_listed").select(
        *REQUEST_COLUMNS, "history_size"
    )
    pair_correlations = _compute_required_correlations(
        direct_requests, packed, unpacked_sums
    )
    if votes_only:
        pair_correlations = normalize_for_voting(pair_correlations, settings)
    candidate_dfs = neighbor_candidates(
        direct_requests, matrix, pair_correlations, settings
    )
    long_history_requests = requests.filter("not is_listed")
    is_heavy_user = (F.count("*") > settings.page_size) & is_long_history(
        settings.page_size
    )
    users = long_history_requests.groupBy("user", "history_size").agg(
        is_heavy_user.alias("is_busy")
    )
    min_history_size, n_heavy_users = users.select(
        F.min("history_size"), F.count_if("is_busy")
    ).first()
    if min_history_size:
        users = materialize(users.drop("history_size"))
        history = to_user_histories(
            matrix.cells.filter(is_long_history(min_history_size - 1))
        )
        request_rows = _join_packed_ratings(
            long_history_requests.select(*REQUEST_COLUMNS), users, packed, "business"
        )
        history_rows = _join_packed_ratings(
            history.select("user", *HISTORY_COLUMNS), users, packed, "neighbor"
        )
        candidates = _select_block_neighbors(
            request_rows.filter("in_block"),
            history_rows.filter("in_block"),
            unpacked_sums,
            settings,
            min_overlaps,
        )
        if n_heavy_users:
            shortlists = _shortlist_outside_blocks(
                request_rows, history_rows, unpacked_sums, settings
            )
            candidates = candidates.unionByName(
                with_similarities(shortlists, pair_correlations, settings)
            )
        candidate_dfs.append(candidates)
    return reduce(
        DataFrame.unionByName,
        [
            _rank_top_candidates(df, settings.neighbors, min_overlaps)
            for df in candidate_dfs
        ],
    )


def _routed(requests: DataFrame, edges: DataFrame, settings: CfSettings) -> DataFrame:
    page_size = settings.page_size
    edge_counts = edges.groupBy("business").agg(F.count("*").alias("n_links"))
    request_counts = (
        requests.groupBy("user")
        .agg(F.count("*").alias("n_asked"))
        .filter(F.col("n_asked") > page_size)
    )
    max_direct_history = F.when(F.col("n_asked").isNull(), page_size).otherwise(
        min(settings.neighbors, page_size)
    )
    with_counts = skew_join(
        skew_join(requests, materialize(request_counts), "user"),
        edge_counts,
        "business",
    )
    return with_counts.withColumn(
        "is_listed", F.col("history_size") <= F.greatest(max_direct_history, "n_links")
    )


def _compute_required_correlations(
    direct_requests: DataFrame, packed: PackedRaters, unpacked_sums: DataFrame
) -> DataFrame:
    """Compute correlations for pairs with unpacked sums, and for the packed-only pairs that direct requests need."""
    min_overlap = packed.settings.min_overlap
    page_size = packed.settings.page_size
    has_enough_packed, (complete_sums, supplemented_sums, incomplete_sums) = F.col(
        "n_packed"
    ) >= min_overlap, packed.sorted_out(unpacked_sums)
    eligible_requests = skew_join(
        direct_requests,
        packed.packs.filter(has_enough_packed).select("business"),
        "business",
        "left_semi",
    )
    candidate_pairs = join_full_histories(
        eligible_requests,
        packed.matrix,
        page_size,
        packed.cells.filter(has_enough_packed),
    )
    pairs = incomplete_sums.select("a", "b").union(
        candidate_pairs.select(*pair_key(F.col("business"), F.col("neighbor")).values())
    )
    merged_sums = packed.completed(incomplete_sums, pairs.distinct()).filter(
        F.col("n_common") >= min_overlap
    )
    merged_sums = materialize(merged_sums.unionByName(supplemented_sums), compact=True)
    return complete_sums.unionByName(merged_sums).select(
        "a", "b", "n_common", pearson().alias("correlation")
    )


def _join_packed_ratings(
    df: DataFrame, users: DataFrame, packed: PackedRaters, join_key: str
) -> DataFrame:
    """Filter to ``users``, join the packed ``raters`` and ``stars`` on ``join_key``, and add the ``in_block`` flag."""
    packed_ratings = packed.packs.select(
        "business", "n_packed", F.map_keys("pack"), F.map_values("pack")["rating"]
    )
    df = skew_join(
        skew_join(df, users, "user", "inner"),
        packed_ratings.toDF(join_key, "n_packed", "raters", "stars"),
        join_key,
    )
    has_enough_packed = F.coalesce("n_packed", F.lit(0)) >= packed.settings.min_overlap
    return materialize(
        df.withColumn("in_block", ~F.col("is_busy") | has_enough_packed).drop(
            "is_busy", "n_packed"
        )
    )


def _select_block_neighbors(
    request_rows: DataFrame,
    history_rows: DataFrame,
    unpacked_sums: DataFrame,
    settings: CfSettings,
    min_overlaps: list[int],
) -> DataFrame:
    """Select the top candidates per tile. A user's requests are hashed to a tile ``row``, their history to a ``column``."""
    k = settings.neighbors
    gap_scale = settings.gap_scale
    n_pages = F.ceil(F.count("*") / settings.page_size)
    grid_shapes = request_rows.groupBy("user").agg(n_pages.alias("n_rows"))
    grid_shapes = grid_shapes.join(
        history_rows.groupBy("user").agg(n_pages.alias("n_columns")), "user"
    )

    is_reversed = F.col("business") > F.col("neighbor")
    oriented_sums = {
        name: F.when(is_reversed, F.col(swapped)).otherwise(F.col(name))
        for name, swapped in _SWAPPED_SUM_COLUMNS.items()
    }
    edges = skew_join(
        request_rows.select(*INDEX_COLUMNS),
        to_directed_edges(unpacked_sums).withColumns(oriented_sums),
        "business",
        "inner",
    )
    edges = skew_join(edges, history_rows, ["user", "neighbor"], "left_semi").select(
        *INDEX_COLUMNS, "neighbor", *SUM_COLUMNS
    )
    tile_inputs = request_rows.unionByName(
        history_rows, allowMissingColumns=True
    ).unionByName(edges, allowMissingColumns=True)

    def assign_or_replicate(
        key_column: str, bucket: Column, start: Column, n_buckets: Column, step: Column
    ) -> Column:
        return F.explode(
            F.when(
                F.col(key_column).isNull(), F.sequence(start, n_buckets - 1, step)
            ).otherwise(F.array(bucket))
        )

    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    zero = F.lit(0)
    one = F.lit(1)
    n_strips = F.ceil(n_columns / _TILES_PER_STRIP)
    tile_row = F.pmod(F.xxhash64("business"), n_rows)
    tile_column = F.pmod(F.xxhash64("neighbor"), n_columns)
    with_strips = (
        skew_join(
            tile_inputs.withColumn("rating", F.col("rating").cast("double")),
            grid_shapes,
            "user",
            "inner",
        )
        .withColumn("row", assign_or_replicate("business", tile_row, zero, n_rows, one))
        .withColumn(
            "strip",
            assign_or_replicate(
                "neighbor", tile_column % n_strips, zero, n_strips, one
            ),
        )
    )
    # Replicate requests across their strip's tiles only after the shuffle; the groupBy needs no additional shuffle.
    with_tiles = repartition_by_keys(with_strips, "user", "row", "strip").withColumn(
        "column",
        assign_or_replicate(
            "neighbor", tile_column, F.col("strip"), n_columns, n_strips
        ),
    )
    return with_tiles.groupBy("user", "row", "strip", "column").applyInArrow(
        lambda tile: select_tile_top_k(tile, k, min_overlaps, gap_scale),
        TOP_CANDIDATES_SCHEMA,
    )


def _shortlist_outside_blocks(
    request_rows: DataFrame,
    history_rows: DataFrame,
    unpacked_sums: DataFrame,
    settings: CfSettings,
) -> DataFrame:
    """Build shortlists for the pairs that no block covers. Each history is split by ``in_block`` into two synthetic users."""
    history_splits = F.when(F.col("in_block"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    synthetic_user = F.col("user") * 2 + F.col("in_block").cast("int")
    requests = (
        request_rows.withColumn("in_block", F.explode(history_splits))
        .withColumn("user", synthetic_user)
        .select(*REQUEST_COLUMNS)
    )
    history = history_rows.withColumn("user", synthetic_user).select(
        "user", *HISTORY_COLUMNS
    )
    shortlists = build_shortlists(
        requests, history, to_directed_edges(unpacked_sums.select("a", "b")), settings
    )
    return materialize(shortlists.withColumn("user", F.shiftright("user", 1)))


def _rank_top_candidates(
    candidates: DataFrame, k: int, min_overlaps: list[int]
) -> DataFrame:
    similarity = F.when(
        F.col("n_common") >= F.col("min_overlap"), F.col("correlation")
    ).otherwise(F.col("gap"))
    scored = candidates.select(
        *CANDIDATE_COLUMNS, explode_param_grid(min_overlap=min_overlaps)
    ).withColumn("similarity", similarity)
    top_candidates = top_k_per_group(
        scored,
        [*INDEX_COLUMNS, "min_overlap"],
        candidate_sort_order(),
        k,
        "neighbor_rank",
    )
    has_min_overlap = F.col("n_common") >= min_overlaps[0]
    top_candidates = top_candidates.withColumns(
        {
            name: F.when(has_min_overlap, F.col(name))
            for name in ("n_common", "correlation")
        }
    )
    if len(min_overlaps) == 1:
        return top_candidates.select(*CANDIDATE_COLUMNS, "neighbor_rank")
    rank = F.when(F.col("min_overlap") == min_overlaps[0], F.col("neighbor_rank"))
    return top_candidates.groupBy(*CANDIDATE_COLUMNS).agg(
        F.min(rank).alias("neighbor_rank")
    )
