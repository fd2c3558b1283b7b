"""Find business pairs with common raters and aggregate those raters' ratings.

A user with ``d`` ratings contributes to ``d * d / 2`` business pairs, so long histories dominate the cost.
Three optimizations limit that cost while keeping the results exact.

*Packing.* Each business stores its long-history raters in one short vector (a *pack*), longest history first. Their
contribution to a pair is computed from the two packs within a task, so a pair costs one row regardless of how many of
them it shares. A pack holds at most ``page_size`` raters. All other ratings stay unpacked (*loose*) and are paired by
user.

*Prefix filtering* (Chaudhuri, Ganti and Kaushik, 2006). If two businesses have ``m`` packed raters in common, the
``m``-th of these is not among the first ``m - 1`` of either pack. Only that rater generates the candidate pair. Up to
``m - 1`` users who have rated the entire catalog therefore generate no candidates at all.

*Tiling.* The remainder of a long history is split into pages, and each pair of pages gets its own salted join key.
No task sees more than about one page of a user's ratings on either side of a key.

Short histories yield about a dozen pairs per rating, most with too few common raters to be kept, so these pairs are
not shuffled as rows. Instead, the less popular business of a pair is its *owner*, and each rating is shuffled to its
business's partition with a bundle of the user's ratings of more popular businesses. Pairs are generated, aggregated
and filtered within that partition.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.similarity import (
    SUM_COLUMNS,
    pair_key,
    sum_pearson_terms,
    pearson_terms,
)
from stargauge.operators.bundles import RatingBundles
from stargauge.operators.grouping import (
    bundle,
    skew_join,
    salt_join_sides,
    semi_join,
    repartition_by_keys,
    top_k_per_group,
)
from stargauge.operators.matrix import INDEX_COLUMNS, RatingMatrix, is_long_history
from stargauge.settings import CfSettings
from stargauge.workspace import materialize

_PAIR_KEYS = ["a", "b"]
_NEAR_FAR_EXPRS = ("if(n_a <= n_b, a, b) as near", "if(n_a <= n_b, b, a) as far")

# Up to this many raters, shuffling a pack with its pair is cheaper than checking whether the other pack is smaller.
_SMALL_PACK = 8


def compute_overlap_sums(
    matrix: RatingMatrix,
    settings: CfSettings,
    focus: DataFrame | None = None,
    **group_by: Column,
) -> DataFrame:
    """Compute ``SUM_COLUMNS`` for all business index pairs ``a <= b`` with at least ``min_overlap`` common raters.

    If ``focus``, a table of distinct ``business`` indices, is given, only pairs containing one of them are computed.
    Each pair's sums are further grouped by ``group_by``, low-cardinality expressions over a rater's two matrix entries
    ``x`` and ``y``.
    """
    if matrix.longest_history > settings.page_size:
        return PackedRaters.of(matrix, settings, focus).all_sums(**group_by)
    cells = _filter_eligible_entries(matrix, settings, focus).withColumns(
        {"n_packed": F.lit(0), "signature": F.lit(0)}
    )
    return _compute_short_history_sums(cells, matrix, settings, **group_by).drop(
        "uncounted"
    )


def compute_sums_for_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute ``SUM_COLUMNS`` for the given pairs that overlap in ``cells``, joining from the less popular business."""
    oriented = materialize(
        _orient_pairs_by_size(pairs, materialize(cells.groupBy("business").count()))
    )
    near_cells = materialize(
        semi_join(cells, oriented.selectExpr("near as business"), "business").select(
            *INDEX_COLUMNS, "rating"
        )
    )
    far_cells = semi_join(cells, near_cells, "user")
    with_near = skew_join(
        oriented,
        near_cells.select(*INDEX_COLUMNS, F.struct("*")).toDF("user", "near", "x"),
        "near",
        "inner",
    )
    paired = skew_join(
        with_near,
        far_cells.select(*INDEX_COLUMNS, F.struct("*")).toDF("user", "far", "y"),
        ["user", "far"],
        "inner",
    )
    return _sum_pair_terms(_compute_pair_terms(paired))


@dataclass(frozen=True)
class PackedRaters:
    """The ratings of the businesses that may have enough raters, with the long histories among them packed.

    Attributes:
        matrix: All ratings.
        cells: The matrix's cells, with ``in_focus``, ``is_packed`` and their business's ``n_packed`` and ``signature``.
        packs: Each ``business``'s ``in_focus``, ``n_packed`` and ``pack``, a map from its heaviest raters to cells.
            Each of these raters sets one of the 64 bits of its ``signature``.
        settings: What they were packed with.
    """

    matrix: RatingMatrix
    cells: DataFrame
    packs: DataFrame
    settings: CfSettings

    @classmethod
    def of(
        cls, matrix: RatingMatrix, settings: CfSettings, focus: DataFrame | None = None
    ) -> "PackedRaters":
        """Pack a matrix's long histories, for the pairs that hold a business in ``focus``."""
        cells = _filter_eligible_entries(matrix, settings, focus)
        page_size = settings.page_size
        sort_key = F.struct((-F.col("history_size")).alias("lightness"), "user")
        entry = F.struct(_get_entry_columns(matrix))
        top_raters = top_k_per_group(
            cells.filter(is_long_history(page_size)),
            ["business"],
            [F.desc("history_size"), "user"],
            page_size,
        )
        ranked = F.sort_array(
            F.collect_list(F.struct("rank", "user", entry.alias("cell")))
        )
        packs = materialize(
            top_raters.groupBy("business", "in_focus").agg(
                F.count("*").alias("n_packed"),
                F.expr("bit_or(shiftleft(1L, pmod(hash(user), 64)))").alias(
                    "signature"
                ),
                F.max(sort_key).alias("last_place"),
                F.map_from_arrays(ranked["user"], ranked["cell"]).alias("pack"),
            )
        )
        flagged = skew_join(
            cells,
            packs.select("business", "n_packed", "signature", "last_place"),
            "business",
        )
        flagged = flagged.withColumn(
            "is_packed", F.coalesce(sort_key <= F.col("last_place"), F.lit(False))
        )
        flagged = flagged.fillna(0, ["n_packed", "signature"]).drop("last_place")
        return cls(matrix, materialize(flagged, compact=True), packs, settings)

    def loose_sums(self, **group_by: Column) -> DataFrame:
        """Compute ``SUM_COLUMNS`` over the common raters not in both packs, for pairs that could reach ``min_overlap``.

        ``uncounted`` is an upper bound on the number of raters the two packs share.
        """
        page_size = self.settings.page_size
        is_packed = F.col("is_packed")
        short_cells = self.cells.filter(~is_long_history(page_size))
        long_cells = self.cells.filter(is_long_history(page_size))
        if self.packs.filter(F.col("n_packed") == page_size).isEmpty():
            return _compute_short_history_sums(
                short_cells, self.matrix, self.settings, **group_by
            )
        loose_counts = (
            long_cells.filter(~is_packed)
            .groupBy("user")
            .agg(F.count("*").alias("n_loose"))
        )
        cells = materialize(skew_join(long_cells, loose_counts, "user", "inner"))
        paired = [
            _join_entries_by_tile(
                cells.filter(~is_packed), "n_loose", cells, "history_size", page_size
            ),
            _join_entries_by_tile(
                cells.filter(is_packed),
                "history_size",
                cells.filter(~is_packed),
                "n_loose",
                page_size,
            ),
        ]
        terms = [
            _compute_pair_terms(
                pairs, uncounted=common_raters_upper_bound(), **group_by
            )
            for pairs in paired
        ]
        terms.append(
            _compute_short_history_sums(
                short_cells,
                self.matrix,
                replace(self.settings, min_overlap=1),
                **group_by,
            )
        )
        sums = _sum_pair_terms(
            reduce(DataFrame.unionByName, terms), "uncounted", *group_by
        )
        return _filter_by_min_overlap(
            sums, self.settings.min_overlap - F.col("uncounted"), bool(group_by)
        )

    def sorted_out(self, loose_sums: DataFrame) -> list[DataFrame]:
        """Split materialized loose sums (one row per pair) into already complete, newly completed and partial sums.

        Most packs share too few raters to generate a candidate pair on their own. Such a pair appears nowhere else, so
        its sums are completed row by row, without another aggregation. It is dropped if still below ``min_overlap``.
        """
        min_overlap = self.settings.min_overlap
        uncounted = F.col("uncounted")
        has_low_overlap = uncounted.between(1, min_overlap - 1)
        complete_sums, partial_sums = split_complete_and_partial_sums(
            loose_sums.filter(~has_low_overlap)
        )
        return [
            complete_sums,
            self._topped_up(loose_sums.filter(has_low_overlap)).filter(
                F.col("n_common") >= min_overlap
            ),
            partial_sums,
        ]

    def completed(self, loose_sums: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add the packed raters' terms to the sums of the given distinct pairs. Other rows still exclude them."""
        return _sum_pair_terms(
            loose_sums.drop("uncounted").unionByName(
                _compute_packed_terms(self._with_packs(pairs))
            )
        )

    def all_sums(self, **group_by: Column) -> DataFrame:
        """Compute ``SUM_COLUMNS`` for every pair with at least ``min_overlap`` common raters."""
        min_overlap = self.settings.min_overlap
        loose_sums = materialize(self.loose_sums(**group_by), compact=True)
        *complete_sums, partial_sums = (
            split_complete_and_partial_sums(loose_sums)
            if group_by
            else self.sorted_out(loose_sums)
        )
        pairs = self._with_packs(
            partial_sums.select(_PAIR_KEYS).distinct() if group_by else partial_sums
        )
        non_candidates = pairs.filter(F.size(common_raters()) < min_overlap)
        terms = _compute_packed_terms(self._proposed(), **group_by).union(
            _compute_packed_terms(non_candidates, **group_by)
        )
        sums = _sum_pair_terms(partial_sums.unionByName(terms), *group_by)
        return reduce(
            DataFrame.unionByName,
            [
                *complete_sums,
                _filter_by_min_overlap(sums, F.lit(min_overlap), bool(group_by)),
            ],
        )

    def _topped_up(self, sums: DataFrame) -> DataFrame:
        """Add the terms of the raters shared by each pair's two packs to that row's ``SUM_COLUMNS``."""
        large_packs = materialize(
            self.packs.filter(F.col("n_packed") > _SMALL_PACK).select(
                "business", "n_packed"
            )
        )
        df = sums
        packs = self.packs.select("business", "pack")
        for side in _PAIR_KEYS:
            df = skew_join(df, large_packs.toDF(side, f"n_{side}"), side).fillna(
                0, f"n_{side}"
            )
        df = df.selectExpr(*_NEAR_FAR_EXPRS, *SUM_COLUMNS)
        for side in ("near", "far"):
            df = skew_join(df, packs.toDF(side, f"{side}_pack"), side, "inner")
        endpoint_exprs = (
            "struct(near as business, near_pack as pack) as x",
            "struct(far as business, far_pack as pack) as y",
        )

        def add_rater_terms(acc: Column, rater: Column) -> Column:
            terms = pearson_terms(
                *to_canonical_order(
                    *[F.col(f"{side}.pack")[rater]["rating"] for side in "xy"]
                )
            )
            return F.struct(
                [
                    (acc[name] + terms[name])
                    .cast(sums.schema[name].dataType)
                    .alias(name)
                    for name in SUM_COLUMNS
                ]
            )

        keyed = df.selectExpr(*endpoint_exprs, *SUM_COLUMNS).withColumns(
            pair_key(F.col("x.business"), F.col("y.business"))
        )
        return keyed.select(
            *_PAIR_KEYS,
            F.inline(
                F.array(
                    F.aggregate(
                        common_raters(), F.struct(*SUM_COLUMNS), add_rater_terms
                    )
                )
            ),
        )

    def _with_packs(self, pairs: DataFrame) -> DataFrame:
        return join_pair_endpoints(
            pairs, self.packs.select("business", "n_packed", "pack"), F.col("n_packed")
        )

    def _proposed(self) -> DataFrame:
        """Generate candidate pairs of packs ``x`` and ``y`` that reach ``min_overlap`` on packed raters alone."""
        min_overlap = self.settings.min_overlap
        raters = F.map_keys("pack")
        cells = self.packs.filter(F.col("n_packed") >= min_overlap).select(
            "business",
            "in_focus",
            "n_packed",
            "signature",
            "pack",
            F.slice(raters, 1, min_overlap).alias("leaders"),
            F.posexplode(F.slice(raters, min_overlap, self.settings.page_size)).alias(
                "turn", "user"
            ),
        )
        cells = skew_join(cells, cells.groupBy("user").count(), "user")
        paired = _join_entries_by_tile(
            cells, "count", cells, "count", self.settings.page_size
        )
        # If two packs have the same prefix, its last rater generates the pair, so other raters skip the intersection.
        is_candidate = (F.col("x.turn") == 0) | (
            F.col("x.leaders") != F.col("y.leaders")
        )
        is_candidate = (common_raters_upper_bound() >= min_overlap) & is_candidate
        return paired.filter(
            F.when(
                is_candidate, F.get(common_raters(), min_overlap - 1) == F.col("x.user")
            )
        )


def split_complete_and_partial_sums(loose_sums: DataFrame) -> list[DataFrame]:
    """Split loose sums into those that are complete and those that may still be missing packed raters."""
    return [
        loose_sums.filter(condition).drop("uncounted")
        for condition in ("uncounted = 0", "uncounted > 0")
    ]


def to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Convert unordered pairs ``a``, ``b`` into directed edges from ``business`` to ``neighbor``."""
    directions = [
        F.struct(F.col(src).alias("business"), F.col(dst).alias("neighbor"))
        for src, dst in ("ab", "ba")
    ]
    edges = F.when(F.col("a") == F.col("b"), F.array(directions[0])).otherwise(
        F.array(*directions)
    )
    return pairs.select("*", F.inline(edges)).drop("a", "b")


def join_pair_endpoints(
    pairs: DataFrame, businesses: DataFrame, size: Column
) -> DataFrame:
    """Inner-join each pair to its business rows as ``x`` and ``y``. Only the smaller row is shuffled with the pair."""
    pairs = _orient_pairs_by_size(pairs, businesses.select("business", size))
    endpoints = businesses.select("business", F.struct("*"))
    return skew_join(
        skew_join(pairs, endpoints.toDF("near", "x"), "near", "inner"),
        endpoints.toDF("far", "y"),
        "far",
        "inner",
    )


def is_canonical_order() -> Column:
    """Return whether ``x`` and ``y`` are already in canonical pair order (``a``, ``b``)."""
    return F.col("x.business") <= F.col("y.business")


def to_canonical_order(x_value: Column, y_value: Column) -> tuple[Column, Column]:
    """Reorder values from ``x`` and ``y`` to match the pair's endpoints ``a`` and ``b``."""
    return F.when(is_canonical_order(), x_value).otherwise(y_value), F.when(
        is_canonical_order(), y_value
    ).otherwise(x_value)


def common_raters() -> Column:
    """Return the raters shared by packs ``x`` and ``y``, longest history first."""
    return F.array_intersect(F.map_keys("x.pack"), F.map_keys("y.pack"))


def common_raters_upper_bound(y: Column | None = None) -> Column:
    """Return an upper bound on the number of ``common_raters``: shared signature bits plus hash collisions."""
    x_bits = F.col("x.signature")
    n_x = F.col("x.n_packed")
    y_bits, n_y = (
        F.col(f"y.{name}") if y is None else y[name]
        for name in ("signature", "n_packed")
    )
    shared_bits = x_bits.bitwiseAND(y_bits)
    n_collisions = F.least(n_x - F.bit_count(x_bits), n_y - F.bit_count(y_bits))
    return F.when(shared_bits == 0, 0).otherwise(
        (F.bit_count(shared_bits) + n_collisions).cast("int")
    )


def _get_entry_columns(matrix: RatingMatrix) -> list[str]:
    """Return the matrix entry columns, excluding indices and user- or business-level statistics."""
    return matrix.cells.drop(
        *INDEX_COLUMNS, "history_size", "n_ratings", "business_mean"
    ).columns


def _filter_eligible_entries(
    matrix: RatingMatrix, settings: CfSettings, focus: DataFrame | None
) -> DataFrame:
    cells = matrix.cells.filter(F.col("n_ratings") >= settings.min_overlap)
    if focus is None:
        return cells.withColumn("in_focus", F.lit(True))
    return skew_join(
        cells, focus.withColumn("in_focus", F.lit(True)), "business"
    ).fillna({"in_focus": False})


def _orient_pairs_by_size(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Label each pair's smaller endpoint ``near`` and the other ``far``, dropping pairs that are missing a size."""
    for side in _PAIR_KEYS:
        pairs = skew_join(pairs, sizes.toDF(side, f"n_{side}"), side, "inner")
    return pairs.selectExpr(*_NEAR_FAR_EXPRS)


def _compute_short_history_sums(
    cells: DataFrame, matrix: RatingMatrix, settings: CfSettings, **group_by: Column
) -> DataFrame:
    """The ``SUMS`` over short histories of the pairs that have enough raters together with their ``uncounted`` ones.

    An owner with more than a page of ratings is not gathered in one task. It owns only pairs of two such businesses,
    and every task sums its part of these.
    """
    names = ["business", *_get_entry_columns(matrix)]
    is_popular = F.col("n_ratings") > settings.page_size
    packing = RatingBundles.of(cells, "business")

    def aggregate_bundles(bundles: DataFrame) -> DataFrame:
        paired = packing.unbundled(
            bundles, [*_get_passthrough_columns(names), "uncounted"]
        ).withColumn("y", F.struct(*names))
        x = F.struct(
            F.col("owner").alias("business"),
            *[F.col(f"own_{name}").alias(name) for name in names[1:]],
        )
        uncounted = F.coalesce("uncounted", F.lit(0))
        terms = _compute_pair_terms(
            paired.withColumn("x", x),
            owner=F.col("owner"),
            uncounted=uncounted,
            **group_by,
        )
        sums = _sum_pair_terms(terms, "owner", "uncounted", *group_by)
        min_raters = settings.min_overlap - F.col("uncounted")
        return _filter_by_min_overlap(sums, min_raters, bool(group_by), "owner").drop(
            "owner"
        )

    with_partners = partial(
        _with_partner_entries, names=names, packing=packing, n_cells=matrix.n_cells
    )
    partitioned = repartition_by_keys(
        with_partners(cells).filter(~is_popular),
        "owner",
        n_rows=matrix.n_short_pairs(settings.page_size),
    )
    return aggregate_bundles(partitioned).union(
        aggregate_bundles(with_partners(cells.filter(is_popular)))
    )


def _get_passthrough_columns(names: list[str]) -> list[str]:
    return [name for name in names if name not in ("business", "rating")]


def _with_partner_entries(
    cells: DataFrame, names: list[str], packing: RatingBundles, n_cells: int
) -> DataFrame:
    """Emit each entry as an ``owner``, with a bundle of itself and its user's entries for more popular businesses."""
    entry = F.struct(
        "n_ratings", *names, "in_focus", "n_packed", "signature", *packing.fields()
    )
    x = F.col("x")
    sorted_history = F.sort_array(F.collect_list(entry)).alias("history")
    histories = (
        repartition_by_keys(cells, "user", n_rows=n_cells)
        .groupBy("user")
        .agg(sorted_history)
    )
    suffix = F.slice("history", F.col("place") + 1, F.size("history"))
    return (
        histories.filter(F.array_contains("history.in_focus", True))
        .select("history", F.posexplode("history").alias("place", "x"))
        .withColumn(
            "partners",
            F.when(x["in_focus"], suffix).otherwise(
                F.filter(suffix, lambda y: y["in_focus"])
            ),
        )
        .select(
            "x.n_ratings",
            x["business"].alias("owner"),
            *[x[name].alias(f"own_{name}") for name in names[1:]],
            *packing.bundle("partners"),
            *bundle("partners", _get_passthrough_columns(names)),
            F.when(
                x["signature"] != 0,
                F.transform("partners", lambda y: common_raters_upper_bound(y)),
            ).alias("uncounted"),
        )
    )


def _join_entries_by_tile(
    left: DataFrame,
    left_size_col: str,
    right: DataFrame,
    right_size_col: str,
    page_size: int,
) -> DataFrame:
    left, right = salt_join_sides(
        left, right, "business", F.col(left_size_col), page_size, "row"
    )
    right, left = salt_join_sides(
        right, left, "business", F.col(right_size_col), page_size, "column"
    )
    return _join_entry_pairs(left, right, ["user", "row", "column"])


def _join_entry_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join in-focus entries ``x`` to entries ``y`` on ``join_keys``, matching each pair of businesses once."""
    join_conditions = [F.col(f"x.{key}") == F.col(f"y.{key}") for key in join_keys]
    x = repartition_by_keys(left.filter("in_focus"), *join_keys).alias("x")
    return x.join(
        repartition_by_keys(right, *join_keys).alias("y").hint("merge"),
        [*join_conditions, is_canonical_order() | ~F.col("y.in_focus")],
    )


def _compute_packed_terms(packs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Compute the terms of two packs' common raters. The rows are contiguous, so they are summed before any shuffle."""
    raters = packs.withColumn("rater", F.explode(common_raters()))
    cells = [
        F.col(f"{side}.pack")[F.col("rater")].withField(
            "business", F.col(f"{side}.business")
        )
        for side in "xy"
    ]
    return _compute_pair_terms(raters.select(cells).toDF("x", "y"), **extra_columns)


def _compute_pair_terms(paired: DataFrame, **extra_columns: Column) -> DataFrame:
    """Compute the pair key and Pearson terms for each pair of entries ``x`` and ``y`` from the same user."""
    ratings = to_canonical_order(F.col("x.rating"), F.col("y.rating"))
    columns = pair_key(F.col("x.business"), F.col("y.business")) | pearson_terms(
        *ratings
    )
    return paired.select(
        *[value.alias(name) for name, value in (columns | extra_columns).items()]
    )


def _sum_pair_terms(terms: DataFrame, *extra_keys: str) -> DataFrame:
    return terms.groupBy(*_PAIR_KEYS, *extra_keys).agg(*sum_pearson_terms())


def _filter_by_min_overlap(
    sums: DataFrame, min_raters: Column, has_subgroups: bool, *extra_keys: str
) -> DataFrame:
    n_raters = (
        F.sum("n_common").over(Window.partitionBy(*_PAIR_KEYS, *extra_keys))
        if has_subgroups
        else F.col("n_common")
    )
    return (
        sums.withColumn("n_raters", n_raters)
        .filter(F.col("n_raters") >= min_raters)
        .drop("n_raters")
    )
