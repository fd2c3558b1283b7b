"""Histograms and exact quantiles of the absolute errors of all matches, without expanding the matches of hot keys.

Most user-business pairs have few distinct true ratings, so their errors are enumerated directly. For a high-cardinality
pair, such as a hot key with real-valued ground truth, the ratings are sorted and ranked instead. The ratings within a
given error bound of a score then form a contiguous rank range, whose endpoints are found by binary search using the
same subtraction that defines the error. All counts are therefore exact, and the cost grows with the number of scores
plus ratings rather than with their product.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.grids import explode_param_grid
from stargauge.operators.grouping import skew_join, add_running_totals
from stargauge.operators.matching import match_count, join_scores_by_rating
from stargauge.operators.ratings import PAIR_KEYS, is_valid_row, filter_valid_ratings
from stargauge.workspace import materialize

_QUANTILE_KEYS = ["scorer", "percentile"]


@dataclass(frozen=True)
class RankingSettings:
    """Performance tuning options that do not affect results.

    Attributes:
        max_listed: Maximum number of distinct true ratings per pair before they are ranked instead of enumerated.
        node_bits: Base-2 logarithm of the fan-out of the search tree over a pair's ratings.
        n_probes: Approximate number of errors sampled to estimate a quantile's location.
    """

    max_listed: int = 32
    node_bits: int = 10
    n_probes: int = 250_000


@dataclass(frozen=True)
class Misses:
    """Absolute errors per scorer: ``listed`` holds ``scorer, abs_error, weight`` rows, and ``ranked`` holds the rest."""

    listed: DataFrame
    ranked: "_RankedMisses | None"

    @classmethod
    def of(
        cls,
        scores: DataFrame,
        truth: DataFrame,
        settings: RankingSettings = RankingSettings(),
    ) -> "Misses":
        """Build the absolute errors of all matches between scores and true ratings."""
        truth = filter_valid_ratings(truth).select(*PAIR_KEYS, "line_no", "rating")
        pair_stats = truth.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("rating").alias("n_values"),
        )
        high_cardinality_pairs = pair_stats.filter(
            F.col("n_values") > settings.max_listed
        ).drop("n_values")
        max_ratings = high_cardinality_pairs.select(F.max("n_ratings")).first()[0]
        ranked = None
        if max_ratings:
            high_cardinality_pairs = materialize(high_cardinality_pairs)
            ranked = _RankedMisses.of(
                scores, truth, high_cardinality_pairs, max_ratings, settings
            )
            truth = skew_join(truth, high_cardinality_pairs, PAIR_KEYS, "left_anti")
        return cls(
            join_scores_by_rating(scores, truth).selectExpr(
                "scorer", "abs(error) as abs_error", "weight"
            ),
            ranked,
        )

    def by_band(self, last_band: int) -> DataFrame:
        """Return ``scorer, band, weight`` rows that sum to the error count per unit-width band; the last is unbounded."""
        band = F.floor(F.least("abs_error", F.lit(last_band))).alias("band")
        listed = self.listed.select("scorer", band, "weight")
        return (
            listed.unionByName(self.ranked.by_band(last_band))
            if self.ranked
            else listed
        )

    def quantiles(self, percentiles: Sequence[int]) -> DataFrame:
        """Return exact nearest-rank error percentiles as ``scorer, percentile, n, abs_error``."""
        listed = materialize(
            self.listed.groupBy("scorer", "abs_error").agg(
                F.sum("weight").alias("weight")
            )
        )
        weights = listed.select("scorer", "weight")
        if self.ranked:
            weights = weights.union(self.ranked.scores.select("scorer", "n_ratings"))
        targets = (
            weights.groupBy("scorer")
            .agg(match_count())
            .select("*", explode_param_grid(percentile=percentiles))
        )
        targets = targets.withColumn(
            "position",
            F.expr("bigint(ceil(cast(n as decimal(19, 0)) * percentile / 100))"),
        )
        if self.ranked:
            result = self.ranked.select(
                targets.filter("position between 1 and n"), listed
            )
        else:
            cumulative = add_running_totals(
                listed, ["scorer"], ["abs_error"], {"n_up_to": F.col("weight")}
            )
            result = skew_join(cumulative, targets, "scorer").filter(
                "position between n_up_to - weight + 1 and n_up_to"
            )
        return result.select(*_QUANTILE_KEYS, "n", "abs_error")


@dataclass(frozen=True)
class _RankedMisses:
    """Rank-based representation of the absolute errors of pairs with many distinct true ratings.

    Attributes:
        scores: The scored rows of these pairs, with each pair's ``n_ratings``.
        ratings: Each ``rating`` with its 1-based ``rank`` within its pair.
        nodes: One search tree per pair. Each ``node`` at a given ``level`` stores ``steps``, the ratings at the ranks
            that separate its branches. No row or task holds more than one node of any pair.
    """

    scores: DataFrame
    ratings: DataFrame
    nodes: DataFrame
    n_levels: int
    settings: RankingSettings

    @classmethod
    def of(
        cls,
        scores: DataFrame,
        truth: DataFrame,
        pairs: DataFrame,
        max_ratings: int,
        settings: RankingSettings,
    ) -> "_RankedMisses":
        bits = settings.node_bits
        n_levels = math.ceil(max_ratings.bit_length() / settings.node_bits)
        scores = scores.filter(is_valid_row("score")).select(
            "scorer", "line_no", *PAIR_KEYS, "score"
        )
        truth = skew_join(truth, pairs, PAIR_KEYS, "left_semi")
        ratings = materialize(
            add_running_totals(
                truth, PAIR_KEYS, ["rating", "line_no"], {"rank": F.lit(1)}
            ).drop("line_no")
        )
        nodes = (
            ratings.select("*", explode_param_grid(level=range(n_levels)))
            .filter(
                f"rank % shiftleft(1L, level * {bits}) = 0 and rank % shiftleft(1L, (level + 1) * {bits}) > 0"
            )
            .groupBy(
                *PAIR_KEYS,
                "level",
                F.expr(f"shiftright(rank, (level + 1) * {bits}) as node"),
            )
            .agg(F.sort_array(F.collect_list("rating")).alias("steps"))
        )
        return cls(
            materialize(skew_join(scores, pairs, PAIR_KEYS, "inner")),
            ratings,
            materialize(nodes),
            n_levels,
            settings,
        )

    def by_band(self, last_band: int) -> DataFrame:
        """Assign all errors to the last band, then shift those below each integer bound down by one band."""
        counts_below = self._counted(
            self.scores.select("*", explode_param_grid(bound=range(last_band + 1))),
            F.lit(False),
        )
        deltas = "inline(array(named_struct('band', bound, 'weight', -n), named_struct('band', bound - 1, 'weight', n)))"
        totals = self.scores.select("scorer", F.lit(last_band), "n_ratings")
        return (
            counts_below.filter("bound > 0").selectExpr("scorer", deltas).union(totals)
        )

    def select(self, targets: DataFrame, listed: DataFrame) -> DataFrame:
        """Select the ``abs_error`` at each target ``position`` among ranked and listed errors (Floyd and Rivest, 1975).

        Each position lies above a ``low`` pivot and at or below a ``high`` pivot. A pivot is an error value with exact
        counts of the errors below it and at or below it. Sampling between the two yields two tighter pivots, which
        are then counted, until a pivot covers the position. Each iteration narrows the interval roughly a hundredfold;
        a poor estimate only costs an extra iteration.
        """

        def make_pivot(abs_error: Column, n_under: Column, n_up_to: Column) -> Column:
            return F.struct(
                abs_error.alias("abs_error"),
                n_under.alias("n_under"),
                n_up_to.alias("n_up_to"),
            )

        # NaN is the upper sentinel because it sorts above every error, including infinity.
        sentinels = F.array(
            make_pivot(F.lit(-1.0), F.lit(0), F.lit(0)),
            make_pivot(F.lit(math.nan), F.col("n"), F.col("n")),
        )
        pivots = targets.withColumn("cut", F.explode(sentinels))
        is_low = F.col("cut.n_up_to") < F.col("position")
        closest = F.max(F.when(is_low, F.col("cut"))).alias("low"), F.min(
            F.when(~is_low, F.col("cut"))
        ).alias("high")
        for seed in count():
            intervals = materialize(pivots.groupBy(targets.columns).agg(*closest))
            unresolved = intervals.filter("high.n_under >= position")
            if unresolved.isEmpty():
                return intervals.withColumn("abs_error", F.col("high.abs_error"))
            counts = self._counts_at(
                materialize(self._guesses(unresolved, listed, seed)), listed
            )
            new_pivots = counts.select(
                *_QUANTILE_KEYS,
                make_pivot(*map(F.col, ["bound", "n_under", "n_up_to"])).alias("new"),
            )
            candidates = F.array_compact(F.array("low", "high", "new"))
            pivots = intervals.join(new_pivots, _QUANTILE_KEYS, "left").withColumn(
                "cut", F.explode(candidates)
            )

    def _guesses(self, intervals: DataFrame, listed: DataFrame, seed: int) -> DataFrame:
        """Sample each interval for one or two pivots (``bound``) that very likely enclose its target position."""
        n_probes = self.settings.n_probes
        intervals = intervals.selectExpr(
            *_QUANTILE_KEYS,
            "low.abs_error as above",
            "high.abs_error as below",
            "position - low.n_up_to as rest",
            f"(high.n_under - low.n_up_to - 1) div {n_probes} + 1 as stride",
        )
        rank_ranges = skew_join(self.scores, intervals, "scorer", "inner").select(
            "*", explode_param_grid(side=[-1, 1])
        )
        rank_ranges = self._with_rank(
            rank_ranges, F.col("above"), F.lit(True)
        ).withColumnRenamed("rank", "inner")
        rank_ranges = self._with_rank(rank_ranges, F.col("below"), F.lit(False))
        offset = F.pmod(F.xxhash64(F.lit(seed), "line_no", "side"), F.col("stride"))
        first = F.least("inner", "rank") + 1 + offset
        last = F.greatest("inner", "rank")
        sampled_ranks = rank_ranges.withColumn(
            "rank", F.explode(F.when(first <= last, F.sequence(first, last, "stride")))
        )
        sampled_ratings = skew_join(
            sampled_ranks, self.ratings, [*PAIR_KEYS, "rank"], "inner"
        )

        interval_keys = [*_QUANTILE_KEYS, "rest", "stride"]
        listed_in_range = skew_join(listed, intervals, "scorer", "inner").filter(
            "abs_error > above and abs_error < below"
        )
        sample = listed_in_range.select(*interval_keys, "abs_error", "weight").union(
            sampled_ratings.selectExpr(*interval_keys, "abs(score - rating)", "stride")
        )
        sample = sample.groupBy(*interval_keys, "abs_error").agg(
            F.sum("weight").alias("weight")
        )
        sample = add_running_totals(
            sample, _QUANTILE_KEYS, ["abs_error"], {"n_up_to": F.col("weight")}
        )
        margin = 2 * math.sqrt(n_probes) * (F.col("stride") - 1)
        candidates = [
            F.when(
                F.col("n_up_to") >= F.col("rest") + sign * margin, F.col("abs_error")
            )
            for sign in (-1, 1)
        ]
        bounds = F.array_distinct(
            F.array(
                [F.coalesce(F.min(error), F.max("abs_error")) for error in candidates]
            )
        )
        return sample.groupBy(_QUANTILE_KEYS).agg(F.explode(bounds).alias("bound"))

    def _counts_at(self, bounds: DataFrame, listed: DataFrame) -> DataFrame:
        """Count the ranked and listed errors below each ``bound`` (``n_under``) and at or below it (``n_up_to``)."""
        thresholds = bounds.select("*", explode_param_grid(inclusive=[False, True]))
        ranked_counts = self._counted(
            skew_join(self.scores, thresholds, "scorer", "inner"), F.col("inclusive")
        )
        listed_in_range = skew_join(listed, thresholds, "scorer", "inner").filter(
            "if(inclusive, abs_error <= bound, abs_error < bound)"
        )
        counts = ranked_counts.select(*thresholds.columns, "n").union(
            listed_in_range.select(*thresholds.columns, "weight")
        )
        return counts.groupBy(bounds.columns).agg(
            F.expr("sum(if(inclusive, 0, n)) as n_under"),
            F.expr("sum(if(inclusive, n, 0)) as n_up_to"),
        )

    def _counted(self, scored: DataFrame, inclusive: Column) -> DataFrame:
        """Emit two rows per scored row whose ``n`` values sum to its error count below (or at or below) ``bound``."""
        endpoints = self._with_rank(
            scored.select("*", explode_param_grid(side=[-1, 1])),
            F.col("bound"),
            inclusive,
        )
        return endpoints.withColumn("n", F.col("side") * F.col("rank"))

    def _with_rank(
        self, scored: DataFrame, bound: Column, inclusive: Column
    ) -> DataFrame:
        """Add the ``rank`` after which the ratings within ``bound`` of the score start (``side`` -1) or end (1)."""
        bits = self.settings.node_bits
        is_upper = F.col("side") > 0
        rating = F.col("step")
        abs_error = F.abs(F.col("score") - rating)
        exceeds_bound = ((rating > F.col("score")) == is_upper) & F.when(
            inclusive, abs_error > bound
        ).otherwise(abs_error >= bound)
        precedes_boundary = rating.isNotNull() & (exceeds_bound != is_upper)
        df = scored.withColumn("node", F.lit(0).cast("bigint"))
        for level in reversed(range(self.n_levels)):
            nodes = self.nodes.filter(F.col("level") == level).drop("level")
            df = skew_join(df, nodes, [*PAIR_KEYS, "node"]).withColumn(
                "branch", F.lit(0)
            )
            for bit in reversed(range(bits)):
                df = df.withColumn(
                    "step", F.get("steps", F.col("branch") + ((1 << bit) - 1))
                )
                df = df.withColumn(
                    "branch",
                    F.col("branch") + F.when(precedes_boundary, 1 << bit).otherwise(0),
                )
            df = df.withColumn(
                "node", F.shiftleft("node", bits) + F.col("branch")
            ).drop("steps", "step", "branch")
        return df.withColumnRenamed("node", "rank")
