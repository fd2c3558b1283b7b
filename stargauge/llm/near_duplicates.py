"""Near-duplicate document clustering with circulant MinHash, LSH banding and exact Jaccard verification.

Only the connected components (groups) are needed, so most pairs that share a bucket are never compared:

1. Identical texts are collapsed into one node.
2. Each bucket's members are compared with its pivot, the member with the most collisions across all its buckets. The
   pivot is central among its near duplicates, so they are merged with only a few comparisons each.
3. Members of buckets that still contain several groups are re-indexed by their rarest shingles, one of which similar
   sets must share (prefix filtering; Xiao et al., 2008). This prunes documents that only share a common passage.
4. If a resulting bucket has few outsiders (members outside its largest group), they are compared with its other
   members.
5. Pages generated from the same template have no rare shingles. They are compared within tiles of their MinHash
   buckets, using small bitmaps that prune nearly all pairs inside the task (see ``parities``).

Full shingle sets are joined only for pairs that pass the bitmap filter. No step drops an edge that would merge two
groups, so the result includes everything an all-pairs comparison within every bucket would find.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.batches import apply_text_udf
from stargauge.llm.minhash import CirculantMinHash, MinHashSettings
from stargauge.llm.parities import (
    min_symmetric_difference,
    min_symmetric_differences,
    parities,
)
from stargauge.llm.rows import broadcast_if_small, digest, filter_by_key, row_key
from stargauge.llm.text import text_or_empty
from stargauge.operators.graphs import find_connected_components
from stargauge.operators.grouping import (
    skew_join,
    salt_join_sides,
    repartition_by_keys,
    get_partition_count,
)
from stargauge.workspace import materialize, materialize_with_cleanup

# Step 2 repeats while more than this many pairs remain per bucket member, as long as each round halves the excess.
# Buckets with more outsiders than this are deferred to step 5.
_PAIRS_PER_MEMBER = 8

# Target number of tiles per task. Tiles shrink below the configured size to reach it.
_TILES_PER_TASK = 4

_PAIR_COLUMNS = ("x", "x_group", "y", "y_group")


def find_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row; other columns are ignored.

    Each document is represented by its distinct word shingles, after ASCII lowercasing. Two documents are linked if
    their Jaccard similarity meets the threshold. ``component_id`` is the smallest id in the connected component, and
    the document with that id is ``kept``. Null and blank texts are never linked. Texts are never truncated. Each row
    is evaluated on its own text, even if its id is duplicated. Rows with a null id are never kept. Empty input yields
    empty output.
    """
    return _cluster_documents(docs, settings).drop("key")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` keeps, with all their columns, deduplicated on id and text."""
    key = _doc_key(digest(text_or_empty()))
    key_counts = _cluster_documents(docs, settings).groupBy("key", "kept").count()
    dropped_or_duplicated = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = filter_by_key(
        docs, key, dropped_or_duplicated.select("key"), "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_key(docs, key, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _doc_key(text_digest: Column) -> Column:
    return row_key(F.col("doc_id"), text_digest)


def _cluster_documents(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    def build_clusters() -> DataFrame:
        texts = docs.select("doc_id", "text", digest(text_or_empty()).alias("digest"))
        sketch = apply_text_udf(
            F.col("text"),
            CirculantMinHash(settings).sketch,
            "size bigint, buckets array<bigint>",
        )
        sketches = materialize(
            texts.withColumn("sketch", sketch).select("doc_id", "digest", "sketch.*")
        )
        nodes = materialize(
            sketches.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = materialize(
            _with_centrality(
                nodes.select(F.explode("buckets").alias("bucket"), "node", "size")
            )
        )
        sets = materialize(
            _compute_shingle_sets(
                texts, nodes.join(members, "node", "left_semi"), settings
            )
        )
        singletons = nodes.select("digest", "doc_id", F.col("node").alias("group"))
        grouped = materialize(
            reduce(
                _apply_group_merges,
                _iter_group_merges(members, sets, settings),
                singletons,
            )
        )
        min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("first_id"))
        component_id = F.coalesce("first_id", "doc_id")
        return skew_join(
            sketches,
            skew_join(grouped, min_ids, "group").select("digest", "first_id"),
            "digest",
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
            _doc_key(F.col("digest")).alias("key"),
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def _with_centrality(entries: DataFrame) -> DataFrame:
    """Drop single-member buckets and add ``centrality``, the total size of each node's remaining buckets."""
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return (
        skew_join(entries, bucket_sizes, "bucket", "inner")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Recompute the shingle sets of the given nodes, which is far cheaper than storing them for every node."""
    key = _doc_key(F.col("digest")).alias("key")
    node_texts = texts.select(key, "text").join(
        broadcast_if_small(nodes.select(key, "node")), "key"
    )
    minhash = CirculantMinHash(settings)

    def compute_shingles_and_parities(
        text: bytes,
    ) -> tuple[int, np.ndarray, np.ndarray]:
        shingles = minhash.shingles(text)
        return len(shingles), shingles, parities(shingles)

    shingle_set = apply_text_udf(
        F.col("text"),
        compute_shingles_and_parities,
        "size bigint, shingles array<bigint>, parities array<bigint>",
    )
    return (
        node_texts.dropDuplicates(["node"])
        .select("node", shingle_set.alias("set"))
        .select("node", "set.*")
    )


def _iter_group_merges(
    lsh_members: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> Iterator[DataFrame]:
    """Yield mapping tables that each merge group ``b`` into group ``a``. They must be applied in order."""
    non_pivots = _join_pivots(lsh_members.withColumn("group", F.col("node")))
    yield (
        merger := _find_group_merges(
            _pairs_with_pivots(non_pivots, settings), sets, settings
        )
    )

    non_pivots = materialize(
        _apply_group_merges(non_pivots.select("bucket", "node", "group"), merger)
    )
    mixed_buckets = (
        non_pivots.groupBy("bucket").agg(_has_multiple_groups()).filter("is_mixed")
    )
    sets = materialize(
        sets.join(
            skew_join(non_pivots, mixed_buckets, "bucket", "left_semi")
            .drop("bucket")
            .distinct(),
            "node",
        )
    )
    members = _build_prefix_index(sets, settings)
    buckets = materialize(_summarize_buckets(members))
    prev_excess = math.inf
    while 0 < (excess := _count_excess_pairs(buckets)) < prev_excess / 2:
        non_pivots = _join_pivots(
            _with_centrality(skew_join(members, buckets, "bucket", "left_semi"))
        )
        yield (
            merger := _find_group_merges(
                _pairs_with_pivots(non_pivots, settings), sets, settings
            )
        )
        members = materialize(_apply_group_merges(members, merger))
        buckets = materialize(_summarize_buckets(members))
        prev_excess = excess

    has_few_outsiders = F.col("n_outsiders") <= _PAIRS_PER_MEMBER
    pairs = _cross_group_pairs(members, buckets.filter(has_few_outsiders), settings)
    if not buckets.filter(~has_few_outsiders).isEmpty():
        deferred_nodes = (
            skew_join(
                members, buckets.filter(~has_few_outsiders), "bucket", "left_semi"
            )
            .select("node", "group")
            .distinct()
        )
        tiled_pairs = _tiled_candidate_pairs(
            materialize(lsh_members.drop("centrality").join(deferred_nodes, "node")),
            sets,
            settings,
        )
        pairs = pairs.union(materialize(tiled_pairs))
    yield _find_group_merges(pairs, sets, settings)


def _find_group_merges(
    pairs: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the group merges implied by candidate pairs, pruned by bitmap and then verified on full shingle sets."""
    pairs = pairs.toDF(*_PAIR_COLUMNS).distinct()
    for side in ("x", "y"):
        bitmaps = sets.select("node", "size", "parities").toDF(
            side, f"{side}_size", f"{side}_bits"
        )
        pairs = skew_join(pairs, bitmaps, side, "inner")
    sizes = (F.col("x_size"), F.col("y_size"))
    min_diff = min_symmetric_difference(F.col("x_bits"), F.col("y_bits"))
    candidates = pairs.filter(
        _meets_jaccard_threshold((sizes[0] + sizes[1] - min_diff) / 2, *sizes, settings)
    )
    return find_connected_components(
        _links(candidates.select(*_PAIR_COLUMNS), sets, settings)
    )


def _apply_group_merges(rows: DataFrame, merger: DataFrame) -> DataFrame:
    merged = skew_join(rows, merger.toDF("root", "group"), "group")
    return merged.withColumn("group", F.coalesce("root", "group")).drop("root")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, settings: MinHashSettings
) -> Column:
    return 100 * overlap >= settings.min_percent * (size + other_size - overlap)


def _has_multiple_groups() -> Column:
    return (F.min("group") < F.max("group")).alias("is_mixed")


def _join_pivots(members: DataFrame) -> DataFrame:
    """Return the non-pivot members, each joined with its bucket's ``pivot``."""
    pivot = F.max_by(
        F.struct("node", "group", "size"),
        F.struct("centrality", -F.col("size"), "node"),
    )
    with_pivot = skew_join(
        members, members.groupBy("bucket").agg(pivot.alias("pivot")), "bucket", "inner"
    )
    return materialize(with_pivot.filter(F.col("node") != F.col("pivot.node")))


def _pairs_with_pivots(non_pivots: DataFrame, settings: MinHashSettings) -> DataFrame:
    size_filter = _meets_jaccard_threshold(
        F.least("pivot.size", "size"), F.col("pivot.size"), F.col("size"), settings
    )
    candidates = non_pivots.filter(
        (F.col("pivot.group") != F.col("group")) & size_filter
    )
    return candidates.select("pivot.node", "pivot.group", "node", "group")


def _links(pairs: DataFrame, sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the distinct group edges ``a < b`` for node pairs whose exact Jaccard similarity meets the threshold."""
    for side in ("x", "y"):
        pairs = skew_join(
            pairs,
            sets.select("node", "shingles").toDF(side, f"{side}_set"),
            side,
            "inner",
        )
    overlap, *sizes = (
        F.size(col).cast("bigint")
        for col in (F.array_intersect("x_set", "y_set"), "x_set", "y_set")
    )
    verified = pairs.filter(_meets_jaccard_threshold(overlap, *sizes, settings))
    return verified.selectExpr(
        "least(x_group, y_group) as a", "greatest(x_group, y_group) as b"
    ).distinct()


def _build_prefix_index(sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Index each node under every shingle that could be the rarest it shares with a similar node in another group.

    The shingle is the ``bucket``. ``reach`` is an upper bound on such a pair's overlap: the number of the node's
    shingles, from this one to the most frequent, that also occur in other groups.
    """
    postings = sets.select(
        "node", "group", "size", F.explode("shingles").alias("bucket")
    )
    shared_shingles = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("n_holders"), _has_multiple_groups())
        .filter("is_mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_holders"), "bucket")
    ranked = skew_join(postings, shared_shingles, "bucket", "inner").select(
        *postings.columns,
        F.row_number().over(frequency_window).cast("bigint").alias("reach"),
    )
    max_overlap, size = F.col("reach"), F.col("size")
    prefixes = materialize(
        ranked.filter(
            _meets_jaccard_threshold(max_overlap, size, max_overlap, settings)
        )
    )
    with_min_size = skew_join(
        prefixes,
        prefixes.groupBy("bucket").agg(F.min("size").alias("smallest")),
        "bucket",
        "inner",
    )
    return materialize(
        with_min_size.filter(
            _meets_jaccard_threshold(max_overlap, size, F.col("smallest"), settings)
        ).drop("smallest")
    )


def _summarize_buckets(members: DataFrame) -> DataFrame:
    """Return each bucket that contains multiple groups, with its ``largest`` group and member and outsider counts."""
    group_sizes = members.groupBy("bucket", "group").count()
    buckets = group_sizes.groupBy("bucket").agg(
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
        F.max_by("group", F.struct("count", "group")).alias("largest"),
    )
    return buckets.filter(F.col("n_outsiders") > 0)


def _count_excess_pairs(buckets: DataFrame) -> float:
    return (
        buckets.selectExpr(
            f"sum(double(n_members) * (n_outsiders - {_PAIRS_PER_MEMBER}))"
        ).first()[0]
        or 0
    )


def _cross_group_pairs(
    members: DataFrame, buckets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Pair each bucket's outsiders with its members from other groups, pruning by the ``reach`` overlap bound."""
    members = skew_join(members, buckets, "bucket", "inner")
    outsiders = members.filter(F.col("group") != F.col("largest"))
    salted, replicated = salt_join_sides(
        members, outsiders, "node", F.col("n_members"), settings.page_size, "page"
    )
    joined = (
        repartition_by_keys(salted, "bucket", "page")
        .alias("x")
        .join(replicated.alias("y"), ["bucket", "page"])
    )
    is_canonical_pair = (F.col("x.group") == F.col("x.largest")) | (
        F.col("x.group") < F.col("y.group")
    )
    overlap_filter = _meets_jaccard_threshold(
        F.least("x.reach", "y.reach"), F.col("x.size"), F.col("y.size"), settings
    )
    return joined.filter(is_canonical_pair & overlap_filter).select(
        "x.node", "x.group", "y.node", "y.group"
    )


def _tiled_candidate_pairs(
    lsh_members: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return cross-group pairs that share a MinHash bucket and pass the bitmap filter. Both sides are salted."""
    members = skew_join(lsh_members, _summarize_buckets(lsh_members), "bucket", "inner")
    members = materialize(skew_join(members, sets.select("node", "parities"), "node"))
    outsiders = members.filter(F.col("group") != F.col("largest"))
    pairs_per_task = (
        outsiders.select(F.sum("n_members")).first()[0] or 0
    ) // get_partition_count(sets.sparkSession)
    tile_size = min(
        max(math.isqrt(pairs_per_task // _TILES_PER_TASK), settings.page_size),
        settings.tile_size,
    )
    outsiders, members = salt_join_sides(
        outsiders, members, "node", F.col("n_outsiders"), tile_size, "row"
    )
    members, outsiders = salt_join_sides(
        members, outsiders, "node", F.col("n_members"), tile_size, "column"
    )
    both_sides = outsiders.withColumn("is_left", F.lit(True)).unionByName(
        members.withColumn("is_left", F.lit(False))
    )

    def find_candidate_pairs(tile: pa.Table) -> pa.Table:
        x, y = (
            {
                name: tile[name].filter(mask).to_numpy()
                for name in ("node", "group", "largest", "size", "parities")
            }
            for mask in (tile["is_left"], pc.invert(tile["is_left"]))
        )
        max_overlap = (
            x["size"][:, None]
            + y["size"]
            - min_symmetric_differences(x["parities"], y["parities"])
        ) / 2
        is_canonical_pair = (y["group"] == y["largest"]) | (
            x["group"][:, None] < y["group"]
        )
        left, right = np.nonzero(
            is_canonical_pair
            & _meets_jaccard_threshold(
                max_overlap, x["size"][:, None], y["size"], settings
            )
        )
        return pa.table(
            [x["node"][left], x["group"][left], y["node"][right], y["group"][right]],
            names=_PAIR_COLUMNS,
        )

    tiles = repartition_by_keys(both_sides, "bucket", "row", "column").groupBy(
        "bucket", "row", "column"
    )
    return tiles.applyInArrow(
        find_candidate_pairs, ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS)
    )
