"""Graph algorithms on the ratings: the k-core, and clusters of strongly correlated businesses.

Both iterate until convergence. Each iteration is materialized to shared storage, which truncates the lineage
and limits recomputation after an executor failure to one iteration.
"""

from dataclasses import replace
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.peeling import doomed_nodes
from stargauge.operators.grouping import skew_join, semi_join
from stargauge.operators.matrix import RatingMatrix
from stargauge.operators.overlaps import to_directed_edges
from stargauge.operators.ratings import PAIR_KEYS, explode_by_entity, get_rated_pairs
from stargauge.operators.similarity import correlations, drop_self_pairs
from stargauge.settings import CfSettings
from stargauge.workspace import materialize

_NODE_KEYS = ["kind", "entity_id"]

# A chain search costs about as much as this many peeling steps, so it runs only at this interval.
_STEPS_PER_CHAIN_SEARCH = 10

# Chain searches cycle through these limits on slack (degree minus ``min_degree``). More slack finds longer
# chains, but also merges them.
_DEGREE_SLACK_LEVELS = (0, 4, 32)

# Maximum edge endpoints in a chain that is peeled in a single task. Larger chains fall back to regular peeling steps.
_MAX_ENDS_PER_TASK = 1_000_000


def compute_k_core(ratings: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the users and businesses in the k-core: the largest subgraph with all degrees at least ``min_degree``.

    Each step removes the nodes below ``min_degree`` and decrements their neighbors' ``core_degree``. Whenever the
    node count halves, the removed nodes' edges are dropped so that later steps scan less data. Chains that would
    otherwise be peeled one edge per step are periodically removed in bulk.
    """
    ends = explode_by_entity(materialize(get_rated_pairs(ratings)))
    degrees = ends.groupBy(_NODE_KEYS).agg(
        F.count("*").alias("core_degree"), F.count("*").alias("full_degree")
    )
    nodes = materialize(degrees)
    is_below_min = F.col("core_degree") < min_degree
    is_user = F.col("kind") == "user"
    neighbor_keys = [
        F.when(is_user, "business").otherwise("user").alias("kind"),
        F.when(is_user, F.col("business_id"))
        .otherwise(F.col("user_id"))
        .alias("entity_id"),
    ]
    n_at_last_compaction = nodes.count()
    n_steps = 0
    slack_levels = cycle(_DEGREE_SLACK_LEVELS)
    while (
        counts := nodes.select(
            F.count("*").alias("n"), F.count_if(is_below_min).alias("n_weak")
        ).first()
    ).n_weak:
        if 2 * counts.n <= n_at_last_compaction:
            ends = materialize(skew_join(ends, nodes, _NODE_KEYS, "left_semi"))
            n_at_last_compaction = counts.n
        n_steps += 1
        if n_steps % _STEPS_PER_CHAIN_SEARCH == 0:
            nodes = materialize(
                _with_chains_weakened(nodes, ends, min_degree, next(slack_levels))
            )
        removed_edges = skew_join(
            ends,
            materialize(nodes.filter(is_below_min).select(_NODE_KEYS)),
            _NODE_KEYS,
            "left_semi",
        )
        degree_decrements = removed_edges.groupBy(neighbor_keys).agg(
            F.count("*").alias("n_lost")
        )
        remaining = (
            nodes.filter(~is_below_min)
            .join(degree_decrements, _NODE_KEYS, "left")
            .fillna({"n_lost": 0})
        )
        remaining = remaining.withColumn(
            "core_degree", F.col("core_degree") - F.col("n_lost")
        )
        nodes = materialize(remaining.drop("n_lost"))
    return nodes


def _with_chains_weakened(
    nodes: DataFrame, ends: DataFrame, min_degree: int, max_spare: int
) -> DataFrame:
    """Set ``core_degree`` to 0 for chain nodes that cascading removals are guaranteed to eliminate.

    A chain is a connected component of the nodes whose degree exceeds ``min_degree`` by at most ``max_spare``.
    When ``max_spare`` is 0, one node below ``min_degree`` eliminates its entire chain, regardless of size.
    """
    degree = F.col("core_degree")
    slack = F.col("spare")
    candidates = nodes.withColumn("spare", degree - min_degree).filter(
        slack <= max_spare
    )
    candidates = materialize(
        candidates.withColumn("node", F.monotonically_increasing_id())
    )
    edges = (
        skew_join(ends, candidates, _NODE_KEYS, "inner")
        .groupBy(*PAIR_KEYS)
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
    )
    edges = edges.filter("a < b").select("a", "b")
    components = find_connected_components(edges).toDF("root", "node")
    chain_nodes = skew_join(candidates, components, "node").withColumn(
        "root", F.coalesce("root", "node")
    )
    to_remove = semi_join(chain_nodes, chain_nodes.filter(slack < 0), "root")
    if max_spare:
        to_remove = _prune_chains_locally(materialize(to_remove), edges)
    marked = nodes.join(to_remove.select(*_NODE_KEYS, "root"), _NODE_KEYS, "left")
    return marked.withColumn(
        "core_degree", F.when(F.col("root").isNull(), degree).otherwise(0)
    ).drop("root")


def _prune_chains_locally(chain_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Peel each chain that fits in one task and return the removed nodes, assuming all nodes outside it remain."""
    chain_sizes = chain_nodes.groupBy("root").agg(F.sum("core_degree").alias("n_ends"))
    small_chains = semi_join(
        chain_nodes, chain_sizes.filter(F.col("n_ends") <= _MAX_ENDS_PER_TASK), "root"
    )
    adjacency_lists = (
        to_directed_edges(edges)
        .toDF("node", "neighbor")
        .groupBy("node")
        .agg(F.collect_list("neighbor").alias("neighbors"))
    )
    grouped_chains = (
        small_chains.select("root", "node", "spare")
        .join(adjacency_lists, "node")
        .groupBy("root")
    )
    return semi_join(
        chain_nodes, grouped_chains.applyInArrow(doomed_nodes, "node long"), "node"
    )


def compute_similarity_clusters(
    ratings: DataFrame,
    min_overlap: int = 5,
    min_correlation: float = 0.9,
    settings: CfSettings = CfSettings(),
) -> DataFrame:
    """Cluster rated businesses by correlation, adding ``cluster_id`` (the smallest member id) and ``cluster_size``."""
    matrix = RatingMatrix.build(ratings)
    pairs = drop_self_pairs(
        correlations(matrix, replace(settings, min_overlap=min_overlap))
    )
    components = find_connected_components(
        pairs.filter(F.col("correlation") >= min_correlation).select("a", "b")
    )
    members = matrix.businesses.join(
        components.toDF("root", "business"), "business", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "business"))
    cluster_sizes = components.groupBy(F.col("a").alias("root")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clusters = matrix.with_business_ids(cluster_sizes, cluster_id="root")
    return skew_join(members, clusters, "root").select(
        "business_id",
        F.coalesce("cluster_id", "business_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given distinct edges ``a < b``, return an edge from each component's smallest node ``a`` to each other member.

    This alternates the large-star and small-star steps of Kiveris et al. (2014). The number of edges never
    grows, and a path shrinks by a constant factor in each step rather than by one edge.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbors(edges: DataFrame, node: str) -> DataFrame:
    """Return the ``smallest`` neighbor of each node that has a neighbor smaller than itself."""
    return edges.groupBy(F.col("b").alias(node)).agg(F.min("a").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if that is smaller still."""
    joined = skew_join(edges, _find_min_neighbors(edges, "a"), "a")
    return joined.select(F.coalesce("smallest", "a").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    target_node = F.when(F.col("a") == F.col("smallest"), F.col("b")).otherwise(
        F.col("a")
    )
    joined = skew_join(edges, _find_min_neighbors(edges, "b"), "b")
    return joined.select(
        F.col("smallest").alias("a"), target_node.alias("b")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("is_larger", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_larger").alias("is_member")
    )
    return nodes.filter((F.col("is_member") == 1) & (F.col("degree") > 1)).isEmpty()
