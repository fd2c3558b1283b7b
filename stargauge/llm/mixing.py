"""Weighted source mixing, using a token budget allocated top-down over a tree of domains, languages and sources.

Each node splits its budget among its children by weight. If a child cannot fill its share, even with repetition, the
shortfall goes to its siblings, and only moves to the parent's siblings once they are all at capacity. Each leaf then
samples its documents epoch by epoch, in a seeded order, until its budget is met.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.rows import nest_columns, unnest_columns
from stargauge.llm.text import text_or_empty, words
from stargauge.operators.grouping import skew_join, add_running_totals
from stargauge.workspace import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``domains`` maps sources to domains; unlisted sources use ``default_domain``. For each of the ``LEVELS``,
    ``weights`` gives node weights relative to their siblings, keyed by name (``"en"``) or by path (``"books/en"``),
    which takes precedence. Unlisted nodes use ``default_weight``, and a weight of 0 excludes a node. The budget is
    ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus's tokens. Each document is used at most
    ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"Weights are given for {sorted(unknown)}, but the levels are {LEVELS}."
            )
        if self.default_weight < 0 or any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("Weights must not be negative.")


def sample_mixture(
    docs: DataFrame, mixture: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Sample ``doc_id, text, lang, source`` rows, returning each with its ``domain`` once per ``epoch`` (0-based).

    Tokens are counted as words unless ``n_tokens`` is given. Documents are never truncated: each leaf stops after the
    document that meets its budget. If the corpus cannot fill the budget, every document is used ``max_epochs`` times.

    Rows with no tokens, such as null texts, are never sampled. A null language or source is a node with the default
    weight. Rows with the same id and text each count toward the budget and are sampled together. The sample does not
    depend on input partitioning, and empty input yields empty output. Output columns overwrite existing columns of
    the same name.
    """
    domain = F.coalesce(
        _map_lookup(mixture.domains, F.col("source"), "string"),
        F.lit(mixture.default_domain),
    )
    rows = nest_columns(
        docs,
        leaf=F.array(domain, *[F.col(level).cast("string") for level in LEVELS[1:]]),
        identity=F.xxhash64(F.lit(mixture.seed), "doc_id", "text"),
        tokens=(F.size(words(text_or_empty())) if n_tokens is None else n_tokens).cast(
            "bigint"
        ),
    )
    token_counts = materialize(rows.drop("row")).filter(F.col("tokens") > 0)
    leaves = materialize(
        token_counts.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    )
    quotas = materialize(
        allocate_leaf_budgets(leaves, mixture).selectExpr(
            "leaf",
            "cast(budget div supply as int) as full_epochs",
            "budget % supply as rest",
        )
    )

    # Order the final, partial epoch using only the token counts. Full rows are just compared with their leaf's cutoff.
    sort_key = F.xxhash64("identity", "full_epochs")
    partial_epoch = skew_join(
        token_counts, quotas.filter(F.col("rest") > 0), "leaf", "inner"
    )
    tokens_by_key = partial_epoch.groupBy("leaf", "rest", sort_key.alias("draw")).agg(
        F.sum("tokens").alias("tokens")
    )
    within_budget = add_running_totals(
        tokens_by_key, ["leaf"], ["draw"], {"through": F.col("tokens")}
    ).filter("through - tokens < rest")
    plan = materialize(
        quotas.join(
            within_budget.groupBy("leaf").agg(F.max("draw").alias("last_draw")),
            "leaf",
            "left",
        )
    )

    n_epochs = F.col("full_epochs") + F.when(
        sort_key <= F.col("last_draw"), 1
    ).otherwise(0)
    epochs = F.when(
        (n_epochs > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    sampled = skew_join(rows, plan, "leaf", "inner").select(
        "row", F.col("leaf")[0].alias("domain"), F.explode(epochs).alias("epoch")
    )
    return unnest_columns(sampled, "domain", "epoch")


def allocate_leaf_budgets(leaves: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to rows of ``leaf`` (path) and ``supply`` (available tokens), dropping zero-weight paths.

    Uses weighted water-filling: each sibling gets its weight times a common fill level, capped at its capacity.
    Each candidate level assumes that the siblings with the least capacity per weight are saturated and the others
    split the remaining budget; the true level is the maximum of these candidates.
    """
    depths = range(1, len(LEVELS) + 1)
    leaf = F.col("leaf")
    ancestors = F.array(
        *[
            F.struct(
                F.slice(leaf, 1, depth).alias("node"),
                _node_weight(depth, mixture).alias("weight"),
            )
            for depth in depths
        ]
    )
    nodes = (
        leaves.filter(F.forall(ancestors, lambda ancestor: ancestor["weight"] > 0))
        .select(F.inline(ancestors), "supply")
        .groupBy("node", "weight")
        .agg((F.sum("supply") * mixture.max_epochs).alias("capacity"))
        .withColumn("parent", F.slice("node", 1, F.size("node") - 1))
    )
    capacity_ratio_desc = [(F.col("capacity") / F.col("weight")).desc(), "node"]
    running_total_cols = {
        "ampler_capacity": F.col("capacity"),
        "ampler_weight": F.col("weight"),
    }
    nodes = materialize(
        add_running_totals(nodes, ["parent"], capacity_ratio_desc, running_total_cols)
    )

    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = mixture.corpus_share * (
            leaves.select(F.sum("supply")).first()[0] or 0
        )
    root = nodes.filter(F.size("node") == 1).groupBy(F.col("parent").alias("node"))
    allocated = root.agg(
        F.sum("capacity").alias("capacity"), F.lit(total_budget).alias("budget")
    )
    for depth in depths:
        children = nodes.filter(F.size("node") == depth)
        spare_capacity = allocated.selectExpr(
            "node as parent", "capacity - budget as spare"
        )
        fill_level = F.max(
            (F.col("ampler_capacity") - F.col("spare")) / F.col("ampler_weight")
        )
        fill_levels = (
            skew_join(children, spare_capacity, "parent", "inner")
            .groupBy("parent")
            .agg(fill_level.alias("level"))
        )
        budget = F.least("capacity", F.col("level") * F.col("weight"))
        allocated = skew_join(children, fill_levels, "parent", "inner").withColumn(
            "budget", budget
        )
    return leaves.join(
        allocated.selectExpr("node as leaf", "cast(round(budget) as bigint) as budget"),
        "leaf",
    )


def _node_weight(depth: int, mixture: MixtureConfig) -> Column:
    """Return the weight of the node at ``depth`` on the path to ``leaf``."""
    weights = mixture.weights.get(LEVELS[depth - 1], {})
    path = F.array_join(F.slice("leaf", 1, depth), "/", "")
    name = F.col("leaf")[depth - 1]
    return F.coalesce(
        *[_map_lookup(weights, key, "double") for key in (path, name)],
        F.lit(mixture.default_weight),
    )


def _map_lookup(mapping: Mapping[str, object], key: Column, value_type: str) -> Column:
    keys = F.lit(list(mapping))
    values = F.lit(list(mapping.values()))
    map_col = F.map_from_arrays(
        keys.cast("array<string>"), values.cast(f"array<{value_type}>")
    )
    return F.try_element_at(map_col, key.cast("string"))
