"""URL filtering with a list of host and path rules, plus association rules mined from labelled URLs.

Listed rules take precedence. A URL that matches none is classified by the highest-confidence mined rule whose
tokens all occur in the URL (Liu, Hsu and Ma, 1998), and is allowed if no rule matches.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.rows import nest_columns, unnest_columns
from stargauge.llm.web import url_host, url_path, url_query
from stargauge.operators.grouping import skew_join
from stargauge.workspace import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must correctly classify at least a ``min_support`` fraction of the labelled URLs, at least ``min_urls``
    URLs, and at least a ``min_confidence`` fraction of the URLs that contain its tokens.

    ``run_length`` affects only performance, never the resulting rules. FP-growth enumerates every subset of a
    frequent URL's tokens, which is intractable for long URLs, so it only receives URLs with at most ``run_length``
    frequent tokens. Itemsets in longer URLs are mined level-wise.
    """

    min_support: float = 0.002
    min_urls: int = 10
    min_confidence: float = 0.9
    run_length: int = 12


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase alphabetic tokens, prefixed with their URL part, e.g. ``host:casino``."""

    def tokenize_part(part: str, value: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return F.array_distinct(
        F.concat(*[tokenize_part(part, value) for part, value in parts.items()])
    )


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert rules such as ``{"example.org/ads/": "block"}`` to a DataFrame of ``host, path, verdict``."""
    rules, values = (
        F.lit(list(items)).cast("array<string>")
        for items in (verdicts, verdicts.values())
    )
    entries = spark.range(1).select(
        F.explode(F.map_from_arrays(rules, values)).alias("rule", "verdict")
    )
    url = F.concat(F.lit("://"), "rule")
    return entries.select(
        url_host(url).alias("host"), url_path(url).alias("path"), "verdict"
    )


def mine_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules (``tokens, verdict, n_urls, confidence``) from all rows of ``url`` and the boolean ``blocked``.

    A rule is pruned if its confidence is no higher than that of a parent rule (the same rule with one token
    removed). Rows without a label or without tokens are ignored, duplicate rows each count, and input without labels
    yields no rules. URLs are never truncated, and tokens can form a rule regardless of their distance in the URL.
    """
    verdict = F.when(F.col("blocked"), BLOCK).when(~F.col("blocked"), ALLOW)
    examples = labelled_urls.select(
        url_tokens(F.col("url")).alias("tokens"), verdict.alias("verdict")
    )
    examples = examples.filter(F.col("verdict").isNotNull() & (F.size("tokens") > 0))
    examples = materialize(
        examples.withColumn("example", F.monotonically_increasing_id())
    )
    min_count = max(settings.min_urls, settings.min_support * examples.count(), 1)
    baskets = materialize(_drop_rare_tokens(examples, min_count))
    basket_counts = materialize(
        baskets.groupBy("tokens").agg(
            *[
                F.count_if(F.col("verdict") == name).alias(name)
                for name in (ALLOW, BLOCK)
            ]
        )
    )
    # A frequent itemset either occurs in a long basket or gets all of its support from the short ones.
    candidates = materialize(
        _mine_frequent_itemsets(
            baskets.filter(F.size("tokens") <= settings.run_length), min_count
        )
    )
    rule_stats = _counted(_join_matching_rules(basket_counts, candidates))
    for level in _mine_rules_levelwise(basket_counts, min_count, settings.run_length):
        rule_stats = rule_stats.unionByName(level)
    strong_rules = rule_stats.filter(
        (F.col("n_urls") >= min_count)
        & (F.col("confidence") >= settings.min_confidence)
    )
    rules = materialize(
        strong_rules.select("tokens", "verdict", "n_urls", "confidence").distinct()
    )
    redundant_rules = _join_parent_rules(rules, rules, "confidence").filter(
        F.col("confidence") <= F.col("to_beat")
    )
    return materialize(rules.join(redundant_rules, ["tokens", "verdict"], "left_anti"))


def _drop_rare_tokens(examples: DataFrame, min_count: float) -> DataFrame:
    """Return each example's ``verdict`` and those of its ``tokens`` that reach ``min_count`` for either verdict."""
    exploded = examples.select("example", "verdict", F.explode("tokens").alias("token"))
    frequent = materialize(
        exploded.groupBy("token", "verdict")
        .count()
        .filter(F.col("count") >= min_count)
        .select("token")
    )
    return (
        skew_join(exploded, frequent, "token", "left_semi")
        .groupBy("example", "verdict")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .drop("example")
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    """Use FP-growth to find the sets of ``tokens`` that frequently co-occur with a verdict."""
    items = baskets.select(F.array_append("tokens", F.col("verdict")).alias("items"))
    # Subtract 0.5 so that floating-point rounding cannot raise the required support count by one.
    itemsets = (
        FPGrowth(minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0))
        .fit(items)
        .freqItemsets
    )
    verdicts = F.lit([ALLOW, BLOCK])
    with_verdict = itemsets.filter(
        F.arrays_overlap("items", verdicts) & (F.size("items") > 1)
    )
    return with_verdict.select(
        F.sort_array(F.array_except("items", verdicts)).alias("tokens")
    ).distinct()


def _mine_rules_levelwise(
    basket_counts: DataFrame, min_count: float, run_length: int
) -> Iterator[DataFrame]:
    """Yield the frequent rules that occur in a long basket, one rule length at a time, counted over all baskets.

    Each token of a rule must exclude a URL that the remaining tokens alone misclassify. Otherwise, the rule and all
    its extensions have no higher confidence than they would without that token, so they can safely be pruned.
    """
    if basket_counts.filter(F.size("tokens") > run_length).isEmpty():
        return
    next_tokens = F.filter(
        "tokens", lambda token: token > F.coalesce(F.array_max("needs"), F.lit(""))
    )

    def extend_rules(matches: DataFrame) -> DataFrame:
        extended = matches.withColumn("next", F.explode(next_tokens)).withColumn(
            "needs", F.concat("needs", F.array("next"))
        )
        return _counted(extended).filter(
            (F.col("n_urls") >= min_count) & (F.col("longest") > run_length)
        )

    yield (
        level := materialize(
            extend_rules(
                basket_counts.withColumn("needs", F.array().cast("array<string>"))
            )
        )
    )
    while not (rules_with_errors := level.filter(F.col("n_wrong") > 0)).isEmpty():
        frequent = extend_rules(
            _join_matching_rules(
                basket_counts, rules_with_errors.select("tokens").distinct()
            )
        )
        improvements = _join_parent_rules(
            frequent, rules_with_errors, "n_wrong"
        ).filter(F.col("n_wrong") < F.col("to_beat"))
        improved_rules = (
            improvements.groupBy(frequent.columns)
            .count()
            .filter(F.col("count") == F.size("tokens"))
        )
        yield (level := materialize(improved_rules.drop("count")))


def _counted(matches: DataFrame) -> DataFrame:
    """Compute support count, confidence and error count for each matched set of ``tokens`` and each ``verdict``."""
    totals = (
        matches.groupBy("needs")
        .agg(
            F.sum(ALLOW).alias(ALLOW),
            F.sum(BLOCK).alias(BLOCK),
            F.max(F.size("tokens")).alias("longest"),
        )
        .withColumn("n_holders", F.col(ALLOW) + F.col(BLOCK))
    )
    return totals.unpivot(
        ["needs", "n_holders", "longest"], [ALLOW, BLOCK], "verdict", "n_urls"
    ).select(
        F.col("needs").alias("tokens"),
        "verdict",
        "n_urls",
        (F.col("n_urls") / F.col("n_holders")).alias("confidence"),
        (F.col("n_holders") - F.col("n_urls")).alias("n_wrong"),
        "longest",
    )


def _join_parent_rules(
    rules: DataFrame, parent_rules: DataFrame, metric_col: str
) -> DataFrame:
    """Join each rule to its parents (same verdict, one token fewer), adding their ``metric_col`` as ``to_beat``."""
    with_parent_key = rules.withColumn("dropped", F.explode("tokens")).withColumn(
        "shorter", F.array_except("tokens", F.array("dropped"))
    )
    parent_metrics = parent_rules.select(
        F.col("tokens").alias("shorter"), "verdict", F.col(metric_col).alias("to_beat")
    )
    return skew_join(with_parent_key, parent_metrics, ["shorter", "verdict"], "inner")


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each row's ``url``, adding ``host, path, rule, verdict, mined_rule, confidence``.

    A listed rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match is
    reported in ``rule`` and determines the verdict. Otherwise, the verdict comes from ``mined_rule``, the matching
    mined rule with the highest confidence. Ties resolve to blocking.

    A null or malformed URL has an empty host and path and is allowed. URLs are never truncated. Every row is
    classified independently, including duplicates, and empty input yields empty output. Output columns overwrite
    existing columns of the same name.
    """
    url = F.col("url")
    urls = nest_columns(
        pages, host=url_host(url), path=url_path(url), tokens=url_tokens(url)
    )
    listed_matches = _match_longest_listed_rule(
        urls.select("host", "path"), listed_rules
    )
    mined_matches = _match_most_confident_rule(
        urls.select("tokens").distinct(), mined_rules
    )
    classified = skew_join(
        skew_join(urls, listed_matches, ["host", "path"]), mined_matches, "tokens"
    ).withColumns(
        {
            "rule": F.col("listed.rule"),
            "verdict": F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)),
            "mined_rule": F.col("mined.rule"),
            "confidence": F.col("mined.confidence"),
        }
    )
    return unnest_columns(
        classified, "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def _match_longest_listed_rule(
    host_paths: DataFrame, listed_rules: DataFrame
) -> DataFrame:
    """Find the longest matching rule by joining on each host's domain suffixes, up to the deepest rule's depth."""
    rules = materialize(
        listed_rules.select(
            F.col("host").alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            "verdict",
        ).dropna()
    )
    max_depth = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *[
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            ]
        )
    )
    domain_matches = skew_join(
        host_paths.withColumn("domain", F.explode(domains)), rules, "domain", "inner"
    )
    rule = F.concat("domain", "prefix")
    return (
        domain_matches.filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("host", "path")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
                "listed"
            )
        )
    )


def _match_most_confident_rule(
    token_sets: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    priority = F.struct(
        "confidence",
        "verdict",
        -F.size("needs"),
        F.array_join("needs", " ").alias("rule"),
    )
    matches = _join_matching_rules(
        token_sets, mined_rules.select("tokens", "verdict", "confidence")
    )
    return matches.groupBy("tokens").agg(F.max(priority).alias("mined"))


def _join_matching_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each set of ``tokens`` to every rule whose tokens (renamed to ``needs``) are a subset of it.

    The join uses an inverted index keyed on each rule's rarest token, which keeps the number of candidate pairs low.
    """
    exploded = materialize(token_sets).withColumn("token", F.explode("tokens"))
    rules = rules.withColumnRenamed("tokens", "needs")
    index = (
        skew_join(
            rules.withColumn("token", F.explode("needs")),
            exploded.groupBy("token").count(),
            "token",
        )
        .groupBy(rules.columns)
        .agg(F.min_by("token", F.coalesce("count", F.lit(0))).alias("token"))
    )
    return skew_join(exploded, materialize(index), "token", "inner").filter(
        F.size(F.array_except("needs", "tokens")) == 0
    )
