"""Test hierarchical token budget allocation by weight, and document sampling to meet those budgets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stargauge.llm.mixing import (
    LEVELS,
    MixtureConfig,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    generate_text,
)


def compute_budgets(spark, supply_by_leaf, config):
    leaves_df = make_df(
        spark, "leaf string, supply bigint", supply_by_leaf.items()
    ).withColumn("leaf", F.split("leaf", "/"))
    return {
        "/".join(row.leaf): row.budget
        for row in allocate_leaf_budgets(leaves_df, config).collect()
    }


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    # Books can supply only 300 of their 500 tokens, so web gets 700. Of web/en's 525, a supplies 20 and b covers the rest.
    supply_by_leaf = {
        "web/en/a": 10,
        "web/en/b": 9000,
        "web/de/a": 9000,
        "web/xx/a": 9000,
    }
    supply_by_leaf |= {"books/en/c": 100, "books/de/c": 50}
    config = MixtureConfig(
        {"lang": {"en": 9, "web/en": 3, "xx": 0}}, total_tokens=1000, max_epochs=2
    )
    expected = {
        "web/en/a": 20,
        "web/en/b": 505,
        "web/de/a": 175,
        "books/en/c": 200,
        "books/de/c": 100,
    }
    assert compute_budgets(spark, supply_by_leaf, config) == expected


def test_budgets_match_iterative_redistribution(spark, scattered):
    rng = random.Random(1)
    supply_by_leaf = {
        "/".join(rng.choices("abcde", k=3)): int(10 ** rng.uniform(1, 5))
        for _ in range(60)
    }
    weights = {
        level: {name: rng.uniform(0.1, 5) for name in "abcd"} for level in LEVELS
    }

    def allocate_budget(prefix, budget):
        if prefix[:-1] in supply_by_leaf:
            return {prefix[:-1]: budget}
        capacity = Counter()
        for leaf, supply in supply_by_leaf.items():
            capacity[leaf[len(prefix)]] += 2 * supply * leaf.startswith(prefix)
        level_weights = weights[LEVELS[len(prefix) // 2]]
        allocated = dict.fromkeys(+capacity, 0.0)
        while (remaining := budget - sum(allocated.values())) > 1e-6:
            active_weights = {
                name: level_weights.get(name, 1)
                for name in allocated
                if allocated[name] < capacity[name]
            }
            for name in active_weights:
                allocated[name] = min(
                    capacity[name],
                    allocated[name]
                    + remaining * active_weights[name] / sum(active_weights.values()),
                )
        return {
            leaf: n
            for name in allocated
            for leaf, n in allocate_budget(f"{prefix}{name}/", allocated[name]).items()
        }

    scattered()
    expected = allocate_budget("", 1.2 * sum(supply_by_leaf.values()))
    assert compute_budgets(
        spark, supply_by_leaf, MixtureConfig(weights, corpus_share=1.2, max_epochs=2)
    ) == pytest.approx(expected, abs=1)


def test_each_leaf_samples_full_epochs_then_a_partial_epoch(spark, scattered, natively):
    rng, rows = random.Random(2), []
    for source, n_docs in {"hot": 900, "scarce": 30, "tiny": 3}.items():
        rows += make_document_rows(
            (generate_text(rng, 10) for _ in range(n_docs)),
            source=source,
            first_id=len(rows),
        )
    docs_df = documents(spark, rows)
    sampled_rows = natively(
        sample_mixture(docs_df, MixtureConfig(total_tokens=1610))
    ).collect()

    # Four epochs of the tiny source supply 120 tokens. The other sources get 745 each, which requires 75 documents.
    docs_per_epoch = {"hot": [75], "scarce": [30, 30, 15], "tiny": [3, 3, 3, 3]}
    expected = {
        (source, epoch): n
        for source, counts in docs_per_epoch.items()
        for epoch, n in enumerate(counts)
    }
    assert Counter((row.source, row.epoch) for row in set(sampled_rows)) == expected
    assert (
        300 < sum(row.doc_id for row in sampled_rows if row.source == "hot") / 75 < 600
    )

    assert set(
        sample_mixture(docs_df, MixtureConfig(total_tokens=1610, seed=1)).collect()
    ) != set(sampled_rows)
    scattered()
    assert set(
        sample_mixture(
            docs_df.repartition(4), MixtureConfig(total_tokens=1700)
        ).collect()
    ) > set(sampled_rows)


def test_leaf_samples_shortest_prefix_that_meets_budget(spark):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        make_document_rows(
            generate_text(rng, rng.choice([1, 7, 40, 300])) for _ in range(60)
        )
        * 3,
    )
    hashed_rows = (
        docs_df.selectExpr("xxhash64(xxhash64(42, doc_id, text), 0)", "doc_id", "text")
        .distinct()
        .collect()
    )
    expected, n_tokens = [], 0
    for _, doc_id, text in sorted(hashed_rows)[:25]:
        expected += [doc_id] * 3
        min_budget = n_tokens + 1
        n_tokens = n_tokens + 3 * len(text.split())
    # Whether the budget needs one token of the last document or all of them, it is included in full, with its duplicates.
    for total_tokens in (min_budget, n_tokens):
        assert_same_rows(
            sample_mixture(docs_df, MixtureConfig(total_tokens=total_tokens)).select(
                "doc_id"
            ),
            zip(expected),
        )


def test_budget_above_capacity_samples_all_non_blank_rows_in_every_epoch(spark):
    sampled = sample_mixture(
        documents(spark, EDGE_CASE_DOCUMENTS, "leaf", "tokens", "Epoch"),
        MixtureConfig(corpus_share=9, max_epochs=2),
    )
    sampled, non_blank_rows = sampled.collect(), [
        row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip()
    ]
    expected = [(*row, "web", epoch) for row in non_blank_rows for epoch in (0, 1)]
    assert_same_rows([(*row[:5], row.domain, row.epoch) for row in sampled], expected)
    assert_extra_columns_preserved(sampled, "leaf", "tokens")


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(documents(spark, []), MixtureConfig(total_tokens=100)).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{"language": {"en": 1}}, {"lang": {"en": -1}}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        MixtureConfig(weights)
