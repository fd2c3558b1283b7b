"""Tests for URL filtering with explicit and mined rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stargauge.llm.url_filters import (
    MiningSettings,
    classify_urls,
    mine_rules,
    create_rule_table,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, generate_text

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def test_longest_explicit_rule_takes_precedence(spark):
    rules = {
        "net/": "block",
        "Example.net/en/": "allow",
        "a.b.org/": "allow",
        "b.org/xy": "block",
    }
    long_host = "a." * 50_000 + "net"
    expected = {
        "HTTP://WWW.Example.NET/en/1?to=x://y/#z": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://Ä.intranet/\n": ("Ä.intranet", "/\n", None, "allow"),
        "http://a.b.org/xyz": ("a.b.org", "/xyz", "b.org/xy", "block"),
        f"://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_columns = {name: F.lit(name) for name in ("tokens", "row", "Verdict")}
    pages_df = make_df(spark, "url string", zip([*expected] * 2)).withColumns(
        conflicting_columns
    )
    rows = classify_urls(
        pages_df,
        create_rule_table(spark, rules),
        mine_rules(make_df(spark, LABELLED_URLS_SCHEMA, [])),
    ).collect()
    actual = [(row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows]
    assert_same_rows(actual, [*expected.items()] * 2)
    assert_extra_columns_preserved(rows, "tokens", "row")


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark, natively):
    rng = random.Random(1)

    def generate_example():
        names = rng.sample(
            ["free", "bets", "pills", "news", "town", "shop", "clinic"], 2
        )
        section = rng.choice(["ads", "help", "blog"])
        blocked = {"free", "bets"} == set(names) or (
            "pills" in names and section != "help"
        )
        tokens = {*(f"host:{name}" for name in [*names, "test"]), f"path:{section}"}
        return (
            f"https://{'-'.join(names)}.test/{section}/{rng.randrange(999)}",
            blocked,
            tokens,
        )

    train_rows = [generate_example() for _ in range(1500)]
    test_rows = [generate_example() for _ in range(300)]
    counts = Counter(
        (subset, verdict)
        for _, blocked, tokens in train_rows
        for size in range(1, 5)
        for subset in combinations(sorted(tokens), size)
        for verdict in ("any", "block" if blocked else "allow")
    )
    confidences = {
        rule: n / counts[rule[0], "any"]
        for rule, n in counts.items()
        if rule[1] != "any" and n >= 15
    }
    expected = [
        (list(tokens), verdict, counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    labelled_df = make_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [row[:2] for row in train_rows] + [(None, True), (train_rows[0][0], None)] * 50,
    )
    rules_df = mine_rules(labelled_df, MiningSettings(min_support=0.01))
    assert_same_rows(rules_df, expected)

    classified_df = natively(
        classify_urls(
            make_df(spark, LABELLED_URLS_SCHEMA, [row[:2] for row in test_rows]),
            create_rule_table(spark, {}),
            rules_df,
        )
    )
    assert_same_rows(
        classified_df.select("blocked", "verdict").distinct(),
        [(True, "block"), (False, "allow")],
    )
    assert (
        classify_urls(
            labelled_df.limit(0), create_rule_table(spark, {}), rules_df
        ).collect()
        == []
    )


def test_mining_includes_last_token_of_frequent_long_url(spark):
    url = f"http://site.test/{generate_text(random.Random(2), 200).replace(' ', '/')}/finale"
    rules_df = mine_rules(
        make_df(spark, LABELLED_URLS_SCHEMA, [(url, True)] * 10),
        MiningSettings(run_length=6),
    )
    pages_df = make_df(
        spark,
        "url string",
        [("http://other.example/finale",), ("http://good.example/finale",)],
    )
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, {"good.example/": "allow"}), rules_df
    )
    expected = [
        ("other.example", "block", "path:finale"),
        ("good.example", "allow", "path:finale"),
    ]
    assert_same_rows(classified_df.select("host", "verdict", "mined_rule"), expected)


def test_confidence_includes_urls_with_distant_tokens(spark):
    adjacent_tokens_url = "http://free-bets/"
    distant_tokens_url = "http://free/a/b/c/d/e/f?bets"
    urls = [
        ("http://free/?bets", True),
        (distant_tokens_url, False),
        (adjacent_tokens_url, True),
    ]
    rules_df = mine_rules(
        make_df(spark, LABELLED_URLS_SCHEMA, urls * 10), MiningSettings(run_length=3)
    )
    assert_same_rows(
        rules_df.filter("verdict = 'block'"), [(["host:bets"], "block", 10, 1.0)]
    )


def test_mined_rule_combines_tokens_across_long_slug(spark):
    slug = "-".join("abcdefghijklmnopqrstuvwxyz")
    urls = [
        (f"http://free/{slug}?bets", True),
        (f"http://free/{slug}?news", False),
        (f"http://tv/{slug}?bets", False),
    ]
    rules_df = mine_rules(make_df(spark, LABELLED_URLS_SCHEMA, urls * 10))
    assert_same_rows(
        rules_df.filter("verdict = 'block'"),
        [(["host:free", "query:bets"], "block", 10, 1.0)],
    )


@pytest.mark.parametrize("run_length", [0, 4])
def test_mined_rules_match_brute_force_for_mixed_url_lengths(spark, run_length):
    rng = random.Random(3)
    rows = []
    counts = Counter()
    for _ in range(300):
        names = sorted(rng.sample("abcdefg", rng.randint(1, 7)))
        blocked = ({"a", "d", "g"} <= set(names)) != (rng.random() < 0.05)
        rows.append((f"http:///{'/'.join(names)}", blocked))
        for size in range(1, len(names) + 1):
            for subset in combinations([f"path:{name}" for name in names], size):
                counts.update(
                    [(subset, "any"), (subset, "block" if blocked else "allow")]
                )
    confidences = {
        rule: n / counts[rule[0], "any"]
        for rule, n in counts.items()
        if rule[1] != "any" and n >= 10
    }
    expected = [
        (list(tokens), verdict, counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidences.get((parent, verdict), 0) < confidence
            for parent in combinations(tokens, len(tokens) - 1)
        )
    ]
    assert_same_rows(
        mine_rules(
            make_df(spark, LABELLED_URLS_SCHEMA, rows),
            MiningSettings(run_length=run_length),
        ),
        expected,
    )


def test_highest_confidence_matching_rule_takes_precedence(spark):
    rng = random.Random(4)
    antecedents = rng.sample(
        [names for size in (1, 2, 3) for names in combinations("abcdefgh", size)], 30
    )
    rules = [
        (" ".join(f"path:{name}" for name in names), rng.choice(["allow", "block"]))
        for names in antecedents
    ]
    rules = [(*rule, rng.choice([0.9, 0.95, 1.0])) for rule in rules]
    rules_df = make_df(spark, "tokens string, verdict string, confidence double", rules)

    expected = []
    for names in (
        names for size in range(6) for names in combinations("abcdefgh", size)
    ):
        matching = [
            rule
            for rule in rules
            if set(rule[0].split()) <= {f"path:{name}" for name in names}
        ]
        # Break ties by preferring block rules, then shorter rules.
        best = max(
            matching,
            key=lambda rule: (rule[2], rule[1] == "block", -len(rule[0]), rule[0]),
            default=None,
        )
        expected.append(
            (f"http://site/{'/'.join(names)}", *(best or (None, "allow", None)))
        )
    pages_df = make_df(spark, "url string", [row[:1] for row in expected])
    classified_df = classify_urls(
        pages_df,
        create_rule_table(spark, {}),
        rules_df.withColumn("tokens", F.split("tokens", " ")),
    )
    assert_same_rows(
        classified_df.select("url", "mined_rule", "verdict", "confidence"), expected
    )
