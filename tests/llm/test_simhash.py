"""Tests for fingerprints against a reference SimHash, and Hamming search against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stargauge.llm.simhash import (
    HammingSearch,
    compute_fingerprints,
    cluster_fingerprints,
    find_near_fingerprint_pairs,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    votes = [0] * 64
    for word, count in Counter((text or "").lower().encode().split()).items():
        weight, word_hash = int(
            min(len(word.decode()), 16) * (1 + math.log(count))
        ), xxh64_intdigest(word, seed=42)
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_simhash(spark, natively):
    rng = random.Random(1)
    rows = EDGE_CASE_DOCUMENTS + make_document_rows(
        ["ab cd", *(generate_text(rng, size) for size in range(1, 200, 9))]
    )
    fingerprint_rows = natively(
        compute_fingerprints(documents(spark, rows, "hash", "weight", "Fingerprint"))
    ).collect()
    expected = [(row[0], reference_simhash(row[1])) for row in rows]
    assert_same_rows(
        [(row.doc_id, row.fingerprint) for row in fingerprint_rows], expected
    )
    assert_extra_columns_preserved(fingerprint_rows, "hash", "weight")


def test_computes_fingerprint_for_every_duplicate_row(spark):
    texts = ["so many equal rows"] * 25_000 + [None] * 3
    fingerprints_df = compute_fingerprints(
        make_df(spark, "doc_id bigint, text string", [(None, text) for text in texts])
    )
    assert_same_rows(
        fingerprints_df.groupBy("fingerprint").count(),
        [(reference_simhash(texts[0]), 25_000), (0, 3)],
    )


def test_hamming_distance_increases_with_word_edits(spark):
    rng = random.Random(2)
    originals = [generate_text(rng, 500) for _ in range(30)]
    texts = [
        replace_random_words(rng, text, n_edits)
        for text in originals
        for n_edits in (0, 2, 100, 500)
    ]
    fingerprints = [
        row.fingerprint
        for row in sorted(
            compute_fingerprints(documents(spark, make_document_rows(texts))).collect()
        )
    ]
    light_edit_distance, heavy_edit_distance, unrelated_distance = (
        sum(map(distance, fingerprints[::4], fingerprints[offset::4])) / 30
        for offset in (1, 2, 3)
    )
    assert (
        light_edit_distance
        < 3
        < 10
        < heavy_edit_distance
        < 20
        < 28
        < unrelated_distance
    )


def test_block_count_scales_with_corpus_size():
    assert [
        HammingSearch().sized_for(10**power).n_blocks for power in (0, 9, 10, 12)
    ] == [6, 6, 7, 9]
    assert HammingSearch(10, 11).sized_for(500).n_blocks == 12


@pytest.mark.parametrize(
    "search",
    [
        HammingSearch(page_size=20),
        HammingSearch(6, 7),
        HammingSearch(0, 1),
        HammingSearch(10, 11),
    ],
)
def test_hamming_search_matches_brute_force(spark, search, natively):
    rng = random.Random(3)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    fingerprints = [
        to_signed_int64(
            rng.choice(centers)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for _ in range(700)
    ]
    pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    actual_df = natively(
        find_near_fingerprint_pairs(
            make_df(spark, "fingerprint bigint", zip([*fingerprints, None])), search
        )
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2] <= search.radius])


def test_clusters_are_transitive_and_link_counts_include_duplicates(spark):
    rows = [(5, 0, 2, 3), (6, 0, 2, 3), (4, 0b111, 3, 3), (3, 0b111111, 1, 3)]
    rows += [
        (1, -1, 1, 1),
        (None, -1, 1, 1),
        (2, 0xFF00, 0, 2),
        (7, None, 0, 7),
        (8, None, 0, 8),
    ]
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", [row[:2] for row in rows]
    )
    assert_same_rows(cluster_fingerprints(fingerprints_df), rows)


def test_preserves_extra_columns_of_any_name_and_type(spark):
    conflicting_columns = ("root", "first_id", "n_rows", "text_hash", "row")
    docs_df = documents(
        spark,
        make_document_rows(["a b", "a b", "c d e"]),
        *conflicting_columns,
        "Class_ID",
    )
    docs_df = docs_df.withColumns(
        {
            "extra": F.expr("parse_json(string(doc_id))"),
            "tags": F.create_map("lang", "source"),
        }
    )
    clusters_df = cluster_fingerprints(compute_fingerprints(docs_df))
    expected = [(0, 0, "site", 0), (1, 1, "site", 0), (2, 2, "site", 2)]
    assert_same_rows(
        clusters_df.selectExpr("doc_id", "int(extra)", "tags.en", "class_id"), expected
    )
    assert_extra_columns_preserved(clusters_df.collect(), *conflicting_columns)


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_fingerprints(compute_fingerprints(documents(spark, []))).collect() == []
    )
