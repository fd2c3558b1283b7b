"""Tests for circulant MinHash and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stargauge.llm import near_duplicates
from stargauge.llm.minhash import CirculantMinHash, MinHashSettings
from stargauge.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from stargauge.llm.parities import (
    min_symmetric_difference,
    min_symmetric_differences,
    parities,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.metering import metered

SMALL_PAGE_SETTINGS = MinHashSettings(page_size=7, tile_size=9)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_duplicates(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for x, y in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[x] & shingle_sets[y])
        if overlap and 4 * overlap >= 3 * (
            len(shingle_sets[x]) + len(shingle_sets[y]) - overlap
        ):
            for member in (merged := groups[x] | groups[y]):
                groups[member] = merged
    for (doc_id, *_), doc_shingles, group in zip(
        rows, shingle_sets, groups, strict=True
    ):
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(
            doc_shingles
        ), min_doc_id, doc_id is not None and doc_id == min_doc_id


def test_signature_is_derived_from_two_permutations():
    minhash = CirculantMinHash(MinHashSettings(universe_bits=14))
    shingle_hashes = minhash.shingles(generate_text(random.Random(1), 3000).encode())
    first, second = minhash.permutations
    assert sorted(first) == sorted(second) == list(range(2**14))
    expected = [
        np.roll(second, -shift)[first[shingle_hashes % 2**14]].min()
        for shift in range(160)
    ]
    assert minhash.signature(shingle_hashes).tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    rng = random.Random(2)
    minhash = CirculantMinHash(MinHashSettings())
    errors = []
    for n_edits in [1, 5, 20, 60] * 50:
        texts = [
            text := generate_text(rng, 200),
            replace_random_words(rng, text, n_edits),
        ]
        x, y = map(shingles, texts)
        signatures = [
            minhash.signature(minhash.shingles(variant.encode())) for variant in texts
        ]
        errors.append(np.equal(*signatures).mean() - len(x & y) / len(x | y))
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.04


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 900)
    sets = [
        hashes[start : start + size]
        for start in (0, 3, 100)
        for size in (1, 16, 17, 200, 800)
    ]
    bitmaps = np.array(list(map(parities, sets)), object)
    bounds = min_symmetric_differences(bitmaps, bitmaps)
    assert (
        bounds <= [[len(np.setxor1d(left, right)) for right in sets] for left in sets]
    ).all()
    pairs_df = spark.createDataFrame(
        pa.table(list(zip(*product(bitmaps, repeat=2), strict=True)), names=["x", "y"])
    )
    assert [
        row[0]
        for row in pairs_df.select(
            min_symmetric_difference(F.col("x"), F.col("y"))
        ).collect()
    ] == list(bounds.flat)


@pytest.mark.parametrize(
    "pairs_per_member", [0, 3], ids=["in tiles", "listed and in tiles"]
)
def test_duplicate_groups_match_brute_force(
    spark, scattered, monkeypatch, pairs_per_member
):
    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_MEMBER", pairs_per_member)
    rng = random.Random(3)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *[replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(120)],
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(7, 25))}" for _ in range(80)]
    texts += [
        "a b c d e f g",
        "A\tB c d e f g h",
        "a b c d e f g x y",
        "one two",
        " ONE  two\n",
        "one",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = (
        make_document_rows([*texts, f"{generate_text(rng, 9000)} {LONG_TEXT}"])
        + EDGE_CASE_DOCUMENTS
    )

    scattered()
    groups_df = find_duplicate_groups(
        documents(spark, rows, "size", "digest", "kept"), SMALL_PAGE_SETTINGS
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of exact shingle set comparisons made in each step."""
    original_links = near_duplicates._links
    pair_counts = []

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.toDF(*"abcd").distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return pair_counts


def test_templated_pages_need_few_comparisons_and_shuffle_scales_linearly(
    spark, tmp_path, scattered, compared
):
    rng, metrics = random.Random(5), {}
    slots = [(generate_text(rng, 6), [f"a{slot}", f"b{slot}"]) for slot in range(60)]
    scattered()
    for size in (1200, 300):
        texts = [
            " ".join(f"{fixed} {rng.choice(words)}" for fixed, words in slots)
            for _ in range(size)
        ]
        rows = make_document_rows(
            texts + [replace_random_words(rng, text, 8) for text in texts[:10]]
        )
        with metered(spark, tmp_path) as metrics[size]:
            groups = find_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(groups, brute_force_near_duplicates(rows))
    # The larger corpus has 16 times as many possible pairs (about 720,000).
    assert sum(compared) < 100
    assert metrics[1200].shuffled_bytes < 5 * metrics[300].shuffled_bytes


def test_tiling_emits_all_cross_group_pairs_only_for_equal_sized_groups(
    spark, scattered
):
    scattered()
    nodes_df = spark.range(24).selectExpr(
        "id as node", "id % 6 as group", "1L as size", "array(0L) as parities"
    )
    banded_df = nodes_df.drop("parities").withColumn(
        "bucket", F.explode(F.lit(list(range(20))))
    )
    pairs_df = near_duplicates._tiled_candidate_pairs(
        banded_df, nodes_df, SMALL_PAGE_SETTINGS
    ).selectExpr("least(x, y)", "greatest(x, y)")
    assert_same_rows(
        pairs_df, [(x, y) for x, y in combinations(range(24), 2) if (x - y) % 6] * 20
    )


def test_heavy_duplication_and_shared_passage_need_few_comparisons(spark, compared):
    rng = random.Random(4)
    duplicate_text, base, passage = (generate_text(rng, 100) for _ in range(3))
    texts = (
        [duplicate_text] * 2000
        + [base, base[:300]]
        + [replace_random_words(rng, base, 2) for _ in range(2000)]
    )
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(2000)]
    assert (
        find_duplicate_groups(documents(spark, make_document_rows(texts)))
        .filter("kept")
        .count()
        == 2003
    )
    assert sum(compared) < 15 * len(texts)


@pytest.mark.usefixtures("unreliable_executor")
def test_keeps_one_row_per_group_with_broadcast_disabled_and_shuffle_loss(
    spark, monkeypatch, scattered
):
    monkeypatch.setattr("stargauge.llm.rows.MAX_BROADCAST_KEYS", 0)
    scattered()
    rows = EDGE_CASE_DOCUMENTS + make_document_rows(["a b c", "A b c", "a b"])
    deduplicated_rows = drop_near_duplicates(
        documents(spark, rows, "key", "row", "kept", "a.`b")
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        -(2**63),
        -7,
        -6,
        -6,
        -5,
        -4,
        -3,
        -2,
        -1,
        0,
        2,
        2**63 - 1,
    ]
    assert_extra_columns_preserved(deduplicated_rows, "key", "row", "kept", "a.`b")


@pytest.mark.slow
def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
