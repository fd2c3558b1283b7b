"""Test that hard negative mining matches a brute-force search and that the tree prunes candidates."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.llm.gnat import Rows, TopKRangeSearch, Tree
from stargauge.llm.hard_negatives import MiningSettings, mine_hard_negatives
from stargauge.llm.score_index import IndexSettings, ScoreIndex
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_EMBEDDINGS,
    generate_clustered_embeddings,
    create_embeddings_df,
    is_valid_vector,
)

DEEP_INDEX_SETTINGS = MiningSettings(
    index=IndexSettings(arity=3, max_cells=5, leaf_size=6, part_size=90, block_size=16)
)


def brute_force_search(rows, anchor_ids, settings):
    valid_rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, label) and is_valid_vector(vector)
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] in anchor_ids
    ):
        scored = [
            (sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: settings.n_positives]:
            candidates = [
                row
                for row in scored
                if settings.min_percent * positive_score
                <= 100 * row[0]
                <= 100 * positive_score
            ]
            negatives = [row for row in candidates if row[2] != anchor_label][
                : settings.n_negatives
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives, 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def assert_matches_brute_force(spark, rows, anchor_ids, settings, *extra_columns):
    anchors_df = make_df(spark, "vec_id bigint", [(vec_id,) for vec_id in anchor_ids])
    expected = list(brute_force_search(rows, anchor_ids, settings))
    assert_same_rows(
        mine_hard_negatives(
            create_embeddings_df(spark, rows, *extra_columns), anchors_df, settings
        ),
        expected,
    )
    return expected


def test_deep_partitioned_index_matches_brute_force(spark, scattered):
    scattered()
    assert (
        len(
            assert_matches_brute_force(
                spark,
                generate_clustered_embeddings(random.Random(1), 1500, 4, 0.05),
                range(0, 1500, 20),
                DEEP_INDEX_SETTINGS,
            )
        )
        > 1500
    )


def test_orders_ties_and_duplicates_by_id_despite_shuffle_output_loss(
    spark, unreliable_executor
):
    rng = random.Random(2)
    rows = [
        (vec_id, [0.5] * 3 if vec_id % 3 == 0 else vector, label)
        for vec_id, vector, label in generate_clustered_embeddings(rng, 600, 3, 0.3)
    ]
    assert assert_matches_brute_force(
        spark,
        rows,
        range(0, 600, 10),
        MiningSettings(3, 7, 50, scale=4, index=DEEP_INDEX_SETTINGS.index),
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [
        (vec_id, [2**21 + vec_id % 5 / 256, (vec_id % 11 - 5) / 256], vec_id % 2)
        for vec_id in range(60)
    ]
    assert assert_matches_brute_force(spark, rows, [0, 7], MiningSettings())
    with pytest.raises(ValueError, match="too long"):
        assert_matches_brute_force(spark, [(0, [1e30], 0)], [0], MiningSettings())


def test_handles_edge_case_embeddings(spark):
    rows = (
        generate_clustered_embeddings(random.Random(3), 40, 3, 0.2)
        + EDGE_CASE_EMBEDDINGS
    )
    anchor_ids = [row[0] for row in rows]
    mined_rows = assert_matches_brute_force(
        spark,
        rows,
        anchor_ids,
        DEEP_INDEX_SETTINGS,
        "id",
        "vector",
        "number",
        "cell",
        "rank",
        "score",
    )
    assert {row[0] for row in mined_rows} & set(range(-9, 0)) >= {-2, -7, -8}


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5], 0), (2, [0.5], 1)]], ids=["no rows", "no anchors"]
)
def test_empty_input_or_unmatched_anchors_return_no_rows(spark, rows):
    assert not assert_matches_brute_force(spark, rows, [0], MiningSettings())


def test_duplicate_vectors_do_not_skew_partitions(spark):
    vector_col = F.expr(
        "if(id % 3 = 0, array(9, 9), array(id % 41 - 20, id % 37 - 18))"
    )
    vectors_df = spark.range(3000).select(
        "id", F.lit(0).alias("label"), vector_col.alias("vector")
    )
    index = ScoreIndex.build(vectors_df, IndexSettings(part_size=200))
    partition_sizes = [
        len(Tree.from_bytes(row.tree).rows.ids) for row in index.trees.collect()
    ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 260


def test_range_search_prunes_subtrees_on_both_bounds():
    angles = np.linspace(0, 2 * np.pi, 4000, endpoint=False)
    vectors = np.floor(
        10_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    rows = Rows(np.arange(4000), np.zeros(4000, np.int64), vectors)
    tree = Tree.build(rows, radius=10_002, arity=4, leaf_size=20)

    # Near-zero scores lie on two short arcs; half of the circle is closer to the query and half is farther away.
    search = TopKRangeSearch(
        rows.take(slice(1)),
        np.array([[-(10**6)]]),
        np.array([[10**6]]),
        radius=10_002,
        k=100,
    )
    leaves = [leaf for _, leaf in tree.leaves(search, np.arange(1))]
    visited_ids = set(np.concatenate([leaf.ids for leaf in leaves]))
    assert visited_ids >= set(np.flatnonzero(np.abs(vectors @ vectors[0]) <= 10**6))
    assert len(visited_ids) < 200
