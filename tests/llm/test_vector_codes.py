"""Tests that product quantization matches brute-force k-means and that distance bounds prune the search."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stargauge.llm.adaptive_bounds import search_incremental, search_exhaustive
from stargauge.llm.vector_codes import QuantizationSettings, compress_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_EMBEDDINGS,
    assert_extra_columns_preserved,
    generate_clustered_embeddings,
    create_embeddings_df,
    is_valid_vector,
)


def reference_k_means(rows, settings=QuantizationSettings()):
    """Return ``vec_id, label, code, error`` rows and codebooks, comparing every subvector with every centroid."""
    rows = [
        (row[0], [math.floor(settings.scale * x) for x in row[1]], row[2])
        for row in rows
        if is_valid_vector(row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded_dim = (
        math.ceil(max(len(row[1]) for row in rows) / settings.n_parts)
        * settings.n_parts
    )
    vectors = np.array(
        [vector + [0] * (padded_dim - len(vector)) for _, vector, _ in rows]
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(vectors, settings.n_parts, axis=1):
        codebook = subvectors[: settings.n_entries].copy()
        for rounds_left in range(settings.n_rounds, -1, -1):
            squared_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            nearest = squared_distances.argmin(axis=1)
            for cluster in set(nearest) if rounds_left else ():
                codebook[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codebooks.append(codebook.tolist())
        codes.append(nearest)
        errors += squared_distances.min(axis=1)
    encoded_rows = zip(
        rows, np.column_stack(codes).tolist(), errors.tolist(), strict=True
    )
    return [
        (vec_id, label, code, error) for (vec_id, _, label), code, error in encoded_rows
    ], codebooks


def assert_matches_reference(spark, rows, settings, *extra_columns):
    codes = compress_vectors(
        create_embeddings_df(spark, rows, *extra_columns), settings
    )
    expected, codebooks = reference_k_means(rows, settings)
    assert_same_rows(codes.rows.select("vec_id", "label", "code", "error"), expected)
    assert codes.codebooks.tolist() == codebooks
    return codes


@trials(deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.integers(1, 30), st.sampled_from([2, 50, 2**29]))
def test_bounds_remain_valid_after_centroid_updates_and_resizing(
    seed, n_entries, max_coord
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_coord, max_coord, (60, 2))
    codebook = rng.integers(-max_coord, max_coord, (n_entries, 2))
    closest = search_exhaustive(points, codebook, 3)
    for n_bounds in rng.integers(1, 9, 6):
        updated = codebook + rng.integers(-1, 2, codebook.shape) * rng.integers(
            0, max_coord // 16 + 2, (n_entries, 1)
        )
        (closest, _), codebook = (
            search_incremental(points, closest.resized(n_bounds), codebook, updated),
            updated,
        )
        squared_distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
        assert (closest.entries[:, 0] == squared_distances.argmin(axis=1)).all()
        assert (np.diff(closest.bounds) >= 0).all()
        remaining_distances = np.sqrt(squared_distances)
        for rank in range(n_bounds + 1):
            remaining_distances[np.arange(len(points)), closest.entries[:, rank]] = (
                np.inf
            )
            assert (closest.bounds[:, rank] <= remaining_distances.min(axis=1)).all()


def test_bounds_prune_later_rounds_without_changing_results(spark):
    rows = generate_clustered_embeddings(random.Random(1), 3000, 4, 0.1)
    codes = assert_matches_reference(
        spark, rows, QuantizationSettings(n_parts=2, n_entries=40, n_rounds=8)
    )
    assert [sum(stats.n_settled) for stats in codes.rounds] == [6000] * 8
    assert codes.rounds[0].n_settled[-1] == 6000
    assert sum(stats.n_settled[-1] for stats in codes.rounds[-3:]) < 6000
    assert len({stats.n_rivals for stats in codes.rounds}) > 1

    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector, _ in rows
    }
    for vec_id, error, decoded in codes.rows.select(
        "vec_id", "error", codes.decoded(F.col("code"))
    ).collect():
        assert error == sum(
            (x - y) ** 2 for x, y in zip(vectors[vec_id], decoded, strict=True)
        )


def test_ties_resolve_to_lowest_centroid_index_despite_lost_shuffle_output(
    spark, unreliable_executor
):
    rows = [
        (vec_id, [0.5] * 8 if vec_id % 3 == 0 else vector, 0)
        for vec_id, vector, _ in generate_clustered_embeddings(
            random.Random(2), 900, 8, 0.3
        )
    ]
    assert_matches_reference(spark, rows, QuantizationSettings(scale=8))


@pytest.mark.parametrize("n_entries", [3, 256])
def test_handles_edge_case_embeddings_and_preserves_extra_columns(spark, n_entries):
    rows = generate_clustered_embeddings(random.Random(3), 20, 3, 0.2)
    settings = QuantizationSettings(n_entries=n_entries, n_rounds=2)
    codes = assert_matches_reference(
        spark,
        rows + EDGE_CASE_EMBEDDINGS,
        settings,
        "vector",
        "row",
        "bounds",
        "CODE",
        "error",
    )
    assert_extra_columns_preserved(codes.rows.collect(), "vector", "row", "bounds")


def test_handles_empty_input_and_empty_vectors(spark):
    codes = compress_vectors(
        create_embeddings_df(spark, []), QuantizationSettings(n_rounds=1)
    )
    assert codes.rows.isEmpty()
    assert codes.codebooks.size == 0
    empty_vectors_df = create_embeddings_df(spark, [(1, [], 0), (2, [], 0)]).withColumn(
        "extra", F.parse_json(F.lit("{}"))
    )
    assert_same_rows(
        compress_vectors(
            empty_vectors_df, QuantizationSettings(n_rounds=1)
        ).rows.select("code", "error"),
        [([0] * 4, 0)] * 2,
    )


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(create_embeddings_df(spark, [(1, [-1e30], 0)]))
