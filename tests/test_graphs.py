"""Tests for graph algorithms on topologies that take many iterations to converge."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from stargauge.operators import graphs
from stargauge.operators.graphs import find_connected_components, compute_k_core
from tests.building import make_df, make_ratings_df
from tests.comparing import assert_same_rows


def test_finds_connected_components_of_chains_rings_and_stars(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000, 1500), 500)
    ordered_chain = list(range(200))
    shuffled_chain = nodes[:300]
    ring = nodes[300:350]
    star = nodes[350:]
    edges = [
        *pairwise(ordered_chain),
        *pairwise(shuffled_chain),
        *pairwise([*ring, ring[0]]),
    ]
    edges += [(max(star), node) for node in star if node != max(star)]
    expected = [
        (min(component), node)
        for component in (ordered_chain, shuffled_chain, ring, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(
            make_df(spark, "a bigint, b bigint", map(sorted, edges))
        ),
        expected,
    )


def test_k_core_iteratively_prunes_dangling_path(spark):
    # User and business IDs overlap here, but must still be treated as distinct nodes.
    cycle = list(product("xy", "xy"))
    tail = [
        ("x", "t1"),
        ("t1", "t1"),
        ("t1", "t2"),
        ("t2", "t2"),
        ("t2", "t3"),
        ("t2", "t3"),
    ]
    core = compute_k_core(
        make_ratings_df(spark, [(*edge, 3.0) for edge in cycle + tail]), min_degree=2
    )
    assert_same_rows(
        core,
        [
            ("user", "x", 2, 3),
            ("user", "y", 2, 2),
            ("business", "x", 2, 2),
            ("business", "y", 2, 2),
        ],
    )


def test_k_core_prunes_open_band_in_few_iterations_and_keeps_ring(spark, monkeypatch):
    original_materialize = graphs.materialize
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        assert (
            len(materialized_dfs) < 60
        ), "link by link, the band takes hundreds of steps"
        return original_materialize(df)

    def make_band_edges(prefix, n_users, n_businesses):
        return [
            (f"{prefix}{i}", f"{prefix}{(i + offset) % n_businesses}")
            for i in range(n_users)
            for offset in range(5)
        ]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    edges = [
        *make_band_edges("open", 1000, 1004),
        *make_band_edges("ring", 20, 20),
        ("ring0", "open500"),
    ]
    core = compute_k_core(make_ratings_df(spark, [(*edge, 3.0) for edge in edges]))
    ring = product(["user", "business"], range(20))
    assert_same_rows(
        core,
        [
            (node_type, f"ring{i}", 5, 6 if (node_type, i) == ("user", 0) else 5)
            for node_type, i in ring
        ],
    )


def make_layered_chain(prefix, n_layers):
    """Return edges that fully connect consecutive, alternating layers of four users and four businesses.

    Interior nodes have degree 8, three more than the 5-core requires.
    """
    layers = [[f"{prefix}{layer}-{i}" for i in range(4)] for layer in range(n_layers)]
    layer_pairs = [
        (left, right) if i % 2 == 0 else (right, left)
        for i, (left, right) in enumerate(pairwise(layers))
    ]
    return [
        edge for users, businesses in layer_pairs for edge in product(users, businesses)
    ]


def reference_k_core(edges, min_degree=5):
    def compute_degrees(pairs):
        return Counter(
            node
            for pair in pairs
            for node in zip(["user", "business"], pair, strict=True)
        )

    core, previous_core = set(edges), None
    while core != previous_core:
        degrees, previous_core = compute_degrees(core), core
        core = {
            edge
            for edge in core
            if min(degrees["user", edge[0]], degrees["business", edge[1]]) >= min_degree
        }
    original_degrees = compute_degrees(set(edges))
    return [(*node, degree, original_degrees[node]) for node, degree in degrees.items()]


@pytest.mark.parametrize(
    ("n_layers", "max_ends", "expected_searches"),
    [(20, 10**6, 2), (400, 10**6, 2), (10, 50, 3)],
    ids=["short", "long", "too large for a task"],
)
def test_k_core_prunes_layered_chain_with_excess_degree(
    spark, monkeypatch, n_layers, max_ends, expected_searches
):
    original_chain_search = graphs._with_chains_weakened
    search_calls = []

    def chain_search_spy(*args):
        search_calls.append(args)
        assert len(search_calls) <= expected_searches
        return original_chain_search(*args)

    monkeypatch.setattr(graphs, "_with_chains_weakened", chain_search_spy)
    monkeypatch.setattr(graphs, "_STEPS_PER_CHAIN_SEARCH", 2)
    monkeypatch.setattr(graphs, "_MAX_ENDS_PER_TASK", max_ends)
    # Edges to the biclique keep the first three layers in the core, while the rest of the same chain is pruned.
    biclique = list(product([f"k{i}" for i in range(6)], repeat=2))
    anchor_edges = [(f"c{layer}-{i}", "k0") for layer in (0, 2) for i in range(4)]
    edges = [*biclique, *anchor_edges, *make_layered_chain("c", n_layers)]
    assert_same_rows(
        compute_k_core(make_ratings_df(spark, [(*edge, 3.0) for edge in edges])),
        reference_k_core(edges),
    )
    assert (len(reference_k_core(edges)), len(search_calls)) == (24, expected_searches)
