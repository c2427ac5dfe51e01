"""Tests for graph algorithms, and for co-occurrence neighbours against a brute-force reference."""

import math
import random
from collections import defaultdict

import pytest

from ratingyard.operators import cooccurrence, covers, graphs
from ratingyard.sources.workspace import stash
from tests.build import create_df, collect_rows
from tests.compare import assert_same_rows

EDGES_SCHEMA = "src int, dst int"


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(n, 1_000) for n in range(1_001, 1_300)]
    other_edges = [(2_000, 2_001), (2_001, 2_000), (2_001, 2_001), (2_002, 2_003)]
    edges = create_df(spark, EDGES_SCHEMA, chain + star + other_edges)
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(graphs.connected_components(edges)):
        nodes_by_component[component].add(node)

    expected = [
        range(601),
        range(1_000, 1_300),
        range(2_000, 2_002),
        range(2_002, 2_004),
    ]
    assert sorted(nodes_by_component.values(), key=min) == [
        set(nodes) for nodes in expected
    ]


def test_k_core_prunes_attached_chain_and_keeps_cycle(spark):
    cycle = [(0, 1), (1, 2), (2, 0)]
    chain = [(n, n + 1) for n in range(2, 8)]
    star = [(20, 21), (20, 22), (20, 23)]
    core = graphs.find_k_core_nodes(
        create_df(spark, EDGES_SCHEMA, cycle + chain + star), min_degree=2
    )
    assert sorted(collect_rows(core)) == [(0,), (1,), (2,)]


def brute_force_neighbours(pairs, n_neighbours, min_common):
    reviewers_by_item = defaultdict(set)
    for reviewer, item in pairs:
        reviewers_by_item[item].add(reviewer)
    for item, reviewers in reviewers_by_item.items():
        ranked = sorted(
            (-len(reviewers & reviewers_by_item[other]), other)
            for other in reviewers_by_item
            if other != item
        )
        for rank, (neg_overlap, other) in enumerate(ranked[:n_neighbours], start=1):
            if -neg_overlap >= min_common:
                cosine = -neg_overlap / math.sqrt(
                    len(reviewers) * len(reviewers_by_item[other])
                )
                yield item, rank, other, -neg_overlap, cosine


@pytest.mark.parametrize(("busy_items", "min_common"), [(1, 2), (12, 2), (12, 1)])
def test_neighbours_are_exact_for_any_number_of_high_degree_reviewers(
    spark, monkeypatch, busy_items, min_common
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_LANE", 16)
    rng = random.Random(busy_items)
    items = [f"P{n}" for n in range(90)]
    item_counts = [90, 80, 70, 60, 40, 30, 20, 20, 15, *[5] * 20, *[1] * 10]
    pairs = [
        (f"U{n}", item)
        for n, size in enumerate(item_counts)
        for item in rng.sample(items, size)
    ]

    pairs_df = create_df(spark, "reviewer string, item string", pairs)
    actual = cooccurrence.find_top_neighbours(pairs_df, 4, min_common, busy_items)
    assert_same_rows(collect_rows(actual), brute_force_neighbours(pairs, 4, min_common))


def test_neighbours_are_exact_for_items_with_identical_high_degree_reviewers(
    spark, as_if_large, monkeypatch
):
    # This low search limit covers only some item groups; the rest fall back to their group leaders.
    monkeypatch.setattr(covers, "SEARCHED_ITEMS", 9)
    rng = random.Random(3)
    items = [f"P{n}" for n in range(120)]
    reviewer_groups = [range(8), range(3, 13), range(13), range(2), []]
    pairs = [(f"B{n}", item) for item in items for n in rng.choice(reviewer_groups)]
    pairs += [(f"U{n}", item) for n in range(150) for item in rng.sample(items, 5)]
    actual = cooccurrence.find_top_neighbours(
        create_df(spark, "reviewer string, item string", pairs), 4, 2, 9
    )
    assert_same_rows(collect_rows(actual), brute_force_neighbours(pairs, 4, 2))


def generate_dense_pairs(n_reviewers, n_items):
    rng = random.Random(5)
    return [
        (reviewer, item)
        for reviewer in range(n_reviewers)
        for item in range(n_items)
        if rng.random() < 0.9
    ]


def test_neighbours_are_exact_for_items_with_similar_high_degree_reviewers(
    spark, monkeypatch
):
    # A single bitmask forces collisions between reviewers, producing false-positive covers.
    monkeypatch.setattr(covers, "MASKS", ["mask"])
    rng = random.Random(6)
    pairs = generate_dense_pairs(20, 300)
    pairs += [
        (reviewer, item)
        for item in range(300, 340)
        for reviewer in rng.sample(range(20), 4)
    ]
    pairs += [
        (reviewer, item)
        for reviewer in range(20, 400)
        for item in rng.sample(range(340), 5)
    ]
    actual = cooccurrence.find_top_neighbours(
        create_df(spark, "reviewer int, item int", pairs), 4, 2
    )
    assert_same_rows(collect_rows(actual), brute_force_neighbours(pairs, 4, 2))


def test_finds_covers_for_most_items_with_similar_reviewers(spark):
    rows = [(*pair, 1) for pair in generate_dense_pairs(20, 5_000)]
    pairs = stash(create_df(spark, "reviewer int, item int, n_items int", rows))
    assert (
        covers.find_first_covers(pairs, 11, 7).select("item").distinct().count() > 4_800
    )


@pytest.mark.parametrize("n_people", [3, 20])
def test_reviewers_of_every_item_do_not_cause_pair_explosion(spark, n_people):
    # Generating all item pairs would produce 450 million rows per reviewer.
    pairs = spark.range(30_000 * n_people).selectExpr(
        "id DIV 30000 AS reviewer", "id % 30000 AS item"
    )
    actual = collect_rows(
        cooccurrence.find_top_neighbours(stash(pairs), 1, 2), "other_item", "n_common"
    )
    assert sorted(actual) == [(0, n_people)] * 29_999 + [(1, n_people)]
