"""Tests for source targets, quotas and shard assignment in dataset mixing."""

import random
from collections import Counter

import numpy as np
import pytest

from ratingyard.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from ratingyard.llm.shard_tree import assign_blocks_to_shards
from tests.build import create_df, collect_rows
from tests.compare import assert_same_rows
from tests.llm.build import add_conflicting_columns, split_words

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SMALL_MIX_SETTINGS = MixSettings(block_words=16, min_shards=5)


def test_assigns_each_block_once_to_balanced_random_shards(spark):
    quotas = {0: 20_000, 1: 9_990, 2: 10, 3: 0}
    n_shards = 300
    quotas_df = create_df(
        spark, "source_no bigint, n_blocks bigint", list(quotas.items())
    )
    assignments = collect_rows(assign_blocks_to_shards(quotas_df, n_shards, seed=1))
    assert sorted(row[1:] for row in assignments) == [
        (s, b) for s, n in quotas.items() for b in range(n)
    ]
    assert Counter(shard for shard, _, _ in assignments) == dict.fromkeys(
        range(n_shards), 100
    )
    first_source_counts = Counter(
        shard for shard, source, _ in assignments if source == 0
    )
    assert np.var(list(first_source_counts.values())) == pytest.approx(
        100 * 2 / 3 * 1 / 3, rel=0.25
    )


def test_sources_meet_targets_and_excess_is_redistributed(spark):
    sizes = {
        "Z": [10] * 3,
        "a": [7] * 100,
        "é": [20] * 10,
        "￿": [50] * 4,
        "😀": [0],
        None: [870],
    }
    rows = [
        (n, source, "w " * size)
        for n, source in enumerate(sizes)
        for size in sizes[source]
    ]
    docs = create_df(spark, DOCS_SCHEMA, [*rows, (1, "a", None)])
    weights = assign_cyclic_weights(docs)
    assert_same_rows(collect_rows(weights), zip(sizes, [5, 2, 1, 5, 2, 1]))

    plan, samples = plan_mix(docs, weights, SMALL_MIX_SETTINGS)
    targets = dict(enumerate([90.0, 655.0, 327.5, 600.0, 0.0, 327.5]))
    assert set(collect_rows(plan, "doc_id", "target")) == set(targets.items())
    words_by_row = Counter()
    words_by_source = Counter()
    for row_no, sampled_words in collect_rows(samples, "row_no", "taken"):
        words_by_row[row_no] += sampled_words
    for row_no, source_no, size in collect_rows(plan, "row_no", "doc_id", "size"):
        assert words_by_row[row_no] <= 3 * size
        words_by_source[source_no] += words_by_row[row_no]
    assert words_by_source == pytest.approx(targets, abs=0.5)


def test_mix_returns_intact_ordered_rows_regardless_of_partitioning(spark):
    rng = random.Random(10)
    rows = [(n, rng.choice("aaabc"), "w " * rng.randrange(30)) for n in range(300)]
    rows += [
        *rows[:30],
        (None, "b", "no id"),
        (300, None, "w " * 100_000),
        (301, "a", None),
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows), "shard", "size", "row"
    )
    weights = create_df(
        spark, "source string, weight double", [("a", 1.0), ("b", 3.0), ("c", None)]
    )
    settings = MixSettings(share=0.02, block_words=16, min_shards=5)
    result, repartitioned_result = (
        mix_documents(df, weights, settings) for df in (docs, docs.repartition(7))
    )
    assert result.columns == [*docs.columns, "epoch", "position"]
    mixed_rows = result.toArrow().to_pylist()
    assert_same_rows(
        collect_rows(repartitioned_result), [row.values() for row in mixed_rows]
    )

    words_by_source = Counter()
    rows_by_shard = Counter()
    for row in mixed_rows:
        assert (row["doc_id"], row["source"], row["text"]) in rows
        words_by_source[row["source"]] += len(split_words(row["text"]))
        rows_by_shard[row["shard"]] += 1
        assert row["position"] == rows_by_shard[row["shard"]]
    quarter_budget = 0.02 * sum(len(split_words(text)) for *_, text in rows) / 4
    assert words_by_source == pytest.approx(
        {"a": quarter_budget, "b": 3 * quarter_budget}, abs=15
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, DOCS_SCHEMA, [])
    assert mix_documents(docs, assign_cyclic_weights(docs)).count() == 0
