"""Tests comparing the search index with a brute-force implementation."""

import random

import pytest

from ratingyard.plans.text import build_index, search_index
from ratingyard.session import overriding
from tests.build import create_df, collect_rows
from tests.compare import assert_same_rows


@pytest.mark.parametrize("id_range", [2**16, 2**62], ids=["dense ids", "scattered ids"])
def test_posting_blocks_span_segment_boundaries(spark, as_if_large, id_range):
    rng = random.Random(0)
    vocabulary = ["the", "lamp", "é", "10"]
    words_by_id = {
        rng.randrange(-id_range, id_range): ["THE", *rng.choices(vocabulary, k=2)]
        for _ in range(300)
    }
    rows = [(review_id, ", ".join(words)) for review_id, words in words_by_id.items()]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        index_df = build_index(
            create_df(spark, "review_id bigint, text string", rows * 2), block_size=7
        )

    expected = []
    for word in vocabulary:
        ids = sorted(
            n for n, words in words_by_id.items() if word in map(str.lower, words)
        )
        expected += [
            (word, n // 7, ids[n : n + 7], len(ids)) for n in range(0, len(ids), 7)
        ]
    assert_same_rows(collect_rows(index_df), expected)

    expected_matches = [
        (n,) for n, words in words_by_id.items() if {"lamp", "é"} <= set(words)
    ]
    assert_same_rows(
        collect_rows(search_index(index_df, ["lamp", "é", "lamp"])), expected_matches
    )
