"""Tests for operators on small synthetic datasets with hand-calculated results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ratingyard.operators.graphs import page_rank
from ratingyard.operators.message_log import consumer_lag, replay_offsets, slice_offsets
from ratingyard.plans.categories import describe_ratings, compute_monthly_trend
from ratingyard.plans.changes import build_rating_history
from ratingyard.plans.items import detect_burst_days, debias_ratings
from ratingyard.plans.quality import audit_reviews, profile_columns
from ratingyard.plans.text import find_keywords
from ratingyard.plans.topics import get_current_offers
from tests.build import timestamp_at, create_df, collect_rows
from tests.compare import assert_same_rows


def create_reviews_df(spark, columns, rows):
    """Create a reviews DataFrame with sequential IDs from space-separated column names and rows."""
    records = [
        dict(zip(columns.split(), row), review_id=n) for n, row in enumerate(rows)
    ]
    return create_df(spark, "reviews", records)


@pytest.fixture
def messages(spark):
    records = [
        (0, 1, b"a", 0),
        (0, 2, None, 9),
        (0, 4, b"ccc", 1),
        (0, 7, b"dd", 10),
        (1, 1, b"e", 2),
    ]
    rows = [
        (offset, "t", partition, None, value, timestamp_at(hours=hour), 0)
        for partition, offset, value, hour in records
    ]
    return create_df(spark, "topic_messages", rows)


@pytest.fixture
def ranges(spark):
    offset_ranges = [
        ("a", 0, None, 3),
        ("a", 0, 2, 4),
        ("a", 1, 5, 0),
        ("b", 0, 4, None),
        ("b", 2, 0, 9),
    ]
    return create_df(
        spark,
        "offset_ranges",
        [(0, consumer, "t", *rest) for consumer, *rest in offset_ranges],
    )


def test_overlapping_offset_ranges_return_each_message_once(messages, ranges):
    actual = collect_rows(
        slice_offsets(messages, ranges), "consumer", "partition_no", "msg_offset"
    )
    assert sorted(actual) == [("a", 0, 1), ("a", 0, 2), ("b", 0, 4), ("b", 0, 7)]


def test_consumer_lag_starts_at_max_end_offset(messages, ranges):
    expected = [
        ("a", "t", 0, 4, 2, 5, timestamp_at(hours=1)),
        ("a", "t", 1, 0, 1, 1, timestamp_at(hours=2)),
        ("b", "t", 0, None, 4, 6, timestamp_at()),
        ("b", "t", 2, 9, 0, 0, None),
    ]
    assert_same_rows(collect_rows(consumer_lag(messages, ranges)), expected)


def test_replay_includes_older_messages_at_later_offsets(messages):
    actual = collect_rows(replay_offsets(messages, timedelta(hours=1)))
    assert_same_rows(actual, [("t", 0, 2, 3, 1), ("t", 1, None, 0, 0)])


def test_offer_requires_numeric_price(spark):
    offers = {
        "good": (b'{"price": 12.5, "stock": 3}', "offered", Decimal("12.50"), 3),
        "no stock": (b'{"price": 7}', "offered", Decimal("7.00"), None),
        "quoted": (b'{"price": "12,50", "stock": 3}', "unreadable", None, None),
        "odd stock": (b'{"price": 1, "stock": "3"}', "unreadable", None, None),
        "empty": (b"{}", "unreadable", None, None),
        "gone": (None, "withdrawn", None, None),
    }
    message_rows = [
        (9, "catalog", 0, item.encode(), value, timestamp_at(), 0)
        for item, (value, *_) in offers.items()
    ]
    message_rows.append(
        (1, "catalog", 0, b"gone", b'{"price": 1}', timestamp_at(days=1), 0)
    )
    products_df = create_df(
        spark, "products", [{"item": item} for item in [*offers, "silent"]]
    )
    result_df = get_current_offers(
        products_df, create_df(spark, "topic_messages", message_rows)
    ).drop("listed_price")
    expected = [(item, *rest) for item, (_, *rest) in offers.items()]
    assert_same_rows(
        collect_rows(result_df), [*expected, ("silent", "unannounced", None, None)]
    )


def test_page_rank_iteration_redistributes_dangling_node_rank(spark):
    nodes_df = create_df(spark, "node int", [(1,), (2,), (3,)])
    edges_df = create_df(spark, "src int, dst int", [(1, 2), (1, 3), (2, 3)])
    actual = collect_rows(page_rank(nodes_df, edges_df, damping=0.5, n_steps=1))
    assert_same_rows(actual, [(1, 8 / 36), (2, 11 / 36), (3, 17 / 36)])


def test_debiasing_shrinks_single_ratings_toward_global_mean(spark):
    # The item and reviewer biases converge to the same value x, where x = (2 - x) / 6.
    reviews_df = create_reviews_df(
        spark, "reviewer item rating", [("u", "a", 5.0), ("v", "b", 1.0)]
    )
    expected = [("a", 1, 5.0, 3 + 2 / 7), ("b", 1, 1.0, 3 - 2 / 7)]
    assert_same_rows(collect_rows(debias_ratings(reviews_df)), expected)


def test_keywords_exclude_terms_equally_frequent_in_all_categories(spark):
    texts = [("a", "the lamp"), ("a", "The LAMP lamp"), ("b", "the plot"), ("b", "the")]
    keywords_df = find_keywords(
        create_reviews_df(spark, "category text", texts), min_reviews=1
    )
    expected = [("a", 1, "lamp", 2, 2 * math.log(2)), ("b", 1, "plot", 1, math.log(2))]
    assert_same_rows(collect_rows(keywords_df), expected)


def test_burst_detection_uses_trailing_window_as_baseline(spark):
    day_ratings = [(-3, 1.0)] * 2 + [(-2, 2.0)] * 2 + [(0, 5.0)] * 3 + [(1, 4.0)] * 3
    reviews_df = create_reviews_df(
        spark,
        "item ts rating",
        [("a", timestamp_at(days=n), rating) for n, rating in day_ratings],
    )
    bursts_df = detect_burst_days(reviews_df, min_reviews=3, factor=3, usual_days=2)
    assert collect_rows(bursts_df) == [("a", date(2024, 3, 1), 3, 5.0, 2, 2.0)]


def test_half_stars_round_up_and_median_is_interpolated(spark):
    reviews_df = create_reviews_df(
        spark, "rating", [(1.0,), (2.5,), (3.5,), (5.0,), (0.0,), (None,)]
    )
    assert_same_rows(
        collect_rows(describe_ratings(reviews_df)),
        [(None, 4, 1, 0, 1, 1, 1, 3.0, 2.125**0.5)],
    )


def test_month_without_reviews_leaves_gap_in_trend(spark):
    ratings = [
        (timestamp_at(), 1.0),
        (timestamp_at(), 2.0),
        (timestamp_at(days=61), 3.0),
        (timestamp_at(days=92), 5.0),
    ]
    expected = [
        (None, "2024-03", 2, 1.5, None, 1.5),
        (None, "2024-05", 1, 3.0, None, 2.0),
        (None, "2024-06", 1, 5.0, 3.0, 4.0),
    ]
    assert_same_rows(
        collect_rows(
            compute_monthly_trend(create_reviews_df(spark, "ts rating", ratings))
        ),
        expected,
    )


def test_delete_leaves_gap_in_review_history(spark):
    changes = [
        (3, 0, "U", timestamp_at(), "b", 2.0),
        (1, 0, "D", timestamp_at(days=1)),
        (2, 0, "U", timestamp_at(days=2), "c", 3.0),
    ]
    reviews_df = create_reviews_df(spark, "category rating", [("a", 1.0)])
    expected = [
        (0, 1, "a", 1.0, None, timestamp_at()),
        (0, 2, "b", 2.0, timestamp_at(), timestamp_at(days=1)),
        (0, 3, "c", 3.0, timestamp_at(days=2), None),
    ]
    history_df = build_rating_history(
        reviews_df, create_df(spark, "review_changes", changes * 2)
    )
    assert_same_rows(collect_rows(history_df), expected)


def test_invalid_reviews_are_quarantined_once_with_failed_rules(spark, tmp_path):
    rows = [
        ("a", 5.0, "u", "p", timestamp_at(), "fine"),
        ("", 9.0, "u", "unlisted", timestamp_at(), "broken"),
    ]
    reviews_df = create_reviews_df(spark, "category rating reviewer item ts text", rows)
    dimension_dfs = create_df(spark, "products", [("p",)]), create_df(
        spark, "reviewers", [("u",)]
    )
    audit_reviews(
        reviews_df.union(reviews_df.filter("review_id = 1")),
        *dimension_dfs,
        f"{tmp_path}/held",
    )
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/held"), "review_id", "text", "broken_rules"
    )
    assert quarantined == [
        (
            1,
            "broken",
            ["repeated_row", "missing_category", "bad_rating", "unknown_item"],
        )
    ]


def test_column_profiles_count_duplicates_and_compare_values_exactly(spark):
    rows = [
        ("a", 0.0, timestamp_at(), True, None),
        ("a", 0.0, timestamp_at(), True, None),
        ("A", -0.0, timestamp_at(microseconds=1), False, None),
        ("", math.nan, None, None, None),
        ("é😀", math.nan, None, None, None),
        (None, None, timestamp_at(), None, None),
    ]
    schema = "text string, rating double, ts timestamp, verified boolean, attrs string"
    assert collect_rows(profile_columns(create_df(spark, schema, rows))) == [
        ("text", 6, 1, 4, 2),
        ("rating", 6, 1, 2, None),
        ("ts", 6, 2, 2, None),
        ("verified", 6, 3, 2, None),
        ("attrs", 6, 6, 0, None),
    ]
