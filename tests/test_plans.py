"""Physical plan tests for column pruning, pushdown, shuffles, broadcasts and Python execution."""

import re

import pytest

from ratingyard.plans import (
    categories,
    cells,
    items,
    people,
    quality,
    reviews,
    text,
    topics,
)
from ratingyard.sources.tables import load_table
from tests.build import get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    reviews.refund_complaint_extract: 0,
    topics.topic_dead_letters: 0,
    categories.avg_rating_per_category: 1,
    cells.cells_latest: 1,
    people.monthly_active_people: 1,
    people.returning_reviewers: 1,
    people.lapsed_reviewers: 1,
    text.review_word_count: 1,
    topics.topic_latest_per_key: 1,
    categories.all_source_category_ratings: 2,
    categories.rating_cube: 2,
    categories.rating_rollup: 2,
    cells.cells_newest_versions: 2,
    cells.price_at_review_time: 2,
    items.item_running_rating: 2,
    topics.topic_profile: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_reports_have_expected_shuffle_count_and_run_in_jvm(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count(" Exchange ") == EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_category_mean_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(categories.avg_rating_per_category(spark, odd_dir))
    assert "ReadSchema: struct<category:string,rating:double>" in plan
    assert plan.index("Exchange") < plan.index("partial_avg")


def test_column_profiles_scan_each_column_once_and_aggregate_it_separately(
    spark, odd_dir
):
    plan = get_physical_plan(quality.review_column_stats(spark, odd_dir))
    grouping_keys = re.findall(r"Aggregate\(keys?=\[([^]]+)\]", plan)
    assert {len(keys.split(",")) for keys in grouping_keys} == {1}
    assert "Expand" not in plan
    columns = [
        field.simpleString() for field in load_table(spark, odd_dir, "reviews").schema
    ]
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == columns


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(topic,reviews)" in get_physical_plan(
        topics.topic_dead_letters(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [cells.cells_newest_versions, items.top_items_per_category, topics.topic_hot_keys],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        categories.rating_distribution,
        cells.price_at_review_time,
        items.brand_market_ratings,
        reviews.review_helpfulness,
        topics.topic_consumer_lag,
        topics.topic_offset_slice,
    ],
)
def test_no_broadcast_when_auto_broadcast_is_disabled(
    spark, odd_dir, as_if_large, query
):
    assert not re.search(
        "Broadcast|Cartesian", get_physical_plan(query(spark, odd_dir))
    )
