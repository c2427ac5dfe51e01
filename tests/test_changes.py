"""Tests for change feed processing with duplicate, out-of-order and interrupted batches."""

import pytest

from ratingyard.plans.changes import (
    MERGED_REVIEWS_SQL,
    IncrementalCategoryTotals,
    merge_review_changes,
)
from ratingyard.sources.tables import load_table
from tests.build import timestamp_at, create_df, collect_rows, stopping_before
from tests.compare import assert_matches_sql, assert_same_rows


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    reviews, changes = (
        load_table(spark, odd_dir, name) for name in ("reviews", "review_changes")
    )
    earlier_batch = changes.filter("change_id < 100")
    later_batch = changes.filter("change_id >= 100")
    merge_review_changes(reviews, later_batch, str(tmp_path))
    with stopping_before("/v2"):
        merge_review_changes(reviews, earlier_batch, str(tmp_path))
    for batch in (earlier_batch, earlier_batch):
        merged = merge_review_changes(reviews, batch, str(tmp_path))
    assert_matches_sql(merged, MERGED_REVIEWS_SQL, odd_dir)


def test_totals_retract_recategorized_reviews_exactly_once_after_failure(
    spark, tmp_path
):
    totals = IncrementalCategoryTotals(spark, str(tmp_path))
    totals.start(
        create_df(spark, "reviews", [(1, "a", 1.0), (1, "a", 1.0), (2, "a", 3.0)])
    )
    update = create_df(
        spark, "review_changes", [(2, 1, "U", timestamp_at(days=2), None, 5.0)]
    )
    stale_delete = create_df(
        spark, "review_changes", [(3, 1, "D", timestamp_at(days=1))]
    )

    with stopping_before("reviews/v1"):
        totals.apply(1, update)
    with pytest.raises(ValueError, match="delivery 1"):
        totals.apply(2, stale_delete)
    for batch_id, changes in ((1, update), (1, update), (2, stale_delete), (3, update)):
        totals.apply(batch_id, changes)
    assert_same_rows(collect_rows(totals.read()), [("a", 3.0, 1), (None, 5.0, 1)])
