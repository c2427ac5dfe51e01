"""Compare every deterministic query with its reference SQL run in DuckDB.

Each query runs on the sample, empty and edge-case tables. The edge-case run uses the large-data
configuration and a time zone with daylight saving time.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratingyard.plans import (
    categories,
    cells,
    changes,
    erasure,
    exports,
    items,
    people,
    product_graph,
    quality,
    review_files,
    reviews,
    text,
    topic_gaps,
    topics,
    upgrades,
    warehouse,
)
from ratingyard.session import overriding
from ratingyard.streaming import (
    alerts,
    backfill,
    cell_upserts,
    consumers,
    dedupe,
    joins,
    landing,
    lateness,
    trending,
    windows,
)
from tests.build import LARGE_DATA_CONF
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    categories.avg_rating_per_category: categories.CATEGORY_MEANS_SQL,
    categories.all_source_category_ratings: categories.ALL_SOURCE_MEANS_SQL,
    categories.rating_rollup: categories.RATING_ROLLUP_SQL,
    categories.rating_cube: categories.RATING_CUBE_SQL,
    categories.category_distinct_counts: categories.CATEGORY_DISTINCT_COUNTS_SQL,
    categories.rating_distribution: categories.RATING_DISTRIBUTION_SQL,
    categories.monthly_rating_trend: categories.MONTHLY_TREND_SQL,
    cells.cells_latest: cells.CURRENT_CELLS_SQL,
    cells.cells_newest_versions: cells.LATEST_VERSIONS_SQL,
    cells.cells_apply_deletes: cells.PURGED_LOG_SQL,
    cells.cell_store_profile: cells.FAMILY_PROFILES_SQL,
    cells.cells_as_of_snapshot: cells.SNAPSHOT_CELLS_SQL,
    cells.cells_row_scan: cells.REQUESTED_CELLS_SQL,
    cells.cells_to_rows: cells.PRODUCT_ROWS_SQL,
    cells.cells_upsert_batch: cells.UPSERT_OUTCOMES_SQL,
    cells.reviews_to_cells_load: cells.REVIEW_CELLS_SQL,
    cells.price_at_review_time: cells.REVIEW_TIME_PRICES_SQL,
    cells.catalog_cell_reconcile: cells.CATALOG_DISAGREEMENTS_SQL,
    changes.review_merge_job: changes.MERGED_REVIEWS_SQL,
    changes.review_rating_history: changes.RATING_HISTORY_SQL,
    changes.category_rating_refresh: changes.REFRESHED_CATEGORY_MEANS_SQL,
    exports.review_csv_export: exports.EXPORTED_REVIEWS_SQL,
    exports.review_sorted_export: exports.SORTED_REVIEWS_SQL,
    items.top_items_per_category: items.TOP_RATED_ITEMS_SQL,
    items.item_running_rating: items.RUNNING_RATINGS_SQL,
    items.review_burst_days: items.BURST_DAYS_SQL,
    items.brand_market_ratings: items.BRAND_MARKET_MEANS_SQL,
    items.products_without_verified_review: items.UNVERIFIED_PRODUCTS_SQL,
    items.co_reviewed_items: items.SIMILAR_ITEMS_SQL,
    items.debiased_item_ratings: items.DEBIASED_RATINGS_SQL,
    people.top_reviewers: people.TOP_REVIEWERS_SQL,
    people.reviewers_with_low_rating: people.DISSATISFIED_BUYERS_SQL,
    people.monthly_active_people: people.MONTHLY_ACTIVE_USERS_SQL,
    people.returning_reviewers: people.RETURNING_REVIEWERS_SQL,
    people.lapsed_reviewers: people.CHURNED_REVIEWERS_SQL,
    people.reviewer_profiles: people.REVIEWER_PROFILES_SQL,
    product_graph.category_tree_ratings: product_graph.TREE_RATINGS_SQL,
    product_graph.product_families: product_graph.PRODUCT_COMPONENTS_SQL,
    product_graph.product_link_rank: product_graph.PAGERANK_SQL,
    quality.review_quality_audit: quality.RULE_FAILURES_SQL,
    quality.review_column_stats: quality.COLUMN_PROFILES_SQL,
    review_files.category_rating_job: review_files.ARCHIVE_CATEGORY_MEANS_SQL,
    review_files.review_dir_scan: review_files.SCANNED_LINES_SQL,
    review_files.review_file_manifest: review_files.FILE_SUMMARIES_SQL,
    review_files.review_field_census: review_files.FIELD_PROFILES_SQL,
    reviews.refund_complaint_extract: reviews.REFUND_COMPLAINTS_SQL,
    reviews.review_helpfulness: reviews.HELPFULNESS_SQL,
    reviews.daily_photo_counts: reviews.DAILY_PHOTOS_SQL,
    reviews.five_core_reviews: reviews.FIVE_CORE_SQL,
    text.review_word_count: text.WORD_COUNTS_SQL,
    text.category_keywords: text.CATEGORY_KEYWORDS_SQL,
    text.review_inverted_index: text.INVERTED_INDEX_SQL,
    topics.topic_dead_letters: topics.DEAD_LETTERS_SQL,
    topics.topic_offset_slice: topics.CLAIMED_MESSAGES_SQL,
    topics.topic_retain_recent: topics.RETAINED_MESSAGES_SQL,
    topics.topic_profile: topics.PARTITION_PROFILES_SQL,
    topics.topic_hot_keys: topics.TOP_KEYS_SQL,
    topics.topic_redeliveries: topics.DUPLICATE_MESSAGE_COUNTS_SQL,
    topics.topic_consumer_lag: topics.CONSUMER_LAG_SQL,
    topics.topic_latest_per_key: topics.LATEST_CATALOG_MESSAGES_SQL,
    topics.catalog_current_offers: topics.CURRENT_OFFERS_SQL,
    topics.topic_replay_from_time: topics.REPLAY_OFFSETS_SQL,
    topics.topic_unbatch_reviews: topics.EXPLODED_REVIEWS_SQL,
    warehouse.warehouse_load_job: warehouse.LOADED_REVIEWS_SQL,
    warehouse.replace_month_partitions: warehouse.RESTATED_MONTHS_SQL,
    warehouse.sql_report_job: warehouse.REGION_ORDER_TOTALS_SQL,
    alerts.stream_low_rating_alerts: alerts.LOW_RATING_RUNS_SQL,
    backfill.files_through_topic_ratings: backfill.YEARLY_MEANS_SQL,
    cell_upserts.stream_cell_upserts: cell_upserts.UPSERTED_CELLS_SQL,
    cell_upserts.topic_to_cells_job: cell_upserts.STAR_CELLS_SQL,
    consumers.review_consume_job: consumers.CONSUMED_REVIEWS_SQL,
    consumers.topic_category_rating_job: consumers.TOPIC_CATEGORY_MEANS_SQL,
    consumers.topic_enrich_relay_job: consumers.ENRICHED_REVIEWS_SQL,
    dedupe.stream_dedupe_reviews: dedupe.UNIQUE_REVIEWS_SQL,
    joins.stream_follow_up_join: joins.FOLLOW_UPS_SQL,
    joins.stream_first_day_votes: joins.FIRST_DAY_VOTES_SQL,
    landing.land_review_files: landing.LANDED_REVIEWS_SQL,
    lateness.stream_late_split: lateness.LATE_SPLIT_SQL,
    trending.stream_trending_items: trending.TRENDING_ITEMS_SQL,
    windows.stream_daily_ratings: windows.DAILY_MEANS_SQL,
    windows.stream_sliding_ratings: windows.SLIDING_MEANS_SQL,
    windows.stream_reviewer_sessions: windows.SESSIONS_SQL,
    cells.cell_store_serving_job: cells.SERVED_CELLS_SQL,
    upgrades.review_schema_upgrade_job: upgrades.UPGRADED_TABLE_SQL,
    topic_gaps.topic_backfill_job: topic_gaps.BACKFILLED_REVIEWS_SQL,
    erasure.reviewer_erasure_job: erasure.ERASURE_AUDIT_SQL,
}

CONF_BY_DATASET = {
    "sample_dir": {},
    "odd_dir": LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each small query uses only one core."""

    def run_comparison(query, data_dir, conf):
        session = spark.newSession()
        with overriding(session, conf):
            assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    # PySpark's first foreachBatch call is not thread-safe, so make it before starting the pool.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, dataset): pool.submit(
            run_comparison,
            query,
            request.getfixturevalue(dataset),
            CONF_BY_DATASET[dataset],
        )
        for query, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", CONF_BY_DATASET)
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query, data):
    comparisons[query, data].result()
