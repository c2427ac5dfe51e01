"""Tests for loading, restating and compacting the partitioned review table."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from ratingyard.plans import warehouse
from ratingyard.sources import catalog
from ratingyard.sources.tables import load_table
from tests.build import timestamp_at, create_df, get_physical_plan, collect_rows
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def table(spark):
    return f"{catalog.create_database(spark)}.reviews"


@pytest.fixture
def scattered(spark, table):
    """Create a table with three files each in the March and unknown-month partitions."""
    for n in range(3):
        rows = [
            {"review_id": n, "rating": 3.0 * n, "ts": timestamp_at(), "text": "é"}
        ] * 2
        warehouse.append_reviews(
            create_df(spark, "reviews", [*rows, {"review_id": 9}]), table
        )
    return table


def test_incremental_load_appends_only_missing_reviews(spark, odd_dir, table):
    reviews_df = load_table(spark, odd_dir, "reviews")
    warehouse.load_reviews(reviews_df.filter("review_id < 200"), table)
    for _ in range(2):
        loaded_df = warehouse.load_reviews(reviews_df, table)

    assert_matches_sql(loaded_df, warehouse.LOADED_REVIEWS_SQL, odd_dir)
    assert spark.catalog.getTable(table).tableType == "MANAGED"
    month_df = loaded_df.filter("review_month = '2024-07'")
    assert "PartitionFilters: [isnotnull(review_month" in get_physical_plan(month_df)


def test_load_fails_on_row_count_mismatch(spark, scattered):
    with pytest.raises(catalog.RowCountMismatchError):
        warehouse.load_reviews(
            create_df(spark, "reviews", [{"review_id": 9}]), scattered
        )


def test_restatement_does_not_rewrite_other_partitions(spark, scattered):
    def get_unknown_month_files():
        return {
            path for path in spark.table(scattered).inputFiles() if "=unknown" in path
        }

    files_before = get_unknown_month_files()
    for _ in range(2):
        warehouse.restate_months(spark, scattered, "2024-03")
        assert sorted(collect_rows(spark.table(scattered), "review_id")) == [
            (1,),
            (9,),
            (9,),
            (9,),
        ]
    assert get_unknown_month_files() == files_before and len(files_before) == 3


def test_failed_overwrite_recovers_from_staged_rows(spark, scattered, monkeypatch):
    def failing_insert(*args, **kwargs):
        raise InterruptedError

    table_dir = Path(urlparse(spark.table(scattered).inputFiles()[0]).path).parents[1]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "insertInto", failing_insert)
        warehouse.restate_months(spark, scattered, "2024-03")
    assert spark.table(scattered).count() == 9

    (staging_dir,) = table_dir.glob("_replacement-*/rows")
    # Simulate the worst-case failure: the old partition is dropped but not yet replaced.
    drop_partition_sql = (
        f"ALTER TABLE {scattered} DROP PARTITION (review_month = '2024-03')"
    )
    spark.sql(drop_partition_sql)
    warehouse.restate_months(spark, scattered, "2024-03")
    assert sorted(collect_rows(spark.table(scattered), "review_id")) == [
        (1,),
        (9,),
        (9,),
        (9,),
    ]
    assert list(table_dir.glob("_replacement-*/rows")) == [staging_dir]

    spark.sql(drop_partition_sql)
    warehouse.restate_months(spark, scattered, "2024-03")
    assert set(collect_rows(spark.table(scattered), "review_id")) == {(9,)}


def test_store_query_replaces_table_only_on_success(spark, table):
    catalog.store_query(spark, "SELECT 1 AS a", {}, table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        catalog.store_query(spark, "SELECT 1 / id AS b FROM range(2)", {}, table)
    assert collect_rows(spark.table(table)) == [(1,)]
    assert collect_rows(catalog.store_query(spark, "SELECT 'x' AS b", {}, table)) == [
        ("x",)
    ]


def test_four_appends_are_compacted_into_one_file_per_month(spark, odd_dir):
    report_df = warehouse.compact_review_table(spark, odd_dir)
    files_before, files_after = zip(
        *collect_rows(report_df, "files_before", "files_after")
    )
    assert set(files_after) == {1} and max(files_before) > 1
    contents_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(contents_df, warehouse.MONTH_CONTENTS_SQL, odd_dir)


def test_compaction_preserves_rows_and_allows_further_writes(spark, scattered):
    rows_before = collect_rows(spark.table(scattered))
    report_df = warehouse.compact_reviews(spark, scattered)
    assert sorted(collect_rows(report_df)) == [
        ("2024-03", 6, 3, 12, 3, 1),
        ("unknown", 3, 1, 0, 3, 1),
    ]
    assert_same_rows(collect_rows(spark.table(scattered)), rows_before)
    assert catalog.compact_partitions(spark, scattered, warehouse.MONTH_COLUMN) == []

    new_reviews_df = create_df(
        spark, "reviews", [{"review_id": 4, "rating": 5.0, "ts": timestamp_at()}]
    )
    warehouse.append_reviews(new_reviews_df, scattered)
    warehouse.restate_months(spark, scattered, "2024-03")
    assert sorted(collect_rows(spark.table(scattered), "review_id")) == [
        (1,),
        (4,),
        (9,),
        (9,),
        (9,),
    ]


def test_compaction_interrupted_between_partitions_loses_no_rows(
    spark, scattered, monkeypatch
):
    rows_before = collect_rows(spark.table(scattered))
    original_sql = spark.sql
    location_updates = []

    def failing_sql(statement):
        if "SET LOCATION" in statement:
            if location_updates:
                raise InterruptedError
            location_updates.append(statement)
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", failing_sql)
        warehouse.compact_reviews(spark, scattered)
    assert_same_rows(collect_rows(spark.table(scattered)), rows_before)
    assert (
        len(catalog.compact_partitions(spark, scattered, warehouse.MONTH_COLUMN)) == 1
    )
    assert_same_rows(collect_rows(spark.table(scattered)), rows_before)


def test_large_partition_is_compacted_into_multiple_files(spark, table):
    for batch_id in range(4):
        rows = [
            {"review_id": 1_000 * batch_id + n, "ts": timestamp_at()}
            for n in range(1_000)
        ]
        warehouse.append_reviews(create_df(spark, "reviews", rows), table)
    n_bytes = (
        catalog.get_partition_sizes(spark.table(table), warehouse.MONTH_COLUMN)
        .first()
        .n_bytes
    )
    report_df = warehouse.compact_reviews(spark, table, file_bytes=n_bytes * 2 // 3)
    assert collect_rows(report_df) == [("2024-03", 4_000, 4_000, 0, 4, 2)]
