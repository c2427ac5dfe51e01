"""Test that ordered scans match standard window functions without sending a hot key to one task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, lit

from ratingyard.operators import ordered
from ratingyard.operators.ordered import (
    add_global_row_index,
    running_max,
    running_sum,
    add_window_columns,
)
from tests.build import timestamp_at, create_df, get_physical_plan, collect_rows
from tests.compare import assert_same_rows


@pytest.fixture
def readings(spark):
    choice = random.Random(0).choice
    keys = ["hot"] * 10 + [None] * 4 + [f"cold {n}" for n in range(16)]
    timestamps = [
        None,
        timestamp_at(),
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(days=-30_000),
        timestamp_at(days=1),
    ]
    rows = [
        (n, choice(keys), choice(timestamps), choice([None, None, -7, n]))
        for n in range(500)
    ]
    return create_df(spark, "id int, key string, ts timestamp, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "draws_per_chunk", [16, 1], ids=["even chunks", "some tiny chunks"]
)
def test_chunked_scan_matches_window(
    readings, as_if_large, monkeypatch, keys, draws_per_chunk
):
    monkeypatch.setattr(ordered, "DRAWS_PER_CHUNK", draws_per_chunk)
    running_aggs = {
        "total": running_sum(col("value")),
        "record": running_max(col("value")),
    }
    window_funcs = {
        "third_before": lag("id", 3, -1).over,
        "third_after": lead("id", 3).over,
        "around": lambda window: F.sum("value").over(window.rowsBetween(-3, 2)),
    }
    result_df = add_window_columns(
        readings, keys, ["ts", "id"], running=running_aggs, nearby=window_funcs, reach=3
    )

    window = Window.partitionBy(*keys).orderBy("ts", "id")
    expected_cols = [
        over(window)
        for over in (*window_funcs.values(), F.sum("value").over, F.max("value").over)
    ]
    assert_same_rows(
        collect_rows(result_df), collect_rows(readings.select("*", *expected_cols))
    )


@pytest.mark.parametrize(
    "draws_per_chunk", [16, 1], ids=["even chunks", "some tiny chunks"]
)
def test_global_running_aggregates_sort_once(
    readings, as_if_large, monkeypatch, draws_per_chunk
):
    monkeypatch.setattr(ordered, "DRAWS_PER_CHUNK", draws_per_chunk)
    running_aggs = {
        "total": running_sum(col("value")),
        "record": running_max(col("value")),
    }
    result_df = add_window_columns(readings, [], ["ts", "id"], running=running_aggs)
    assert get_physical_plan(result_df).count("Sort [_chunk") == 1

    window = Window.orderBy("ts", "id")
    expected_df = readings.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


def test_unrepresentative_sample_does_not_change_result(readings, as_if_large):
    biased_df = readings.withColumns({"id": col("id") + 400, "ts": lit(timestamp_at())})
    running_aggs = {"n": running_sum(lit(1))}
    result_df = add_window_columns(
        readings, ["key"], ["ts", "id"], running=running_aggs, like=biased_df
    )

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("ts", "id"))
    assert_same_rows(
        collect_rows(result_df), collect_rows(readings.select("*", row_number))
    )


def test_hot_key_with_tied_timestamps_is_split_into_small_chunks(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "0 AS time"
    )
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    window_funcs = {
        "n_sorted_together": lambda window: count("*").over(
            window.rowsBetween(*full_frame)
        )
    }
    result_df = add_window_columns(
        skewed_df, ["key"], ["time", "id"], nearby=window_funcs
    )

    assert result_df.agg(F.max("n_sorted_together")).first()[0] < 5_000
    assert "from_json" not in get_physical_plan(result_df)


def test_scan_without_hot_keys_shuffles_once(readings):
    result_df = add_window_columns(
        readings, ["key"], ["id"], running={"n": running_sum(lit(1))}
    )
    assert get_physical_plan(result_df).count("Exchange") == 1


def test_global_row_index_is_contiguous(spark):
    indexed_df, n_rows = add_global_row_index(spark.range(1_000), [desc("id")], "place")
    assert n_rows == 1_000
    assert collect_rows(indexed_df) == [(999 - index, index) for index in range(1_000)]
