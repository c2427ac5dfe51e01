"""Tests for review streams covering micro-batch boundaries, late data, duplicates and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from threading import Event

import pytest

from ratingyard.operators.joins import lookup_join
from ratingyard.streaming.alerts import append_waiting_alerts, raise_low_rating_alerts
from ratingyard.streaming.cell_upserts import upsert_cell_stream
from ratingyard.streaming.dedupe import (
    Watermark,
    deduplicate_stream,
    store_unique_reviews,
)
from ratingyard.streaming.joins import count_early_votes, pair_follow_ups
from ratingyard.streaming.lateness import split_late_reviews
from ratingyard.streaming.trending import keep_trending_items
from ratingyard.streaming.windows import (
    append_closed_windows,
    keep_sessions,
    keep_window_means,
)
from tests.build import (
    FileStreamSource,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_rows,
    stopping_after_batch,
    stopping_before,
)
from tests.compare import assert_same_rows


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "reviews", "reviews")


def review(review_id, ts, rating=1.0, item="P1", arrived_at=None):
    return review_id, "a", rating, "U1", item, ts, None, None, None, arrived_at or ts


def test_late_row_updates_daily_window(inbox, run):
    inbox.deliver([review(1, timestamp_at()), review(2, timestamp_at(days=40))])
    with stopping_after_batch():
        keep_window_means(inbox.stream(), run)
    inbox.deliver([review(3, timestamp_at(hours=23), 4.0), review(4, None)])

    means = collect_rows(
        keep_window_means(inbox.stream(), run), "window_start", "avg_rating"
    )
    assert sorted(means) == [(timestamp_at(), 2.5), (timestamp_at(days=40), 1.0)]


def test_closed_window_is_final_and_dropped_rows_are_logged(inbox, run, caplog):
    inbox.deliver([review(1, timestamp_at()), review(2, timestamp_at(hours=13))])
    initial_rows = collect_rows(append_closed_windows(inbox.stream(), run))
    assert initial_rows == [
        (timestamp_at(hours=-12), timestamp_at(hours=12), "a", 1.0, 1)
    ]

    inbox.deliver([review(3, timestamp_at(hours=-1), 5.0)])
    assert collect_rows(append_closed_windows(inbox.stream(), run)) == initial_rows
    assert "dropped 2 rows behind the watermark" in caplog.text


def test_late_row_merges_sessions_at_exact_gap_boundary(inbox, run):
    after_gap_ts = timestamp_at(minutes=90, microseconds=1)
    inbox.deliver(
        [
            review(1, timestamp_at()),
            review(2, timestamp_at(minutes=60)),
            review(3, after_gap_ts),
        ]
    )
    with stopping_after_batch():
        keep_sessions(inbox.stream(), run)
    inbox.deliver([review(4, timestamp_at(minutes=30), 4.0)])

    assert sorted(collect_rows(keep_sessions(inbox.stream(), run))) == [
        ("U1", timestamp_at(), timestamp_at(minutes=90), 3, 2.0),
        ("U1", after_gap_ts, after_gap_ts + timedelta(minutes=30), 1, 1.0),
    ]


def test_lateness_depends_only_on_strictly_earlier_arrivals(spark, inbox, run):
    first, second, third = (timestamp_at(days=1, seconds=n) for n in range(3))
    inbox.deliver([review(1, timestamp_at(hours=5), arrived_at=first)])
    inbox.deliver([review(2, timestamp_at(hours=9), arrived_at=second)])
    with stopping_before("high_water"):
        split_late_reviews(inbox.stream(), run)
    inbox.deliver([review(n, timestamp_at(hours=n), arrived_at=second) for n in (3, 4)])
    inbox.deliver([review(n, timestamp_at(hours=n), arrived_at=third) for n in (7, 8)])

    assert collect_rows(
        split_late_reviews(inbox.stream(), run), "n_kept", "n_late"
    ) == [(4, 2)]
    late_df = spark.read.parquet(f"{run.output_dir}/late")
    assert sorted(collect_rows(late_df, "review_id")) == [(3,), (7,)]


def test_lateness_lookup_joins_only_delayed_rows(inbox, run, monkeypatch):
    joined_ids = []

    def spy_lookup_join(df, *args):
        joined_ids.extend(collect_rows(df, "review_id"))
        return lookup_join(df, *args)

    monkeypatch.setattr("ratingyard.streaming.lateness.lookup_join", spy_lookup_join)
    delayed_first_row = review(1, timestamp_at(), arrived_at=timestamp_at(hours=4))
    late_row = review(2, timestamp_at(hours=6), arrived_at=timestamp_at(hours=9))
    inbox.deliver(
        [
            delayed_first_row,
            late_row,
            *(review(n, timestamp_at(hours=n)) for n in range(5, 20)),
        ]
    )

    assert collect_rows(
        split_late_reviews(inbox.stream(), run), "n_kept", "n_late"
    ) == [(16, 1)]
    assert sorted(joined_ids) == [(1,), (2,)]


def test_lateness_handles_duplicates_nulls_clock_skew_and_empty_batches(
    spark, inbox, run, as_if_large
):
    choice, rows = random.Random(3).choice, []
    for n in range(180):
        arrival = timestamp_at(hours=6, minutes=n // 2 * 5)
        ts = arrival - timedelta(minutes=choice([0] * 20 + [-70, 60, 65, 70, 300]))
        row = review(
            n,
            choice([ts] * 9 + [None]),
            choice([1.0, 4.5, 9.0, None]),
            arrived_at=arrival,
        )
        rows += [row] * choice([1, 1, 2])
    null_arrival_row = *review(-1, timestamp_at())[:-1], None
    duplicates = [review(-2, timestamp_at(), arrived_at=timestamp_at(hours=20))] * 50
    batches = [
        [null_arrival_row],
        rows[:101],
        [review(-3, None)],
        [],
        rows[101:] + duplicates,
    ]
    for batch in batches:
        inbox.deliver(batch)
        totals_df = split_late_reviews(inbox.stream(), run)

    timestamped_rows = [
        (row[-1], row[5], row) for batch in batches for row in batch if row[5]
    ]
    late_rows, on_time_rows = [], []
    for arrival, ts, row in timestamped_rows:
        prior_event_times = [
            other_ts
            for other_arrival, other_ts, _ in timestamped_rows
            if arrival and other_arrival and other_arrival < arrival
        ]
        (
            late_rows
            if max(prior_event_times, default=ts) - ts > timedelta(hours=1)
            else on_time_rows
        ).append(row)
    valid_ratings = [row[2] for row in on_time_rows if row[2] in (1.0, 4.5)]
    expected = (
        timestamp_at().date(),
        "a",
        len(on_time_rows),
        len(late_rows),
        sum(valid_ratings) / len(valid_ratings),
    )
    assert_same_rows(collect_rows(totals_df), [expected])
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{run.output_dir}/late").drop("batch")),
        late_rows,
    )


@pytest.mark.parametrize(
    "horizon", [None, Watermark("arrived_at", timedelta(days=500))]
)
def test_deduplicates_across_restarts(inbox, run, horizon):
    null_ts_row = review(1, None, arrived_at=timestamp_at())
    inbox.deliver([null_ts_row, null_ts_row, review(2, timestamp_at(days=400))])
    store_unique_reviews(inbox.stream(), run, horizon)
    inbox.deliver(
        [null_ts_row, review(2**53, timestamp_at()), review(2**53 + 1, timestamp_at())]
    )

    stored_ids = collect_rows(
        store_unique_reviews(inbox.stream(), run, horizon), "review_id"
    )
    assert sorted(stored_ids) == [(1,), (2,), (2**53,), (2**53 + 1,)]


def test_trending_rank_includes_reviews_from_earlier_batches(spark, inbox, run):
    products_df = create_df(spark, "products", [("P2", "Lamp")] * 2)
    inbox.deliver(
        [review(1, timestamp_at(), item="P1"), review(2, timestamp_at(), item="P2")]
    )
    with stopping_after_batch():
        keep_trending_items(inbox.stream(), products_df, run, n_items=1)
    inbox.deliver(
        [review(1, timestamp_at(), item="P1"), review(3, timestamp_at(), item="P2")]
    )

    trending_df = keep_trending_items(inbox.stream(), products_df, run, n_items=1)
    assert collect_rows(trending_df) == [(timestamp_at().date(), 1, "P2", "Lamp", 2)]


def test_low_rating_streak_across_batches_raises_one_alert(spark, inbox, run):
    for ids in ([1, 2], [3, 4], [5, 6, 7]):
        inbox.deliver([review(n, timestamp_at(hours=n)) for n in ids])
        if 3 in ids:
            with stopping_before("open_runs"):
                raise_low_rating_alerts(inbox.stream(), run)
        else:
            alerts_df = raise_low_rating_alerts(inbox.stream(), run)
    assert collect_rows(alerts_df) == [
        (3, "P1", timestamp_at(hours=1), timestamp_at(hours=3))
    ]
    assert spark.read.parquet(f"{run.output_dir}/alerts").count() == 1


def test_later_batch_can_break_streak_at_latest_timestamp(inbox, run):
    inbox.deliver(
        [
            review(1, timestamp_at()),
            review(2, timestamp_at()),
            review(4, timestamp_at(hours=1)),
        ]
    )
    assert collect_rows(raise_low_rating_alerts(inbox.stream(), run)) == []
    inbox.deliver(
        [review(3, timestamp_at(hours=1), 5.0), review(4, timestamp_at(hours=1))]
    )
    raise_low_rating_alerts(inbox.stream(), run)
    assert collect_rows(append_waiting_alerts(run)) == []


def test_pending_alert_is_flushed_once_at_end_of_input(spark, inbox, run):
    inbox.deliver([review(n, timestamp_at(hours=n)) for n in (1, 2, 3)])
    raise_low_rating_alerts(inbox.stream(), run)
    for _ in range(2):
        assert collect_rows(append_waiting_alerts(run), "review_id") == [(3,)]
    inbox.deliver([review(4, timestamp_at(hours=4))])
    raise_low_rating_alerts(inbox.stream(), run)
    assert collect_rows(
        spark.read.parquet(f"{run.output_dir}/alerts"), "review_id"
    ) == [(3,)]


@pytest.mark.parametrize("floods", [False, True])
def test_deduplication_uses_map_in_arrow_only_if_heavy_duplication_is_expected(
    spark, floods
):
    deduplicated_df = deduplicate_stream(
        spark.range(9).selectExpr("id % 2 AS n"), ["n"], floods=floods
    )
    assert ("MapInArrow" in get_physical_plan(deduplicated_df)) == floods and sorted(
        collect_rows(deduplicated_df)
    ) == [(0,), (1,)]


def test_votes_are_counted_once_regardless_of_arrival_order(
    spark, inbox, run, tmp_path
):
    votes = FileStreamSource(spark, tmp_path / "votes", "review_votes")
    vote_before_review = (1, 2, "U2", True, timestamp_at(hours=24))
    inbox.deliver([review(1, timestamp_at())])
    votes.deliver(
        [vote_before_review, (2, 2, "U3", True, timestamp_at(hours=24, microseconds=1))]
    )
    with stopping_before("seen"):
        count_early_votes(inbox.stream(), votes.stream(), run)
    inbox.deliver(
        [
            review(1, timestamp_at()),
            review(2, timestamp_at()),
            review(3, timestamp_at(days=90)),
        ]
    )
    votes.deliver([vote_before_review, (3, 1, None, None, timestamp_at())])

    counts_df = count_early_votes(inbox.stream(), votes.stream(), run).drop(
        "item", "ts"
    )
    assert sorted(collect_rows(counts_df)) == [(1, 1, 0), (2, 1, 1), (3, 0, 0)]


@pytest.mark.parametrize(("lateness", "lanes"), [(None, 3), (timedelta(days=2), 1)])
def test_view_joins_purchases_received_before_restart(
    spark, run, tmp_path, lateness, lanes
):
    def make_event(event_id, event_type, **offset):
        return (
            event_id,
            timestamp_at(minutes=59, **offset).replace(tzinfo=None),
            1,
            event_type,
        )

    events = FileStreamSource(spark, tmp_path / "events", "events")
    events.deliver([make_event(1, "purchase"), make_event(2, "purchase", hours=1)])
    events.deliver(
        [
            make_event(3, "purchase", hours=1, microseconds=1),
            make_event(4, "view", days=1),
        ]
    )
    pair_follow_ups(events.stream(), run, lateness=lateness, lanes=lanes)
    events.deliver(
        [make_event(5, "view"), make_event(6, "purchase", days=1, seconds=1)]
    )

    pairs_df = pair_follow_ups(events.stream(), run, lateness=lateness, lanes=lanes)
    assert sorted(collect_rows(pairs_df, "view_id", "purchase_id")) == [(4, 6), (5, 2)]


def test_tombstone_masks_stale_put_from_later_batch(spark, run, tmp_path):
    log_df = create_df(spark, "cell_log", [(9, "tie", "f", "q", 5, "stored", "P")])
    changes = FileStreamSource(spark, tmp_path / "changes", "cell_changes")
    changes.deliver([(1, "gone", "f", "q", 5, None, "D")])
    with stopping_after_batch():
        upsert_cell_stream(log_df, changes.stream(), run)
    changes.deliver(
        [(2, "gone", "f", "q", 5, "late", "P"), (3, "tie", "f", "q", 5, "new", "P")]
    )

    cells_df = upsert_cell_stream(log_df, changes.stream(), run)
    assert collect_rows(cells_df, "rowkey", "cell_value") == [("tie", "new")]


def test_query_with_trigger_interval_runs_until_stopped(spark, inbox, run):
    batch_events = [Event(), Event()]
    interval_run = replace(run, every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            interval_run.each_batch,
            inbox.stream(),
            lambda _, batch_id: batch_events[batch_id].set(),
        )
        try:
            for batch_processed in batch_events:
                inbox.deliver([review(1, timestamp_at())])
                assert batch_processed.wait(timeout=60)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result(timeout=60)
