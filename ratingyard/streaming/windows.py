"""Streaming event-time aggregations of ratings over tumbling, sliding and session windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from ratingyard.functions.dates import to_interval_string, shift_timestamp
from ratingyard.operators.ratings import mean_from_totals, compute_mean_rating
from ratingyard.operators.rows import filter_not_null, get_latest_per_key
from ratingyard.operators.sessions import (
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from ratingyard.sources.tables import load_table
from ratingyard.streaming.run import StreamRun, replay_table

_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, category string, avg_rating double, "
    "n_ratings bigint"
)
_ALL_HISTORY = timedelta(days=2_000 * 366)


def compute_windowed_means(
    reviews: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Compute the mean rating per category and ``ts`` window for batch or streaming input."""
    window = F.window("ts", to_interval_string(length), to_interval_string(slide))
    return compute_mean_rating(reviews, [window, "category"]).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "category",
        "avg_rating",
        "n_ratings",
    )


def keep_window_means(
    reviews: DataFrame, run: StreamRun, length: timedelta = timedelta(days=1)
) -> DataFrame:
    """Maintain the ``means`` table by upserting one row per tumbling window and category.

    There is no watermark, so a late row still updates its window. State holds one aggregate per
    output row, so it grows with the time range rather than the number of reviews.
    """
    means_table = run.merged_table(
        "means",
        f"{_WINDOW_SCHEMA}, batch_no bigint",
        lambda df: get_latest_per_key(df, ["window_start", "category"], ["batch_no"]),
    )

    def process_batch(updated_means: DataFrame, batch_id: int) -> None:
        means_table.update(
            batch_id, updated_means.withColumn("batch_no", lit(batch_id))
        )

    run.each_batch(
        compute_windowed_means(reviews, length, length), process_batch, mode="update"
    )
    return means_table.read().drop("batch_no")


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews in arrival order and return the mean rating per category and UTC day."""
    reviews = load_table(spark, data_dir, "reviews")
    ratings = reviews.select("category", "rating", "ts", "arrived_at")
    return replay_table(keep_window_means, ratings, unix_micros("arrived_at"))


DAILY_MEANS_SQL = """
    SELECT time_bucket(INTERVAL 1 DAY, ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
           window_start + INTERVAL 24 HOURS AS window_end,
           category, avg(rating) AS avg_rating, count(rating) AS n_ratings
    FROM reviews WHERE ts IS NOT NULL GROUP BY ALL
"""


def append_closed_windows(
    reviews: DataFrame,
    run: StreamRun,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=12),
    lateness: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Append each window's means to ``windows`` once event time is ``lateness`` past its end."""
    # The watermark starts at the Unix epoch and would drop older rows, so shift timestamps
    # forward. Shifting by a multiple of the slide keeps the windows aligned.
    shift = _ALL_HISTORY // slide * slide
    shifted = reviews.withColumn("ts", shift_timestamp("ts", shift)).withWatermark(
        "ts", to_interval_string(lateness)
    )
    means = compute_windowed_means(shifted, length, slide).withColumns(
        {
            col_name: shift_timestamp(col_name, -shift)
            for col_name in ("window_start", "window_end")
        }
    )
    return run.append_files(means, "windows")


def stream_sliding_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per category over closed one-day windows that slide by 12 hours."""
    reviews = load_table(spark, data_dir, "reviews").select("category", "rating", "ts")
    return replay_table(append_closed_windows, reviews, unix_micros("ts"))


SLIDING_MEANS_SQL = """
    SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end,
           category, avg(rating) AS avg_rating, count(rating) AS n_ratings
    FROM (
        SELECT *, unnest([half_day, half_day - INTERVAL 12 HOURS]) AS window_start
        FROM (
            SELECT *, time_bucket(INTERVAL 12 HOURS, ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
                      AS half_day
            FROM reviews
        )
    )
    WHERE window_start + INTERVAL 25 HOURS <= (SELECT max(ts) FROM reviews)
    GROUP BY ALL
"""


def keep_sessions(
    reviews: DataFrame, run: StreamRun, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Maintain the ``sessions`` table: reviewer sessions split on inactivity longer than ``gap``.

    Spark's streaming session windows either wait for the watermark or are all re-emitted in every
    batch. Here each batch's partial sessions are merged into the stored ones, so open sessions are
    visible and an arbitrarily late row can still merge two sessions.
    """
    sessions_table = run.merged_table(
        "sessions", SESSION_SCHEMA, merge_sessions, keys=["reviewer"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sessions_table.update(batch_id, build_partial_sessions(batch, gap))

    run.each_batch(
        filter_not_null(reviews, "reviewer", "ts").select("reviewer", "rating", "ts"),
        process_batch,
    )
    return sessions_table.read().select(
        "reviewer", "session_start", "session_end", "n_rows", mean_from_totals()
    )


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reviews per reviewer with a 30-minute inactivity gap, regardless of arrival order."""
    reviews = load_table(spark, data_dir, "reviews")
    ratings = reviews.select("reviewer", "rating", "ts", "arrived_at")
    return replay_table(keep_sessions, ratings, unix_micros("arrived_at"))


SESSIONS_SQL = """
    WITH marked AS (
        SELECT reviewer, rating, ts,
               epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY reviewer ORDER BY ts)
                   > 1800000000 AS after_pause
        FROM reviews WHERE reviewer IS NOT NULL AND ts IS NOT NULL
    )
    SELECT reviewer, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTES AS session_end,
           count(*) AS n_rows, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY reviewer ORDER BY ts) AS nth
        FROM marked
    )
    GROUP BY reviewer, nth
"""
