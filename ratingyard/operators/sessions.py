"""Sessionization using partial sessions that can be merged in any order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_interval, session_window

from ratingyard.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    shift_timestamp,
    window_start_micros,
)
from ratingyard.functions.ratings import stars
from ratingyard.operators.ratings import sum_totals_exprs

SESSION_SCHEMA = (
    "reviewer string, session_start timestamp, session_end timestamp, n_rows bigint, "
    "n_ratings bigint, rating_sum double"
)


def build_partial_sessions(reviews: DataFrame, gap: timedelta) -> DataFrame:
    """Build one partial session per reviewer and non-empty tumbling window of length ``gap``.

    A reviewer's rows in one window always share a session, so they are aggregated before the
    shuffle. This limits skew: even the most active reviewer has at most one output row per window.
    """
    return (
        reviews.groupBy("reviewer", window_start_micros("ts", gap).alias("slot"))
        .agg(
            F.min("ts").alias("session_start"),
            shift_timestamp(F.max("ts"), gap).alias("session_end"),
            count("*").alias("n_rows"),
            count(stars()).alias("n_ratings"),
            F.sum(stars()).alias("rating_sum"),
        )
        .drop("slot")
    )


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each reviewer's overlapping or adjacent sessions, whether partial or complete."""
    duration_micros = micros_between("session_start", "session_end").cast(
        "decimal(19,0)"
    )
    duration = make_interval(
        secs=(duration_micros / MICROS_PER_SECOND).cast("decimal(18,6)")
    )
    return (
        pieces.groupBy("reviewer", session_window("session_start", duration))
        .agg(F.sum("n_rows").alias("n_rows"), *sum_totals_exprs())
        .select(
            "reviewer",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "n_rows",
            "n_ratings",
            "rating_sum",
        )
    )
