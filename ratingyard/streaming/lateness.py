"""Per-row late data detection that is independent of micro-batch boundaries.

A watermark advances only between batches and drops rows silently. Here each row is compared with
the maximum event time of earlier arrivals, and late rows are written to a side output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    unix_micros,
    when,
)

from ratingyard.functions.dates import to_micros, micros_between, utc_date
from ratingyard.functions.ratings import stars
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import running_max, add_window_columns
from ratingyard.operators.ratings import mean_from_totals
from ratingyard.operators.rows import filter_not_null, sum_per_key
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import cached, stashed
from ratingyard.streaming.run import StreamRun, replay_table

_TIMESTAMP_COLUMNS = ["arrived_at", "ts"]


def find_late_arrivals(times: DataFrame, allowance: timedelta) -> DataFrame:
    """Return the distinct (``arrived_at``, ``ts``) pairs of late rows.

    A row is late if its ``ts`` lags that of an earlier arrival by more than ``allowance``. Ties in
    arrival time are ordered by ``ts``, so simultaneous arrivals cannot make each other late.
    """
    running_aggs = {"newest": running_max(col("ts"))}
    with_max_ts = add_window_columns(
        times.distinct(), [], _TIMESTAMP_COLUMNS, running=running_aggs, like=times
    )
    return with_max_ts.filter(
        micros_between("ts", "newest") > to_micros(allowance)
    ).select(_TIMESTAMP_COLUMNS)


def _get_high_water_marks(times: DataFrame) -> DataFrame:
    """Return the two arrival times with the highest ``ts``, the only state later batches need.

    The second is needed for rows in a later batch that have the same ``arrived_at`` as the first.
    """
    return (
        times.groupBy("arrived_at")
        .agg(F.max("ts").alias("ts"))
        .orderBy(desc("ts"))
        .limit(2)
    )


def _aggregate_by_lateness(flagged: DataFrame) -> DataFrame:
    is_late = col("is_late").isNotNull()
    on_time_rating = when(~is_late, stars())
    return flagged.groupBy(utc_date("ts").alias("review_day"), "category").agg(
        count_if(~is_late).alias("n_kept"),
        count_if(is_late).alias("n_late"),
        count(on_time_rating).alias("n_ratings"),
        F.sum(on_time_rating).alias("rating_sum"),
    )


def split_late_reviews(
    reviews: DataFrame, run: StreamRun, allowance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Route late rows to ``late`` and count on-time and late rows in ``totals``.

    The stream must be in arrival order.
    """
    keys = ["review_day", "category"]
    high_water_table = run.merged_table(
        "high_water", "arrived_at timestamp, ts timestamp", _get_high_water_marks
    )
    late_table = run.batch_table("late", reviews.schema.toDDL())
    totals_table = run.merged_table(
        "totals",
        "review_day date, category string, n_kept bigint, n_late bigint, n_ratings bigint, "
        "rating_sum double",
        lambda df: sum_per_key(df, keys),
    )
    delay = micros_between("ts", "arrived_at")
    event_time = unix_micros("ts")
    bounds = F.min(delay).alias("least_delay"), F.max(event_time).alias("last_written")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        times = high_water_table.read(batch_id - 1).unionByName(
            batch.select(_TIMESTAMP_COLUMNS)
        )
        observation = Observation()
        with cached(batch), stashed(
            find_late_arrivals(times, allowance).observe(observation, *bounds)
        ) as late_times:
            # A row with a shorter delay than every late row is on time and can skip the join.
            may_be_late = coalesce(delay >= observation.get["least_delay"], lit(False))
            late_flags = late_times.withColumn("is_late", lit(True))
            with cached(
                lookup_join(
                    batch.filter(may_be_late), late_flags, _TIMESTAMP_COLUMNS, "left"
                )
            ) as candidates:
                late_table.append(
                    batch_id, candidates.filter("is_late").select(batch.columns)
                )
                flagged = candidates.unionByName(
                    batch.filter(~may_be_late), allowMissingColumns=True
                )
                totals_table.update(batch_id, _aggregate_by_lateness(flagged))
            # Rows older than a late row cannot be high-water marks: both the late row and the
            # arrival that made it late have a higher event time.
            is_recent = coalesce(
                event_time >= observation.get["last_written"], lit(True)
            )
            high_water_table.update(batch_id, batch.filter(is_recent))

    run.each_batch(filter_not_null(reviews, "ts"), process_batch)
    return totals_table.read().select(*keys, "n_kept", "n_late", mean_from_totals())


def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late reviews per day and category, with one hour of allowed lateness."""
    reviews = load_table(spark, data_dir, "reviews")
    return replay_table(split_late_reviews, reviews, unix_micros("arrived_at"))


LATE_SPLIT_SQL = """
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS review_day, category,
           count(*) FILTER (NOT is_late) AS n_kept, count(*) FILTER (is_late) AS n_late,
           avg(rating) FILTER (NOT is_late AND rating BETWEEN 1 AND 5) AS avg_rating
    FROM (
        SELECT *, coalesce(ts + INTERVAL 1 HOUR < max(ts) OVER earlier, false) AS is_late
        FROM reviews WHERE ts IS NOT NULL
        WINDOW earlier AS (ORDER BY epoch_us(arrived_at)
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY ALL
"""
