"""Time-bounded stream-stream joins."""

from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
)

from ratingyard.functions.dates import (
    to_interval_string,
    to_micros,
    micros_between,
    window_start_micros,
    utc_date,
)
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.rows import filter_not_null, sum_per_key
from ratingyard.sources.replay import TableReplay
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import cached, stashed
from ratingyard.streaming.run import StreamRun, create_stream_run, replay_table


def _ntz_to_utc(col_name: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, so DST in the session time zone has no effect."""
    since_epoch = col(col_name) - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(19,6)"))


def pair_follow_ups(
    events: DataFrame,
    run: StreamRun,
    within: timedelta = timedelta(hours=1),
    lateness: timedelta | None = None,
    lanes: int = 1,
) -> DataFrame:
    """Join each view to the same user's purchases up to ``within`` later and append to ``pairs``.

    The join key includes a time bucket of that length; each view is replicated to its own bucket
    and the next. This spreads a hot user across tasks and compares each row with two buckets rather
    than the user's full history. Without ``lateness``, state is never evicted, so no pair is lost.

    If a single user's bucket can still overload a task, increase ``lanes`` to salt the join: views
    are hashed to one salt value and purchases are replicated to all of them. ``lanes`` must not
    change across restarts of a run.
    """
    within_micros = to_micros(within)

    def build_join_side(
        event_type: str, n_buckets: int, salts: Column, *columns: Column
    ) -> DataFrame:
        event_time = _ntz_to_utc("ts")
        bucket_start = window_start_micros(event_time, within)
        df = filter_not_null(
            events.filter(col("event_type") == event_type), "user_id", "ts"
        ).select(
            "user_id",
            explode(
                array(*(bucket_start + n * within_micros for n in range(n_buckets)))
            ).alias("slot"),
            explode(salts).alias("lane"),
            event_time.alias(f"{event_type}_at"),
            col("event_id").alias(f"{event_type}_id"),
            col("ts").alias(f"{event_type}_ts"),
            *columns,
        )
        return (
            df
            if lateness is None
            else df.withWatermark(f"{event_type}_at", to_interval_string(lateness))
        )

    view_at = col("view_at")
    purchase_at = col("purchase_at")
    views = build_join_side("view", 2, array(pmod(F.hash("event_id"), lit(lanes))))
    value = col("value").alias("purchase_value")
    purchases = build_join_side("purchase", 1, lit(list(range(lanes))), value)
    pairs = (
        views.join(purchases, ["user_id", "slot", "lane"])
        .filter(
            (purchase_at > view_at)
            & (purchase_at <= view_at + expr(f"INTERVAL {within_micros} MICROSECONDS"))
        )
        .select(
            "user_id",
            "view_id",
            "view_ts",
            "purchase_id",
            "purchase_ts",
            "purchase_value",
        )
    )
    return run.append_files(pairs, "pairs")


def stream_follow_up_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and join each view to the same user's purchases in the following hour."""
    events = load_table(spark, data_dir, "events").drop("props")
    return replay_table(pair_follow_ups, events, col("event_id"))


FOLLOW_UPS_SQL = """
    SELECT v.user_id, v.event_id AS view_id, v.ts AS view_ts,
           p.event_id AS purchase_id, p.ts AS purchase_ts, p.value AS purchase_value
    FROM events v
    JOIN events p ON p.user_id = v.user_id AND p.ts > v.ts AND p.ts <= v.ts + INTERVAL 1 HOUR
    WHERE v.event_type = 'view' AND p.event_type = 'purchase'
"""


def count_early_votes(
    reviews: DataFrame,
    votes: DataFrame,
    run: StreamRun,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Maintain the ``counts`` table: votes cast up to ``within`` after each timestamped review.

    Spark's stream-stream outer join emits a review without votes only after the watermark passes,
    and shuffles all of a review's votes to one task. Instead, both streams are stored in the
    ``seen`` table, and each batch counts the pairs in which the review, the vote or both are new.
    """
    events = _union_reviews_and_votes(reviews, votes)
    history_table = run.batch_table("seen", events.schema.toDDL())
    counts_table = run.merged_table(
        "counts",
        "review_id bigint, item string, ts timestamp, n_votes bigint, n_helpful bigint",
        lambda df: sum_per_key(df, ["review_id", "item", "ts"]),
        keys=["review_id"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = history_table.read_before(batch_id)
        with cached(batch), stashed(
            _union_related_history(batch, history, within)
        ) as batch_with_history:
            counts_table.update(
                batch_id, _compute_vote_deltas(batch_with_history, within)
            )
            history_table.append(batch_id, batch_with_history.filter("is_new"))

    run.each_batch(events, process_batch)
    return counts_table.read()


def _union_reviews_and_votes(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    review_events = reviews.select(
        lit(False).alias("is_vote"),
        col("review_id").alias("id"),
        "review_id",
        "ts",
        "item",
    )
    vote_events = votes.select(
        lit(True).alias("is_vote"),
        col("vote_id").alias("id"),
        "review_id",
        col("voted_at").alias("ts"),
        "helpful",
    )
    events = filter_not_null(
        review_events.unionByName(vote_events, allowMissingColumns=True), "ts"
    )
    return events.withColumn("day", unix_date(utc_date("ts")))


def _union_related_history(
    batch: DataFrame, history: DataFrame, within: timedelta
) -> DataFrame:
    """Union the batch with earlier rows it may match or duplicate; deduplicate and add ``is_new``.

    History is stored by batch, so files with dates far outside this batch's range are skipped.
    """
    min_day, max_day = batch.agg(F.min("day"), F.max("day")).first()
    margin_days = within.days + 1
    candidates = history.filter(
        col("day").between(lit(min_day) - margin_days, lit(max_day) + margin_days)
    )
    related = lookup_join(
        candidates, batch.select("review_id").distinct(), ["review_id"], "left_semi"
    )
    return (
        batch.withColumn("is_new", lit(True))
        .unionByName(related.withColumn("is_new", lit(False)))
        .groupBy(batch.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )


def _compute_vote_deltas(events: DataFrame, within: timedelta) -> DataFrame:
    reviews = events.filter(~col("is_vote")).select("review_id", "item", "ts", "is_new")
    votes = events.filter("is_vote").select(
        "review_id",
        "id",
        "helpful",
        col("ts").alias("voted_at"),
        col("is_new").alias("fresh"),
    )
    is_in_window = micros_between("ts", "voted_at").between(0, to_micros(within))
    new_pairs = lookup_join(votes, reviews, ["review_id"]).filter(
        is_in_window & (col("is_new") | col("fresh"))
    )
    return (
        reviews.filter("is_new")
        .unionByName(new_pairs, allowMissingColumns=True)
        .select(
            "review_id",
            "item",
            "ts",
            col("id").isNotNull().cast("bigint").alias("n_votes"),
            col("helpful").eqNullSafe(True).cast("bigint").alias("n_helpful"),
        )
    )


def stream_first_day_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review and vote streams and count each review's votes in its first 24 hours."""
    reviews = load_table(spark, data_dir, "reviews").select(
        "review_id", "item", "ts", "arrived_at"
    )
    review_replay = TableReplay(reviews, unix_micros("arrived_at"))
    vote_replay = TableReplay(
        load_table(spark, data_dir, "review_votes"), col("vote_id")
    )
    run = create_stream_run(spark)
    for _ in zip_longest(review_replay, vote_replay):
        counts = count_early_votes(review_replay.stream(), vote_replay.stream(), run)
    return counts


FIRST_DAY_VOTES_SQL = """
    SELECT r.review_id, item, ts, count(vote_id) AS n_votes, count(*) FILTER (helpful) AS n_helpful
    FROM (SELECT DISTINCT review_id, item, ts FROM reviews WHERE ts IS NOT NULL) AS r
    LEFT JOIN (SELECT DISTINCT * FROM review_votes) AS v
           ON v.review_id = r.review_id AND voted_at BETWEEN ts AND ts + INTERVAL 24 HOURS
    GROUP BY ALL
"""
