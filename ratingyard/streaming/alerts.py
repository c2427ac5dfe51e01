"""Alerts on items with consecutive low ratings, from a stream ordered by ``ts``.

Per-key state would make one task sort all of a hot item's reviews. But whether a review raises an
alert depends only on the few before it, so each batch is scanned in parallel together with the
open runs carried over from the previous batch.

Reviews with the same timestamp are ordered by ID, and the next batch may contain more of them. An
alert is therefore appended only once the stream has advanced past its timestamp; until then it is
pending in the open runs. At the end of the input, ``append_waiting_alerts`` flushes pending alerts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_micros, when

from ratingyard.functions.ratings import has_valid_rating, is_low_rating
from ratingyard.operators.ordered import add_window_columns
from ratingyard.operators.rows import filter_not_null
from ratingyard.sources.replay import TableReplay
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import cached, stashed
from ratingyard.streaming.run import StreamRun, create_stream_run

_REVIEW_SCHEMA = "review_id bigint, item string, ts timestamp, is_low boolean"
_OPEN_RUN_SCHEMA = f"{_REVIEW_SCHEMA}, run_start_ts timestamp"
_ALERT_SCHEMA = (
    "review_id bigint, item string, run_start_ts timestamp, alert_ts timestamp"
)


def raise_low_rating_alerts(
    reviews: DataFrame, run: StreamRun, run_length: int = 3
) -> DataFrame:
    """Append one row to ``alerts`` for each run of ``run_length`` or more low ratings of an item.

    Returns the stored alerts. Reviews older than the latest timestamp of the previous batches are
    duplicates or late arrivals, and are written to ``out_of_order``.
    """
    alerts = run.batch_table("alerts", _ALERT_SCHEMA)
    out_of_order = run.batch_table("out_of_order", _REVIEW_SCHEMA)
    open_runs = run.batch_table("open_runs", _OPEN_RUN_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = open_runs.read_batch(batch_id - 1).drop("run_start_ts")
        was_finalized = _is_before_latest_ts(previous_state)
        with cached(batch):
            out_of_order.append(batch_id, batch.filter(was_finalized))
            combined = previous_state.unionByName(batch.filter(~was_finalized))
            with stashed(_scan_runs(combined, run_length)) as scanned:
                candidates = _extract_alerts(
                    scanned.filter(col("is_settled") & ~was_finalized)
                )
                emitted = (
                    alerts.read()
                    .withColumnRenamed("alert_ts", "ts")
                    .filter(~was_finalized)
                )
                alerts.append(
                    2 * batch_id, candidates.join(emitted, "review_id", "left_anti")
                )
                open_runs.append(
                    batch_id, scanned.filter("is_open").drop("is_settled", "is_open")
                )

    valid_reviews = filter_not_null(
        reviews.filter(has_valid_rating()), "item", "ts"
    ).withColumn("is_low", is_low_rating())
    run.each_batch(
        valid_reviews.select("review_id", "item", "ts", "is_low"), process_batch
    )
    return alerts.read()


def append_waiting_alerts(run: StreamRun) -> DataFrame:
    """Flush the alerts pending at the input's final timestamp and return all stored alerts.

    The stream writes to ``alerts`` with even batch IDs and this step with odd ones. No alert is
    duplicated if the step is rerun or the stream later resumes.
    """
    alerts = run.batch_table("alerts", _ALERT_SCHEMA)
    open_runs = run.batch_table("open_runs", _OPEN_RUN_SCHEMA)
    if (batch_id := open_runs.last_batch()) >= 0:
        latest_state = open_runs.read_batch(batch_id)
        is_pending = ~_is_before_latest_ts(latest_state)
        emitted = alerts.read().withColumnRenamed("alert_ts", "ts").filter(is_pending)
        candidates = _extract_alerts(latest_state.filter(is_pending))
        alerts.append(
            2 * batch_id + 1, candidates.join(emitted, "review_id", "left_anti")
        )
    return alerts.read()


def _is_before_latest_ts(df: DataFrame) -> Column:
    max_ts_micros = df.agg(unix_micros(F.max("ts"))).first()[0]
    return lit(False) if max_ts_micros is None else unix_micros("ts") < max_ts_micros


def _scan_runs(reviews: DataFrame, run_length: int) -> DataFrame:
    """Return reviews that complete a run (``run_start_ts`` is set) or that the next batch needs."""
    is_low = col("is_low")
    is_settled = col("is_settled")

    def get_run_start_ts(window: WindowSpec) -> Column:
        n_low = count_if(is_low).over(window.rowsBetween(1 - run_length, 0))
        started_earlier = lag(is_low, run_length, False).over(window)
        first_ts = lag("ts", run_length - 1).over(window)
        return when((n_low == run_length) & ~started_earlier, first_ts)

    def is_open(window: WindowSpec) -> Column:
        lookahead = window.rowsBetween(0, run_length)
        n_settled = count_if(is_settled).over(lookahead)
        return (n_settled <= run_length) & (
            count_if(is_settled & ~is_low).over(lookahead) == 0
        )

    scanned = add_window_columns(
        reviews.distinct().withColumn("is_settled", _is_before_latest_ts(reviews)),
        ["item"],
        ["ts", "review_id"],
        nearby={"run_start_ts": get_run_start_ts, "is_open": is_open},
        reach=run_length,
        like=reviews,
    )
    return scanned.filter(col("is_open") | col("run_start_ts").isNotNull())


def _extract_alerts(scanned: DataFrame) -> DataFrame:
    return filter_not_null(scanned, "run_start_ts").select(
        "review_id", "item", "run_start_ts", col("ts").alias("alert_ts")
    )


def stream_low_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews and return one alert per run of three or more low ratings of an item."""
    reviews = load_table(spark, data_dir, "reviews").select(
        "review_id", "item", "rating", "ts"
    )
    replay = TableReplay(reviews, unix_micros("ts"))
    run = create_stream_run(spark)
    for _ in replay:
        raise_low_rating_alerts(replay.stream(), run)
    return append_waiting_alerts(run)


LOW_RATING_RUNS_SQL = """
    WITH numbered AS (
        SELECT *,
               count(*) FILTER (rating > 2) OVER (PARTITION BY item ORDER BY ts, review_id) AS nth
        FROM (SELECT DISTINCT review_id, item, ts, rating FROM reviews)
        WHERE item IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 1 AND 5
    )
    SELECT review_id, item, min(ts) OVER (PARTITION BY item, nth) AS run_start_ts, ts AS alert_ts
    FROM numbered WHERE rating <= 2
    QUALIFY row_number() OVER (PARTITION BY item, nth ORDER BY ts, review_id) = 3
"""
