"""Review topic consumers that store reviews, update category means and publish enriched records."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, when

from ratingyard.functions.dates import JSON_TIME_FORMAT, utc_date
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.json_objects import UNLIMITED_STRING_OPTIONS
from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.ratings import mean_from_totals, compute_rating_totals
from ratingyard.operators.records import (
    DEAD_LETTER_SCHEMA,
    RECORD_FIELDS,
    TOPIC_RECORDS_SQL,
    dead_letters,
    decode_messages,
    is_valid,
    encode_json_value,
)
from ratingyard.operators.rows import repartition_small_input, sum_per_key
from ratingyard.sources.replay import TableReplay
from ratingyard.sources.tables import RECORD_SCHEMA, load_table, load_topic
from ratingyard.sources.topics import FolderTopic, Topic
from ratingyard.sources.workspace import cached, new_temp_path
from ratingyard.streaming.run import StreamRun, create_stream_run

ENRICHED_SCHEMA = (
    f"source_partition int, source_offset bigint, {RECORD_SCHEMA}, title string, brand string, "
    "price decimal(10,2)"
)


def consume_topic(
    topic: Topic,
    run: StreamRun,
    handler: Callable[[DataFrame, int], None],
    fields: Sequence[str] = RECORD_FIELDS,
    required: Sequence[str] = (),
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    """Call ``handler`` on each batch's valid records and write the rest to ``dead_letters``.

    A record missing a ``required`` field is dead-lettered as ``incomplete``. Each message is
    fetched and decoded once, and only the requested ``fields`` of a valid payload are retained.
    """
    dead_letter_table = run.batch_table("dead_letters", DEAD_LETTER_SCHEMA)
    status = col("status")
    for name in required:
        status = when(is_valid() & col(name).isNull(), "incomplete").otherwise(status)
    decoded = decode_messages(topic.stream(run.spark), layout).withColumn(
        "status", status
    )
    invalid_payload = when(~is_valid(), col("msg_value")).alias("msg_value")
    projected = decoded.select(
        "partition_no",
        "msg_offset",
        "msg_key",
        "msg_ts",
        "status",
        invalid_payload,
        *fields,
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            dead_letter_table.append(batch_id, dead_letters(batch))
            handler(batch.filter(is_valid()).drop("status", "msg_value"), batch_id)

    run.each_batch(projected, route_batch)


def replay_review_topic(
    spark: SparkSession, data_dir: str, job: Callable[[Topic, StreamRun], DataFrame]
) -> DataFrame:
    """Replay stored review messages in offset order, restarting the consumer per input batch."""
    replay = TableReplay(
        repartition_small_input(load_topic(spark, data_dir, "reviews")),
        col("msg_offset"),
    )
    topic = FolderTopic("reviews", replay.inbox)
    run = create_stream_run(spark)
    for _ in replay:
        result = job(topic, run)
    return result


def store_reviews(
    topic: Topic, run: StreamRun, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Append every valid message exactly once to ``reviews``, partitioned by ``msg_day``."""
    columns = ["partition_no", "msg_offset", "msg_day", *RECORD_FIELDS]
    schema = f"partition_no int, msg_offset bigint, {RECORD_SCHEMA}, msg_day date"
    table = run.batch_table("reviews", schema, ["msg_day"])

    def write_batch(records: DataFrame, batch_id: int) -> None:
        table.append(
            batch_id, records.withColumn("msg_day", utc_date("msg_ts")).select(columns)
        )

    consume_topic(topic, run, write_batch, layout=layout)
    return table.read().select(columns)


def review_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire review topic and return the resulting day-partitioned table."""
    return replay_review_topic(spark, data_dir, store_reviews)


CONSUMED_REVIEWS_SQL = f"""
    SELECT partition_no, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS msg_day,
           review_id, category, rating, reviewer, item, ts, text
    FROM ({TOPIC_RECORDS_SQL}) WHERE status = 'valid'
"""


def keep_category_means(
    topic: Topic, run: StreamRun, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Maintain each category's running mean rating in the ``means`` table.

    The stored totals are the job's only state: each batch is merged into them as a new version.
    """

    def merge_totals(df: DataFrame) -> DataFrame:
        return sum_per_key(df.drop("avg_rating"), ["category"]).select(
            "*", mean_from_totals()
        )

    means = run.merged_table(
        "means",
        "category string, avg_rating double, n_ratings bigint, rating_sum double",
        merge_totals,
    )

    def update_means(records: DataFrame, batch_id: int) -> None:
        means.update(
            batch_id,
            compute_rating_totals(records, ["category"]).select(
                "*", mean_from_totals()
            ),
        )

    consume_topic(
        topic, run, update_means, fields=["category", "rating"], layout=layout
    )
    return means.read().drop("rating_sum")


def topic_category_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review topic and return each category's mean rating."""
    return replay_review_topic(spark, data_dir, keep_category_means)


TOPIC_CATEGORY_MEANS_SQL = f"""
    SELECT category, avg(rating) AS avg_rating, count(rating) AS n_ratings
    FROM ({TOPIC_RECORDS_SQL}) WHERE status = 'valid' GROUP BY category
"""


def relay_enriched(
    source: Topic,
    products: DataFrame,
    target: Topic,
    run: StreamRun,
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    """Republish valid messages with source partition and offset, and item title, brand and price."""
    product_details = products.select("item", "title", "brand", "price")
    value = encode_json_value(
        [
            col("partition_no").alias("source_partition"),
            col("msg_offset").alias("source_offset"),
            *RECORD_FIELDS,
            *product_details.columns[1:],
        ]
    )

    def enrich_and_publish(records: DataFrame, batch_id: int) -> None:
        # A batch references few of the catalog's items, so semi-join first to shuffle only those.
        batch_products = product_details.join(
            records.select("item").distinct(), "item", "left_semi"
        ).distinct()
        enriched = lookup_join(records, batch_products, ["item"], "left")
        messages = enriched.select("msg_key", value.alias("msg_value"))
        target.publish(messages, delivery=f"{run.progress_dir}#{batch_id}")

    consume_topic(source, run, enrich_and_publish, layout=layout)


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Decode messages published by ``relay_enriched`` into their key and typed columns.

    A malformed value fails the job, since it means another producer is writing to the topic.
    """
    options = JSON_TIME_FORMAT | UNLIMITED_STRING_OPTIONS | {"mode": "FAILFAST"}
    value = from_json(col("msg_value").cast("string"), ENRICHED_SCHEMA, options)
    decoded = messages.select("msg_key", inline(array(value)))
    _, source_partition, source_offset, *payload_columns = decoded.columns
    return decoded.select(source_partition, source_offset, "msg_key", *payload_columns)


def topic_enrich_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the entire review topic into ``reviews_enriched`` and return the decoded messages."""
    products = load_table(spark, data_dir, "products")
    target = FolderTopic("reviews_enriched", new_temp_path(spark, "topic"))

    def run_enrichment(source: Topic, run: StreamRun) -> DataFrame:
        relay_enriched(source, products, target, run)
        return target.read(spark)

    return decode_enriched(replay_review_topic(spark, data_dir, run_enrichment))


ENRICHED_REVIEWS_SQL = f"""
    SELECT partition_no AS source_partition, msg_offset AS source_offset, msg_key,
           review_id, category, rating, reviewer, item, ts, text, title, brand, price
    FROM ({TOPIC_RECORDS_SQL})
    LEFT JOIN (SELECT DISTINCT item, title, brand, price FROM products) USING (item)
    WHERE status = 'valid'
"""
