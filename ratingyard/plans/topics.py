"""Batch jobs on topics: publishing, profiling, offset slicing, retention and unbatching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from ratingyard.operators import message_log
from ratingyard.operators.json_objects import (
    json_integer,
    json_number,
    with_json_fields,
)
from ratingyard.operators.records import (
    PARSED_RECORDS_SQL,
    RECORD_FIELDS,
    TOPIC_RECORDS_SQL,
    dead_letters,
    decode_messages,
    is_valid,
    encode_json_value,
)
from ratingyard.operators.rows import (
    filter_not_null,
    get_latest_per_key,
    repartition_small_input,
)
from ratingyard.session import overriding
from ratingyard.sources.stored import write_by_route, write_table
from ratingyard.sources.tables import load_table, load_topic
from ratingyard.sources.topics import (
    RETENTION_BYTES,
    RETENTION_HOURS,
    OffsetRange,
    Topic,
)
from ratingyard.sources.workspace import new_temp_path


def publish_rows(
    rows: DataFrame, topic: Topic, delivery: str, key: str = "item"
) -> None:
    """Publish each row as a JSON message, keyed by the string value of column ``key``.

    ``delivery`` is an idempotency key for these rows; a folder topic accepts each key only once.
    """
    msg_key = col(key).cast("string").cast("binary").alias("msg_key")
    topic.publish(
        rows.select(msg_key, encode_json_value(rows.columns).alias("msg_value")),
        delivery,
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review messages that cannot be decoded, with the reason and raw bytes for replay."""
    return dead_letters(
        decode_messages(repartition_small_input(load_topic(spark, data_dir, "reviews")))
    )


DEAD_LETTERS_SQL = f"""
    SELECT partition_no, msg_offset,
           CASE WHEN msg_value IS NULL THEN 'null_value' WHEN line IS NULL THEN 'not_utf8'
                WHEN status = 'blank' THEN 'malformed' ELSE status END AS reason,
           msg_key, msg_value, msg_ts
    FROM ({TOPIC_RECORDS_SQL}) WHERE status <> 'valid'
"""


def read_claimed(topic: Topic, ranges: DataFrame) -> DataFrame:
    """Apply ``slice_offsets`` to a topic, reading only within the outer bounds of ``ranges``."""
    bounds = message_log.get_bounding_ranges(ranges).get(topic.name, [])
    return message_log.slice_offsets(topic.read(ranges.sparkSession, bounds), ranges)


def read_replay(topic: Topic, starts: DataFrame) -> DataFrame:
    """Read a topic from the per-partition start offsets returned by ``replay_offsets``."""
    offsets = filter_not_null(starts.filter(col("topic") == topic.name), "start_offset")
    ranges = [
        OffsetRange(*row)
        for row in offsets.select("partition_no", "start_offset").collect()
    ]
    return topic.read(starts.sparkSession, ranges)


def topic_offset_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages in each consumer's claimed offset ranges, for backfills and replays."""
    sliced = message_log.slice_offsets(
        load_table(spark, data_dir, "topic_messages"),
        load_table(spark, data_dir, "offset_ranges"),
    )
    return sliced.select(
        "consumer",
        "topic",
        "partition_no",
        "msg_offset",
        "msg_key",
        "msg_value",
        "msg_ts",
    )


CLAIMED_MESSAGES_SQL = """
    SELECT DISTINCT consumer, topic, partition_no, msg_offset, msg_key, msg_value, msg_ts
    FROM topic_messages JOIN offset_ranges USING (topic, partition_no)
    WHERE (lo_offset IS NULL OR msg_offset >= lo_offset)
      AND (hi_offset IS NULL OR msg_offset < hi_offset)
"""


def apply_retention(
    messages: DataFrame,
    output_dir: str,
    hours: int = RETENTION_HOURS,
    max_bytes: int = RETENTION_BYTES,
) -> DataFrame:
    """Write the messages within the retention limits, unchanged, to a new log."""
    return write_table(
        message_log.retain_recent(messages, hours, max_bytes), output_dir
    )


def topic_retain_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages within a week of the latest message and 1 GiB of their partition's end."""
    messages = load_table(spark, data_dir, "topic_messages")
    retained = apply_retention(messages, new_temp_path(spark, "retained"))
    return retained.select(
        "topic", "partition_no", "msg_offset", "msg_ts", "tail_bytes"
    )


RETAINED_MESSAGES_SQL = f"""
    SELECT topic, partition_no, msg_offset, msg_ts,
           CAST(sum(coalesce(octet_length(msg_value), 0)) OVER (
               PARTITION BY topic, partition_no ORDER BY msg_offset DESC) AS BIGINT) AS tail_bytes
    FROM topic_messages
    QUALIFY tail_bytes <= {RETENTION_BYTES}
        AND msg_ts > max(msg_ts) OVER () - INTERVAL {RETENTION_HOURS} HOURS
"""


def topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, offset range, gaps, bytes and time range per topic partition."""
    return message_log.profile_partitions(load_table(spark, data_dir, "topic_messages"))


PARTITION_PROFILES_SQL = """
    SELECT topic, partition_no, count(*) AS n_messages,
           min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
           max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing,
           count(*) FILTER (step > 1) AS n_gaps,
           CAST(sum(size) AS BIGINT) AS value_bytes, max(size) AS max_value_bytes,
           count(*) FILTER (msg_value IS NULL) AS n_null_values,
           min(msg_ts) AS min_ts, max(msg_ts) AS max_ts
    FROM (
        SELECT *, coalesce(octet_length(msg_value), 0) AS size,
               msg_offset - lag(msg_offset) OVER (
                   PARTITION BY topic, partition_no ORDER BY msg_offset) AS step
        FROM topic_messages
    )
    GROUP BY topic, partition_no
"""


def topic_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent keys in each partition, to diagnose partition skew."""
    return message_log.get_top_keys(load_table(spark, data_dir, "topic_messages"), 5)


TOP_KEYS_SQL = """
    SELECT topic, partition_no,
           CAST(row_number() OVER (PARTITION BY topic, partition_no
                                   ORDER BY n_messages DESC, msg_key) AS INTEGER) AS key_rank,
           msg_key, n_messages, value_bytes, partition_share
    FROM (
        SELECT topic, partition_no, msg_key, count(*) AS n_messages,
               CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
               count(*) / sum(count(*)) OVER (PARTITION BY topic, partition_no) AS partition_share
        FROM topic_messages GROUP BY topic, partition_no, msg_key
    )
    WHERE msg_key IS NOT NULL QUALIFY key_rank <= 5
"""


def topic_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, bytes and maximum offset gap of duplicate messages per partition."""
    return message_log.count_duplicate_messages(
        load_table(spark, data_dir, "topic_messages")
    )


DUPLICATE_MESSAGE_COUNTS_SQL = """
    SELECT topic, partition_no, count(*) AS n_messages, count(*) FILTER (gap > 0) AS n_redelivered,
           CAST(coalesce(sum(octet_length(msg_value)) FILTER (gap > 0), 0) AS BIGINT)
               AS redelivered_bytes,
           max(gap) AS max_offset_gap
    FROM (
        SELECT *, msg_offset - min(msg_offset) OVER (
                      PARTITION BY topic, partition_no, msg_key, msg_value) AS gap
        FROM topic_messages
    )
    GROUP BY topic, partition_no
"""


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's lag per partition, in messages and bytes."""
    return message_log.consumer_lag(
        load_table(spark, data_dir, "topic_messages"),
        load_table(spark, data_dir, "offset_ranges"),
    )


CONSUMER_LAG_SQL = """
    SELECT consumer, p.topic, p.partition_no, next_offset, count(msg_offset) AS n_unread,
           CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS unread_bytes,
           min(msg_ts) AS oldest_unread_ts
    FROM (
        SELECT consumer, topic, partition_no, max(hi_offset) AS next_offset
        FROM offset_ranges GROUP BY ALL
    ) p
    LEFT JOIN topic_messages m
           ON m.topic = p.topic AND m.partition_no = p.partition_no
          AND (next_offset IS NULL OR msg_offset >= next_offset)
    GROUP BY ALL
"""


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the catalog topic to the latest message per item, dropping tombstoned items."""
    latest = message_log.compact_messages(load_topic(spark, data_dir, "catalog"))
    return latest.select("partition_no", "msg_offset", "msg_key", "msg_value", "msg_ts")


LATEST_CATALOG_MESSAGES_SQL = """
    SELECT partition_no, msg_offset, msg_key, msg_value, msg_ts
    FROM topic_messages WHERE topic = 'catalog' AND msg_key IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY partition_no, msg_key)
        AND msg_value IS NOT NULL
"""


def get_current_offers(products: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each product's ``listed_price`` with the price and stock in its latest catalog message.

    ``offer_status`` is ``offered``, ``withdrawn``, ``unreadable``, or ``unannounced`` if there is
    no message. A valid offer has a JSON number as its price and an optional integer as its stock.
    Offsets are not comparable across partitions, so the producer timestamp determines the latest
    message for an item that changed partitions.
    """
    keyed = filter_not_null(messages, "msg_key")
    latest_per_partition = get_latest_per_key(
        keyed, ["partition_no", "msg_key"], ["msg_offset"]
    )
    latest = get_latest_per_key(
        latest_per_partition, ["msg_key"], ["msg_ts", "partition_no"]
    )
    parsed = with_json_fields(
        latest, "sent", col("msg_value").cast("string"), ["price", "stock"]
    )
    price = json_number(col("sent.price"), "decimal(10,2)").alias("price")
    stock = json_integer(col("sent.stock")).try_cast("int").alias("stock")
    is_valid_offer = price.isNotNull() & (
        stock.isNotNull() | col("sent.stock").isNull()
    )
    offers = parsed.withColumn("offer", when(is_valid_offer, struct(price, stock)))
    status = (
        when(col("msg_key").isNull(), "unannounced")
        .when(col("msg_value").isNull(), "withdrawn")
        .when(col("offer").isNull(), "unreadable")
        .otherwise("offered")
    )
    return (
        products.select("item", col("price").alias("listed_price"))
        .distinct()
        .join(offers, col("item").cast("binary") == col("msg_key"), "left")
        .select(
            "item",
            "listed_price",
            status.alias("offer_status"),
            "offer.price",
            "offer.stock",
        )
    )


def catalog_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the product snapshot with the latest prices and stock from the catalog topic."""
    return get_current_offers(
        load_table(spark, data_dir, "products"), load_topic(spark, data_dir, "catalog")
    )


CURRENT_OFFERS_SQL = """
    WITH last_in_partition AS (
        SELECT *, try(decode(msg_value)) AS line FROM topic_messages WHERE topic = 'catalog'
        QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY partition_no, msg_key)
    ),
    offers AS (
        SELECT *, CASE WHEN json_valid(line) THEN line END AS doc,
               CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN TRY_CAST(doc ->> 'price' AS DECIMAL(10, 2)) END AS new_price,
               CASE WHEN json_type(doc, 'stock') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> 'stock' AS INTEGER) END AS new_stock,
               json_type(doc) = 'OBJECT'
                   AND new_price IS NOT NULL
                   AND (new_stock IS NULL) = ((doc ->> 'stock') IS NULL) AS is_readable
        FROM last_in_partition
        QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_ts DESC, partition_no DESC) = 1
    )
    SELECT item, listed_price,
           CASE WHEN msg_key IS NULL THEN 'unannounced' WHEN msg_value IS NULL THEN 'withdrawn'
                WHEN is_readable THEN 'offered' ELSE 'unreadable' END AS offer_status,
           CASE WHEN is_readable THEN new_price END AS price,
           CASE WHEN is_readable THEN new_stock END AS stock
    FROM (SELECT DISTINCT item, price AS listed_price FROM products)
    LEFT JOIN offers ON encode(item) = msg_key
"""


def topic_replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start offsets a consumer needs to replay the last 24 hours of the log."""
    messages = load_table(spark, data_dir, "topic_messages")
    return message_log.replay_offsets(messages, timedelta(hours=24))


REPLAY_OFFSETS_SQL = """
    WITH marked AS (
        SELECT *, msg_ts >= max(msg_ts) OVER () - INTERVAL 24 HOURS AS is_recent
        FROM topic_messages
    )
    SELECT topic, partition_no, start_offset,
           count(*) FILTER (msg_offset >= start_offset) AS n_replayed,
           count(*) FILTER (msg_offset >= start_offset AND NOT is_recent) AS n_older
    FROM (
        SELECT *, min(CASE WHEN is_recent THEN msg_offset END) OVER (
                      PARTITION BY topic, partition_no) AS start_offset
        FROM marked
    )
    GROUP BY topic, partition_no, start_offset
"""


def unbatch_reviews(
    messages: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records from batched messages to ``reviews`` and the rest to ``dead_letters``."""
    records = message_log.explode_records(messages).filter(col("status") != "blank")
    route = when(is_valid(), "reviews").otherwise("dead_letters")
    # The vectorized Parquet reader would load thousands of these large messages into one buffer.
    reader_conf = {"spark.sql.parquet.enableVectorizedReader": "false"}
    with overriding(messages.sparkSession, reader_conf):
        reviews, rejected = write_by_route(
            records, route, ["reviews", "dead_letters"], output_dir
        )
    return reviews.drop("status", "raw_value"), rejected.drop(*RECORD_FIELDS)


def topic_unbatch_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the messages in the ``review_batches`` topic into one parsed row per review."""
    messages = repartition_small_input(load_topic(spark, data_dir, "review_batches"))
    reviews, _ = unbatch_reviews(messages, new_temp_path(spark, "unbatched"))
    return reviews


EXPLODED_REVIEWS_SQL = f"""
    WITH lines AS (
        SELECT partition_no, msg_offset, unnest(pieces) AS line,
               CAST(generate_subscripts(pieces, 1) AS INTEGER) AS line_no
        FROM (
            SELECT *, string_split(try(decode(msg_value)), chr(10)) AS pieces
            FROM topic_messages WHERE topic = 'review_batches'
        )
    )
    SELECT partition_no, msg_offset, line_no, review_id, category, rating, reviewer, item, ts, text
    FROM ({PARSED_RECORDS_SQL}) WHERE status = 'valid'
"""
