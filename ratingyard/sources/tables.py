"""Schemas and readers for the standard tables, each a Parquet file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_PER_CORE = 512 * 2**20

_REVIEW_BODY_SCHEMA = "category string, rating double, reviewer string, item string, ts timestamp, text string"
RECORD_SCHEMA = f"review_id bigint, {_REVIEW_BODY_SCHEMA}"
REVIEW_SCHEMA = f"{RECORD_SCHEMA}, verified boolean, attrs string, arrived_at timestamp"
MESSAGE_SCHEMA = (
    "msg_offset bigint, topic string, partition_no int, msg_key binary, msg_value binary, "
    "msg_ts timestamp, ts_type int"
)
CELL_LOG_SCHEMA = (
    "seq_id bigint, rowkey string, family string, qualifier string, cell_version bigint, "
    "cell_value string, op string"
)

SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_lines": "line_id bigint, file_name string, line string",
    "review_votes": (
        "vote_id bigint, review_id bigint, voter string, helpful boolean, voted_at timestamp"
    ),
    "review_changes": (
        f"change_id bigint, review_id bigint, op string, changed_at timestamp, {_REVIEW_BODY_SCHEMA}"
    ),
    "reviewers": "reviewer string, display_name string, market string, joined_at timestamp",
    "products": (
        "item string, title string, brand string, node_id bigint, price decimal(10,2), "
        "also_bought array<string>"
    ),
    "category_nodes": "node_id bigint, parent_id bigint, node_name string",
    "topic_messages": MESSAGE_SCHEMA,
    "offset_ranges": (
        "range_id bigint, consumer string, topic string, partition_no int, lo_offset bigint, "
        "hi_offset bigint"
    ),
    "cell_log": CELL_LOG_SCHEMA,
    "cell_changes": f"{CELL_LOG_SCHEMA}, batch_no int",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet with a standard table's schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a standard table from the data directory."""
    return read_with_table_schema(
        spark, get_table_path(data_dir, table_name), table_name
    )


def load_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Load the stored messages of one topic."""
    messages = load_table(spark, data_dir, "topic_messages")
    return messages.filter(messages["topic"] == topic)


def get_backlog_batch_bytes(spark: SparkSession) -> int:
    """Return a backlog batch size, in bytes, that keeps all cores busy and can still be cached."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def get_file_stream_options(batch_bytes: int | None = None) -> dict[str, str]:
    """Return options to stream a directory recursively, in batches of about ``batch_bytes``."""
    # By default Spark skips a file whose modification time is a week behind the newest it has seen.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    return options | ({"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {})


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .options(**get_file_stream_options(batch_bytes))
        .parquet(path)
    )
