"""Jobs on raw review files: category ratings, parsing, profiling and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    octet_length,
    when,
)

from ratingyard.functions.dates import utc_year
from ratingyard.operators.json_objects import explode_json_fields
from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.ratings import compute_mean_rating
from ratingyard.operators.records import (
    FILE_RECORDS_SQL,
    RECORD_FIELDS,
    decode_messages,
    is_valid,
    encode_json_value,
)
from ratingyard.operators.rows import repartition_small_input, with_column_no_inline
from ratingyard.sources import folders
from ratingyard.sources.replay import restore_text_files
from ratingyard.sources.stored import write_by_route, write_tables
from ratingyard.sources.tables import load_table
from ratingyard.sources.text_files import (
    parse_lines,
    read_lines,
    read_part_files,
    get_rejected_lines,
    write_part_files,
)
from ratingyard.sources.topics import FolderTopic, Topic
from ratingyard.sources.workspace import cached, new_temp_path

PUBLISHED_COUNTS_SCHEMA = "category string, review_year int, n_published bigint"


def materialize_archive(spark: SparkSession, data_dir: str) -> str:
    """Materialize the ``review_lines`` table as text files and return their directory."""
    return restore_text_files(load_table(spark, data_dir, "review_lines"))


def rate_categories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write each category's mean rating as ``category<TAB>mean`` part files and read them back.

    Rejected lines go to ``_rejected`` under the output directory. Fails if the output exists. The
    files are parsed once, and category and rating are the only record fields cached.
    """
    lines = parse_lines(read_lines(spark, input_dir), layout)
    with cached(
        lines.select("file_name", "status", "raw_line", "category", "rating")
    ) as parsed:
        means = compute_mean_rating(parsed.filter(is_valid()), ["category"]).drop(
            "n_ratings"
        )
        write_part_files(means, output_dir, rejects=get_rejected_lines(parsed))
    return read_part_files(spark, output_dir, "category string, avg_rating double")


def category_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean rating per category for the file archive and read the output back."""
    return rate_categories(
        spark, materialize_archive(spark, data_dir), new_temp_path(spark, "ratings")
    )


ARCHIVE_CATEGORY_MEANS_SQL = f"""
    SELECT category, avg(rating) AS avg_rating
    FROM ({FILE_RECORDS_SQL}) WHERE status = 'valid' GROUP BY category
"""


def scan_review_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> tuple[DataFrame, DataFrame]:
    """Write the parsed ``reviews`` and the ``rejected`` lines in one pass, without a shuffle."""
    lines = parse_lines(read_lines(spark, input_dir), layout).drop("line")
    route = when(is_valid(), "reviews").otherwise("rejected")
    reviews, rejected = write_by_route(
        lines, route, ["reviews", "rejected"], output_dir
    )
    return reviews, rejected


def review_dir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the file archive as a parsed review or with its rejection reason."""
    reviews, rejected = scan_review_files(
        spark, materialize_archive(spark, data_dir), new_temp_path(spark, "scan")
    )
    return reviews.union(rejected).drop("file_name")


SCANNED_LINES_SQL = f"""
    SELECT status, review_id, category, rating, reviewer, item, ts, text,
           CASE WHEN status <> 'valid' THEN line END AS raw_line
    FROM ({FILE_RECORDS_SQL})
"""


def summarize_files(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return line counts by status, total line bytes and the valid records' time range per file."""
    statuses = ("valid", "blank", "malformed", "wrong_type")
    return (
        parse_lines(lines, layout)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(col("status") == status).alias(f"n_{status}")
                for status in statuses
            ),
            F.sum(octet_length("line")).alias("line_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def review_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archive file to identify those that need to be redelivered."""
    return summarize_files(
        repartition_small_input(load_table(spark, data_dir, "review_lines"))
    )


FILE_SUMMARIES_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'valid') AS n_valid,
           count(*) FILTER (status = 'blank') AS n_blank,
           count(*) FILTER (status = 'malformed') AS n_malformed,
           count(*) FILTER (status = 'wrong_type') AS n_wrong_type,
           CAST(sum(strlen(line)) AS BIGINT) AS line_bytes, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({FILE_RECORDS_SQL}) GROUP BY file_name
"""


def count_fields(lines: DataFrame) -> DataFrame:
    """Count the lines and files containing each top-level field, by JSON value type."""
    return (
        explode_json_fields(lines.select("file_name", "line"), col("line"))
        .groupBy("field", "kind")
        .agg(count("*").alias("n_lines"), count_distinct("file_name").alias("n_files"))
    )


def review_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the file archive to detect schema drift before a load."""
    return count_fields(
        repartition_small_input(load_table(spark, data_dir, "review_lines"))
    )


FIELD_PROFILES_SQL = """
    WITH objects AS (
        SELECT file_name, doc
        FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM review_lines)
        WHERE json_type(doc) = 'OBJECT'
    )
    SELECT entry.key AS field,
           CASE entry.type WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                           WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
                           WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
           count(*) AS n_lines, count(DISTINCT file_name) AS n_files
    FROM objects, json_each(doc) AS entry
    GROUP BY ALL
"""


def publish_review_files(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    receipt_dir: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Publish each valid record as a message keyed by item and return the published counts.

    ``receipt_dir`` holds two tables: ``rejected`` (lines that are invalid or too large for the
    topic) and ``published`` (counts by category and year). It is written last and acts as a
    completion marker: if it already exists, publishing is skipped.
    """
    if not folders.exists(spark, receipt_dir):
        lines = parse_lines(read_lines(spark, input_dir), layout)
        with cached(_lines_to_messages(lines, topic.max_message_bytes)) as encoded:
            messages = encoded.filter(is_valid())
            topic.publish(messages, delivery=receipt_dir)
            counts = messages.groupBy("category", "review_year").agg(
                count("*").alias("n_published")
            )
            write_tables(
                {"published": counts, "rejected": get_rejected_lines(encoded)},
                receipt_dir,
            )
    return spark.read.schema(PUBLISHED_COUNTS_SCHEMA).parquet(
        f"{receipt_dir}/published"
    )


def _lines_to_messages(lines: DataFrame, max_bytes: int) -> DataFrame:
    encoded = with_column_no_inline(
        lines, "msg_value", when(is_valid(), encode_json_value(RECORD_FIELDS))
    )
    status = when(length("msg_value") > max_bytes, "too_large").otherwise(col("status"))
    return encoded.withColumn("status", status).select(
        "file_name",
        "status",
        when(~is_valid(), col("line")).alias("raw_line"),
        "category",
        utc_year("ts").alias("review_year"),
        col("item").cast("binary").alias("msg_key"),
        when(is_valid(), col("msg_value")).alias("msg_value"),
    )


def review_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the file archive to the ``reviews`` topic and return the decoded messages."""
    topic = FolderTopic("reviews", new_temp_path(spark, "topic"))
    publish_review_files(
        spark,
        materialize_archive(spark, data_dir),
        topic,
        new_temp_path(spark, "receipt"),
    )
    return decode_messages(topic.read(spark)).select(
        "topic", "partition_no", col("msg_key").cast("string"), *RECORD_FIELDS
    )


# Omits ``partition_no``, which is assigned by the topic.
PUBLISHED_RECORDS_SQL = f"""
    SELECT 'reviews' AS topic, item AS msg_key,
           review_id, category, rating, reviewer, item, ts, text
    FROM ({FILE_RECORDS_SQL}) WHERE status = 'valid'
"""
