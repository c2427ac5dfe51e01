"""Load, restate, compact and report on the month-partitioned review table queried by SQL users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    unix_micros,
)

from ratingyard.functions.dates import month_label, utc_date, utc_midnight
from ratingyard.functions.ratings import has_valid_rating
from ratingyard.sources import catalog
from ratingyard.sources.replay import split_deliveries
from ratingyard.sources.tables import REVIEW_SCHEMA, load_table, get_table_path
from ratingyard.sources.workspace import stash

MONTH_COLUMN = "review_month"
TABLE_SCHEMA = f"{REVIEW_SCHEMA}, {MONTH_COLUMN} string"

_MONTH_SQL = "coalesce(strftime(ts AT TIME ZONE 'UTC', '%Y-%m'), 'unknown')"


def review_month() -> Column:
    """Return a review's partition value: its UTC month, or ``unknown`` if ``ts`` is null."""
    return coalesce(month_label(utc_date("ts")), lit("unknown"))


def append_reviews(reviews: DataFrame, table: str) -> None:
    """Append reviews without deduplicating, creating the table if it does not exist."""
    catalog.create_table(reviews.sparkSession, table, TABLE_SCHEMA, MONTH_COLUMN)
    catalog.append_rows(
        reviews.withColumn(MONTH_COLUMN, review_month()), table, MONTH_COLUMN
    )


def load_reviews(delivered: DataFrame, table: str) -> DataFrame:
    """Deduplicate the delivered reviews, append the new ones and validate the stored row count.

    The load is append-only and idempotent, so earlier deliveries are preserved and an interrupted
    run is safe to retry. Only the month partitions present in the delivery are read.
    """
    spark = delivered.sparkSession
    catalog.create_table(spark, table, TABLE_SCHEMA, MONTH_COLUMN)
    keys = delivered.select("review_id", review_month().alias(MONTH_COLUMN)).distinct()
    expected_counts = dict(keys.groupBy(MONTH_COLUMN).count().collect())

    def read_stored_ids() -> DataFrame:
        return (
            spark.table(table)
            .filter(col(MONTH_COLUMN).isin(list(expected_counts)))
            .select("review_id")
        )

    new_reviews = delivered.dropDuplicates(["review_id"]).join(
        read_stored_ids(), "review_id", "left_anti"
    )
    append_reviews(new_reviews, table)

    n_stored = read_stored_ids().join(keys, "review_id", "left_semi").count()
    if n_stored != sum(expected_counts.values()):
        raise catalog.RowCountMismatchError(
            f"{table} holds {n_stored} rows for {sum(expected_counts.values())} delivered reviews"
        )
    return spark.table(table)


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered reviews into a new warehouse table and return it."""
    table = f"{catalog.create_database(spark)}.reviews"
    return load_reviews(load_table(spark, data_dir, "reviews"), table)


LOADED_REVIEWS_SQL = f"SELECT DISTINCT *, {_MONTH_SQL} AS review_month FROM reviews"


def restate_months(spark: SparkSession, table: str, first_month: str) -> None:
    """Remove duplicates and reviews without a valid rating from ``first_month`` (``yyyy-MM``) on.

    Earlier months and months with no valid ratings are left unchanged. An interrupted restatement
    is recovered from its staged rows.
    """
    is_recent = (col(MONTH_COLUMN) >= first_month) & (
        col("ts") >= utc_midnight(f"{first_month}-01")
    )
    with catalog.with_unfinished_rows(spark, table) as df:
        pending_months = [
            month
            for (month,) in df.filter("is_saved")
            .select(MONTH_COLUMN)
            .distinct()
            .collect()
        ]
        to_restate = df.filter(is_recent | col(MONTH_COLUMN).isin(pending_months)).drop(
            "is_saved"
        )
        catalog.overwrite_partitions(
            to_restate.filter(has_valid_rating()).distinct(), table, MONTH_COLUMN
        )


def replace_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews, restate October 2024 onward and return row counts by month."""
    table = f"{catalog.create_database(spark)}.reviews"
    append_reviews(load_table(spark, data_dir, "reviews"), table)
    restate_months(spark, table, "2024-10")
    return (
        spark.table(table)
        .groupBy(MONTH_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("review_id").alias("n_reviews"),
            count_if(has_valid_rating()).alias("n_rated"),
        )
    )


RESTATED_MONTHS_SQL = f"""
    WITH stored AS (SELECT review_id, rating, ts, {_MONTH_SQL} AS review_month FROM reviews),
    cleaned AS (
        SELECT DISTINCT * FROM stored
        WHERE ts >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND rating BETWEEN 1 AND 5
    )
    SELECT review_month, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews,
           count(*) FILTER (rating BETWEEN 1 AND 5) AS n_rated
    FROM (
        SELECT * FROM cleaned
        UNION ALL
        SELECT * FROM stored WHERE review_month NOT IN (SELECT review_month FROM cleaned)
    )
    GROUP BY review_month
"""


def compact_reviews(
    spark: SparkSession, table: str, file_bytes: int = catalog.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files and return per-month statistics with before and after file counts."""
    sizes = catalog.get_partition_sizes(spark.table(table), MONTH_COLUMN)
    stats_before = stash(
        sizes.select(MONTH_COLUMN, col("n_files").alias("files_before"))
    )
    catalog.compact_partitions(spark, table, MONTH_COLUMN, file_bytes)
    stats_after = (
        spark.table(table)
        .select(
            MONTH_COLUMN,
            "review_id",
            octet_length("text").alias("size"),
            "_metadata.file_name",
        )
        .groupBy(MONTH_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("review_id").alias("n_reviews"),
            coalesce(F.sum("size"), lit(0)).alias("text_bytes"),
            count_distinct("file_name").alias("files_after"),
        )
    )
    return stats_after.join(stats_before, MONTH_COLUMN).select(
        MONTH_COLUMN, "n_rows", "n_reviews", "text_bytes", "files_before", "files_after"
    )


def compact_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reviews in four batches by arrival time, then compact the resulting files."""
    table = f"{catalog.create_database(spark)}.reviews"
    reviews = load_table(spark, data_dir, "reviews")
    for delivery in split_deliveries(reviews, unix_micros("arrived_at"), 4):
        append_reviews(delivery, table)
    return compact_reviews(spark, table)


# Covers every column of the compaction report except the file counts.
MONTH_CONTENTS_SQL = f"""
    SELECT {_MONTH_SQL} AS review_month, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews,
           CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS text_bytes
    FROM reviews GROUP BY ALL
"""


REGION_ORDER_TOTALS_SQL = """
    SELECT r_name AS region_name, CAST(sum(n_orders) AS BIGINT) AS n_orders,
           sum(total_price) AS total_price
    FROM (
        SELECT o_custkey, count(*) AS n_orders, sum(o_totalprice) AS total_price
        FROM orders GROUP BY o_custkey
    ) AS per_customer
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    GROUP BY r_name
"""


def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order totals per region, as an example of running user SQL and saving the result."""
    table_names = ("region", "nation", "customer", "orders")
    return catalog.store_query(
        spark,
        REGION_ORDER_TOTALS_SQL,
        {name: get_table_path(data_dir, name) for name in table_names},
        f"{catalog.create_database(spark)}.region_order_totals",
    )
