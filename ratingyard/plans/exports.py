"""Review table exports for downstream systems that consume CSV or sorted files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lpad, spark_partition_id

from ratingyard.functions.numbers import integer_divide
from ratingyard.operators.ordered import add_global_row_index
from ratingyard.operators.records import RECORD_FIELDS
from ratingyard.operators.rows import repartition_small_input, deduplicate_reviews
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import RECORD_SCHEMA, load_table
from ratingyard.sources.text_files import read_csv, write_csv
from ratingyard.sources.workspace import new_temp_path

FILES_PER_FOLDER = 10_000


def export_csv(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write the seven record fields as CSV files in a new folder and read them back."""
    write_csv(reviews.select(*RECORD_FIELDS), output_dir)
    return read_csv(reviews.sparkSession, output_dir, RECORD_SCHEMA)


def review_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reviews to CSV and read them back. The round trip must be lossless."""
    reviews = repartition_small_input(load_table(spark, data_dir, "reviews"))
    return export_csv(reviews, new_temp_path(spark, "csv"))


EXPORTED_REVIEWS_SQL = (
    "SELECT review_id, category, rating, reviewer, item, ts, text FROM reviews"
)


def export_sorted(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated reviews, globally sorted by item and time, with a ``sort_position``.

    Reading the files in path order preserves the sort order, and a large item can span multiple
    files. Spark zero-pads file numbers to only five digits, so files are grouped into numbered
    folders within which all file numbers have the same width.
    """
    sort_order = [asc_nulls_last(name) for name in ("item", "ts", "review_id")]
    deduplicated_df = deduplicate_reviews(reviews, "item", "ts", "rating", "text")
    indexed_df, _ = add_global_row_index(deduplicated_df, sort_order, "index")
    position = (col("index") + 1).alias("sort_position")
    folder_name = get_export_folder_name(spark_partition_id()).alias("volume")
    export_df = indexed_df.select(
        "review_id", position, "item", "ts", "rating", "text", folder_name
    )
    sorted_df = export_df.sortWithinPartitions("volume", "sort_position")
    return write_table(sorted_df, output_dir, ["volume"]).drop("volume")


def get_export_folder_name(file_no: Column) -> Column:
    """Return the zero-padded folder name for a file in a sorted export."""
    return lpad(integer_divide(file_no, FILES_PER_FOLDER).cast("string"), 6, "0")


def review_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reviews sorted by item and time and read them back."""
    return export_sorted(
        load_table(spark, data_dir, "reviews"), new_temp_path(spark, "sorted")
    )


SORTED_REVIEWS_SQL = """
    SELECT review_id,
           row_number() OVER (ORDER BY item NULLS LAST, ts NULLS LAST, review_id) AS sort_position,
           item, ts, rating, text
    FROM (SELECT DISTINCT * FROM reviews)
"""
