"""Backfill a report from raw files through a topic, reconciling row counts to detect data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from ratingyard.functions.dates import utc_year
from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.records import FILE_RECORDS_SQL, decode_messages, is_valid
from ratingyard.plans.review_files import materialize_archive, publish_review_files
from ratingyard.sources import folders
from ratingyard.sources.catalog import RowCountMismatchError
from ratingyard.sources.text_files import read_part_files, write_part_files
from ratingyard.sources.topics import FolderTopic, Topic
from ratingyard.sources.workspace import new_temp_path
from ratingyard.streaming.run import StreamRun, create_stream_run

REPORT_SCHEMA = "category string, review_year int, n_published bigint, n_consumed bigint, avg_rating double"


def backfill_yearly_means(
    input_dir: str, topic: Topic, run: StreamRun, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Publish the input files, consume the topic, and write yearly category means to ``report``.

    Each of the three stages skips work completed by an earlier attempt. The job fails without
    writing a report if the published and consumed counts differ for any category and year.
    """
    spark = run.spark
    report_dir = f"{run.output_dir}/report"
    if not folders.exists(spark, report_dir):
        receipt_dir = f"{run.output_dir}/receipt"
        published = publish_review_files(spark, input_dir, topic, receipt_dir, layout)
        write_part_files(
            _reconcile_counts(published, _consume_yearly_means(topic, run)), report_dir
        )
    return read_part_files(spark, report_dir, REPORT_SCHEMA)


def _consume_yearly_means(topic: Topic, run: StreamRun) -> DataFrame:
    means = (
        decode_messages(topic.stream(run.spark))
        .filter(is_valid())
        .groupBy("category", utc_year("ts").alias("review_year"))
        .agg(count("*").alias("n_consumed"), avg("rating").alias("avg_rating"))
    )
    snapshots = run.batch_table("consumed", means.schema.toDDL())
    run.each_batch(
        means, lambda df, batch_id: snapshots.append(batch_id, df), mode="complete"
    )
    return snapshots.read_batch(snapshots.last_batch())


def _reconcile_counts(published: DataFrame, consumed: DataFrame) -> DataFrame:
    report = (
        published.unionByName(consumed, allowMissingColumns=True)
        .fillna(0, ["n_published", "n_consumed"])
        .groupBy("category", "review_year")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("n_published", "n_consumed", "avg_rating")
            )
        )
    )
    if mismatch := report.filter(col("n_published") != col("n_consumed")).first():
        raise RowCountMismatchError(
            f"published and consumed counts differ, for example in {mismatch}"
        )
    return report


def files_through_topic_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the file archive through a topic and return mean ratings by category and year."""
    topic = FolderTopic("reviews", new_temp_path(spark, "topic"))
    return backfill_yearly_means(
        materialize_archive(spark, data_dir), topic, create_stream_run(spark)
    )


YEARLY_MEANS_SQL = f"""
    SELECT category, CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS review_year,
           count(*) AS n_published, count(*) AS n_consumed, avg(rating) AS avg_rating
    FROM ({FILE_RECORDS_SQL}) WHERE status = 'valid' GROUP BY ALL
"""
