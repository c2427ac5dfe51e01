"""Streaming ingestion of raw review files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from ratingyard.functions.dates import utc_year
from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.records import FILE_RECORDS_SQL, RECORD_FIELDS, is_valid
from ratingyard.sources.replay import FileReplay
from ratingyard.sources.tables import RECORD_SCHEMA, load_table
from ratingyard.sources.text_files import (
    REJECTED_LINE_SCHEMA,
    parse_lines,
    get_rejected_lines,
    stream_lines,
)
from ratingyard.sources.workspace import cached
from ratingyard.streaming.run import StreamRun, create_stream_run


def ingest_landed_files(
    landing_dir: str,
    run: StreamRun,
    layout: Layout = DEFAULT_LAYOUT,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Append valid records from new files to ``reviews`` and invalid lines to ``rejected``.

    ``reviews`` is partitioned by year. Files must appear atomically, for example by being moved
    into the directory, and must not change afterwards.
    """
    columns = ["file_name", "review_year", *RECORD_FIELDS]
    reviews_table = run.batch_table(
        "reviews",
        f"file_name string, {RECORD_SCHEMA}, review_year int",
        ["review_year"],
    )
    rejected_table = run.batch_table("rejected", REJECTED_LINE_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            valid_records = lines.filter(is_valid()).withColumn(
                "review_year", utc_year("ts")
            )
            reviews_table.append(batch_id, valid_records.select(columns))
            rejected_table.append(batch_id, get_rejected_lines(lines))

    raw_lines = stream_lines(run.spark, landing_dir, batch_bytes)
    run.each_batch(parse_lines(raw_lines, layout).drop("line"), process_batch)
    return reviews_table.read().select(columns)


def land_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the file archive in two deliveries and return the ingested reviews."""
    replay = FileReplay(load_table(spark, data_dir, "review_lines"))
    run = create_stream_run(spark)
    for _ in replay:
        reviews = ingest_landed_files(replay.inbox, run)
    return replay.with_original_names(reviews)


LANDED_REVIEWS_SQL = f"""
    SELECT file_name, CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS review_year,
           review_id, category, rating, reviewer, item, ts, text
    FROM ({FILE_RECORDS_SQL}) WHERE status = 'valid'
"""
