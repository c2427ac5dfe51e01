"""Streaming upserts into a cell store, keeping the latest version regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from ratingyard.operators.cells import CELL_KEY, CHANGED_CELLS_SQL
from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.records import TOPIC_RECORDS_SQL
from ratingyard.operators.rows import get_latest_per_key
from ratingyard.sources.cell_store import CellStore
from ratingyard.sources.tables import load_table
from ratingyard.sources.topics import Topic
from ratingyard.streaming.consumers import consume_topic, replay_review_topic
from ratingyard.streaming.run import StreamRun, replay_table


def upsert_cell_stream(log: DataFrame, changes: DataFrame, run: StreamRun) -> DataFrame:
    """Initialize the ``cells`` store from a log, then upsert each change batch as a new version."""
    store = CellStore(run.spark, f"{run.output_dir}/cells")
    store.start(log)
    run.each_batch(changes, lambda batch, batch_id: store.upsert(batch_id + 1, batch))
    return store.read()


def stream_cell_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending puts and deletes into the cell store and return its contents."""
    log = load_table(spark, data_dir, "cell_log")
    return replay_table(
        lambda changes, run: upsert_cell_stream(log, changes, run),
        load_table(spark, data_dir, "cell_changes"),
        col("batch_no"),
    )


UPSERTED_CELLS_SQL = f"""
    SELECT rowkey, family, qualifier, cell_version, cell_value FROM ({CHANGED_CELLS_SQL})
"""


def keep_star_cells(
    topic: Topic, run: StreamRun, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Upsert the latest rating per item and reviewer from the review topic into ``cells``.

    Each cell stores its message's partition and offset to break ties between equal versions.
    """
    fields = ["item", "reviewer", "rating", "ts"]
    cells = run.merged_table(
        "cells",
        "rowkey string, family string, qualifier string, cell_version bigint, rating double, "
        "partition_no int, msg_offset bigint",
        lambda df: get_latest_per_key(
            df, CELL_KEY, ["cell_version", "partition_no", "msg_offset"]
        ),
        keys=CELL_KEY,
    )

    def upsert_batch(records: DataFrame, batch_id: int) -> None:
        keyed = records.withColumnsRenamed({"item": "rowkey", "reviewer": "qualifier"})
        updates = keyed.withColumns(
            {"family": lit("stars"), "cell_version": unix_micros("ts")}
        )
        cells.update(batch_id, updates)

    consume_topic(
        topic, run, upsert_batch, fields=fields, required=fields, layout=layout
    )
    return cells.read().drop("partition_no", "msg_offset")


def topic_to_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire review topic and return the resulting star rating cells."""
    return replay_review_topic(spark, data_dir, keep_star_cells)


STAR_CELLS_SQL = f"""
    SELECT item AS rowkey, 'stars' AS family, reviewer AS qualifier, epoch_us(ts) AS cell_version,
           rating
    FROM ({TOPIC_RECORDS_SQL})
    WHERE item IS NOT NULL AND reviewer IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item, reviewer ORDER BY ts DESC, partition_no DESC, msg_offset DESC) = 1
"""
