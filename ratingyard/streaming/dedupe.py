"""Streaming deduplication of redelivered rows."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from ratingyard.functions.dates import to_interval_string
from ratingyard.operators.records import RECORD_FIELDS
from ratingyard.sources.tables import load_table
from ratingyard.streaming.run import StreamRun, replay_table


class Watermark(NamedTuple):
    """An event-time ``column`` and the maximum ``delay`` a row may lag the latest event time."""

    column: str
    delay: timedelta


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    horizon: Watermark | None = None,
    floods: bool = False,
) -> DataFrame:
    """Keep the first row for each key, across batches and restarts.

    Without a ``horizon`` watermark, state is kept indefinitely, which is the only way to be exact
    for arbitrarily late data. With one, old keys are evicted and rows behind it are dropped. Set
    ``floods`` if duplicates of one row can dominate a batch; it adds a round trip through Python.
    """
    df = _deduplicate_arrow_batches(stream, list(keys)) if floods else stream
    if horizon is None:
        return df.dropDuplicates(list(keys))
    watermarked = df.withWatermark(horizon.column, to_interval_string(horizon.delay))
    return watermarked.dropDuplicatesWithinWatermark(list(keys))


def _deduplicate_arrow_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch of a task.

    Unlike batch deduplication, streaming deduplication has no map-side step before the shuffle, so
    all duplicates of a hot key would otherwise be sent to one task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = (
                batch.select(keys).to_pandas(types_mapper=pd.ArrowDtype).duplicated()
            )
            yield batch.filter(pa.array(~is_duplicate)) if is_duplicate.any() else batch

    return stream.mapInArrow(drop_duplicates, stream.schema)


def store_unique_reviews(
    reviews: DataFrame,
    run: StreamRun,
    horizon: Watermark | None = None,
    floods: bool = False,
) -> DataFrame:
    """Deduplicate reviews by ``review_id`` and append them to the ``reviews`` table."""
    records = reviews.select(*RECORD_FIELDS, "arrived_at")
    deduplicated = deduplicate_stream(records, ["review_id"], horizon, floods)
    return run.append_files(deduplicated, "reviews")


def stream_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews, including redeliveries, and return the deduplicated table."""
    reviews = load_table(spark, data_dir, "reviews").select(
        *RECORD_FIELDS, "arrived_at"
    )
    return replay_table(store_unique_reviews, reviews, unix_micros("arrived_at"))


UNIQUE_REVIEWS_SQL = """
    SELECT DISTINCT review_id, category, rating, reviewer, item, ts, text, arrived_at FROM reviews
"""
