"""Ingest multiple topics with different message layouts into one review table."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.records import (
    DEAD_LETTER_SCHEMA,
    RECORD_FIELDS,
    dead_letters,
    decode_messages,
    is_valid,
)
from ratingyard.sources.tables import RECORD_SCHEMA
from ratingyard.sources.topics import Topic
from ratingyard.sources.workspace import cached
from ratingyard.streaming.run import StreamRun


class TopicSpec(NamedTuple):
    """A topic and the layout of its messages."""

    topic: Topic
    layout: Layout = DEFAULT_LAYOUT


def store_senders(senders: Sequence[TopicSpec], run: StreamRun) -> DataFrame:
    """Append all topics' valid messages to ``reviews`` and the rest to ``dead_letters``, exactly once.

    Both tables record the source ``topic``. To resume, pass the same ``senders`` in the same order.
    """
    reviews_table = run.batch_table("reviews", f"topic string, {RECORD_SCHEMA}")
    dead_letter_table = run.batch_table(
        "dead_letters", f"topic string, {DEAD_LETTER_SCHEMA}"
    )

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            dead_letter_table.append(batch_id, dead_letters(decoded, "topic"))
            valid_records = decoded.filter(is_valid()).select("topic", *RECORD_FIELDS)
            reviews_table.append(batch_id, valid_records, shuffle=False)

    streams = (
        decode_messages(topic.stream(run.spark), layout) for topic, layout in senders
    )
    # Keep raw bytes only for dead letters, to avoid caching valid messages both raw and decoded.
    raw_columns = {
        name: when(~is_valid(), col(name)) for name in ("msg_key", "msg_value")
    }
    run.each_batch(
        reduce(DataFrame.unionByName, streams).withColumns(raw_columns), process_batch
    )
    return reviews_table.read()
