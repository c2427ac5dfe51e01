"""Tests for topic publishing, reading and retention. All messages are synthetic."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from ratingyard.operators.message_log import (
    replay_offsets,
    retain_recent,
    slice_offsets,
)
from ratingyard.operators.records import RECORD_FIELDS, decode_messages
from ratingyard.plans.review_files import (
    PUBLISHED_RECORDS_SQL,
    publish_review_files,
    review_publish_job,
)
from ratingyard.plans.topics import (
    apply_retention,
    publish_rows,
    read_claimed,
    read_replay,
    unbatch_reviews,
)
from ratingyard.session import overriding
from ratingyard.sources.tables import load_table
from ratingyard.sources.topics import (
    KAFKA_COLUMNS,
    FolderTopic,
    KafkaTopic,
    OffsetRange,
)
from tests.build import (
    FileStreamSource,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_rows,
    stopping_before,
    write_files,
)
from tests.compare import assert_matches_sql, assert_same_rows

OUTGOING_SCHEMA = "msg_key binary, msg_value binary"


def test_published_messages_decode_to_valid_input_lines(spark, odd_dir):
    messages_df = review_publish_job(spark, odd_dir)
    assert_matches_sql(messages_df.drop("partition_no"), PUBLISHED_RECORDS_SQL, odd_dir)

    partitions_by_key = defaultdict(set)
    for key, partition_no in collect_rows(
        messages_df.dropna(subset="msg_key"), "msg_key", "partition_no"
    ):
        partitions_by_key[key].add(partition_no)
    assert {tuple(partitions) for partitions in partitions_by_key.values()} == {
        (0,),
        (1,),
        (2,),
    }


def test_publish_quarantines_oversized_lines_and_is_idempotent(spark, tmp_path):
    oversized_line = json.dumps({"text": "x" * 200})
    input_dir = write_files(
        tmp_path / "input", {"a.json": ['{"item": "é"}', oversized_line, "{"]}
    )
    topic = FolderTopic("reviews", f"{tmp_path}/topic", max_message_bytes=200)
    with stopping_before("/receipt"):
        publish_review_files(spark, input_dir, topic, f"{tmp_path}/receipt")
    for _ in range(2):
        counts_df = publish_review_files(spark, input_dir, topic, f"{tmp_path}/receipt")

    assert collect_rows(counts_df, "n_published") == [(1,)]
    assert collect_rows(topic.read(spark), "msg_key") == [("é".encode(),)]
    rejected = collect_rows(
        spark.read.parquet(f"{tmp_path}/receipt/rejected"), "status", "raw_line"
    )
    assert sorted(rejected) == [("malformed", "{"), ("too_large", oversized_line)]


def test_table_round_trips_through_topic(spark, odd_dir, tmp_path):
    reviews_df = load_table(spark, odd_dir, "reviews").filter("NOT isnan(rating)")
    topic = FolderTopic("reviews", str(tmp_path))
    publish_rows(reviews_df, topic, "first")

    decoded_df = decode_messages(topic.read(spark)).withColumn(
        "key", col("msg_key").cast("string")
    )
    assert_same_rows(
        collect_rows(decoded_df, "key", *RECORD_FIELDS),
        collect_rows(reviews_df, "item", *RECORD_FIELDS),
    )


def test_offsets_increase_across_published_batches(spark, tmp_path):
    topic = FolderTopic("catalog", str(tmp_path))
    for batch_id, values in {"a": [b"1", b"2"], "empty": [], "b": [None]}.items():
        topic.publish(
            create_df(spark, OUTGOING_SCHEMA, [(b"key", value) for value in values]),
            batch_id,
        )
    ordered_values = collect_rows(topic.read(spark).orderBy("msg_offset"), "msg_value")
    assert ordered_values == [(b"1",), (b"2",), (None,)]


@pytest.fixture
def connector_options(monkeypatch):
    """Capture the options passed to the Kafka connector without connecting to a broker."""
    captured = {}
    for builder in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            builder, "format", lambda self, name: captured.update(format=name) or self
        )
        monkeypatch.setattr(
            builder, "options", lambda self, **options: captured.update(options) or self
        )
    return captured


@pytest.mark.parametrize("method", ["read", "stream"])
def test_kafka_columns_map_to_message_schema(
    spark, monkeypatch, connector_options, method
):
    kafka_df = create_df(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
        [(b"k", b"v", "reviews", 2, 7, timestamp_at(), 0)],
    )
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "load", lambda self: kafka_df)
    topic = KafkaTopic("reviews", "broker:9092", {"minPartitions": "64"})

    messages_df = getattr(topic, method)(spark)
    assert messages_df.schema == create_df(spark, "topic_messages", []).schema
    assert collect_rows(messages_df) == [
        (7, "reviews", 2, b"k", b"v", timestamp_at(), 0)
    ]
    assert bool(connector_options.pop("maxOffsetsPerTrigger", None)) == (
        method == "stream"
    )
    assert connector_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "reviews",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


def test_kafka_publish_sets_key_value_and_max_request_size(
    spark, monkeypatch, connector_options
):
    published_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: published_dfs.append(self._df)
    )
    KafkaTopic("reviews", "broker:9092").publish(
        create_df(spark, OUTGOING_SCHEMA, [(b"k", b"v")]), "first"
    )

    assert collect_rows(published_dfs[0], "key", "value") == [(b"k", b"v")]
    assert connector_options["topic"] == "reviews"
    assert int(connector_options["kafka.max.request.size"]) >= 209_715_200


def test_expired_messages_count_toward_retention_byte_limit(spark, tmp_path):
    def make_message(offset, size, hours):
        return (
            offset,
            "t",
            0,
            b"k",
            b"x" * size if size else None,
            timestamp_at(hours=hours),
            0,
        )

    over_byte_limit = make_message(5, 1, 0)
    at_byte_limit = make_message(6, 4, 0)
    just_expired = make_message(70_000, 6, -2)
    latest = make_message(2**40, 0, 0)
    log_df = create_df(
        spark, "topic_messages", [over_byte_limit, at_byte_limit, just_expired, latest]
    )

    retained_df = apply_retention(log_df, f"{tmp_path}/log", hours=2, max_bytes=10)
    assert sorted(collect_rows(retained_df)) == [(*at_byte_limit, 10), (*latest, 0)]


def test_unbatch_dead_letters_invalid_records_with_their_position(spark, tmp_path):
    values = [b'{"rating": 1}\n\n{cut\n{"rating": 2}\n', b"\xff", None]
    messages = [(offset, "t", 0, None, value) for offset, value in enumerate(values)]
    reviews_df, dead_letter_df = unbatch_reviews(
        create_df(spark, "topic_messages", messages), f"{tmp_path}/out"
    )

    assert sorted(collect_rows(reviews_df, "line_no", "rating")) == [(1, 1.0), (4, 2.0)]
    assert_same_rows(
        collect_rows(dead_letter_df, "msg_offset", "line_no", "status", "raw_value"),
        [
            (0, 3, "malformed", b"{cut"),
            (1, None, "not_utf8", b"\xff"),
            (2, None, "null_value", None),
        ],
    )


def test_kafka_reads_only_requested_offset_ranges(
    spark, monkeypatch, connector_options
):
    read_requests = []
    kafka_df = create_df(spark, "topic_messages", []).toDF(*KAFKA_COLUMNS.values())

    def fake_load(reader):
        option_names = ("assign", "startingOffsets", "endingOffsets")
        read_requests.append(
            [json.loads(connector_options[name])["reviews"] for name in option_names]
        )
        return kafka_df

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    ranges = [
        OffsetRange(0, None, 5),
        OffsetRange(0, 9),
        OffsetRange(1, 7, 3),
        OffsetRange(2, 3, 4),
    ]
    KafkaTopic("reviews", "broker:9092").read(spark, ranges)
    assert read_requests == [
        [[0, 2], {"0": -2, "2": 3}, {"0": 5, "2": 4}],
        [[0], {"0": 9}, {"0": -1}],
    ]
    assert "subscribe" not in connector_options


def test_range_reads_and_replays_push_down_offset_filters(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "topic", "topic_messages")
    source.deliver(
        [(n, "t", 0, None, b"v", timestamp_at(hours=n), 0) for n in range(9)]
    )
    topic = FolderTopic("t", source.path)
    ranges_df = create_df(spark, "offset_ranges", [(1, "c", "t", 0, 6, 8)])
    start_offsets_df = replay_offsets(topic.read(spark), timedelta(hours=2))
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for result_df, expected_offsets in [
            (slice_offsets(topic.read(spark), ranges_df), [(6,), (7,)]),
            (read_claimed(topic, ranges_df), [(6,), (7,)]),
            (read_replay(topic, start_offsets_df), [(6,), (7,), (8,)]),
        ]:
            assert "GreaterThanOrEqual(msg_offset,6)" in get_physical_plan(result_df)
            assert sorted(collect_rows(result_df, "msg_offset")) == expected_offsets


def test_retention_avoids_window_operator_on_payloads(spark, odd_dir):
    assert "Window" not in get_physical_plan(
        retain_recent(load_table(spark, odd_dir, "topic_messages"), 9, 99)
    )
