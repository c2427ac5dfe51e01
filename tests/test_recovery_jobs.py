"""Tests for rerunning interrupted redrives, backfills and loads. All invalid input is synthetic."""

import json

import pytest

from ratingyard.operators.layouts import DelimitedLines, JsonLines
from ratingyard.operators.records import DEAD_LETTER_SCHEMA
from ratingyard.plans import mart
from ratingyard.plans.redrive import (
    dead_letter_redrive_job,
    decode_redriven,
    redrive,
    repair,
)
from ratingyard.plans.topic_gaps import backfill_gaps, find_offset_gaps
from ratingyard.plans.topics import topic_dead_letters
from ratingyard.plans.upgrades import ExtraColumn, load_records
from ratingyard.sources import catalog
from ratingyard.sources.tables import load_table
from ratingyard.sources.text_files import parse_lines
from ratingyard.sources.topics import FolderTopic, OffsetRange
from ratingyard.sources.workspace import cached
from ratingyard.streaming.senders import TopicSpec, store_senders
from tests.build import (
    FileStreamSource,
    timestamp_at,
    get_part_file_mtimes,
    create_df,
    collect_rows,
    stopping_before,
)
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("value", "repaired"),
    [
        (b'{"text": "caf\xe9 \xc3\xa9 \xe2\x82"}', '{"text": "caf\xe9 \xe9 \xe2\x82"}'),
        (
            b'{"a": {"rating": "1"}, "rating": "4"}',
            '{"a": {"rating": "1"}, "rating": 4}',
        ),
        (b'{"r\\u0061ting" : "4.5"}', '{"r\\u0061ting" : 4.5}'),
        (b'{"text": "{", "rating": "10"}', '{"text": "{", "rating": "10"}'),
        (b'{"\\x": "4", "rating": "4', '{"\\x": "4", "rating": "4'),
        (None, None),
    ],
)
def test_repair_changes_only_invalid_utf8_and_quoted_rating(value, repaired):
    assert repair(value) == repaired


def test_restarted_redrive_does_not_publish_duplicates(spark, tmp_path):
    values = [b'{"rating": "4"} ', b'{"\xff": 1}', b"{cut", None]
    dead_letters_df = create_df(
        spark, DEAD_LETTER_SCHEMA, [(2, n, "", b"k", v) for n, v in enumerate(values)]
    )
    target = FolderTopic("retry", f"{tmp_path}/retry")
    with stopping_before("/parked"):
        redrive(dead_letters_df, target, f"{tmp_path}/parked")
    parked_df = redrive(dead_letters_df, target, f"{tmp_path}/parked")

    assert sorted(collect_rows(parked_df, "msg_offset", "msg_value")) == [
        (2, b"{cut"),
        (3, None),
    ]
    published = collect_rows(
        decode_redriven(target.read(spark)),
        "partition_no",
        "msg_offset",
        "msg_key",
        "rating",
    )
    assert sorted(published) == [(2, 0, b"k", 4.0), (2, 1, b"k", None)]


def test_every_dead_letter_is_repaired_or_parked(spark, odd_dir):
    outcomes_df = dead_letter_redrive_job(spark, odd_dir)
    key_cols = ("partition_no", "msg_offset")
    assert_same_rows(
        collect_rows(outcomes_df, *key_cols),
        collect_rows(topic_dead_letters(spark, odd_dir), *key_cols),
    )
    assert set(collect_rows(outcomes_df, "outcome")) == {("repaired",), ("parked",)}


def test_finds_offset_gaps_before_between_and_after_claimed_ranges():
    claimed_ranges = [
        (0, 2, 4),
        (0, 3, 5),
        (0, 8, 6),
        (0, 7, 8),
        (1, None, 5),
        (2, None, None),
        (9, 0, 1),
    ]
    partition_ranges = [
        OffsetRange(0),
        OffsetRange(1, 3, 9),
        OffsetRange(2),
        OffsetRange(3, 1, 2),
    ]
    expected = [(0, None, 2), (0, 5, 7), (0, 8, None), (1, 5, 9), (3, 1, 2)]
    assert (
        find_offset_gaps(
            partition_ranges, [OffsetRange(*claim) for claim in claimed_ranges]
        )
        == expected
    )


def test_interrupted_backfill_resumes_and_loads_new_messages(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "topic", "topic_messages")
    source.deliver(
        [
            (n, "t", 0, None, b"{}" if n else b"{cut", timestamp_at(), 0)
            for n in range(4)
        ]
    )
    topic = FolderTopic("t", source.path)
    claims_df = create_df(spark, "offset_ranges", [(1, "c", "t", 0, 2, 3)])
    with stopping_before("reviews/batch=1"):
        backfill_gaps(topic, claims_df, f"{tmp_path}/out")
    source.deliver([(4, "t", 0, None, b"{}", timestamp_at(), 0)])

    loaded = collect_rows(
        backfill_gaps(topic, claims_df, f"{tmp_path}/out"), "msg_offset", "loaded_by"
    )
    assert sorted(loaded) == [
        (1, "backfill"),
        (2, "claim"),
        (3, "backfill"),
        (4, "backfill"),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/dead_letters"), "msg_value"
    ) == [(b"{cut",)]


def test_each_topic_is_decoded_by_its_own_layout(spark, run, tmp_path):
    source = FileStreamSource(spark, tmp_path / "topics", "topic_messages")
    messages = [("a", None, b'{"body": "x"}'), ("b", b"", b'5,""')]
    messages += [("b", b"\xff", b"5,"), ("b", None, b"{}")]
    source.deliver(
        [
            (n, topic, 0, key, value, timestamp_at(), 0)
            for n, (topic, key, value) in enumerate(messages)
        ]
    )
    csv_layout = DelimitedLines(
        columns=["rating", "text"], empty_strings=True, key_field="category"
    )
    layouts = {"a": JsonLines(names={"text": "body"}), "b": csv_layout}
    topic_specs = [
        TopicSpec(FolderTopic(name, source.path), layout)
        for name, layout in layouts.items()
    ]
    with stopping_before("reviews/batch=0"):
        store_senders(topic_specs, run)

    stored = collect_rows(
        store_senders(topic_specs, run), "topic", "category", "rating", "text"
    )
    assert sorted(stored) == [("a", None, None, "x"), ("b", "", 5.0, "")]
    dead_letters = collect_rows(
        spark.read.parquet(f"{run.output_dir}/dead_letters"), "topic", "reason"
    )
    assert sorted(dead_letters) == [("b", "malformed"), ("b", "not_utf8")]


def test_raw_bytes_are_cached_only_for_dead_letters(spark, run, tmp_path, monkeypatch):
    cached_rows = []

    def cache_spy(df):
        cached_rows.extend(collect_rows(df, "msg_key", "msg_value"))
        return cached(df)

    monkeypatch.setattr("ratingyard.streaming.senders.cached", cache_spy)
    source = FileStreamSource(spark, tmp_path / "topics", "topic_messages")
    valid = [(b"k", b'{"review_id": 1, "text": ""}')] * 2 + [(None, b"{}")]
    invalid = [(b"k", None), (None, b""), (b"", b"\xff")]
    for batch in (valid + invalid, [], invalid):
        source.deliver(
            [
                (n, "a", 0, *message, timestamp_at(), 0)
                for n, message in enumerate(batch)
            ]
        )
        stored_df = store_senders([TopicSpec(FolderTopic("a", source.path))], run)

    assert_same_rows(cached_rows, [(None, None)] * 3 + invalid * 2)
    assert_same_rows(
        collect_rows(stored_df, "review_id", "text"), [(1, ""), (1, ""), (None, None)]
    )
    dead_letters_df = spark.read.parquet(f"{run.output_dir}/dead_letters")
    assert_same_rows(collect_rows(dead_letters_df, "msg_key", "msg_value"), invalid * 2)


@pytest.mark.parametrize(("n_messages", "n_files"), [(600, 2), (1, 1)])
def test_review_writes_preserve_input_partitioning_unless_batch_is_small(
    spark, run, tmp_path, n_messages, n_files
):
    source = FileStreamSource(spark, tmp_path / "topics", "topic_messages")
    values = [
        json.dumps({"text": f"{n:05}" * 4_000}).encode() for n in range(n_messages)
    ]
    for _ in range(2):
        source.deliver(
            [
                (n, "a", 0, None, value, timestamp_at(), 0)
                for n, value in enumerate(values)
            ]
        )

    assert (
        store_senders([TopicSpec(FolderTopic("a", source.path))], run).count()
        == 2 * n_messages
    )
    assert len(get_part_file_mtimes(f"{run.output_dir}/reviews")) == n_files


def test_mart_load_preserves_surrogate_keys_and_is_idempotent(spark, odd_dir):
    database = catalog.create_database(spark)
    reviews_df, *dimension_dfs = (
        load_table(spark, odd_dir, name)
        for name in ("reviews", "products", "reviewers")
    )
    mart.load_mart(reviews_df.filter("review_id < 100"), *dimension_dfs, database)
    initial_keys = set(
        collect_rows(spark.table(f"{database}.item_dim"), "item_key", "item")
    )
    mart.load_mart(reviews_df, *dimension_dfs, database)

    keys = collect_rows(spark.table(f"{database}.item_dim"), "item_key", "item")
    assert initial_keys <= set(keys) and len(dict(keys)) == len(
        {item for _, item in keys}
    ) == len(keys)
    assert min(keys) == (0, None)
    denormalized_df = mart.read_mart(spark, database).drop("item_key", "reviewer_key")
    assert_matches_sql(denormalized_df, mart.DENORMALIZED_REVIEWS_SQL, odd_dir)

    spark.sql(f"INSERT INTO {database}.person_dim VALUES (0, 'twin', NULL)")
    with pytest.raises(catalog.RowCountMismatchError):
        mart.load_mart(reviews_df, *dimension_dfs, database)


def test_schema_evolution_is_idempotent_and_preserves_existing_files(spark):
    table = f"{catalog.create_database(spark)}.archive"
    records = [
        {"a": {"b": ["x", None]}},
        {"a": {"b": []}},
        {"a": {"b": ["x", 1]}},
        {"a": '{"b": []}'},
    ]
    lines = [
        json.dumps({"review_id": n} | record) for n, record in enumerate(records)
    ] + ["{cut"]
    parsed_df = parse_lines(
        create_df(
            spark, "file_name string, line string", [("f", line) for line in lines]
        )
    )
    old_files = set(
        load_records(parsed_df.filter("review_id = 0"), table, "old").inputFiles()
    )

    extra_cols = [ExtraColumn("tags", "array<string>", ("a", "b"))]
    with pytest.raises(TypeError, match="rating"):
        load_records(
            parsed_df,
            table,
            "new",
            [*extra_cols, ExtraColumn("rating", "string", ("a",))],
        )
    assert "tags" not in spark.table(table).columns
    with stopping_before("/part-"):
        load_records(parsed_df, table, "new", extra_cols)
    for _ in range(2):
        stored_df = load_records(parsed_df, table, "new", extra_cols)

    expected = [(0, None), (0, ["x", None]), (1, []), (2, None), (3, None)]
    assert_same_rows(collect_rows(stored_df, "review_id", "tags"), expected)
    assert old_files < set(stored_df.inputFiles())
