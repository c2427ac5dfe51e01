"""Tests for topic and file ingestion, including mid-batch failures. All input is synthetic."""

import json
import os

import pytest

from ratingyard.operators.layouts import JsonLines
from ratingyard.operators.message_log import explode_records
from ratingyard.plans.review_files import publish_review_files
from ratingyard.sources.catalog import RowCountMismatchError
from ratingyard.sources.topics import FolderTopic
from ratingyard.streaming.backfill import backfill_yearly_means
from ratingyard.streaming.cell_upserts import keep_star_cells
from ratingyard.streaming.consumers import (
    decode_enriched,
    keep_category_means,
    relay_enriched,
    store_reviews,
)
from ratingyard.streaming.landing import ingest_landed_files
from ratingyard.streaming.run import StreamRun
from tests.build import (
    FileStreamSource,
    timestamp_at,
    get_part_file_mtimes,
    create_df,
    collect_rows,
    stopping_after_batch,
    stopping_before,
    write_files,
)


def record(rating, day=0):
    fields = {
        "category": "a",
        "reviewer": "U1",
        "item": "P1",
        "ts": timestamp_at(days=day).isoformat(),
    }
    return json.dumps(fields | {"rating": rating})


def create_message(offset, value):
    return offset, "reviews", 0, b"P1", value.encode(), timestamp_at(days=offset), 0


@pytest.fixture
def inbox(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "topic", "topic_messages")
    source.deliver([create_message(0, record(1)), create_message(1, "{cut")])
    return source


@pytest.fixture
def topic(inbox):
    return FolderTopic("reviews", inbox.path)


def dead_letters(run):
    dead_letter_df = run.spark.read.parquet(f"{run.output_dir}/dead_letters")
    return sorted(collect_rows(dead_letter_df, "msg_offset", "reason", "msg_value"))


def test_every_message_is_stored_or_dead_lettered_exactly_once(
    inbox, topic, run, tmp_path
):
    with stopping_before("reviews/batch=0"):
        store_reviews(topic, run)
    inbox.deliver([create_message(2, record(1))])
    store_reviews(topic, run)
    mtimes_before = get_part_file_mtimes(run.output_dir)

    assert sorted(collect_rows(store_reviews(topic, run), "msg_offset")) == [(0,), (2,)]
    assert dead_letters(run) == [(1, "malformed", b"{cut")]
    assert get_part_file_mtimes(run.output_dir) == mtimes_before
    assert (tmp_path / "output/reviews/batch=1/msg_day=2024-03-03").is_dir()


def test_rejects_existing_output_with_new_checkpoint(spark, topic, run, tmp_path):
    store_reviews(topic, run)
    with pytest.raises(FileExistsError):
        store_reviews(topic, StreamRun(spark, run.output_dir, f"{tmp_path}/other"))


def test_replayed_batch_is_not_double_counted(inbox, topic, run):
    with stopping_after_batch():
        keep_category_means(topic, run)
    inbox.deliver([create_message(2, record(4))])
    assert collect_rows(keep_category_means(topic, run)) == [("a", 2.5, 2)]


def test_replayed_batch_is_not_republished(spark, inbox, topic, run, tmp_path):
    products = create_df(spark, "products", [("P1", "Lamp")] * 2)
    target = FolderTopic("enriched", f"{tmp_path}/enriched")
    with stopping_after_batch():
        relay_enriched(topic, products, target, run)
    inbox.deliver([create_message(2, "{}")])
    relay_enriched(topic, products, target, run)

    published = collect_rows(
        decode_enriched(target.read(spark)), "source_offset", "msg_key", "title"
    )
    assert sorted(published) == [(0, b"P1", "Lamp"), (2, b"P1", None)]


def test_older_rating_does_not_overwrite_newer_cell(inbox, topic, run):
    keep_star_cells(topic, run)
    inbox.deliver([create_message(2, record(5, day=-1)), create_message(3, "{}")])

    assert collect_rows(keep_star_cells(topic, run), "qualifier", "rating") == [
        ("U1", 1.0)
    ]
    assert dead_letters(run) == [(1, "malformed", b"{cut"), (3, "incomplete", b"{}")]


def test_each_file_is_ingested_once_regardless_of_mtime(spark, run, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"new.json": [record(1), "{cut"]})
    with stopping_before("rejected/batch=0"):
        ingest_landed_files(landing_dir, run)
    write_files(tmp_path / "landing", {"old.json": [record(2)]})
    os.utime(tmp_path / "landing/old.json", (1e9, 1e9))
    for _ in range(2):
        ingested = ingest_landed_files(landing_dir, run)

    assert sorted(collect_rows(ingested, "file_name", "rating")) == [
        ("new.json", 1.0),
        ("old.json", 2.0),
    ]
    rejected = spark.read.parquet(f"{run.output_dir}/rejected")
    assert collect_rows(rejected, "file_name", "raw_line") == [("new.json", "{cut")]


def test_backfill_resumes_after_failure_in_any_stage(run, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"a.json": [record(1), record(1), record(4), "{"]}
    )
    topic = FolderTopic("reviews", f"{tmp_path}/topic")
    for stage in ("/receipt", "/consumed", "/report"):
        with stopping_before(stage):
            backfill_yearly_means(input_dir, topic, run)
    for _ in range(2):
        assert collect_rows(backfill_yearly_means(input_dir, topic, run)) == [
            ("a", 2024, 3, 3, 2.0)
        ]


def test_backfill_fails_when_topic_has_more_records_than_published(
    topic, run, tmp_path
):
    input_dir = write_files(tmp_path / "input", {"a.json": [record(1)]})
    with pytest.raises(RowCountMismatchError):
        backfill_yearly_means(input_dir, topic, run)
    assert not (tmp_path / "output/report").exists()


def test_category_means_use_field_name_mapping(spark, run, tmp_path):
    source = FileStreamSource(spark, tmp_path / "renamed", "topic_messages")
    source.deliver(
        [
            create_message(n, json.dumps({"dept": "a", "stars": n, "rating": 0}))
            for n in (2, 5)
        ]
    )
    layout = JsonLines(names={"category": "dept", "rating": "stars"})
    means = keep_category_means(FolderTopic("reviews", source.path), run, layout)
    assert collect_rows(means) == [("a", 3.5, 2)]


def test_150_mb_record_is_published_exploded_and_relayed(spark, run, tmp_path):
    n_chars = 150_000_000
    input_dir = write_files(
        tmp_path / "in", {"long.json": ['{"text": "[%s"}' % ("x" * (n_chars - 1))]}
    )
    source, target = (
        FolderTopic(name, f"{tmp_path}/{name}") for name in ("source", "target")
    )
    publish_review_files(spark, input_dir, source, f"{tmp_path}/receipt")
    relay_enriched(source, create_df(spark, "products", []), target, run)
    for records in (
        explode_records(source.read(spark)),
        decode_enriched(target.read(spark)),
    ):
        assert collect_rows(records.selectExpr("length(text)")) == [(n_chars,)]


def test_decode_enriched_fails_on_malformed_message(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        decode_enriched(
            create_df(spark, "topic_messages", [create_message(0, "{cut")])
        ).collect()
