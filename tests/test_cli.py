"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from ratingyard.cli import arguments
from ratingyard.cli.jobs import JOBS
from ratingyard.cli.main import build_parser, main, run_command
from ratingyard.sources.tables import get_table_path
from ratingyard.sources.topics import FolderTopic, KafkaTopic
from tests.build import FileStreamSource, timestamp_at, collect_rows, write_files


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        run_command(spark, build_parser().parse_args(map(str, args)))
        return capsys.readouterr().out

    return run


def test_every_job_has_help_and_list_prints_queries(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"])
    main(["list"])
    assert "avg_rating_per_category " in capsys.readouterr().out


def test_parses_topic_and_duration_arguments():
    assert arguments.topic("t@hdfs://host/a") == FolderTopic("t", "hdfs://host/a")
    assert arguments.topic("t@kafka://a:1,b:2?x=y") == KafkaTopic(
        "t", "a:1,b:2", {"x": "y"}
    )
    assert arguments.horizon("ts:1.5h") == ("ts", timedelta(minutes=90))
    with pytest.raises(SystemExit, match="2"):
        main(["keep-sessions", "in", "out", "progress", "--gap", "30"])


def test_rate_categories_accepts_input_dir_output_dir_and_layout(command, tmp_path):
    input_dir = write_files(tmp_path / "input", {"a.csv": ["Books,4", "Books,5"]})
    layout = '{"columns": ["category", "rating"]}'
    assert "4.5" in command(
        "rate-categories", input_dir, tmp_path / "out", "--layout", layout
    )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("out/part-*"))
        == "Books\t4.5\n"
    )


def test_files_are_published_consumed_and_profiled(spark, command, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"a.json": ['{"category": "Books", "rating": 2}']}
    )
    topic = f"reviews@{tmp_path}/topic"
    assert "number" in command("count-fields", input_dir)
    command("publish-review-files", input_dir, topic, tmp_path / "receipt")
    assert "Books" in command(
        "keep-category-means", topic, tmp_path / "out", tmp_path / "progress"
    )
    command("profile-partitions", topic, "--save", tmp_path / "profile")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/profile"), "n_messages") == [
        (1,)
    ]


def test_batch_bytes_limits_micro_batch_size(spark, command, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "reviews")
    for hours in (0, 2):
        source.deliver([{"reviewer": "U1", "ts": timestamp_at(hours=hours)}])
    dirs = [source.path, tmp_path / "out", tmp_path / "progress"]
    assert (
        command("keep-sessions", *dirs, "--gap", "2h", "--batch-bytes", 1).count("U1")
        == 1
    )
    assert (tmp_path / "out/sessions/v1-buckets-2").is_dir()


def test_query_and_scan_rows_print_results(command, odd_dir):
    assert "n_ratings" in command("query", "avg_rating_per_category", odd_dir)
    assert "P07" in command(
        "scan-rows", get_table_path(odd_dir, "cell_log"), '{"a": {"key": "P07"}}'
    )
    with pytest.raises(ValueError, match="no query named"):
        command("query", "typo", odd_dir)
