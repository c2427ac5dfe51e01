"""Tests for raw review file jobs and their output files. All input lines are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ratingyard.operators.layouts import JsonLines
from ratingyard.plans.exports import export_csv, export_sorted, get_export_folder_name
from ratingyard.plans.review_files import rate_categories, scan_review_files
from ratingyard.session import overriding
from ratingyard.sources.tables import load_table
from tests.build import get_part_file_mtimes, collect_rows, stopping_before, write_files
from tests.compare import assert_same_rows


def line(category, rating):
    return json.dumps({"category": category, "rating": rating})


@pytest.fixture
def input_dir(tmp_path):
    files = {
        "a.json": [line("Books", 4), line("Books", 5), line(None, 1), "{broken", ""],
        "deeper/b c.json": [
            line("\\N", 2),
            line("a\tb\n\\t", None),
            line("Books", "5"),
        ],
    }
    return write_files(tmp_path / "input", files)


def test_writes_means_as_escaped_tsv_and_stores_rejected_lines(
    spark, input_dir, tmp_path
):
    means_df = rate_categories(spark, input_dir, f"{tmp_path}/out")

    expected = [("Books", 4.5), (None, 1.0), ("\\N", 2.0), ("a\tb\n\\t", None)]
    assert_same_rows(collect_rows(means_df), expected)
    output_text = "".join(path.read_text() for path in tmp_path.glob("out/part-*"))
    assert set(output_text.splitlines()) == {
        "Books\t4.5",
        "\\N\t1.0",
        "\\\\N\t2.0",
        "a\\tb\\n\\\\t\t\\N",
    }
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/_rejected")),
        [
            ("a.json", "malformed", "{broken"),
            ("a.json", "blank", ""),
            ("b c.json", "wrong_type", line("Books", "5")),
        ],
    )


def test_jobs_refuse_to_overwrite_existing_output(spark, input_dir, odd_dir, tmp_path):
    output_dir = write_files(tmp_path / "out", {"part-0": ["earlier"]})
    mtimes_before = get_part_file_mtimes(tmp_path)
    reviews_df = load_table(spark, odd_dir, "reviews")
    for job, inputs in (
        (rate_categories, [spark, input_dir]),
        (scan_review_files, [spark, input_dir]),
        (export_csv, [reviews_df]),
        (export_sorted, [reviews_df]),
    ):
        with pytest.raises(FileExistsError):
            job(*inputs, output_dir)
    assert get_part_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_job_leaves_no_output_and_can_be_retried(
    spark, input_dir, tmp_path
):
    with stopping_before("/out"):
        rate_categories(spark, input_dir, f"{tmp_path}/out")
    assert [path.name for path in tmp_path.iterdir()] == ["input"]
    assert rate_categories(spark, input_dir, f"{tmp_path}/out").count() == 4


def test_missing_category_is_inferred_from_compressed_file_name(spark, tmp_path):
    input_dir = write_files(tmp_path / "input", {"other.json": ['{"overall": 1}']})
    lines = b'{"overall": 2}\n{"overall": 3}\n{"overall": 5, "category": "Own"}\n'
    (tmp_path / "input/Garden_5.json.gz").write_bytes(gzip.compress(lines))
    layout = JsonLines(names={"rating": "overall"}, category_pattern=r"(.*)_5\.json")

    means_df = rate_categories(spark, input_dir, f"{tmp_path}/out", layout)
    assert_same_rows(
        collect_rows(means_df), [("Garden", 2.5), ("Own", 5.0), (None, 1.0)]
    )


def test_scan_writes_both_outputs_even_if_one_is_empty(spark, tmp_path):
    input_dir = write_files(tmp_path / "input", {"a.json": [line("Books", 4)] * 2})
    scan_review_files(spark, input_dir, f"{tmp_path}/out")

    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/reviews"), "rating") == [
        (4.0,),
        (4.0,),
    ]
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/out/rejected"), "raw_line") == []
    )


def test_every_csv_file_has_a_header(spark, odd_dir, tmp_path):
    export_csv(load_table(spark, odd_dir, "reviews").repartition(3), f"{tmp_path}/out")
    headers = [
        Path(path).read_bytes().split(b"\n")[0]
        for path in get_part_file_mtimes(tmp_path)
    ]
    assert headers == [b"review_id,category,rating,reviewer,item,ts,text"] * 3


def test_export_is_globally_sorted_in_file_name_order(spark, odd_dir, tmp_path):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_sorted(load_table(spark, odd_dir, "reviews"), f"{tmp_path}/out")

    positions_by_file = [
        pq.read_table(path)["sort_position"].to_pylist()
        for path in get_part_file_mtimes(tmp_path)
    ]
    positions = [
        position for file_positions in positions_by_file for position in file_positions
    ]
    assert positions == list(range(1, len(positions) + 1))
    assert max(map(len, positions_by_file)) < len(positions) / 5


def test_export_paths_stay_sorted_beyond_five_digit_part_numbers(spark):
    volumes = collect_rows(
        spark.range(0, 1_200_000, 499).select("id", get_export_folder_name(col("id")))
    )
    paths = [
        f"volume={volume}/part-{file_no:05d}-" for file_no, volume in sorted(volumes)
    ]
    assert paths == sorted(paths)
