"""Tests for reviewer data erasure. All accounts and reviews are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from ratingyard.plans.erasure import (
    IncompleteErasureError,
    erase_people,
    reviewer_erasure_job,
)
from ratingyard.sources.workspace import get_shared_folder
from tests.build import get_part_file_mtimes, create_df, collect_rows, stopping_before
from tests.compare import assert_same_rows

# Table name -> (schema, retained rows, deleted rows) when "ann" is erased.
TABLES = {
    "reviewers": ("reviewer string", [("Ann",), ("bob",)], [("ann",)]),
    "reviews": (
        "review_id bigint, reviewer string, month string",
        [(1, "bob", "01"), (1, "bob", "01"), (2, None, "02"), (3, "ann ", None)],
        [(4, "ann", "01")] * 60,
    ),
    "review_votes": (
        "review_id bigint, voter string",
        [(1, "Ann"), (9, "bob"), *[(2, None)] * 60],
        [(1, "ann"), (4, "bob"), (4, None)],
    ),
    "cell_log": (
        "family string, qualifier string, op string",
        [("stars", "bob", "put"), ("info", "ann", "put")],
        [("stars", "ann", "put"), ("stars", "ann", "delete")],
    ),
}
EXPECTED_RECEIPT = [
    ("reviewers", 3, 1, 2, 2),
    ("reviews", 64, 60, 4, 2),
    ("review_votes", 65, 3, 62, 2),
    ("cell_log", 4, 2, 2, 1),
]


@pytest.fixture(scope="module")
def locations(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("before")
    for name, (schema, retained, deleted) in TABLES.items():
        df = create_df(spark, schema, retained + deleted).withColumn(
            "key", expr("map('a', 1)")
        )
        df.write.partitionBy(["month"] if name == "reviews" else []).parquet(
            f"{input_dir}/{name}"
        )
    return {name: f"{input_dir}/{name}" for name in TABLES}


def named(spark, *names):
    return create_df(spark, "reviewer string", [(name,) for name in names])


def test_interrupted_erasure_resumes_and_preserves_other_rows(
    spark, as_if_large, locations, tmp_path
):
    reviewers = named(spark, "ann", "ann", None, "nobody")
    input_mtimes = get_part_file_mtimes(locations["reviews"])
    with stopping_before("review_votes"):
        erase_people(reviewers, locations, str(tmp_path))
    assert not (tmp_path / "receipt").exists()
    committed_mtimes = get_part_file_mtimes(tmp_path / "reviews")

    assert_same_rows(
        collect_rows(erase_people(reviewers, locations, str(tmp_path))),
        EXPECTED_RECEIPT,
    )
    for name, (_, retained, _) in TABLES.items():
        actual = (
            spark.read.parquet(f"{tmp_path}/{name}")
            .filter("key.a = 1")
            .drop("key", "month")
        )
        assert_same_rows(
            collect_rows(actual), [row[: len(actual.columns)] for row in retained]
        )
    assert get_part_file_mtimes(tmp_path / "reviews/month=01")
    assert get_part_file_mtimes(tmp_path / "reviews") == committed_mtimes
    assert get_part_file_mtimes(locations["reviews"]) == input_mtimes


def test_erasure_is_idempotent_and_fails_if_incomplete(spark, locations, tmp_path):
    erase_people(named(spark, "ann"), locations, f"{tmp_path}/first")
    erased_locations = {name: f"{tmp_path}/first/{name}" for name in TABLES}
    second_receipt = erase_people(
        named(spark, "ann"), erased_locations, f"{tmp_path}/second"
    )
    assert collect_rows(second_receipt, "n_removed") == [(0,)] * 4
    with pytest.raises(IncompleteErasureError, match="reviewers still has 1 rows"):
        erase_people(named(spark, "ann", "bob"), locations, f"{tmp_path}/first")


def test_erasure_job_deletes_intermediate_state(spark, odd_dir):
    assert reviewer_erasure_job(spark, odd_dir).count() == 4
    dir_names = [
        path.name for path in Path(get_shared_folder(spark)).glob("ratingyard-*/*eras*")
    ]
    assert dir_names and all(name.startswith("erased") for name in dir_names)
