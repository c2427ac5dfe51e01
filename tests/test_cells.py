"""Tests for the versioned cell store."""

import os
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from ratingyard.operators.cells import CELL_KEY, RowRequest, get_current_cells
from ratingyard.plans.cells import load_review_cells, scan_rows, upsert_cells
from ratingyard.sources.cell_store import MAX_FILE_BYTES, CellStore, write_sorted_cells
from ratingyard.sources.tables import load_table
from tests.build import (
    get_part_file_mtimes,
    create_df,
    get_physical_plan,
    collect_rows,
    stopping_before,
)


def log(spark, *entries):
    """Build a cell log from (row key, version, value) in write order; no value means a delete."""
    rows = [
        (seq_id, rowkey, "f", "q", version, value, "P" if value else "D")
        for seq_id, (rowkey, version, value) in enumerate(entries)
    ]
    return create_df(spark, "cell_log", rows)


def values(cells):
    return dict(collect_rows(cells, "rowkey", "cell_value"))


def test_conflicts_resolve_by_version_then_delete_then_write_order(spark):
    entries = log(
        spark,
        *[("late and old", 2, "kept"), ("late and old", 1, "lost")],
        *[("tie", 1, "lost"), ("tie", 1, "kept")],
        *[("deleted", 1, None), ("deleted", 1, "lost")],
        *[("back", 1, "first"), ("back", 2, None), ("back", 3, "kept")],
    )
    assert values(get_current_cells(entries)) == dict.fromkeys(
        ["late and old", "tie", "back"], "kept"
    )
    assert values(get_current_cells(entries, as_of=1))["back"] == "first"
    assert "back" not in values(get_current_cells(entries, as_of=2))


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    existing = log(
        spark, ("a", 5, "old"), ("b", 5, "old"), ("c", 5, "old"), ("d", 5, None)
    )
    changes = log(
        spark, ("a", 5, "new"), ("b", 4, "new"), ("c", 5, None), ("d", 5, "new")
    )
    store = CellStore(spark, str(tmp_path))
    with stopping_before("/v1"):
        upsert_cells(existing, changes, str(tmp_path))
    assert values(store.read()) == dict.fromkeys("abc", "old")

    outcomes = collect_rows(
        upsert_cells(existing, changes, str(tmp_path)), "rowkey", "outcome"
    )
    assert dict(outcomes) == {"a": "updated", "b": "kept", "c": "deleted"}
    upsert_cells(existing, changes, str(tmp_path))
    assert values(store.read()) == {"a": "new", "b": "old"}


def test_bulk_load_writes_size_limited_sorted_files_with_disjoint_keys(
    spark, sample_dir, tmp_path
):
    reviews = load_table(spark, sample_dir, "reviews")
    load_review_cells(reviews, f"{tmp_path}/load", max_file_bytes=400_000)

    paths = get_part_file_mtimes(tmp_path / "load/cells")
    keys_per_file = [
        list(zip(*pq.read_table(path).select(CELL_KEY).to_pydict().values()))
        for path in paths
    ]
    assert len(keys_per_file) > 5 and all(
        os.path.getsize(path) <= 400_000 for path in paths
    )
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1][0] < next_keys[0][0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    n_missing_key = reviews.filter("item IS NULL OR ts IS NULL").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/load/rejected").count() == n_missing_key > 0


def test_write_fails_when_cell_exceeds_max_file_size(spark, tmp_path):
    with pytest.raises(ValueError, match="exceed"):
        write_sorted_cells(
            log(spark, ("a", 1, "x")), f"{tmp_path}/cells", max_file_bytes=100
        )
    assert get_part_file_mtimes(tmp_path) == {}


@pytest.mark.parametrize(
    ("wanted", "pushed"),
    [
        (RowRequest(key="P1"), "EqualTo(rowkey,P1)"),
        (
            RowRequest(start="P1", stop="P2"),
            "GreaterThanOrEqual(rowkey,P1), LessThan(rowkey,P2)",
        ),
        (RowRequest(prefix="P"), "StringStartsWith(rowkey,P)"),
    ],
)
def test_row_key_predicates_are_pushed_down(spark, odd_dir, wanted, pushed):
    plan = get_physical_plan(
        scan_rows(load_table(spark, odd_dir, "cell_log"), {"only": wanted})
    )
    assert pushed in plan and "Exchange" not in plan


@pytest.mark.parametrize("max_file_bytes", [MAX_FILE_BYTES, 10_000])
def test_point_lookup_after_upsert_skips_most_files(spark, tmp_path, max_file_bytes):
    store = CellStore(spark, str(tmp_path), max_file_bytes)
    store.start(log(spark, *((f"row {n:05d}", 1, "old") for n in range(20_000))))
    store.upsert(1, log(spark, ("row 12345", 2, "new")))

    result = scan_rows(store.read(), {"get": RowRequest(key="row 12345")})
    assert values(result) == {
        "row 12345": "new"
    } and "EqualTo(rowkey" in get_physical_plan(result)
    files = list(get_part_file_mtimes(next(tmp_path.glob("v1-*"))))
    rowkey_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics for file in files
    ]
    assert (
        sum(stats.min <= "row 12345" <= stats.max for stats in rowkey_stats)
        <= len(files) / 8
    )
    assert max(map(os.path.getsize, files)) <= max_file_bytes
