"""Tests for persisted tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratingyard.operators.rows import sum_per_key
from ratingyard.sources import merged, workspace
from ratingyard.sources.merged import MergedTable
from ratingyard.sources.stored import BatchTable
from tests.build import (
    get_part_file_mtimes,
    create_df,
    get_physical_plan,
    collect_rows,
    stopping_before,
)

SCHEMA = "key string, n bigint"


def add_up(rows):
    return sum_per_key(rows, ["key"])


@pytest.fixture(params=[[], ["key"]], ids=["without keys", "bucketed"])
def sums(request, spark, tmp_path):
    return MergedTable(spark, str(tmp_path), SCHEMA, add_up, request.param)


def test_updates_are_idempotent_and_old_versions_stay_readable(spark, sums):
    assert (sums.version(), collect_rows(sums.read())) == (-1, [])
    for version in (0, 1, 1, 0, 3):
        sums.update(version, create_df(spark, SCHEMA, [(None, 1), (None, 10)]))

    assert sums.version() == 3
    assert [collect_rows(sums.read(version)) for version in (0, 2, None)] == [
        [(None, 11)],
        [(None, 22)],
        [(None, 33)],
    ]


def test_reads_are_isolated_from_partial_and_later_updates(spark, sums):
    df = create_df(spark, SCHEMA, [("a", 1)])
    sums.update(0, df)
    snapshot_df = sums.read()
    with stopping_before("/v1"):
        sums.update(1, df)
    assert collect_rows(sums.read()) == [("a", 1)]

    sums.update(1, df)
    assert (collect_rows(snapshot_df), collect_rows(sums.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_update_shuffles_only_new_rows_and_writes_full_snapshot(
    spark, as_if_large, tmp_path, monkeypatch
):
    plans, original_publish = [], MergedTable._publish

    def spy_publish(table, df, *args):
        plans.append(get_physical_plan(df))
        original_publish(table, df, *args)

    monkeypatch.setattr(MergedTable, "_publish", spy_publish)
    table = MergedTable(spark, str(tmp_path), SCHEMA, add_up, keys=["key"])
    table.update(
        0, spark.range(20_000).selectExpr("CAST(id AS STRING) AS key", "1L AS n")
    )
    for version in (1, 2):
        table.update(version, create_df(spark, SCHEMA, [("7", 5)]))

    plan_above_exchange, _ = plans[-1].split("Exchange")
    assert (
        "Bucketed: true" in plan_above_exchange
        and "Exchange" not in get_physical_plan(table.read())
    )
    (latest_dir,) = tmp_path.glob("v2-*")
    assert collect_rows(
        spark.read.parquet(str(latest_dir)).agg(count("*"), F.max("n"))
    ) == [(20_000, 11)]
    assert [Path(path).name[:2] for path in table.superseded_folders()] == ["v0", "v1"]
    assert not spark.catalog.listTables(pattern="ratingyard*")


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "BUCKET_BYTES", 8_000)
    table = MergedTable(spark, str(tmp_path), SCHEMA, add_up, keys=["key"])
    for version, n_rows in enumerate([10, 20_000, 5]):
        table.update(
            version,
            spark.range(n_rows).selectExpr("CAST(id AS STRING) AS key", "1L AS n"),
        )
    assert sorted(collect_rows(table.read().groupBy("n").count())) == [
        (1, 19_990),
        (2, 5),
        (3, 5),
    ]
    assert len(table.read().inputFiles()) >= 4 * len(table.read(0).inputFiles())


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/table", "n bigint, key string", ["key"])
    assert (table.last_batch(), collect_rows(table.read())) == (-1, [])
    for batch_id, n in ((0, 1), (0, 2), (10, 3)):
        table.append(batch_id, create_df(spark, SCHEMA, [("a", n)]))
    assert (table.last_batch(), sorted(collect_rows(table.read()))) == (
        10,
        [(1, "a"), (3, "a")],
    )


def test_intermediate_checkpoints_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_df = spark.range(0, 1, numPartitions=1)
    files_before = get_part_file_mtimes(checkpoint_dir).keys()
    state = workspace.IterationCheckpoint(initial_df, F.max("id"))
    while state.measured < 3:
        with workspace.stashed(state.rows.selectExpr("id + 1 AS id")) as next_df:
            state.advance(next_df)
    assert collect_rows(state.rows) == [(3,)]
    assert len(get_part_file_mtimes(checkpoint_dir).keys() - files_before) == 1


def test_nested_cache_context_preserves_outer_cache(spark):
    df = spark.range(3)
    with workspace.cached(df):
        with workspace.cached(df):
            assert df.is_cached
        assert df.is_cached
    assert not df.is_cached


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
