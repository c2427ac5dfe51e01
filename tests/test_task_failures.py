"""Tests that retrying partially completed tasks neither loses nor duplicates rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, desc, lit, when

from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import (
    add_global_row_index,
    running_sum,
    add_window_columns,
)
from ratingyard.sources.stored import write_by_route
from ratingyard.sources.topics import FolderTopic
from ratingyard.sources.workspace import IterationCheckpoint
from tests.build import collect_rows

N_ROWS = 200


@pytest.fixture
def unreliable(spark):
    """Return a range DataFrame whose tasks fail on their first attempt after emitting rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost in the test")

    return spark.range(0, N_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_global_row_index_is_correct_after_retry(unreliable):
    indexed_df, _ = add_global_row_index(unreliable, ["id"], "place")
    assert collect_rows(indexed_df) == [(n, n) for n in range(N_ROWS)]


def test_hot_key_running_totals_are_correct_after_retry(spark, unreliable, as_if_large):
    running_count = {"n": running_sum(lit(1))}
    windowed_df = add_window_columns(
        unreliable, [], ["id"], running=running_count, like=spark.range(N_ROWS)
    )
    assert sorted(collect_rows(windowed_df)) == [(n, n + 1) for n in range(N_ROWS)]


def test_checkpoint_metric_is_correct_after_retry(unreliable):
    state = IterationCheckpoint(unreliable, count("*"))
    assert state.measured == state.rows.count() == N_ROWS


def test_routed_output_counts_are_correct_after_retry(unreliable, tmp_path):
    route = when(col("id") < 10, "few").otherwise("many")
    outputs = write_by_route(unreliable, route, ["few", "many"], f"{tmp_path}/out")
    assert [df.count() for df in outputs] == [10, N_ROWS - 10]


def test_published_offsets_are_unique_after_retry(spark, unreliable, tmp_path):
    topic = FolderTopic("t", str(tmp_path))
    payload = col("id").cast("string").cast("binary")
    topic.publish(
        unreliable.withColumns({"msg_key": payload, "msg_value": payload}), "only"
    )
    offsets, values = zip(*collect_rows(topic.read(spark), "msg_offset", "msg_value"))
    assert len(offsets) == len(set(offsets)) == len(set(values)) == N_ROWS


def test_results_are_unchanged_after_shuffle_output_loss(spark, as_if_large):
    df = spark.range(N_ROWS).withColumn("key", col("id") % 2)
    indexed_df, _ = add_global_row_index(df, [desc("id")], "place")
    joined_df = lookup_join(indexed_df, spark.range(2).toDF("key"), ["key"])
    windowed_df = add_window_columns(
        joined_df, ["key"], ["id"], running={"n": running_sum(lit(1))}
    )
    expected = {(n % 2, n, N_ROWS - 1 - n, n // 2 + 1) for n in range(N_ROWS)}

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(2):
        assert sorted(windowed_df.collect()) == sorted(expected)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
