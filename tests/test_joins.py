"""Tests that lookup joins match plain joins and keep partitions balanced under skew."""

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from ratingyard.operators.joins import SkewedRows, lookup_join
from ratingyard.session import overriding
from tests.build import create_df, get_physical_plan, collect_rows
from tests.compare import assert_same_rows


@pytest.fixture
def facts(spark):
    keys = ["hot", "hot", "unmatched", None]
    rows = [(keys[n % 4], n % 50) for n in range(200)] + [("cold", 1), ("", 2)]
    return create_df(spark, "key string, n int", rows)


@pytest.fixture
def labels(spark):
    rows = [("hot", "a"), ("hot", "b"), ("cold", None), (None, "null"), ("unused", "c")]
    return create_df(spark, "key string, label string", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, labels, as_if_large, how):
    joined = lookup_join(facts, labels, ["key"], how)
    assert "_lane" in get_physical_plan(joined)
    assert_same_rows(collect_rows(joined), collect_rows(facts.join(labels, "key", how)))


def test_salting_supports_special_column_names_and_complex_types(
    facts, labels, as_if_large
):
    complex_facts = facts.withColumns(
        {"a.`b": lit(1), "tags": expr("array(map('k', 1))")}
    )
    joined = lookup_join(complex_facts, labels, ["key"], "left_semi")
    assert joined.columns == complex_facts.columns and joined.count() == 101


def test_lookup_is_broadcast_only_within_threshold(spark, facts, labels):
    assert "Broadcast" in get_physical_plan(lookup_join(facts, labels, ["key"]))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in get_physical_plan(lookup_join(facts, labels, ["key"]))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(3), create_df(spark, "id int", [(1,)]), ["id"])


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with overriding(spark, spark_conf):
        joined = lookup_join(skewed_df, spark.range(5_000).toDF("key"), ["key"])
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 900_000 / 8


def test_iterative_joins_reuse_cached_rows_without_reshuffling(
    spark, facts, labels, as_if_large
):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        with SkewedRows(facts, ["key"]) as cached_facts:
            joined = cached_facts.join(labels)
            assert_same_rows(
                collect_rows(joined), collect_rows(facts.join(labels, "key"))
            )
            plan_above_cache, _ = get_physical_plan(joined).split("InMemoryTableScan")
        assert "Exchange" not in plan_above_cache
        assert "InMemoryTableScan" not in get_physical_plan(cached_facts.join(labels))
