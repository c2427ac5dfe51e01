"""Match rows against a side table, such as a rule list, broadcast in size-bounded partitions."""

import math
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ratingyard.llm.columns import digest
from ratingyard.operators.joins import lookup_join
from ratingyard.sources.workspace import stash


def with_side_table_matches(
    df: DataFrame,
    output_col: str,
    match_input: Column,
    side_table: DataFrame,
    row_size: Column,
    partition_size: int,
    find_matches: Callable[[pa.Table], Column],
) -> DataFrame:
    """Add an array column ``output_col`` with all ``side_table`` matches for ``match_input``.

    The side table is hash-partitioned so that ``row_size`` sums to about ``partition_size`` per
    partition. ``find_matches`` indexes and broadcasts one partition. With a single partition, ``df``
    is not shuffled. Otherwise it is scanned once per partition, materializing only the matches,
    which are then attached in a single join.
    """
    side_table = side_table.distinct()
    n_partitions = math.ceil(
        (side_table.agg(F.sum(row_size)).first()[0] or 0) / partition_size
    )
    if n_partitions <= 1:
        return df.withColumn(output_col, find_matches(side_table.toArrow()))

    key = digest(match_input).alias("key")
    partition = pmod(xxhash64(*side_table.columns), lit(n_partitions))

    def materialize_matches(partition_id: int) -> DataFrame:
        partition_matches = find_matches(
            side_table.filter(partition == partition_id).toArrow()
        )
        return stash(df.select(key, explode(partition_matches).alias("finding")))

    matches = reduce(DataFrame.union, map(materialize_matches, range(n_partitions)))
    matches_by_key = stash(
        matches.groupBy("key").agg(collect_set("finding").alias("findings"))
    )
    keyed = df.select(key, struct("*").alias("row"))
    row = col("row").withField(output_col, coalesce("findings", array())).alias("row")
    return (
        lookup_join(keyed, matches_by_key, ["key"], "left").select(row).select("row.*")
    )
