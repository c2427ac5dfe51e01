"""Skew-aware joins between a large DataFrame and a lookup table.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
lookup table that was just deduplicated or aggregated does not, so hot keys are salted here.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from ratingyard.operators.hot_keys import find_hot_keys, get_hot_key_threshold
from ratingyard.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from ratingyard.sources.workspace import cached


class SkewedRows:
    """The skewed side of a join on ``keys``. Hot keys are detected once and reused across joins.

    If given, ``like`` is sampled instead of ``rows``. It should have a similar key distribution and
    be cheaper to compute, such as the input before deduplication. Inside a ``with`` block the rows
    are also shuffled and sorted once and cached, so each iteration shuffles only its lookup table.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ):
        self._rows = rows
        self._keys = list(keys)
        self._like = rows if like is None else like
        self._block: ExitStack | None = None

    def __enter__(self) -> Self:
        self._block = ExitStack()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._block.close()

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join to a lookup table with few rows per key.

        The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise
        hot keys are salted and their lookup rows are replicated to every salt bucket.
        """
        key_types = self._rows.select(self._keys).dtypes
        if lookup.select(self._keys).dtypes != key_types:
            raise TypeError(
                f"keys are matched by hash, so the lookup's must be {key_types}"
            )
        if estimate_size_bytes(lookup) <= get_broadcast_threshold(lookup.sparkSession):
            return self._rows.join(broadcast(lookup), self._keys, how)
        if self._n_lanes is not None:
            lookup = lookup.withColumn(
                "_lane", explode(sequence(lit(0), self._n_lanes - 1))
            )
        rows, keys = self._dealt
        return rows.join(lookup, keys, how).drop("_lane")

    @cached_property
    def _n_lanes(self) -> Column | None:
        """The number of salt buckets for each row's key, or None if there are no hot keys."""
        spark = self._rows.sparkSession
        hot_keys = find_hot_keys(self._like, self._keys)
        if not hot_keys:
            return None
        # Round up to powers of two to limit CASE branches, regardless of the number of hot keys.
        threshold = get_hot_key_threshold(spark)
        max_buckets = 2 * get_shuffle_partitions(spark)
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, n_rows in hot_keys.n_rows.items():
            hashes_by_bucket_count[
                min(2 ** math.ceil(math.log2(2 * n_rows / threshold)), max_buckets)
            ].append(key_hash)
        n_buckets = lit(1)
        for count, key_hashes in hashes_by_bucket_count.items():
            n_buckets = when(hot_keys.key_hash.isin(key_hashes), count).otherwise(
                n_buckets
            )
        return n_buckets

    @cached_property
    def _dealt(self) -> tuple[DataFrame, list[str]]:
        """The rows, salted if needed, and their join keys."""
        rows, keys = self._rows, self._keys
        if self._n_lanes is not None:
            # The salt is stable across task retries; the partition ID spreads out duplicate rows.
            row_hash = F.hash(spark_partition_id(), *_get_hashable_columns(rows))
            rows = rows.withColumn("_lane", pmod(row_hash, self._n_lanes))
            keys = [*keys, "_lane"]
        if self._block:
            n_partitions = get_shuffle_partitions(rows.sparkSession)
            partitioned = rows.repartition(n_partitions, *keys).sortWithinPartitions(
                *keys
            )
            rows = self._block.enter_context(cached(partitioned))
        return rows, keys


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    """Return the quoted names of columns whose types contain no map or variant."""
    names = (
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    return ["`" + name.replace("`", "``") + "`" for name in names]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a single skew-aware join to a table with few rows per key; see ``SkewedRows``."""
    return SkewedRows(rows, keys, like).join(lookup, how)
