"""Detect hot keys, which have too many rows for a single task.

Detection is based on a sample. It affects only how work is partitioned, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, xxhash64

HOT_KEY_THRESHOLD_CONF = "spark.ratingyard.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000
# Any key outside the top N holds less than 1/N of the rows.
MAX_HOT_KEYS = 4_096
# Expected number of sampled rows for a key at the hot key threshold.
PROBED_ROWS = 500


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Estimated row counts of hot keys, indexed by ``key_hash``. Falsy if there are none."""

    key_hash: Column
    n_rows: dict[int, float]

    def __bool__(self) -> bool:
        return bool(self.n_rows)

    def condition(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self.key_hash.isin(list(self.n_rows))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the hottest values of ``keys``. If ``keys`` is empty, all rows form one group."""
    threshold = get_hot_key_threshold(df.sparkSession)
    sample_fraction = min(PROBED_ROWS / threshold, 1.0)
    key_hash = xxhash64(lit(0), *keys)
    hot_key_counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .agg((count("*") / sample_fraction).alias("n_rows"))
        .filter(col("n_rows") > threshold)
        .orderBy(desc("n_rows"))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(key_hash, dict(hot_key_counts))
