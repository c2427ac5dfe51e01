"""Shared DataFrame helpers. Grouped operations reduce their data map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, row_number, struct

from ratingyard.session import estimate_size_bytes

# A Parquet row group is read by a single task and is typically one to two times this size.
ROW_GROUP_BYTES = 64 * 2**20
# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 256 * 2**10


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def deduplicate_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per review, with ``review_id`` and ``columns``.

    Rows with the same ID are exact duplicates. Using ``distinct`` keeps this a hash aggregation,
    whereas picking one row per ID would force a sort.
    """
    return reviews.select("review_id", *columns).distinct()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order`` value for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), struct(*order)).alias("_newest"))
        .select(*keys, "_newest.*")
    )


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their names."""
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sum_exprs)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order``, ranked from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so a group contributes
    at most ``n`` rows per task regardless of its size.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def get_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, applying the limit before the ranking window."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns
    )


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive, reused column while preventing the optimizer from inlining it.

    Catalyst inlines a regular column's expression into every filter that references it. A
    generator acts as an optimization barrier, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer row groups than cores to parallelize expensive per-row work.

    Large inputs already use all cores and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(n_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < n_cores * ROW_GROUP_BYTES
        else df
    )
