"""Skew-resistant row numbering, running aggregates and lag/lead window functions.

A window partitioned by a key sorts all rows of that key in one task. This module range-partitions
the rows of hot keys into chunks and evaluates the window within each chunk. To keep results correct
across chunk boundaries, each chunk receives replicas of the adjacent rows from neighbouring chunks,
one of which carries the running aggregates of all preceding rows.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    expr,
    first,
    from_json,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from ratingyard.functions.dates import JSON_TIME_FORMAT
from ratingyard.operators.hot_keys import HotKeys, find_hot_keys
from ratingyard.session import get_shuffle_partitions
from ratingyard.sources.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index in this many low bits, the partition ID above.
ROW_INDEX_BITS = 33
# Using several chunks per task evens out the imbalance from hash partitioning.
CHUNKS_PER_TASK = 8
# Chunk boundaries are embedded in the query plan, so their number is capped.
MAX_CHUNKS = 16_384
# Rows sampled per chunk boundary, enough to keep chunk sizes within about 25% of the target.
DRAWS_PER_CHUNK = 16


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` that ignores nulls and can merge its own partial results."""

    value: Column
    aggregate: Callable[[str], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of ``value``, including the current row."""
    return RunningAggregate(value, F.sum)


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum of ``value``, including the current row."""
    return RunningAggregate(value, F.max)


def add_global_row_index(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Sort ``rows``, add a zero-based index column ``name``, and return the result and row count.

    The result is sorted both across and within partitions. The sort samples its partition bounds,
    so it is checkpointed to ensure that every later pass sees the same partitions.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, ROW_INDEX_BITS).cast("int")
    row_counts = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    local_index = col(name).bitwiseAND(2**ROW_INDEX_BITS - 1)
    return sorted_rows.withColumn(name, partition_offset + local_index), offsets[-1]


def add_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, RunningAggregate] | None = None,
    nearby: Mapping[str, Callable[[WindowSpec], Column]] | None = None,
    reach: int = 1,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` in ascending ``order``, which must have no ties.

    ``running`` maps column names to cumulative aggregates. ``nearby`` maps column names to window
    functions, such as ``lag`` or a bounded frame, that look at most ``reach`` rows back or ahead.
    ``like`` is sampled instead of ``rows``; it should be similarly distributed and cheaper to compute.
    """
    running, nearby, like = running or {}, nearby or {}, rows if like is None else like
    chunked = rows.withColumns(
        {"_chunk": lit(0), "_at_home": lit(True)}
        | {name: agg.value for name, agg in running.items()}
    )
    if hot_keys := find_hot_keys(like, keys):
        chunked = chunked.withColumn("_chunk", _get_chunk_index(like, hot_keys, order))
        # Without keys every row is hot, so finding boundary rows would sort the whole table again.
        totals_only = not (keys or nearby)
        hot_rows = chunked.filter(hot_keys.condition())
        chunked = chunked.unionByName(
            _replicate_boundary_rows(hot_rows, keys, order, running, reach, totals_only)
        )
    window = Window.partitionBy("_chunk", *keys).orderBy(*order)
    columns = {
        name: window_fn(window) for name, window_fn in nearby.items()
    } | _build_running_columns(running, window)
    return (
        chunked.withColumns(columns).filter("_at_home").select(*rows.columns, *columns)
    )


def _build_running_columns(
    running: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: agg.aggregate(name).over(frame) for name, agg in running.items()}


def _get_chunk_index(
    rows: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> Column:
    """Return the number of chunk boundaries at or before each hot-key row, or 0 for other rows."""
    n_chunks = min(
        CHUNKS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_CHUNKS
    )
    sample_fraction = min(
        n_chunks * DRAWS_PER_CHUNK / sum(hot_keys.n_rows.values()), 1.0
    )
    sort_key = struct(hot_keys.key_hash.alias("_key_hash"), *order)
    sampled_keys = sort_array(collect_set(sort_key))
    boundary_keys = F.filter(
        sampled_keys, lambda _, index: index % DRAWS_PER_CHUNK == 0
    )
    bounds_df = (
        rows.filter(hot_keys.condition())
        .sample(sample_fraction, seed=0)
        .agg(boundary_keys.alias("cuts"))
    )
    # Embed the boundaries in the plan as one literal so every pass and retry uses the same chunks.
    bounds_json, n_bounds = bounds_df.select(
        to_json("cuts", JSON_TIME_FORMAT), size("cuts")
    ).first()
    bounds = sort_array(
        from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType, JSON_TIME_FORMAT)
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    step_sizes = [2**power for power in range(n_bounds.bit_length(), -1, -1)]
    binary_search = F.aggregate(lit(step_sizes), lit(0), advance_index)
    return when(hot_keys.condition(), binary_search).otherwise(0)


def _replicate_boundary_rows(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, RunningAggregate],
    reach: int,
    totals_only: bool,
) -> DataFrame:
    """Replicate each row to all other chunks that have a row within ``reach`` rows of it.

    A chunk's last row carries the key's running aggregates to the next chunk; other replicas do not
    contribute to them. Only boundary rows are shuffled by key alone, at most ``2 * reach`` per
    chunk. With ``totals_only``, the sort key of an arbitrary row represents the whole chunk, which
    allows partial aggregation before the shuffle.
    """
    chunk = col("_chunk")
    if totals_only:
        boundary_rows = chunked.groupBy(chunk, *keys).agg(
            *(first(name).alias(name) for name in order),
            *(agg.aggregate(name).alias(name) for name, agg in running.items()),
        )
        boundary_rows = boundary_rows.withColumns(
            dict.fromkeys(chunked.drop(*boundary_rows.columns).columns, lit(None))
        )
    else:
        chunk_window = Window.partitionBy(chunk, *keys).orderBy(*order)
        is_last = lead(chunk).over(chunk_window).isNull()
        is_interior = lag(chunk, reach).over(chunk_window) == lead(chunk, reach).over(
            chunk_window
        )
        chunk_totals = {
            name: when(is_last, agg)
            for name, agg in _build_running_columns(running, chunk_window).items()
        }
        boundary_rows = chunked.withColumns(
            chunk_totals | {"_is_edge": is_interior.isNull()}
        ).filter("_is_edge")

    key_window = Window.partitionBy(*keys).orderBy(*order)
    routing_columns = {
        "_hosts": collect_set(chunk).over(key_window.rowsBetween(-reach, reach)),
        "_next_chunk": lead(chunk).over(key_window),
    }
    carryover_totals = {
        name: when(chunk == col("_next_chunk"), col(name)) for name in running
    }
    return (
        boundary_rows.withColumns(
            _build_running_columns(running, key_window) | routing_columns
        )
        .withColumn("_chunk", explode(array_remove("_hosts", chunk)))
        .withColumns(carryover_totals | {"_at_home": lit(False)})
        .select(chunked.columns)
    )
