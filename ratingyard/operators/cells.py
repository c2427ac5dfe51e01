"""Operators over a log of puts and deletes to versioned cells.

A cell is identified by row key, column family and qualifier. A delete is a tombstone that masks the
cell's puts at or below its version, regardless of write order. Of the remaining puts, the highest
version is current, with ties broken by the latest write.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import running_max, add_window_columns
from ratingyard.operators.rows import get_latest_per_key, top_per_group

CELL_KEY = ("rowkey", "family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "cell_version", "cell_value")


def is_delete() -> Column:
    """Return whether an entry is a delete. Any other entry is a put."""
    return col("op") == "D"


def get_latest_entries(
    log: DataFrame, write_order: tuple[str, ...] = ("seq_id",)
) -> DataFrame:
    """Return each cell's latest entry: its current put, or the delete that masks all its puts.

    A delete takes precedence over puts of the same version, so this is a simple maximum. This entry
    is the only state needed per cell to merge later writes correctly.
    """
    return get_latest_per_key(
        log, CELL_KEY, ["cell_version", is_delete(), *write_order]
    )


def filter_visible_cells(entries: DataFrame) -> DataFrame:
    """Drop deletes from the latest entries and return the remaining cells."""
    return entries.filter(~is_delete()).select(*CELL_COLUMNS)


def get_current_cells(log: DataFrame, as_of: int | None = None) -> DataFrame:
    """Return the current put of each cell, optionally as of version ``as_of``."""
    entries = log if as_of is None else log.filter(col("cell_version") <= as_of)
    return filter_visible_cells(get_latest_entries(entries))


def get_latest_versions(log: DataFrame, n_versions: int) -> DataFrame:
    """Return up to ``n_versions`` visible versions per cell; ``version_rank`` 1 is the latest.

    A delete masks all older versions, so only the latest ``n_versions`` need to be checked.
    """
    versions = get_latest_per_key(
        log, [*CELL_KEY, "cell_version"], [is_delete(), "seq_id"]
    )
    version_desc = [desc("cell_version")]
    latest_versions = top_per_group(
        versions, CELL_KEY, version_desc, n_versions, "version_rank"
    )
    is_hidden = F.max(is_delete()).over(
        Window.partitionBy(*CELL_KEY).orderBy(*version_desc)
    )
    return (
        latest_versions.withColumn("is_hidden", is_hidden)
        .filter(~col("is_hidden"))
        .select(*CELL_COLUMNS, "version_rank")
    )


def apply_deletes(log: DataFrame) -> DataFrame:
    """Remove deletes and the puts they mask from the log."""
    tombstones = (
        log.filter(is_delete())
        .groupBy(*CELL_KEY)
        .agg(F.max("cell_version").alias("hidden_to"))
    )
    return (
        lookup_join(log.filter(~is_delete()), tombstones, CELL_KEY, "left")
        .filter(col("hidden_to").isNull() | (col("cell_version") > col("hidden_to")))
        .select(log.columns)
    )


def values_as_of(
    requests: DataFrame, history: DataFrame, request_id_col: str
) -> DataFrame:
    """As-of join each distinct request to the version and value of its ``rowkey`` at ``as_of``.

    ``history`` is the log of one column. Requests and entries are unioned and sorted, and each
    request takes the running maximum of the preceding entries, so the cost scales with the sum of
    the input sizes rather than their product. Entries have a null ``request_id_col``, so they sort
    before requests with the same ``as_of``.
    """
    entry = struct(
        "cell_version", is_delete().alias("is_delete"), "seq_id", "cell_value"
    )
    entries = history.select(
        "rowkey", col("cell_version").alias("as_of"), "seq_id", entry.alias("entry")
    )
    timeline = add_window_columns(
        requests.distinct().unionByName(entries, allowMissingColumns=True),
        ["rowkey"],
        ["as_of", request_id_col, "seq_id"],
        running={"best": running_max(col("entry"))},
        like=requests.unionByName(entries, allowMissingColumns=True),
    )
    visible_put = when(~col("best.is_delete"), col("best"))
    return timeline.filter(col("entry").isNull()).select(
        *requests.columns,
        visible_put["cell_version"].alias("cell_version"),
        visible_put["cell_value"].alias("cell_value"),
    )


def column_value(family: str, qualifier: str) -> Column:
    """Return an aggregate that extracts one column's value from a row's current cells."""
    is_target_column = (col("family") == family) & (col("qualifier") == qualifier)
    return F.max(when(is_target_column, col("cell_value")))


@dataclass(frozen=True)
class RowRequest:
    """A point lookup by ``key``, a range scan over ``[start, stop)`` or a ``prefix`` scan."""

    key: str | None = None
    start: str | None = None
    stop: str | None = None
    prefix: str | None = None

    def condition(self) -> Column:
        """Return a predicate that can be pushed down to skip data using Parquet statistics."""
        rowkey, condition = col("rowkey"), lit(True)
        if self.key is not None:
            condition &= rowkey == self.key
        if self.start is not None:
            condition &= rowkey >= self.start
        if self.stop is not None:
            condition &= rowkey < self.stop
        if self.prefix is not None:
            condition &= rowkey.startswith(self.prefix)
        return condition


# Puts in the ``log`` relation that are not masked by a delete.
VISIBLE_PUTS_SQL = """
    SELECT * FROM log
    QUALIFY count(*) FILTER (op = 'D') OVER (
        PARTITION BY rowkey, family, qualifier ORDER BY cell_version DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 0
"""

_CURRENT_PUTS_SQL = f"""
    SELECT * FROM ({VISIBLE_PUTS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY rowkey, family, qualifier
        ORDER BY cell_version DESC, feed_no DESC, seq_id DESC) = 1
"""

# The current puts of ``cell_log``, before and after merging in ``cell_changes``.
LOGGED_CELLS_SQL = (
    f"WITH log AS (SELECT *, 0 AS feed_no FROM cell_log) {_CURRENT_PUTS_SQL}"
)
CHANGED_CELLS_SQL = f"""
    WITH log AS (
        SELECT *, 0 AS feed_no FROM cell_log
        UNION ALL
        SELECT * EXCLUDE batch_no, 1 FROM cell_changes
    )
    {_CURRENT_PUTS_SQL}
"""
