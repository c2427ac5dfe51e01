"""Create, restate, compact and query warehouse tables in the session catalog."""

import json
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate, chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, get, lit, pmod

from ratingyard.session import overriding
from ratingyard.sources import folders
from ratingyard.sources.folders import ManagedFolder
from ratingyard.sources.stored import write_table
from ratingyard.sources.workspace import new_temp_path

TARGET_FILE_BYTES = 256 * 2**20
STAGING_FOLDER = "_replacement"


class RowCountMismatchError(RuntimeError):
    """Raised when a job's output row count differs from the count expected from its input."""


def create_database(spark: SparkSession) -> str:
    """Create an empty database in the shared working directory and return its name."""
    location = new_temp_path(spark, "warehouse")
    name = location.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION {quoted(location)}")
    return name


def create_table(
    spark: SparkSession, table: str, schema: str, *partition_by: str
) -> None:
    """Create a managed Parquet table if it does not exist."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({quoted(table)}) ({schema}) "
        f"USING parquet {partition_clause}"
    )


def add_columns(
    spark: SparkSession, table: str, column_types: Mapping[str, str]
) -> None:
    """Add missing columns to a table. On a type conflict, raise ``TypeError`` and add none."""
    existing = {name.lower(): dtype for name, dtype in spark.table(table).dtypes}
    for name, dtype in column_types.items():
        if existing.get(name.lower(), dtype) != dtype:
            raise TypeError(
                f"{table}.{name} is {existing[name.lower()]} and cannot become {dtype}"
            )
    if new_columns := [
        f"`{name}` {dtype}"
        for name, dtype in column_types.items()
        if name.lower() not in existing
    ]:
        spark.sql(
            f"ALTER TABLE IDENTIFIER({quoted(table)}) ADD COLUMNS ({', '.join(new_columns)})"
        )


def append_rows(df: DataFrame, table: str, *partition_by: str) -> None:
    """Append rows to a table, rebalancing to avoid small files even with skewed partitions."""
    _prepare_for_insert(df, table, *partition_by).write.insertInto(table)


def overwrite_partitions(df: DataFrame, table: str, partition_column: str) -> None:
    """Overwrite only the partitions present in ``df``, which may be read from the same table.

    The rows are first staged in a hidden ``_replacement`` directory under the table, to avoid
    reading files that are being overwritten. Spark deletes a partition before moving the new one
    in, so the staged data is retained on failure for ``with_unfinished_rows`` to recover.
    """
    spark = df.sparkSession
    staging_dir = ManagedFolder(spark, get_table_location(spark, table), STAGING_FOLDER)
    staged_df = write_table(df, f"{staging_dir.path}/rows")
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        _prepare_for_insert(staged_df, table, partition_column).write.insertInto(
            table, overwrite=True
        )
    staging_dir.discard()


@contextmanager
def with_unfinished_rows(spark: SparkSession, table: str) -> Iterator[DataFrame]:
    """Yield the table's rows plus those staged by interrupted overwrites (flagged ``is_saved``).

    The caller must rewrite the staged rows' partitions within the block. If it exits without
    error, the staged data is marked as done.
    """
    staging_dirs = folders.entries(
        spark, get_table_location(spark, table), prefix=STAGING_FOLDER
    )
    staged_paths = (
        f"{entry.path}/rows"
        for entry in staging_dirs
        if folders.exists(spark, f"{entry.path}/rows")
    )
    pending_paths = [
        path for path in staged_paths if not folders.exists(spark, f"{path}.done")
    ]
    table_df = spark.table(table)
    staged_df = spark.read.schema(table_df.schema).parquet(*pending_paths)
    yield table_df.withColumn("is_saved", lit(False)).union(
        staged_df.select("*", lit(True))
    )
    for path in pending_paths:
        folders.make_folder(spark, f"{path}.done")


def _prepare_for_insert(df: DataFrame, table: str, *partition_by: str) -> DataFrame:
    """Match the table's column order, since inserts are positional, and add a rebalance hint."""
    return df.select(df.sparkSession.table(table).columns).hint(
        "rebalance", *partition_by
    )


def get_partition_sizes(table_df: DataFrame, partition_column: str) -> DataFrame:
    """Return ``n_files``, ``n_bytes`` and ``n_rows`` per partition of an untransformed table scan."""
    return (
        table_df.groupBy(partition_column, "_metadata.file_path", "_metadata.file_size")
        .agg(count("*").alias("n_rows"))
        .groupBy(partition_column)
        .agg(
            count("*").alias("n_files"),
            F.sum("file_size").alias("n_bytes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def compact_partitions(
    spark: SparkSession,
    table: str,
    partition_column: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact partitions with more files than their size requires and return their values.

    A single job writes all new files alongside the old ones. Once row counts are validated, the
    partition locations are updated in the catalog one at a time. If interrupted, each partition
    has either all its old or all its new files. Old files are retained for in-flight readers.
    """
    table_df = spark.table(table)
    # Safe to collect: one row per partition, no more than the catalog itself holds.
    sizes = get_partition_sizes(table_df, partition_column).collect()
    fragmented = [
        size for size in sizes if size.n_files > math.ceil(size.n_bytes / file_bytes)
    ]
    if not fragmented:
        return []
    compacted_dir = ManagedFolder(
        spark, f"{get_table_location(spark, table)}/_compacted", "files"
    )
    try:
        _rewrite_partitions(
            table_df, partition_column, fragmented, file_bytes, compacted_dir.path
        )
    except Exception:
        compacted_dir.discard()
        raise
    for slot, size in enumerate(fragmented):
        spark.sql(
            f"ALTER TABLE IDENTIFIER({quoted(table)}) "
            f"PARTITION ({partition_column} = {quoted(str(size[partition_column]))}) "
            f"SET LOCATION {quoted(f'{compacted_dir.path}/slot={slot}')}"
        )
    return [size[partition_column] for size in fragmented]


def _rewrite_partitions(
    table_df: DataFrame,
    partition_column: str,
    sizes: list[Row],
    file_bytes: int,
    path: str,
) -> None:
    """Write partition ``sizes[n]`` to ``slot=n`` with one task per file and validate row counts."""
    values = [size[partition_column] for size in sizes]
    n_files = [math.ceil(size.n_bytes / file_bytes) for size in sizes]
    task_offsets = [0, *accumulate(n_files)]
    slot_map = create_map(
        *chain.from_iterable((lit(v), lit(n)) for n, v in enumerate(values))
    )
    # Hashing the source file and row index distributes even duplicate rows and is stable on retry.
    row_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    df = table_df.filter(col(partition_column).isin(values)).withColumns(
        {"slot": slot_map[col(partition_column)], "_place": row_hash}
    )
    task_id = get(lit(task_offsets), "slot") + pmod("_place", get(lit(n_files), "slot"))
    output_df = df.repartitionById(task_offsets[-1], task_id).drop(
        "_place", partition_column
    )
    output_df.write.partitionBy("slot").parquet(path)

    written_df = table_df.sparkSession.read.schema(output_df.schema).parquet(path)
    row_counts = dict(written_df.groupBy("slot").count().collect())
    for slot, size in enumerate(sizes):
        if row_counts.get(slot) != size.n_rows:
            raise RowCountMismatchError(
                f"{values[slot]}: {size.n_rows} rows became {row_counts.get(slot, 0)}"
            )


def run_query(spark: SparkSession, sql: str, tables: Mapping[str, str]) -> DataFrame:
    """Query catalog tables and named Parquet locations, failing fast on unresolved names.

    The locations are registered as temp views in an isolated session, so they cannot shadow other
    callers' tables. The SQL is wrapped in a subquery, so it cannot be a DDL or DML command.
    """
    session = spark.newSession()
    for setting, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(setting):
            session.conf.set(setting, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    for name, location in tables.items():
        session.read.parquet(location).createTempView(name)
    return session.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")


def store_query(
    spark: SparkSession, sql: str, tables: Mapping[str, str], result_table: str
) -> DataFrame:
    """Save the result of ``run_query`` as ``result_table``.

    The result is written to a staging table, which is then renamed. Any previous result remains in
    the catalog, with ``_retired_`` and a random suffix appended to its name.
    """
    result_df = run_query(spark, sql, tables)
    staging_table, retired_table = (
        f"{result_table}_{role}_{uuid.uuid4().hex}" for role in ("staging", "retired")
    )
    result_df.write.saveAsTable(staging_table, format="parquet")
    if spark.catalog.tableExists(result_table):
        _rename_table(spark, result_table, retired_table)
    _rename_table(spark, staging_table, result_table)
    return spark.table(result_table)


def _rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE IDENTIFIER({quoted(table)}) RENAME TO IDENTIFIER({quoted(new_name)})"
    )


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED IDENTIFIER({quoted(table)}) AS JSON")
    return json.loads(details.first()[0])["location"]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
