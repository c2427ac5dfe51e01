"""Test helpers for building small inputs, inspecting query plans and injecting failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ratingyard.operators.hot_keys import HOT_KEY_THRESHOLD_CONF
from ratingyard.sources import folders
from ratingyard.sources.replay import DELIVERIES_SETTING
from ratingyard.sources.tables import SCHEMAS, stream_parquet
from ratingyard.streaming.run import StreamRun
from tests.odd_tables import create_arrow_table

# Exercise the large-data code paths on small tables: disable automatic broadcast joins, lower the
# hot key threshold and split streams into more batches.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_THRESHOLD_CONF: "20",
    DELIVERIES_SETTING: "4",
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(**offset)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts; ``schema`` is DDL or a standard table name."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, with time zone-aware timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    """Write text files with the given lines and return their directory."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def get_part_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of every part file under a directory."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in sorted(Path(directory).rglob("part-*"))
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class FileStreamSource:
    """A streaming file source that tests populate with rows of a standard table, one file at a time."""

    def __init__(self, spark: SparkSession, directory: Path, table: str):
        directory.mkdir(parents=True)
        self.path = str(directory)
        self._spark = spark
        self._schema = SCHEMAS[table]
        self._n_files = 0

    def deliver(self, rows: list) -> None:
        """Write the rows to a new Parquet file in the source directory."""
        self._n_files += 1
        pq.write_table(
            create_arrow_table(rows, self._schema),
            f"{self.path}/{self._n_files}.parquet",
        )

    def stream(self) -> DataFrame:
        """Read the source directory as a streaming DataFrame."""
        return stream_parquet(self._spark, self.path, self._schema)


@contextmanager
def stopping_before(target_part: str) -> Iterator[None]:
    """Inject and expect a failure before a directory is moved to a path containing ``target_part``."""
    original_move = folders.move

    def failing_move(spark: SparkSession, source: str, target: str) -> None:
        if target_part in target:
            raise InterruptedError("stopped by the test")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "move", failing_move)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopping_after_batch() -> Iterator[None]:
    """Inject and expect a failure after a batch writes its output but before its checkpoint commit."""
    original_each_batch = StreamRun.each_batch

    def failing_each_batch(
        run: StreamRun, stream: DataFrame, handler: Callable, **options
    ) -> None:
        def handle_and_fail(batch: DataFrame, batch_id: int) -> None:
            handler(batch, batch_id)
            raise InterruptedError("stopped by the test")

        original_each_batch(run, stream, handle_and_fail, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamRun, "each_batch", failing_each_batch)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
