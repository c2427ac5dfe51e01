"""Start and monitor streaming jobs, and manage their output and checkpoint locations."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratingyard.session import is_local_mode, overriding
from ratingyard.sources import folders
from ratingyard.sources.merged import MergedTable
from ratingyard.sources.replay import TableReplay
from ratingyard.sources.stored import BatchTable
from ratingyard.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

# RocksDB keeps state on executor disks, so state size is not limited by the heap. Each batch
# uploads only its changelog, writes need no prior read, and a join uses one state store, not four.
STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_PROVIDER_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a local file system, the default checkpoint file manager spawns several processes per rename.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
REPORT_SECONDS = 10


@dataclass(frozen=True)
class StreamRun:
    """Output and checkpoint locations of a streaming job. Reuse both to resume the job.

    The output tracks batches by the IDs assigned by the checkpoint in ``progress_dir``, so the two
    directories must be used together. Without ``every``, the job processes the available data and
    stops; with a trigger interval such as ``"1 minute"``, it runs until stopped.
    """

    spark: SparkSession
    output_dir: str
    progress_dir: str
    every: str | None = None

    def batch_table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> BatchTable:
        """Return an append-only table in the output directory."""
        return BatchTable(self.spark, f"{self.output_dir}/{name}", schema, partition_by)

    def merged_table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> MergedTable:
        """Return a table in the output directory that each batch is merged into."""
        return MergedTable(self.spark, f"{self.output_dir}/{name}", schema, merge, keys)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler(batch, batch_id)`` per micro-batch; interrupted batches rerun on restart."""
        started_batch_ids = {
            file.name
            for file in folders.entries(self.spark, f"{self.progress_dir}/offsets")
        }

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A retry skips existing output, so force evaluation to keep the state store up to date.
            if str(batch_id) in started_batch_ids:
                batch.write.format("noop").mode("overwrite").save()
            handler(batch, batch_id)

        self._run(stream.writeStream.outputMode(mode).foreachBatch(process_batch))

    def append_files(self, stream: DataFrame, name: str) -> DataFrame:
        """Append a stream exactly once using Spark's file sink and return the stored rows."""
        path = f"{self.output_dir}/{name}"
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream.schema).parquet(path)

    def _run(self, writer: DataStreamWriter) -> None:
        # A new checkpoint would restart batch IDs at 0, and the output would skip them as committed.
        start_marker = f"{self.output_dir}/_started"
        is_resumable = folders.exists(self.spark, f"{self.progress_dir}/metadata")
        if folders.exists(self.spark, start_marker) and not is_resumable:
            raise FileExistsError(
                f"{self.output_dir} does not belong to {self.progress_dir}"
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with overriding(self.spark, self._settings()):
            query = writer.trigger(**trigger).start(
                checkpointLocation=self.progress_dir
            )
        try:
            folders.make_folder(self.spark, start_marker)
            _await_query(query)
        finally:
            query.stop()

    def _settings(self) -> dict[str, str]:
        """Return the default streaming settings, excluding any already set on the session."""
        session_conf, defaults = self.spark.conf.getAll, {}
        if STATE_PROVIDER_SETTING not in session_conf:
            defaults |= STATE_SETTINGS
        if folders.is_local(self.spark, self.progress_dir):
            defaults |= LOCAL_CHECKPOINT_SETTINGS
        if is_local_mode(self.spark):
            # State partitions are never coalesced, and each one requires a commit in every batch.
            n_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(n_cores)
        return {
            name: value for name, value in defaults.items() if name not in session_conf
        }


def _await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging batch progress and rows dropped by the watermark.

    Spark counts dropped rows at the stateful operator, so for an aggregation the count is taken
    after partial aggregation.
    """
    last_batch_id, is_terminated = -1, False
    while not is_terminated:
        is_terminated = query.awaitTermination(REPORT_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                log.info("batch %d read %d rows", last_batch_id, progress.numInputRows)
                if n_dropped := sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                ):
                    log.warning(
                        "batch %d dropped %d rows behind the watermark",
                        last_batch_id,
                        n_dropped,
                    )


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Create a run with new output and checkpoint locations in the shared directory."""
    base_dir = new_temp_path(spark, "stream")
    return StreamRun(spark, f"{base_dir}/output", f"{base_dir}/progress")


def replay_table(
    job: Callable[[DataFrame, StreamRun], DataFrame], df: DataFrame, order: Column
) -> DataFrame:
    """Replay a table through a streaming job in ``order``, restarting the job for each delivery."""
    replay = TableReplay(df, order)
    run = create_stream_run(df.sparkSession)
    for _ in replay:
        result = job(replay.stream(), run)
    return result
