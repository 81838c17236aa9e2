"""Start and supervise streaming queries.

The `every` parameter is the trigger interval, such as "10 seconds". With None, the query processes all
available data and stops, which suits scheduled runs and backfills.
"""

import time
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vigilake.session import WRITE_SETTINGS, preferring
from vigilake.sources.files import Folder
from vigilake.sources.table import BATCH_PREFIX, Table
from vigilake.sources.versions import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

_POLL_SECONDS = 0.2
_WATCH_SECONDS = 30
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def default_state_partitions(spark: SparkSession) -> int:
    """Over how many tasks a new stream spreads its state for good, unless `spark.sql.shuffle.partitions` says.

    A cluster may have few executors when the stream starts, so there it is never less than Spark's own default.
    """
    sc = spark.sparkContext
    return max(
        sc.defaultParallelism, 1 if sc.master.partition("[")[0] == "local" else 200
    )


def _stream_settings(
    spark: SparkSession, checkpoint: str, is_continuous: bool
) -> dict[str, str]:
    """Return Spark settings that keep state on disk in RocksDB, partitioned across the cluster.

    Long-running streams use changelog checkpointing. Available-now streams write snapshots instead, so
    the next run can load its state without replaying a changelog.
    """
    settings = {
        **WRITE_SETTINGS,
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": str(
            is_continuous
        ).lower(),
        "spark.sql.shuffle.partitions": str(default_state_partitions(spark)),
    }
    if Folder(spark, checkpoint).scheme == "file":
        # A plain rename is atomic on a mounted disk, and Spark's default manager spawns several processes per rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    return settings


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it if its checkpoint exists. The query keeps a copy of its startup config."""
    triggered_writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    with preferring(
        spark, _stream_settings(spark, checkpoint, is_continuous=every is not None)
    ):
        return triggered_writer.option("checkpointLocation", checkpoint).start()


def start_append_stream(
    table: Table, df: DataFrame, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start or resume the table's only append stream, writing `df` through Spark's file sink.

    Raises if a previous run's checkpoint is missing: the sink skips batch IDs it has seen and would silently drop rows.
    """
    if table.has_landed_batches() and not Folder(table.spark, checkpoint).exists(
        "offsets"
    ):
        raise RuntimeError(
            f"{table.folder.path} has been streamed into before, but {checkpoint} is gone"
        )
    start_ms = time.time_ns() // 10**6
    query = start(table.spark, table.stream_writer(df), checkpoint, every)

    def get_batch_number_range() -> range:
        """Return the range of batch numbers (start times in epoch ms) from query start to the last progress report."""
        if (progress := query.lastProgress) is None:
            return range(0)
        return range(
            start_ms,
            round(datetime.fromisoformat(progress.timestamp).timestamp() * 1000)
            + progress.batchDuration
            + 1,
        )

    table.folder.reserve_numbered(BATCH_PREFIX, get_batch_number_range)
    return query


def create_batch_writer(df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Create a `foreachBatch` writer that passes each micro-batch to `handler` with a `BatchId` for idempotent writes.

    The `BatchId` includes the query ID stored in the checkpoint, so batches from a new checkpoint are not
    mistaken for those from a lost one.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(stream_id, batch_number))

    return df.writeStream.foreachBatch(process_batch)


def drain_batch(batch_df: DataFrame) -> None:
    """Write a stateful micro-batch to the noop sink; Spark only commits state if the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()


def skip_applied_batches(table: Table, handler: BatchHandler) -> BatchHandler:
    """Wrap a stateful stream's handler to drain and skip micro-batches already applied to `table`."""

    def process_if_new(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has(batch_id):
            drain_batch(batch_df)
        else:
            handler(batch_df, batch_id)

    return process_if_new


def fail_if_table_replaced(source_table: Table, handler: BatchHandler) -> BatchHandler:
    """Wrap a stateful stream's handler to fail if `source_table` is replaced, rather than publish stale aggregates."""
    initial_generation = source_table.version().generation

    def validate_and_process(batch_df: DataFrame, batch_id: BatchId) -> None:
        if source_table.version().generation != initial_generation:
            raise RuntimeError(
                f"{source_table.folder.path} was replaced; its stream must start over with a new checkpoint"
            )
        handler(batch_df, batch_id)

    return validate_and_process


def supervise_streams(
    streams: Iterable[StreamingQuery],
    on_progress: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Wait for all queries to terminate. If one fails, or fails to start, stop the rest and raise its error.

    `on_progress` is called with each query every 30 seconds and once all queries have terminated.
    """
    queries: list[StreamingQuery] = []
    try:
        for query in streams:
            queries.append(query)
        active_queries, last_reported_at = queries, time.monotonic()
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if on_progress and (
                not active_queries
                or time.monotonic() - last_reported_at > _WATCH_SECONDS
            ):
                last_reported_at = time.monotonic()
                for query in queries:
                    on_progress(query)
    finally:
        for query in queries:
            query.stop()
