"""A health table with one row per stream and micro-batch, built from Spark's progress reports."""

import threading
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from vigilake.operators.frames import create_local_df
from vigilake.schemas import LONG, TEXT, TIME, schema
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.sources.versions import BatchId

_LISTENER_WAIT_SECONDS = 10

HEALTH_SCHEMA = schema(
    stream_id=TEXT,
    batch_id=LONG,
    started_at=TIME,
    duration_ms=LONG,
    input_rows=LONG,
    last_ingested=TIME,
    max_event_time=TIME,
    watermark=TIME,
    updated_groups=LONG,
    state_groups=LONG,
    state_bytes=LONG,
    dropped_as_late=LONG,
)


def health_table(lake: Lakehouse) -> Table:
    return lake.table("health/stream_progress", HEALTH_SCHEMA)


def observe_input(silver_df: DataFrame) -> DataFrame:
    """Observe the input row count and latest ingestion time; Spark's own count omits rows skipped by the scan."""
    last_ingested = unix_micros(F.max("ingestion_timestamp")).alias("last_ingested")
    return silver_df.observe("input", count("*").alias("input_rows"), last_ingested)


def observe_events(events_df: DataFrame) -> DataFrame:
    """Observe the maximum event time; Spark only tracks it when a watermark is set."""
    return events_df.observe(
        "events", unix_micros(F.max("event_time")).alias("max_event_time")
    )


def _to_health_row(progress: StreamingQueryProgress) -> list:
    event_times = {
        name: datetime.fromisoformat(value)
        for name, value in progress.eventTime.items()
    }
    state_operators = progress.stateOperators
    metrics = {
        "stream_id": str(progress.id),
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "duration_ms": progress.batchDuration,
        "input_rows": progress.numInputRows,
        "max_event_time": event_times.get("max"),
        "watermark": event_times.get("watermark"),
        "updated_groups": sum(operator.numRowsUpdated for operator in state_operators),
        "state_groups": sum(operator.numRowsTotal for operator in state_operators),
        "state_bytes": sum(operator.memoryUsedBytes for operator in state_operators),
        "dropped_as_late": sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ),
    }
    for observed in progress.observedMetrics.values():
        metrics |= observed.asDict()
    return [metrics.get(name) for name in HEALTH_SCHEMA.names]


class _ProgressListener(StreamingQueryListener):
    """Buffers progress reports until they are consumed, since a query only retains its last 100."""

    def __init__(self):
        self._waiting: dict[str, deque[StreamingQueryProgress]] = defaultdict(deque)
        self._last_batch: dict[str, int] = {}
        self._heard = threading.Condition()

    def onQueryStarted(self, event) -> None:
        """No-op: start events carry no metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        with self._heard:
            self._waiting[str(event.progress.id)].append(event.progress)
            self._last_batch[str(event.progress.id)] = event.progress.batchId
            self._heard.notify_all()

    def onQueryTerminated(self, event) -> None:
        """No-op: termination events carry no metrics."""

    def take(self, query: StreamingQuery) -> dict[int, StreamingQueryProgress]:
        """Drain the query's reports, keyed by batch ID. Includes `recentProgress`, as the listener may lag."""
        recent_reports = [
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        # The listener is asynchronous, so wait for it to receive the reports already evicted from `recentProgress`.
        oldest_batch_id = recent_reports[0].batchId if recent_reports else -1
        with self._heard:
            self._heard.wait_for(
                lambda: self._last_batch.get(query.id, -1) >= oldest_batch_id,
                _LISTENER_WAIT_SECONDS,
            )
        pending_reports = self._waiting[query.id]
        reports = [
            *recent_reports,
            *(pending_reports.popleft() for _ in range(len(pending_reports))),
        ]
        return {
            progress.batchId: progress
            for progress in reports
            if "addBatch" in progress.durationMs
        }


@contextmanager
def recording_progress(lake: Lakehouse) -> Iterator[Callable[[StreamingQuery], None]]:
    """Register a progress listener and yield a callback that appends health rows for a query's new micro-batches."""
    table = health_table(lake)
    listener = _ProgressListener()

    def record_progress(query: StreamingQuery) -> None:
        version = table.version()
        reports = listener.take(query)
        if new_batches := sorted(
            batch for batch in reports if not version.has(BatchId(query.id, batch))
        ):
            df = create_local_df(
                lake.spark,
                (_to_health_row(reports[batch]) for batch in new_batches),
                HEALTH_SCHEMA,
            )
            table.append(df, BatchId(query.id, new_batches[-1]))

    lake.spark.streams.addListener(listener)
    try:
        yield record_progress
    finally:
        lake.spark.streams.removeListener(listener)
