"""Replay stored rows as a stream, one date at a time, in their original arrival order."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from vigilake.functions.time import utc_midnight, utc_date
from vigilake.operators.events import get_latest_date
from vigilake.sources import datasets
from vigilake.sources.files import Folder, write_files
from vigilake.sources.scratch import create_scratch_folder
from vigilake.sources.table import file_stream_reader

# Sentinel for the step containing all rows from before the replayed dates.
HISTORY_STEP = date.min


class Replay:
    """Exposes a table in a data directory as a `stream` whose rows are released in `steps`.

    Args:
        last_days: Number of trailing days to replay as separate steps. All earlier rows form the first step,
            `HISTORY_STEP`, and are read in place. By default, every date is staged as a separate step.
        columns: Columns to select in addition to `arrival`. Defaults to all columns.
        arrival: Timestamp column that determines a row's arrival date.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        last_days: int | None = None,
        columns: Sequence[str] | None = None,
        arrival: str = "ingestion_timestamp",
    ):
        select_cols = ["*"] if columns is None else [arrival, *columns]
        df = datasets.read(spark, data_dir, table).select(*select_cols)
        self.folder = Folder(spark, create_scratch_folder(spark))
        self.folder.ensure("released")
        self.stream = file_stream_reader(spark, df.schema).load(
            self.folder / "released", recursiveFileLookup=True
        )
        self.steps: list[date] = []
        if last_days is not None:
            is_history = col(arrival) < utc_midnight(
                get_latest_date(df, column=arrival) - timedelta(days=last_days - 1)
            )
            history_df = (
                datasets.stream(spark, data_dir, table, batch_bytes=None)
                .filter(is_history)
                .select(*select_cols)
            )
            self.stream = history_df.unionByName(self.stream)
            self.steps = [HISTORY_STEP]
            df = df.filter(~is_history)
        write_files(
            df.withColumn("day", utc_date(arrival)),
            self.folder / "waiting",
            split_by="day",
        )
        self.steps += map(date.fromisoformat, self.folder.partitions("waiting", "day"))

    def release(self, step: date) -> None:
        """Move a staged date partition into the stream's source directory. History is available from the start."""
        if step != HISTORY_STEP and step in self.steps:
            self.folder.move(f"waiting/day={step}", f"released/{step}")


def run_replays(
    start: Callable[[str | None], StreamingQuery],
    *replays: Replay,
    steps_per_run: int | None = None,
    watch: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Process each replay step as a separate micro-batch.

    Args:
        start: Starts or resumes the query with a trigger interval, or with None to process available data and stop.
        steps_per_run: Stop the query after this many steps and resume it from its checkpoint. If a running query
            could read a partially released step, it is stopped after every step instead.
        watch: Callback invoked with the query before each stop.
    """
    steps = sorted({step for replay in replays for step in replay.steps})
    is_continuous = (
        steps_per_run != 1 and len(replays) == 1 and replays[0].folder.moves_atomically
    )
    chunk_size = (steps_per_run or len(steps) or 1) if is_continuous else 1
    for chunk_start in range(0, len(steps), chunk_size):
        query = None
        try:
            for step in steps[chunk_start : chunk_start + chunk_size]:
                for replay in replays:
                    replay.release(step)
                query = query or start("0 seconds" if is_continuous else None)
                query.processAllAvailable()
            if not is_continuous:
                query.awaitTermination()
            if watch:
                watch(query)
        finally:
            if query:
                query.stop()
