"""Compaction of the small files produced by streaming writes."""

from dataclasses import dataclass, field
from datetime import datetime
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from vigilake.analytics.storage import TARGET_FILE_BYTES
from vigilake.concurrency import run_concurrently
from vigilake.jobs.inventory import list_data_files, stored_folders
from vigilake.operators.frames import union_all
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import BATCH_COLUMN, Table, period_of
from vigilake.sources.versions import Version
from vigilake.topics import Topic

# Skip folders whose average file size is at least this fraction of the target, to avoid rewriting them every hour.
_SMALL_FILE_RATIO = 0.25


@dataclass
class _CompactionBacklog:
    """Pending compaction for one time partition: its `folders` and its rows in a range of streaming `batches`.

    `foreign_bytes` is the size of the data for other dates in the same batches.
    """

    files: int = 0
    size_bytes: float = 0
    batches: tuple[int, int] | None = None
    foreign_bytes: float = 0
    folders: list[str] = field(default_factory=list)

    def files_needed(self, target_bytes: int) -> int:
        return max(1, ceil(self.size_bytes / target_bytes))


def _get_streaming_backlog(
    landed_df: DataFrame, day: Column
) -> dict[datetime, _CompactionBacklog]:
    """Estimate the backlog per date. Streamed files are not partitioned by date, so sizes are prorated by row count."""
    counts_df = landed_df.groupBy(
        "_metadata.file_path", "_metadata.file_size", BATCH_COLUMN, day.alias("day")
    ).count()
    row_fraction = col("count") / F.sum("count").over(
        Window.partitionBy(BATCH_COLUMN, "file_path")
    )
    sizes_df = counts_df.repartition(BATCH_COLUMN).withColumn(
        "own", row_fraction * col("file_size")
    )
    batch_stats_df = sizes_df.groupBy(BATCH_COLUMN, "day").agg(
        count("*").alias("files"), F.sum("own").alias("own")
    )
    daily_stats_df = (
        batch_stats_df.withColumn(
            "foreign", F.sum("own").over(Window.partitionBy(BATCH_COLUMN)) - col("own")
        )
        .groupBy(col("day").cast("timestamp_ntz"))
        .agg(
            F.sum("files"),
            F.sum("own"),
            struct(F.min(BATCH_COLUMN), F.max(BATCH_COLUMN)),
            F.sum("foreign"),
        )
    )
    return {
        start: _CompactionBacklog(*stats) for start, *stats in daily_stats_df.collect()
    }


def _get_compaction_backlog(
    table: Table, version: Version, target_bytes: int
) -> dict[datetime, _CompactionBacklog]:
    """Find partitions with newly streamed rows or small files that can be merged. Stale files are not listed."""
    backlog = (
        _get_streaming_backlog(table.read_landed(version), table.day)
        if table.is_streamed()
        else {}
    )
    is_small = col("size_bytes") < col("files") * target_bytes * _SMALL_FILE_RATIO
    candidates = (
        stored_folders(list_data_files(table, version.folders))
        .filter(is_small)
        .collect()
        if version.folders
        else ()
    )
    for candidate in candidates:
        entry = backlog.setdefault(period_of(candidate.folder), _CompactionBacklog())
        entry.folders.append(candidate.folder)
        entry.files += candidate.files
        entry.size_bytes += candidate.size_bytes
    return {
        period: entry
        for period, entry in backlog.items()
        if entry.batches or entry.files > entry.files_needed(target_bytes)
    }


def compact_table(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each partition's small files into files of about `target_bytes` and return the input file count.

    This usually avoids a shuffle: one task per output file reads its share of the input files. A date is only
    filtered in parallel and repartitioned if it makes up less than half of its batches, such as after a catch-up.

    Readers switch to the new files atomically. Concurrently appended rows are preserved, and downstream streams
    are unaffected. The old files remain until the retention job finds them expired.
    """
    version = table.version()
    backlog = (
        _get_compaction_backlog(table, version, target_bytes) if table.exists() else {}
    )
    if not backlog:
        return 0
    landed_df = table.read_landed(version)
    schema = table.schema()

    def compact_partition(period: datetime) -> list[str]:
        entry = backlog[period]
        source_dfs = (
            [table.read_folders(entry.folders, schema)] if entry.folders else []
        )
        if entry.batches:
            in_partition = col(BATCH_COLUMN).between(
                *entry.batches
            ) & table.is_stored_under(period.date())
            source_dfs.append(landed_df.filter(in_partition).drop(BATCH_COLUMN))
        df = union_all(source_dfs)
        num_files = entry.files_needed(target_bytes)
        return table.stage(
            df.repartition(num_files)
            if entry.foreign_bytes > entry.size_bytes
            else df.coalesce(num_files)
        )

    staged_folders = list(
        chain.from_iterable(run_concurrently(table.spark, compact_partition, backlog))
    )
    replaced_folders = [
        folder for entry in backlog.values() for folder in entry.folders
    ]
    landed_through = max(
        (entry.batches[1] for entry in backlog.values() if entry.batches), default=-1
    )
    table.commit(
        staged_folders, schema, replaced_folders, landed_through=landed_through
    )
    return sum(entry.files for entry in backlog.values())


def compact_topic(
    lake: Lakehouse, topic: Topic, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact a topic's Bronze and then its Silver table, stopping at the first error."""
    return {
        layer: compact_table(table, target_bytes)
        for layer, table in lake.maintained(topic).items()
    }
