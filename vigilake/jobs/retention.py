"""Vacuuming of files that have been unreferenced for a week and that no stream still needs to read.

The library only deletes files written by the running application. Expired files from earlier runs are
recorded in a deletion list instead, for the storage system's batch delete to process under its own permissions.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from vigilake.analytics.storage import RETENTION
from vigilake.concurrency import run_concurrently
from vigilake.jobs.inventory import list_data_files, stored_folders
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import BATCH_PREFIX, Table
from vigilake.topics import Topic


@dataclass(frozen=True)
class Cleanup:
    """The result of vacuuming one table.

    Attributes:
        deleted_files: Number of data files deleted.
        stale_files: Number of remaining data files that the current version does not reference.
        listed_files: Number of stale files that are expired and recorded in `deletion_list`.
        deletion_list: A folder of text files with one path per line, or None if no files were listed.
    """

    deleted_files: int = 0
    stale_files: int = 0
    listed_files: int = 0
    deletion_list: str | None = None


def _stale_folders(table: Table, files_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the folders that the current version does not reference, with an `is_expired` flag."""
    current = table.version()
    oldest = table.versions.at(cutoff.timestamp())
    consumers = table.followers.unread()
    folder, batch = col("folder"), col("batch")
    references_df = table.versions.folders_since(oldest).withColumnRenamed(
        "number", "used_in"
    )
    grouped = (
        stored_folders(files_df)
        .unionByName(references_df, allowMissingColumns=True)
        .groupBy("folder")
    )
    folders_df = grouped.agg(
        *[
            F.max(name).alias(name)
            for name in ("batch", "files", "modified_at", "used_in")
        ]
    )

    is_current = coalesce(
        batch > current.landed_through, col("used_in") >= current.number, lit(False)
    )
    low_watermark = min(
        [oldest.landed_through, *(consumer.after_batch for consumer in consumers)]
    )
    is_unread = folder.isin(
        [name for consumer in consumers for name in consumer.folders]
    )
    is_needed = coalesce(batch > low_watermark, col("used_in").isNotNull() | is_unread)
    stale_df = folders_df.filter((col("files") > 0) & ~is_current)
    return stale_df.withColumn("is_expired", ~is_needed & (col("modified_at") < cutoff))


def _is_written_by_app(table: Table) -> Column:
    """Check whether this application wrote a folder, either in a batch job or through one of its streams."""
    is_owned = lit(table.folder.is_own("")) | substring_index("folder", "/", 2).isin(
        table.folder.own_names()
    )
    for batch_range in table.folder.own_numbers(BATCH_PREFIX):
        is_owned |= coalesce("batch", lit(-1)).between(
            batch_range.start, batch_range.stop - 1
        )
    return is_owned


def vacuum_table(
    table: Table,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
    dry_run: bool = False,
) -> Cleanup:
    """Vacuum files that were both written and last referenced strictly more than `retention` ago.

    This covers replaced files and orphan files from writes that failed before committing. Files that a stream
    has not yet read are retained no matter how long it has been stopped. With `dry_run`, all expired files are
    recorded in the deletion list and none are deleted.
    """
    if not table.exists():
        return Cleanup()
    files_df = list_data_files(table)
    stale_df = _stale_folders(table, files_df, (now or datetime.now(UTC)) - retention)
    folder_to_delete = when(
        col("is_expired") & _is_written_by_app(table) & lit(not dry_run), col("folder")
    )
    # Only the names of folders that this application deletes are collected to the driver.
    totals = (
        stale_df.groupBy(folder_to_delete.alias("own"), "is_expired")
        .agg(F.sum("files").alias("files"))
        .collect()
    )
    deleted_count = sum(total.files for total in totals if total.own)
    listed_count = (
        sum(total.files for total in totals if total.is_expired) - deleted_count
    )

    deletion_list = None
    if listed_count:
        deletion_list = table.folder / table.folder.fresh_name("_expired/")
        listed_folders_df = stale_df.filter(
            col("is_expired") & folder_to_delete.isNull()
        ).select("folder")
        files_df.join(listed_folders_df, "folder", "left_semi").select(
            "path"
        ).write.text(deletion_list)
    run_concurrently(
        table.spark,
        table.folder.delete_own,
        [total.own for total in totals if total.own],
    )
    return Cleanup(
        deleted_count,
        sum(total.files for total in totals) - deleted_count,
        listed_count,
        deletion_list,
    )


def vacuum_topic(
    lake: Lakehouse,
    topic: Topic,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
    dry_run: bool = False,
) -> dict[str, Cleanup]:
    """Vacuum a topic's Bronze and then its Silver table, stopping at the first error."""
    return {
        layer: vacuum_table(table, now, retention, dry_run)
        for layer, table in lake.maintained(topic).items()
    }
