"""Versioned, file-based tables that can be written to while they are being read.

Spark's overwrite mode deletes the old files before the new ones exist. Here each batch write is staged in a
new folder instead, and committed by a small version file that lists the current folders:

    data/<id>/day=<period>   immutable batch output, partitioned by date, date and hour, or `all`
    landing/batch=<number>   appended by Spark's exactly-once file sink and read by downstream streams
    _versions/<number>.json  the current folders, their schema, and the batch IDs already applied

A table expects one writer at a time. A write fails if another writer replaced its input, and can be retried.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    floor,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    unix_millis,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructField, StructType

from vigilake.functions.time import utc_midnight, utc_date
from vigilake.operators.frames import union_all, upsert_rows
from vigilake.schemas import LONG
from vigilake.sources.files import FORMATS, Folder, write_files
from vigilake.sources.followers import ConsumerRegistry
from vigilake.sources.versions import BatchId, Version, VersionLog, WriteConflict

LANDING_DIR = "landing"
BATCH_COLUMN = "batch"
BATCH_PREFIX = f"{LANDING_DIR}/{BATCH_COLUMN}="
ALL_DAYS = "all"

# Partition dates are clamped to this range. Only faulty clocks produce dates outside it.
_FIRST_DAY = date(1970, 1, 1)
_LAST_DAY = date(2199, 12, 31)

# When an append takes a partition past this many folders, the small ones are compacted into files of this size.
_CROWDED_FOLDERS = 32
_COMPACTED_FILE_BYTES = 128 * 2**20


def file_stream_reader(
    spark: SparkSession, schema: StructType, storage_format: str = "parquet"
) -> DataStreamReader:
    """Return a stream reader with no file age limit. By default Spark skips files a week older than the newest seen."""
    options = {**FORMATS[storage_format], "maxFileAge": "10000000d"}
    return spark.readStream.format(storage_format).schema(schema).options(**options)


def to_partition_date(timestamp: Column | str) -> Column:
    """Return the UTC partition date of a timestamp, clamped to the supported range. The mapping is non-decreasing."""
    return least(greatest(utc_date(timestamp), lit(_FIRST_DAY)), lit(_LAST_DAY))


def period_of(folder: str) -> datetime:
    """Return the UTC start of a data folder's date or hour partition. Unpartitioned tables count as one partition."""
    partition_value = folder.partition("/day=")[2]
    return datetime.fromisoformat(
        partition_value if partition_value[:1].isdigit() else _FIRST_DAY.isoformat()
    )


def parse_folder_date(folder: str) -> date:
    return period_of(folder).date()


class Table:
    """A versioned table stored at `path`.

    Args:
        schema: The schema to read with before the first write. Without one, such a read fails.
        split_by: A timestamp column. The table is partitioned by its UTC date, so that updates
            rewrite only the affected partitions.
        by_hour: Partition by hour instead, for tables updated every micro-batch. Existing tables keep their layout.
        storage_format: One of `FORMATS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        split_by: str | None = None,
        by_hour: bool = False,
        storage_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = self.folder.path.rpartition("/")[2]
        self.versions = VersionLog(self.folder)
        self.followers = ConsumerRegistry(self.folder, self.versions, BATCH_PREFIX)
        self.split_by = split_by
        self.by_hour = by_hour
        self.storage_format = storage_format
        self._declared = schema

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the metadata from its last batch write or from `declare`."""
        version = VersionLog(Folder(spark, path)).current()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {path}")
        return cls(
            spark, path, None, version.split_by, version.by_hour, version.storage_format
        )

    @property
    def day(self) -> Column:
        """The partition date of each row."""
        return to_partition_date(self.split_by) if self.split_by else lit(_FIRST_DAY)

    def is_stored_under(self, day: date) -> Column:
        """Return a filter on `Table.day`, expressed as a timestamp range to allow predicate pushdown."""
        condition = lit(True)
        if self.split_by and day > _FIRST_DAY:
            condition &= col(self.split_by) >= utc_midnight(day)
        if self.split_by and day < _LAST_DAY:
            condition &= col(self.split_by) < utc_midnight(day + timedelta(days=1))
        return condition

    def version(self) -> Version:
        version = self.versions.current()
        if version.number and version.storage_format != self.storage_format:
            raise ValueError(
                f"{self.folder.path} is stored as {version.storage_format}, not {self.storage_format}"
            )
        if version.number:
            self.by_hour = version.by_hour
        return version

    def exists(self) -> bool:
        return self.version().number > 0 or self.is_streamed()

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming sink or source."""
        return self.folder.exists(LANDING_DIR)

    def has_landed_batches(self) -> bool:
        """Return whether Spark's file sink has committed any micro-batch."""
        return not self.folder.is_empty(f"{LANDING_DIR}/_spark_metadata")

    def has(self, batch_id: BatchId | None) -> bool:
        """Return whether the batch has already been applied."""
        return batch_id is not None and self.version().has(batch_id)

    def schema(self) -> StructType:
        return self._schema(self.version())

    def days(self) -> set[date]:
        return {parse_folder_date(folder) for folder in self.version().folders}

    def read(self, since: date | None = None) -> DataFrame:
        """Read a snapshot that later writes do not affect. Partitions before `since` are pruned without listing."""
        version = self.version()
        folders = [
            folder
            for folder in version.folders
            if since is None or parse_folder_date(folder) >= since
        ]
        dfs = (
            [self.read_landed(version).drop(BATCH_COLUMN)] if self.is_streamed() else []
        )
        if folders or not dfs:
            dfs.append(self.read_folders(folders, self._schema(version)))
        return (
            union_all(dfs)
            if since is None
            else union_all(dfs).filter(col(self.split_by) >= utc_midnight(since))
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the batch-written rows in the given date partitions."""
        version = self.version()
        return self.read_folders(
            _get_folders_for_days(version, set(days)), self._schema(version)
        )

    def read_around(self, staged: Iterable[str]) -> DataFrame:
        """Read the batch-written rows in the staged folders' partitions and in the adjacent partitions."""
        version = self.version()
        step = timedelta(hours=1) if self.by_hour else timedelta(days=1)
        partitions = {
            period_of(folder) + offset * step
            for folder in staged
            for offset in (-1, 0, 1)
        }
        # Out-of-range dates are clamped, so on the first and last date adjacent hours wrap around midnight.
        partitions |= {
            datetime.combine(min(max(ts.date(), _FIRST_DAY), _LAST_DAY), ts.time())
            for ts in partitions
        }
        folders = [
            folder for folder in version.folders if period_of(folder) in partitions
        ]
        return self.read_folders(folders, self._schema(version))

    def read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given table folders, whether committed or only staged."""
        paths = [self.folder / name for name in folders]
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.load(
            paths, self.storage_format, schema, **FORMATS[self.storage_format]
        )

    def read_landed(self, version: Version) -> DataFrame:
        """Read the streamed rows that are not yet in the folders of `version`, including `BATCH_COLUMN`."""
        folders = [LANDING_DIR] if self.is_streamed() else []
        landed_df = self.read_folders(folders, _with_batch_field(self._schema(version)))
        return landed_df.filter(col(BATCH_COLUMN) > version.landed_through)

    def read_stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream each row exactly once: an initial snapshot, followed by the rows that upstream streams append.

        Each micro-batch reads everything that landed since the previous one, so rows that landed together stay
        together and batch order is preserved. Compaction and later batch appends are not visible to the stream.

        Pass `checkpoint` if the stream will be restarted. Retention then keeps its unread files, and the stream
        fails to resume if any are missing nonetheless, or if the table has been overwritten.
        """
        self.folder.ensure(LANDING_DIR)
        start_version = (
            self._starting_point(checkpoint) if checkpoint else self.version()
        )
        schema = self.schema()
        batches_df = file_stream_reader(
            self.spark, _with_batch_field(schema), self.storage_format
        ).load(self.folder / LANDING_DIR)
        landed_df = batches_df.filter(
            col(BATCH_COLUMN) > start_version.landed_through
        ).drop(BATCH_COLUMN)
        if not start_version.folders:
            return landed_df
        folder_glob = self.folder / ("{" + ",".join(start_version.folders) + "}")
        snapshot_df = file_stream_reader(self.spark, schema, self.storage_format).load(
            folder_glob, recursiveFileLookup=True
        )
        return snapshot_df.unionByName(landed_df)

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each micro-batch exactly once, partitioned by the batch's start time."""
        batched_df = rows.withColumn(BATCH_COLUMN, unix_millis(current_timestamp()))
        options = {**FORMATS[self.storage_format], "path": self.folder / LANDING_DIR}
        return (
            batched_df.writeStream.format(self.storage_format)
            .partitionBy(BATCH_COLUMN)
            .options(**options)
        )

    def declare(self) -> None:
        """Commit the schema, so that a table written only by a stream can be opened by path."""
        if self.version().schema is None:
            self.commit([], self.schema())

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        if not self.has(batch_id):
            self.append_staged(self.stage(rows), rows.schema, batch_id)

    def append_staged(
        self, staged: Sequence[str], schema: StructType, batch_id: BatchId | None = None
    ) -> None:
        """Commit folders returned by `stage`, then compact any partition that has too many folders."""
        self.commit(staged, schema, deliveries=[batch_id])
        current_folders = self.version().folders
        for partition, count in Counter(map(period_of, current_folders)).items():
            if count > _CROWDED_FOLDERS:
                self._merge_small(
                    [
                        folder
                        for folder in current_folders
                        if period_of(folder) == partition
                    ],
                    schema,
                )

    def replace(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        unless_empty: bool = False,
    ) -> None:
        """Overwrite the table's data and schema. With `unless_empty`, empty input is a no-op."""
        if self.has(batch_id):
            return
        landed_through = self._newest_batch()
        staged = self.stage(rows)
        if staged or not unless_empty:
            self.commit(staged, rows.schema, None, [batch_id], landed_through)

    def revise(
        self,
        change: Callable[[DataFrame], DataFrame],
        *deliveries: BatchId,
        days: Iterable[date] = (_FIRST_DAY,),
    ) -> None:
        """Rewrite the given date partitions by applying `change` to them. Omit `days` for an unpartitioned table."""
        snapshot, schema = self.version(), self.schema()
        if not snapshot.has_all(deliveries):
            existing = _get_folders_for_days(snapshot, set(days))
            self.commit(
                self.stage(change(self.read_folders(existing, schema))),
                schema,
                existing,
                deliveries,
                base=snapshot,
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Upsert `rows`, matching on `keys`. `split_by`, if set, must be one of the keys.

        The input is computed once and staged. Only partitions that already exist in the table are merged.
        """
        if self.has(batch_id) or not (staged := self.stage(rows)):
            return
        snapshot = self.version()
        overlap = set(map(period_of, staged)) & set(map(period_of, snapshot.folders))
        existing, updates = (
            [name for name in names if period_of(name) in overlap]
            for names in (snapshot.folders, staged)
        )
        if overlap:
            merged_df = upsert_rows(
                self.read_folders(existing, self.schema()),
                self.read_folders(updates, rows.schema),
                keys,
            )
            staged = [
                name for name in staged if period_of(name) not in overlap
            ] + self.stage(merged_df)
        self.commit(staged, rows.schema, existing, [batch_id], base=snapshot)

    def stage(self, rows: DataFrame) -> list[str]:
        """Write rows to new folders that are invisible to readers until committed. Empty input yields no folders."""
        partition_expr = self.day if self.split_by else lit(ALL_DAYS)
        if self.by_hour:
            hour = pmod(floor(unix_seconds(self.split_by) / 3600), lit(24))
            # Without the rebalance, every task would write a file for every hour. Spark splits skewed hours.
            labeled_df = rows.withColumn(
                "day", format_string("%sT%02d", partition_expr.cast("string"), hour)
            )
            rows = labeled_df.hint("rebalance", "day")
            partition_expr = col("day")
        return list(self.stage_parts(rows, "day", partition_expr).values())

    def stage_parts(
        self, rows: DataFrame, name: str, partition_expr: Column
    ) -> dict[str, str]:
        """Stage one `<name>=<value>` folder per value of `partition_expr`, and return the folders keyed by value."""
        staging_dir = self.folder.fresh_name("data/")
        write_files(
            rows.withColumn(name, partition_expr),
            self.folder / staging_dir,
            name,
            self.storage_format,
        )
        return {
            value: f"{staging_dir}/{name}={value}"
            for value in self.folder.partitions(staging_dir, name)
        }

    def commit(
        self,
        staged: Sequence[str],
        schema: StructType,
        in_place_of: Iterable[str] | None = (),
        deliveries: Sequence[BatchId | None] = (),
        landed_through: int = -1,
        base: Version | None = None,
    ) -> None:
        """Commit the staged folders, replacing the `in_place_of` folders, or all existing data if that is None.

        This is a no-op if the batches in `deliveries` were already applied. Raises `WriteConflict` if the data to
        replace was already replaced, or if the staged partitions gained rows after the `base` version was read.
        """
        with self.versions.turn:
            latest = self.version()
            if latest.has_all(deliveries):
                return
            removed_folders = set(
                latest.folders if in_place_of is None else in_place_of
            )
            changed_partitions = set(
                map(period_of, set(latest.folders) - set((base or latest).folders))
            )
            is_stale = (
                changed_partitions & set(map(period_of, staged))
                or 0 <= landed_through <= latest.landed_through
            )
            if is_stale or not removed_folders <= set(latest.folders):
                raise WriteConflict(f"{self.folder.path} was changed by another job")
            version = Version(
                number=latest.number + 1,
                committed_at=time.time(),
                schema=schema.jsonValue(),
                split_by=self.split_by,
                folders=[
                    *(
                        folder
                        for folder in latest.folders
                        if folder not in removed_folders
                    ),
                    *staged,
                ],
                landed_through=max(latest.landed_through, landed_through),
                deliveries=latest.deliveries | dict(filter(None, deliveries)),
                generation=latest.generation + (in_place_of is None),
                by_hour=self.by_hour,
                storage_format=self.storage_format,
            )
            self.versions.add(version)

    def _merge_small(self, folders: list[str], schema: StructType) -> None:
        """Compact a partition's folders, skipping the largest as long as each exceeds all smaller ones combined.

        The remaining folders grow exponentially in size, which keeps both folder count and write amplification low.
        """
        sizes, names = zip(
            *sorted((self.folder.size(folder), folder) for folder in folders)
        )
        cumulative_sizes = list(accumulate(sizes))
        count = max(
            (i + 1 for i, size in enumerate(sizes) if 2 * size <= cumulative_sizes[i]),
            default=0,
        )
        if count:
            compacted_df = self.read_folders(names[:count], schema).coalesce(
                cumulative_sizes[count - 1] // _COMPACTED_FILE_BYTES + 1
            )
            with suppress(WriteConflict):
                self.commit(self.stage(compacted_df), schema, names[:count])

    def _schema(self, version: Version) -> StructType:
        if version.schema is not None:
            return StructType.fromJson(version.schema)
        if self._declared is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return self._declared

    def _starting_point(self, checkpoint: str) -> Version:
        start_version = self.followers.enrol(checkpoint)
        if start_version.generation != self.version().generation:
            raise RuntimeError(
                f"{self.folder.path} was replaced; its stream must start over without {checkpoint}"
            )
        # Spark would silently skip missing files.
        unread = self.followers.unread_by(checkpoint)
        if not all(map(self.folder.exists, unread.folders)) or self._lacks_landed_files(
            unread.after_batch
        ):
            raise FileNotFoundError(
                f"{self.folder.path} has lost files that {checkpoint} has yet to read"
            )
        return start_version

    def _lacks_landed_files(self, after_batch: int) -> bool:
        """Return whether a file the sink committed after `after_batch` is missing, which makes a batch read fail."""
        try:
            if self.has_landed_batches():
                self.read_folders(
                    [LANDING_DIR], _with_batch_field(self.schema())
                ).filter(col(BATCH_COLUMN) > after_batch).count()
        except Py4JJavaError as error:
            if "FILE_NOT_EXIST" not in str(error):
                raise
            return True
        return False

    def _newest_batch(self) -> int:
        if not self.is_streamed():
            return -1
        return (
            self.read_landed(self.version())
            .agg(coalesce(F.max(BATCH_COLUMN), lit(-1)))
            .first()[0]
        )


def _get_folders_for_days(version: Version, days: set[date]) -> list[str]:
    return [folder for folder in version.folders if parse_folder_date(folder) in days]


def _with_batch_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(BATCH_COLUMN, LONG)])
