"""The commit log: numbered version files that list a table's current folders."""

import json
import threading
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from vigilake.sources.files import Folder

# Keyed by table path. Some stores let a rename overwrite an existing file, so commits are serialized across threads.
_commit_locks: dict[str, AbstractContextManager] = {}


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer has replaced rows that a write depends on."""


class BatchId(NamedTuple):
    """Identifies an input batch so that a table can detect replays. Numbers increase monotonically per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A table version: the data in `folders`, plus any streamed batches after `landed_through`.

    `generation` is incremented on every full overwrite.
    """

    number: int = 0
    committed_at: float = 0.0
    schema: dict | None = None
    split_by: str | None = None
    folders: Sequence[str] = ()
    landed_through: int = -1
    deliveries: dict[str, int] = field(default_factory=dict)
    generation: int = 0
    by_hour: bool = False
    storage_format: str = "parquet"

    def has(self, batch_id: BatchId) -> bool:
        return self.deliveries.get(batch_id.source, -1) >= batch_id.number

    def has_all(self, batch_ids: Iterable[BatchId | None]) -> bool:
        """Return whether writing these batches would be a replay. Raises if only some were already applied."""
        applied_flags = {
            self.has(batch_id) for batch_id in batch_ids if batch_id is not None
        }
        if len(applied_flags) > 1:
            raise RuntimeError(
                "another job has applied a part of this input; run again for the rest"
            )
        return applied_flags == {True}


class VersionLog:
    """A table's version history. Version 0 is the state before any batch write and has no file."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_seen = Version()
        self.turn = _commit_locks.setdefault(folder.path, threading.Lock())

    def __getitem__(self, number: int) -> Version:
        return (
            Version(**json.loads(self._folder.read_text(_version_file_name(number))))
            if number
            else Version()
        )

    def current(self) -> Version:
        """Find the latest version by exponential search: numbers are contiguous and streams create too many to list."""

        def is_missing(offset: int) -> bool:
            return not self._folder.exists(_version_file_name(latest.number + offset))

        latest, upper_bound = self._last_seen, 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if num_newer := bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        ):
            latest = self._last_seen = self[latest.number + num_newer]
        return latest

    def at(self, timestamp: float) -> Version:
        """Return the last version committed before `timestamp`, given in epoch seconds."""
        return self[
            bisect_left(
                range(1, self.current().number + 1),
                timestamp,
                key=lambda n: self[n].committed_at,
            )
        ]

    def folders_since(self, oldest: Version) -> DataFrame:
        """Return a (`folder`, `number`) row per folder of each version from `oldest` on, reading the log with Spark."""
        spark = self._folder.spark
        latest_number = self.current().number
        pattern = (
            commonprefix(
                [
                    _version_file_name(oldest.number),
                    _version_file_name(latest_number + 1),
                ]
            )
            + "*.json"
        )
        versions_df = spark.read.json(
            [self._folder / pattern] if latest_number else [],
            "number bigint, folders array<string>",
        )
        return versions_df.filter(col("number") >= oldest.number).select(
            explode("folders").alias("folder"), "number"
        )

    def add(self, version: Version) -> None:
        """Commit a new version. Raises `FileExistsError` if another writer already committed that number."""
        self._folder.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._last_seen = version


def _version_file_name(number: int) -> str:
    return f"_versions/{number:012d}.json"
