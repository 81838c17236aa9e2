"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilake.sources.datasets import stream_files
from vigilake.topics import Topic

START = datetime(2026, 3, 2)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_event(moment: datetime, landed: datetime | None = None, **fields) -> dict:
    """Build a Silver row with event time `moment` and arrival time `landed`, which defaults to the event time."""
    arrival_timestamps = {
        "kafka_timestamp": landed or moment,
        "ingestion_timestamp": landed or moment,
    }
    return {
        **arrival_timestamps,
        "timestamp": moment.replace(tzinfo=UTC).isoformat(),
        **fields,
    }


def make_failed_login(
    moment: datetime, source_ip: str | None = "192.0.2.1", **fields
) -> dict:
    return make_event(moment, source_ip=source_ip, status="failed", **fields)


def make_record(topic: Topic, offset: int, row: dict) -> dict:
    """Convert a Silver row to a record with both Kafka and Bronze fields; each schema selects the columns it needs."""
    raw_json = json.dumps(
        {name: row[name] for name in topic.payload.names if name in row}
    )
    kafka_metadata = {
        "topic": topic.name,
        "partition": 0,
        "offset": offset,
        "timestamp": row["kafka_timestamp"],
    }
    return {**row, **kafka_metadata, "raw_json": raw_json, "value": raw_json.encode()}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null and treating naive timestamps as UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


class FileStreamSource:
    """A streaming file source backed by a directory that tests can append rows to."""

    def __init__(self, spark: SparkSession, parent_dir: Path, schema: StructType):
        self._folder = parent_dir / f"inbox-{uuid4().hex}"
        self._schema = schema
        self._folder.mkdir()
        self.path = str(self._folder)
        self.stream = stream_files(spark, self.path, schema)

    def add(self, rows: Iterable[dict]) -> None:
        staging_path = self._folder / ".incoming"
        pq.write_table(_to_arrow_table(rows, self._schema), staging_path)
        staging_path.rename(self._folder / f"{uuid4().hex}.parquet")


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
