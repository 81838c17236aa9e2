"""Message broker sources: a Kafka cluster, or Parquet files with the Kafka record schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from vigilake import schemas
from vigilake.operators.bronze import filter_by_topic
from vigilake.sources.datasets import stream_files
from vigilake.topics import Topic


class Broker(Protocol):
    def subscribe(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Stream the topic's records, starting at the earliest offset unless resuming from a checkpoint."""


@dataclass(frozen=True)
class Kafka:
    """A Kafka cluster. Requires the `spark-sql-kafka` connector; `options` are passed through to it."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, topic: Topic) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic.name,
            "startingOffsets": "earliest",
            # Cap the size of catch-up batches, and split hot Kafka partitions across multiple tasks.
            "maxOffsetsPerTrigger": "500000000",
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def subscribe(self, spark: SparkSession, topic: Topic) -> DataFrame:
        records_df = (
            spark.readStream.format("kafka")
            .options(**self.source_options(topic))
            .load()
        )
        return records_df.select(*schemas.WIRE_SCHEMA.names)

    def send(self, messages_df: DataFrame) -> None:
        """Publish each row's `key` and `value` to its `topic` with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        messages_df.select("topic", "key", "value").write.format("kafka").options(
            **options
        ).save()


@dataclass(frozen=True)
class RecordFiles:
    """A broker backed by records archived as Parquet files at `path`."""

    path: str

    def subscribe(self, spark: SparkSession, topic: Topic) -> DataFrame:
        return filter_by_topic(
            stream_files(spark, self.path, schemas.WIRE_SCHEMA), topic
        )


@dataclass(frozen=True)
class RecordStream:
    """A broker backed by an existing stream of records, such as a replay."""

    records: DataFrame

    def subscribe(self, spark: SparkSession, topic: Topic) -> DataFrame:
        return filter_by_topic(self.records, topic)
