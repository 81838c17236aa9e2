"""Streaming deduplication of resent and replayed messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, spark_partition_id, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from vigilake.operators.events import with_event_time
from vigilake.operators.skew import SALT_BUCKETS
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.streaming.runner import start_append_stream
from vigilake.topics import Topic


def stream_name(topic: Topic) -> str:
    return f"dedup_{topic.name}"


def unique_messages(lake: Lakehouse, topic: Topic) -> Table:
    return lake.table(f"silver/{topic.name}_unique", topic.payload)


def start_dedup(
    lake: Lakehouse, topic: Topic, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct payload with an event time to `unique_messages` once, however late its duplicates arrive.

    State can never be evicted, so it holds only a 32-byte SHA-256 digest of each message, regardless of size.
    Rows are first deduplicated within salt buckets, so that a heavily duplicated message does not skew one task.
    """
    digest = unhex(sha2(to_json(struct(*topic.payload.names)), 256))
    messages_df = with_event_time(silver).select(
        *topic.payload.names, digest.alias("digest")
    )
    partially_deduped_df = messages_df.withColumn(
        "lane", spark_partition_id() % SALT_BUCKETS
    ).dropDuplicates(["digest", "lane"])
    deduped_df = partially_deduped_df.dropDuplicates(["digest"]).drop("digest", "lane")
    table = unique_messages(lake, topic)
    table.declare()
    return start_append_stream(
        table, deduped_df, lake.checkpoint(stream_name(topic)), every
    )
