"""Kafka-to-Bronze ingestion health: throughput, lag, backlog, and missing or duplicate records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    length,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from vigilake.functions.columns import zero_if_null, percentiles
from vigilake.functions.time import MINUTE, SECOND, floor_time, micros_between
from vigilake.operators.bronze import PARTITION_KEY, RECORD_ID, aggregate_offset_bitmaps
from vigilake.operators.ordered import pair_consecutive_points
from vigilake.operators.skew import Lookup
from vigilake.sources.scratch import materialize

# Offsets are unique within a partition, so a block of this many bits holds at most 16,384 records.
_BLOCK_BITS = 14


def offset_health(bronze: DataFrame) -> DataFrame:
    """Report missing offsets, duplicate rows and the share of the topic's rows for each Kafka partition."""
    row_count = F.sum("rows")
    offset_count = F.sum("offsets")
    by_partition = aggregate_offset_bitmaps(bronze).groupBy(*PARTITION_KEY)
    partition_stats = by_partition.agg(
        row_count.alias("row_count"),
        F.min("lowest").alias("min_offset"),
        F.max("highest").alias("max_offset"),
        (F.max("highest") - F.min("lowest") - (offset_count - 1)).alias(
            "missing_offsets"
        ),
        (row_count - offset_count).alias("repeated_rows"),
    )
    return partition_stats.withColumn(
        "topic_share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy("topic")),
    )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find missing offset ranges between ingested records, with the Kafka timestamps of the adjacent records."""
    block_id = shiftright("offset", _BLOCK_BITS)
    # Filter null block IDs up front so that within-block and cross-block pairs share one scan and shuffle.
    records = (
        bronze.filter(block_id.isNotNull())
        .groupBy(*RECORD_ID)
        .agg(F.min("kafka_timestamp").alias("sent"))
    )
    pairs = pair_consecutive_points(
        records.withColumn("record", struct("offset", "sent")),
        PARTITION_KEY,
        "record",
        block_id,
    )
    previous_offset = col("earlier.offset")
    next_offset = col("later.offset")
    return pairs.filter(next_offset - previous_offset > 1).select(
        *PARTITION_KEY,
        (previous_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - previous_offset - 1).alias("missing_offsets"),
        col("earlier.sent").alias("sent_before"),
        col("later.sent").alias("sent_after"),
    )


def throughput(records: DataFrame, smoothing_minutes: int = 5) -> DataFrame:
    """Count records and bytes per topic and minute, with a rolling rate over `smoothing_minutes` clock minutes."""
    minute_stats = records.groupBy(
        "topic", floor_time("timestamp", MINUTE).alias("minute_start")
    ).agg(
        count("*").alias("records"),
        zero_if_null(F.sum(length("value"))).alias("value_bytes"),
        count_distinct("partition").alias("active_partitions"),
    )
    window_seconds = 60 * smoothing_minutes
    rolling_window = (
        Window.partitionBy("topic")
        .orderBy(unix_seconds("minute_start"))
        .rangeBetween(1 - window_seconds, 0)
    )
    return minute_stats.withColumn(
        "records_per_second", F.sum("records").over(rolling_window) / window_seconds
    )


def consumer_lag(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Report Bronze's offset lag behind the broker and the records pending ingestion for each Kafka partition."""
    ingested_offsets = materialize(
        bronze.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("landed_offset"))
    )
    broker_records = Lookup(ingested_offsets, PARTITION_KEY).join(
        records.select(*RECORD_ID, "timestamp"), "left"
    )
    offset = col("offset")
    landed_offset = col("landed_offset")
    pending_timestamp = when(
        landed_offset.isNull() | (offset > landed_offset), col("timestamp")
    )
    offset_lag = F.max(offset) - F.max(landed_offset)
    return (
        broker_records.unionByName(ingested_offsets, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.max(landed_offset).alias("landed_offset"),
            F.max(offset).alias("broker_offset"),
            when(offset_lag < 0, 0).otherwise(offset_lag).alias("offset_lag"),
            count(pending_timestamp).alias("waiting_records"),
            F.min(pending_timestamp).alias("oldest_waiting"),
        )
    )


def backlog_timeline(bronze: DataFrame) -> DataFrame:
    """Count records produced and ingested per topic and minute, with the backlog at the end of each minute."""
    records = bronze.groupBy(*RECORD_ID).agg(
        floor_time(F.min("kafka_timestamp"), MINUTE).alias("sent"),
        floor_time(F.min("ingestion_timestamp"), MINUTE).alias("landed"),
    )
    stage_events = records.unpivot("topic", ["sent", "landed"], "move", "minute_start")
    minute_counts = stage_events.groupBy("topic", "minute_start").agg(
        *[count_if(col("move") == stage).alias(stage) for stage in ("sent", "landed")]
    )
    cumulative_window = Window.partitionBy("topic").orderBy("minute_start")
    return minute_counts.withColumn(
        "backlog", F.sum(col("sent") - col("landed")).over(cumulative_window)
    )


def ingestion_latency(bronze: DataFrame) -> DataFrame:
    """Compute ingestion latency in seconds per Kafka partition: exact mean and maximum, plus percentiles."""
    lag = micros_between("kafka_timestamp", "ingestion_timestamp") / SECOND
    return bronze.groupBy(*PARTITION_KEY).agg(
        count("*").alias("row_count"),
        avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
        *percentiles(lag, p50_lag=0.5, p95_lag=0.95, p99_lag=0.99),
    )
