"""Health metrics for ingestion from the broker into Bronze."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics import ingestion
from vigilake.sources.datasets import read


def partition_offset_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, duplicate offsets and load per broker partition."""
    return ingestion.offset_health(read(spark, data_dir, "bronze_records"))


def offset_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact offset ranges missing from Bronze so that they can be backfilled."""
    return ingestion.offset_gaps(read(spark, data_dir, "bronze_records"))


def broker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per topic and minute, with a five-minute rate."""
    return ingestion.throughput(read(spark, data_dir, "wire_records"))


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag between the broker and Bronze per partition."""
    return ingestion.consumer_lag(
        read(spark, data_dir, "wire_records"), read(spark, data_dir, "bronze_records")
    )


def consumer_backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer backlog per minute to show stalls and recovery speed."""
    return ingestion.backlog_timeline(read(spark, data_dir, "bronze_records"))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the latency from send to ingestion per broker partition."""
    return ingestion.ingestion_latency(read(spark, data_dir, "bronze_records"))
