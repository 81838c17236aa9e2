"""Data quality queries for the Bronze and Silver layers."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics import lateness, quality
from vigilake.functions.time import HOUR, floor_time
from vigilake.operators.bronze import filter_by_topic
from vigilake.operators.frames import union_all
from vigilake.sources.datasets import read, read_silver
from vigilake.topics import FIREWALL, TOPICS


def bronze_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed message rate and validation status per topic and ingestion hour."""
    bronze = read(spark, data_dir, "bronze_records")
    hour = floor_time("ingestion_timestamp", HOUR).alias("hour_start")
    return union_all(
        quality.topic_quality(filter_by_topic(bronze, topic), topic, hour)
        for topic in TOPICS
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing observed payload fields and types with the Silver schemas."""
    bronze = read(spark, data_dir, "bronze_records")
    return union_all(
        quality.schema_drift(filter_by_topic(bronze, topic), topic) for topic in TOPICS
    )


def silver_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and min/max values of every Silver payload column."""
    return union_all(
        quality.field_profile(df, topic)
        for topic, df in read_silver(spark, data_dir).items()
    )


def silver_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver values that violate their field's domain constraints."""
    return union_all(
        quality.domain_violations(df, topic)
        for topic, df in read_silver(spark, data_dir).items()
    )


def repeated_event_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from resends and replays inflate each topic's daily bad event count."""
    return union_all(
        quality.duplicate_event_counts(df, topic)
        for topic, df in read_silver(spark, data_dir).items()
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each date's bad events that miss the midnight report cutoff, with their latest ingestion time."""
    return lateness.restatements(read_silver(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bad events that exceed the lateness limit and the window counts lost by enforcing it."""
    return lateness.late_events(read_silver(spark, data_dir))


def lateness_limit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad event drop rate for lateness limits from one minute to one day, to help tune the watermark."""
    return lateness.evaluate_lateness_limits(read_silver(spark, data_dir))


def fast_firewall_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clock skew per firewall and day: event times later than send times advance watermarks prematurely."""
    return lateness.detect_clock_skew(
        read(spark, data_dir, FIREWALL.name), sender="firewall_id"
    )
