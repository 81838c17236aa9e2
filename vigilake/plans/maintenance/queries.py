"""Queries for hourly maintenance, retention, format migration and lakehouse file audits."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when
from pyspark.sql.types import StructType

from vigilake.analytics import storage
from vigilake.concurrency import run_concurrently
from vigilake.functions.columns import zero_if_null
from vigilake.jobs.compaction import compact_topic
from vigilake.jobs.hourly import ValidationResult, run_hourly
from vigilake.jobs.migration import describe_lake, migrate_lake
from vigilake.jobs.rebuild import refresh_gold
from vigilake.jobs.reconcile import layer_counts
from vigilake.jobs.retention import Cleanup, vacuum_topic
from vigilake.operators.bronze import filter_by_topic
from vigilake.operators.frames import create_local_df, union_all
from vigilake.operators.silver import to_silver
from vigilake.sources import datasets
from vigilake.sources.broker import RecordStream
from vigilake.sources.files import FORMATS
from vigilake.sources.lake import Lakehouse
from vigilake.streaming.medallion import LAYERS, run_lakehouse
from vigilake.streaming.replay import Replay
from vigilake.topics import TOPICS, Topic


def hourly_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze and Silver, run the hourly job, and return validation results and Gold metrics per topic."""
    lake = Lakehouse.scratch(spark)
    bronze_df = datasets.read(spark, data_dir, "bronze_records")

    def load_topic(topic: Topic) -> None:
        lake.bronze(topic).append(filter_by_topic(bronze_df, topic))
        lake.silver(topic).append(to_silver(lake.bronze(topic).read(), topic.payload))

    def summarize_topic(topic: Topic, validation: ValidationResult) -> DataFrame:
        metrics = {
            "gold_rows": count("*"),
            "gold_total": zero_if_null(F.sum(topic.count_column)),
        }
        return (
            lake.gold(topic)
            .read()
            .agg(
                lit(topic.name).alias("topic"),
                lit(validation.bronze_rows).cast("long").alias("bronze_rows"),
                lit(validation.malformed_rows).cast("long").alias("malformed_rows"),
                lit(validation.status).alias("status"),
                *[
                    when(lit(validation.passed), metric).alias(name)
                    for name, metric in metrics.items()
                ],
            )
        )

    run_concurrently(spark, load_topic, TOPICS)
    return union_all(map(summarize_topic, TOPICS, run_hourly(lake)))


def lakehouse_retention_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate four weekly retention runs and return row counts and replaced and deleted file counts.

    After the initial load, the latest date's records advance one layer per run.
    """
    lake = Lakehouse.scratch(spark)
    replay = Replay(spark, data_dir, "wire_records", last_days=1, arrival="timestamp")

    def compact_and_vacuum(now: datetime, topic: Topic) -> list[Cleanup]:
        compact_topic(lake, topic)
        return list(vacuum_topic(lake, topic, now).values())

    results, deleted_counts = [], Counter()
    for run, layers in enumerate([LAYERS, *([layer] for layer in LAYERS)], start=1):
        for step in replay.steps if run == 2 else ():
            replay.release(step)
        run_lakehouse(lake, RecordStream(replay.stream), layers)
        simulated_now = datetime.now(UTC) + run * (
            storage.RETENTION + timedelta(hours=1)
        )
        cleanup_results = run_concurrently(
            spark, partial(compact_and_vacuum, simulated_now), TOPICS
        )
        counts = {
            name: metrics
            for name, *metrics in layer_counts(lake).drop("gold_rows").collect()
        }
        for topic, cleanups in zip(TOPICS, cleanup_results):
            deleted_counts[topic] += sum(cleanup.deleted_files for cleanup in cleanups)
            replaced_count = deleted_counts[topic] + sum(
                cleanup.stale_files for cleanup in cleanups
            )
            results.append(
                (
                    run,
                    topic.name,
                    *counts[topic.name],
                    replaced_count,
                    deleted_counts[topic],
                )
            )
    metrics_ddl = "bronze_rows long, silver_rows long, gold_total long, replaced_files long, deleted_files long"
    return create_local_df(
        spark, results, StructType.fromDDL(f"run int, topic string, {metrics_ddl}")
    )


def lake_format_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a lakehouse from Parquet to ORC to JSON and return table statistics for each format."""
    lakes = [Lakehouse.scratch(spark, storage_format) for storage_format in FORMATS]

    def load_topic(topic: Topic) -> None:
        lakes[0].bronze(topic).append(
            filter_by_topic(datasets.read(spark, data_dir, "bronze_records"), topic)
        )
        lakes[0].silver(topic).append(datasets.read(spark, data_dir, topic.name))
        refresh_gold(lakes[0], topic)

    def summarize_table(lake: Lakehouse, layer: str, topic: Topic) -> DataFrame:
        labels = {
            "storage_format": lake.storage_format,
            "layer": layer,
            "topic": topic.name,
        }
        stats_df = spark.createDataFrame(table_stats[lake][layer, topic]).drop(
            "checksum"
        )
        return stats_df.select(
            *[lit(value).alias(name) for name, value in labels.items()], "*"
        )

    run_concurrently(spark, load_topic, TOPICS)
    table_stats = {lakes[0]: describe_lake(lakes[0])}
    for source, target in pairwise(lakes):
        table_stats[target] = migrate_lake(
            source, target, descriptions=table_stats[source]
        )
    report_df = union_all(
        summarize_table(lake, layer, topic)
        for lake in lakes
        for layer in LAYERS
        for topic in TOPICS
    )
    return report_df.coalesce(1)


def _read_listing_and_actions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return datasets.read(spark, data_dir, "lake_files"), datasets.read(
        spark, data_dir, "file_actions"
    )


def lake_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for missing or empty live files and report its reclaimable storage."""
    return storage.check_file_integrity(*_read_listing_and_actions(spark, data_dir))


def live_file_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily live file counts per table, to show whether compaction keeps up with streaming writes."""
    return storage.file_timeline(datasets.read(spark, data_dir, "file_actions"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table's small live files to compaction groups, one group per output file."""
    return storage.plan_compaction_groups(*_read_listing_and_actions(spark, data_dir))


def vacuum_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expired files that a vacuum would delete."""
    return storage.expired_files(*_read_listing_and_actions(spark, data_dir))
