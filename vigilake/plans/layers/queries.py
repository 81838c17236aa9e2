"""Pipelines between the broker, Bronze and Silver, and end-to-end runs through all layers."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vigilake.concurrency import run_concurrently
from vigilake.jobs.rebuild import (
    repair_bronze,
    reprocess_silver,
    quarantine_invalid_rows,
)
from vigilake.jobs.reconcile import layer_counts
from vigilake.operators.bronze import filter_by_topic, to_messages
from vigilake.operators.frames import union_all
from vigilake.operators.gold import to_common_schema
from vigilake.operators.silver import allow_quoted_integer
from vigilake.schemas import INT, TEXT, schema
from vigilake.sources import datasets
from vigilake.sources.broker import RecordFiles, RecordStream
from vigilake.sources.lake import Lakehouse
from vigilake.sources.scratch import create_scratch_folder
from vigilake.streaming.medallion import run_lakehouse, start_silver
from vigilake.streaming.replay import Replay
from vigilake.streaming.runner import supervise_streams
from vigilake.topics import API, AUTH, FIREWALL, TOPICS, Topic


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw broker records for the three topics and return the union of the Bronze tables."""
    lake = Lakehouse.scratch(spark)
    run_lakehouse(
        lake,
        RecordFiles(datasets.location(data_dir, "wire_records")),
        layers=["bronze"],
    )
    return union_all(lake.bronze(topic).read() for topic in TOPICS)


def _run_silver_stream(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    supervise_streams(
        [
            start_silver(
                lake,
                topic,
                filter_by_topic(
                    datasets.stream(spark, data_dir, "bronze_records"), topic
                ),
            )
        ]
    )
    return lake.silver(topic).read()


def silver_auth_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw login messages into a typed Silver table, keeping every row."""
    return _run_silver_stream(spark, data_dir, AUTH)


def silver_firewall_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw firewall messages into a typed Silver table, keeping every row."""
    return _run_silver_stream(spark, data_dir, FIREWALL)


def silver_api_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw API gateway messages into a typed Silver table, keeping every row."""
    return _run_silver_stream(spark, data_dir, API)


def lakehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream broker records through Bronze, Silver, Gold and serving, and return the union of the Gold tables."""
    lake = Lakehouse.scratch(spark)
    run_lakehouse(lake, RecordFiles(datasets.location(data_dir, "wire_records")))
    return union_all(
        to_common_schema(lake.gold(topic).read(), topic) for topic in TOPICS
    )


def lakehouse_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile layer counts after each of three runs: records before the last date, the rest, and no new data."""
    lake = Lakehouse.scratch(spark)
    replay = Replay(spark, data_dir, "wire_records", last_days=1, arrival="timestamp")
    run_counts = []
    for run, step in zip_longest((1, 2, 3), replay.steps):
        if step is not None:
            replay.release(step)
        run_lakehouse(lake, RecordStream(replay.stream))
        run_counts.append(layer_counts(lake).select(lit(run).alias("run"), "*"))
    return union_all(run_counts)


def wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize Silver rows as broker messages and write them by topic so that history can be replayed."""
    messages = union_all(
        to_messages(df, topic)
        for topic, df in datasets.read_silver(spark, data_dir).items()
    )
    return datasets.write_by_topic(messages, f"{create_scratch_folder(spark)}/outbox")


def silver_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gateway's Silver table with two new fields, accepting status codes sent as strings."""
    lake = Lakehouse.scratch(spark)
    bronze = filter_by_topic(datasets.read(spark, data_dir, "bronze_records"), API)
    evolved_schema = StructType([*API.payload, *schema(schema_rev=INT, site=TEXT)])
    reprocess_silver(
        lake, API, bronze, allow_quoted_integer(evolved_schema, "status", r"\d{3}")
    )
    return lake.silver(API).read()


def bronze_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze after a replay, keeping the first ingested copy of each record."""
    return repair_bronze(
        datasets.read(spark, data_dir, "bronze_records"),
        f"{create_scratch_folder(spark)}/repaired",
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would lose fields or cannot be assigned to a window, with a reason for each."""
    lake = Lakehouse.scratch(spark)
    bronze = datasets.read(spark, data_dir, "bronze_records")
    tables = run_concurrently(
        spark,
        lambda topic: quarantine_invalid_rows(
            lake, topic, filter_by_topic(bronze, topic)
        ),
        TOPICS,
    )
    return union_all(quarantine_table.read() for _, quarantine_table in tables)
