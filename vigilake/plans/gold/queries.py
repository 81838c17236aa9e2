"""Refresh strategies for Gold and its serving tables: complete or incremental streaming, rebuilds and merges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vigilake.analytics.firewall import blocked_by_protocol
from vigilake.concurrency import run_concurrently
from vigilake.functions.time import utc_midnight, utc_date
from vigilake.jobs.increments import merge_into_gold, merged_gold_table
from vigilake.jobs.rebuild import refresh_gold
from vigilake.jobs.reconcile import audit_gold
from vigilake.operators.events import get_latest_date
from vigilake.operators.frames import union_all
from vigilake.operators.gold import to_common_schema, to_gold
from vigilake.sources import datasets
from vigilake.sources.lake import Lakehouse
from vigilake.sources.versions import BatchId
from vigilake.streaming import medallion
from vigilake.streaming.progress import health_table, recording_progress
from vigilake.streaming.replay import Replay, run_replays
from vigilake.streaming.runner import supervise_streams
from vigilake.topics import API, AUTH, FIREWALL, TOPICS, Topic


def _build_silver_replay(
    spark: SparkSession, data_dir: str, topic: Topic, last_days: int | None = None
) -> Replay:
    """Build a replay of a full Silver table in arrival order, with only the columns that Gold needs."""
    return Replay(
        spark,
        data_dir,
        topic.name,
        last_days,
        ["timestamp", topic.outcome, *topic.keys],
    )


def _run_gold_stream(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    supervise_streams(
        [
            medallion.start_gold(
                lake, topic, datasets.stream(spark, data_dir, topic.name)
            )
        ]
    )
    return lake.gold(topic).read()


def brute_force_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins per IP and sliding window directly from Silver, without writing a table."""
    return to_gold(datasets.read(spark, data_dir, AUTH.name), AUTH)


def gold_brute_force_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream failed logins per IP and sliding window into Gold and its serving table."""
    return _run_gold_stream(spark, data_dir, AUTH)


def gold_firewall_blocked_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream blocked connections per IP, threat level and sliding window into Gold and its serving table."""
    return _run_gold_stream(spark, data_dir, FIREWALL)


def gold_api_errors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream error responses per client, endpoint and sliding window into Gold and its serving table."""
    return _run_gold_stream(spark, data_dir, API)


def gold_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three Gold tables from all of Silver and return their union."""
    lake = Lakehouse.scratch(spark)
    silver = datasets.read_silver(spark, data_dir)
    run_concurrently(
        spark, lambda topic: refresh_gold(lake, topic, silver[topic]), TOPICS
    )
    return union_all(
        to_common_schema(lake.gold(topic).read(), topic) for topic in TOPICS
    )


def gold_replace_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the firewall Gold table, then overwrite it with a new schema keyed by protocol and tumbling window."""
    lake = Lakehouse.scratch(spark)
    firewall = datasets.read(spark, data_dir, FIREWALL.name)
    refresh_gold(lake, FIREWALL, firewall)
    lake.gold(FIREWALL).replace(blocked_by_protocol(firewall))
    return lake.gold(FIREWALL).read()


def serving_append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each serving table row after three micro-batches each append a full snapshot."""
    lake = Lakehouse.scratch(spark)
    replay = _build_silver_replay(spark, data_dir, AUTH, last_days=2)
    run_replays(
        partial(medallion.start_gold, lake, AUTH, replay.stream, serving="append"),
        replay,
    )
    return (
        lake.serving(AUTH)
        .read()
        .groupBy(*AUTH.gold_schema.names)
        .agg(count("*").alias("copies"))
    )


def serving_replace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently overwrite a serving table with current counts over three micro-batches and a retry of the last."""
    lake = Lakehouse.scratch(spark)
    replay = _build_silver_replay(spark, data_dir, FIREWALL, last_days=2)
    run_replays(
        partial(medallion.start_gold, lake, FIREWALL, replay.stream, serving="replace"),
        replay,
    )
    gold_table = lake.gold(FIREWALL)
    for stream_id, last_batch in gold_table.version().deliveries.items():
        medallion.publish(
            lake,
            FIREWALL,
            gold_table.read(),
            BatchId(stream_id, last_batch),
            serving="replace",
        )
    return lake.serving(FIREWALL).read()


def gold_update_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the changed API error windows with bounded state, in daily batches with weekly restarts."""
    lake = Lakehouse.scratch(spark)
    replay = _build_silver_replay(spark, data_dir, API)
    run_replays(
        partial(medallion.start_gold_upserts, lake, API, replay.stream),
        replay,
        steps_per_run=7,
    )
    return medallion.upserted_gold(lake, API).read()


def gold_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each finalized failed-login window once, in daily batches with weekly restarts."""
    lake = Lakehouse.scratch(spark)
    replay = _build_silver_replay(spark, data_dir, AUTH)
    run_replays(
        partial(medallion.start_closed_windows, lake, AUTH, replay.stream),
        replay,
        steps_per_run=7,
    )
    return medallion.closed_windows(lake, AUTH).read()


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge failed-login counts into Gold one ingestion date at a time, then resubmit the last date."""
    lake = Lakehouse.scratch(spark)
    auth = datasets.read(spark, data_dir, AUTH.name)
    merged_dates = merge_into_gold(lake, AUTH, auth)
    if merged_dates:
        merge_into_gold(
            lake,
            AUTH,
            auth.filter(col("ingestion_timestamp") >= utc_midnight(merged_dates[-1])),
        )
    return merged_gold_table(lake, AUTH).read()


def gold_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or miscounted Gold windows per topic and date, given a last refresh at the latest midnight."""
    lake = Lakehouse.scratch(spark)
    silver = datasets.read_silver(spark, data_dir)
    is_before_cutoff = col("ingestion_timestamp") < utc_midnight(
        get_latest_date(*silver.values())
    )
    run_concurrently(
        spark,
        lambda topic: refresh_gold(lake, topic, silver[topic].filter(is_before_cutoff)),
        TOPICS,
    )
    return union_all(
        audit_gold(lake.gold(topic).read(), df, topic) for topic, df in silver.items()
    )


def stream_progress_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, event-time progress and state growth of the failed-login stream per ingestion date."""
    lake = Lakehouse.scratch(spark)
    replay = _build_silver_replay(spark, data_dir, AUTH)
    start_stream = partial(medallion.start_gold_changes, lake, AUTH, replay.stream)
    with recording_progress(lake) as record_progress:
        run_replays(start_stream, replay, watch=record_progress)
    cumulative_window = Window.partitionBy("stream_id").orderBy("batch_id")
    return (
        health_table(lake)
        .read()
        .select(
            utc_date("last_ingested").alias("ingestion_date"),
            "input_rows",
            "updated_groups",
            "state_groups",
            F.max("max_event_time").over(cumulative_window).alias("max_event_time"),
            "duration_ms",
        )
    )
