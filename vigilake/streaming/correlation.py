"""Detect successful logins from IPs that the firewall blocked in the preceding ten minutes.

A stream-stream join would pair every login from an IP with each of its blocks, and must either drop late rows
or keep unbounded state. Instead, both streams feed one event table, and each micro-batch reprocesses only the
time buckets it affects. Events and matches are partitioned by hour to support this.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from vigilake.functions.columns import all_not_null
from vigilake.functions.time import MINUTE
from vigilake.operators.events import with_event_time
from vigilake.operators.lookback import Lookback
from vigilake.schemas import LONG, TEXT, TIME, schema
from vigilake.sources.lake import Lakehouse
from vigilake.sources.scratch import cached
from vigilake.sources.table import Table
from vigilake.sources.versions import BatchId
from vigilake.streaming.runner import create_batch_writer, start
from vigilake.topics import FIREWALL

STREAM_NAME = "logins_after_blocks"
LOGIN_LOOKBACK = Lookback(10 * MINUTE)
MATCHES_SCHEMA = schema(
    source_ip=TEXT,
    username=TEXT,
    login_time=TIME,
    blocked_before=LONG,
    last_blocked=TIME,
)


def logins_after_blocks(lake: Lakehouse) -> Table:
    return lake.table(
        "detections/logins_after_blocks",
        MATCHES_SCHEMA,
        split_by="login_time",
        by_hour=True,
    )


def _union_logins_and_blocks(auth: DataFrame, firewall: DataFrame) -> DataFrame:
    """Union successful logins and firewall blocks into one event stream."""
    logins_df = auth.filter(col("status") == "success").select(
        "timestamp", "source_ip", "username"
    )
    blocks_df = firewall.filter(FIREWALL.is_bad).select("timestamp", "source_ip")
    events_df = logins_df.withColumn("is_login", lit(True)).unionByName(
        blocks_df.withColumn("is_login", lit(False)), allowMissingColumns=True
    )
    return with_event_time(events_df.filter(all_not_null("source_ip"))).drop(
        "timestamp"
    )


def _select_logins(events_df: DataFrame) -> DataFrame:
    return events_df.filter("is_login").select(
        "source_ip", "username", unix_micros("event_time").alias("at")
    )


def _select_blocks(events_df: DataFrame) -> DataFrame:
    return events_df.filter(~col("is_login")).select(
        "source_ip", unix_micros("event_time").alias("at")
    )


def _upsert_matches(
    matches_table: Table, logins_df: DataFrame, blocks_df: DataFrame, batch_id: BatchId
) -> None:
    """Upsert the logins whose source IP was blocked within the lookback window."""
    with cached(logins_df.distinct()) as unique_logins_df:
        nearby_blocks_df = LOGIN_LOOKBACK.near(
            blocks_df, unique_logins_df, ["source_ip"]
        )
        with cached(
            nearby_blocks_df.groupBy("source_ip", "at").agg(count("*").alias("weight"))
        ) as block_counts_df:
            matched_df = LOGIN_LOOKBACK.with_total_and_latest(
                unique_logins_df, block_counts_df, ["source_ip"]
            ).filter(all_not_null("latest"))
            updates_df = matched_df.withColumns(
                {"at": timestamp_micros("at"), "latest": timestamp_micros("latest")}
            )
            matches_table.upsert(
                updates_df.toDF(*MATCHES_SCHEMA.names),
                ["source_ip", "username", "login_time"],
                batch_id,
            )


def start_login_correlation(
    lake: Lakehouse, auth: DataFrame, firewall: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `logins_after_blocks`. Logins and blocks may arrive in any order, however late."""
    events_df = _union_logins_and_blocks(auth, firewall)
    matches_table = logins_after_blocks(lake)
    events_table = lake.table(
        "detections/logins_after_blocks_sightings",
        events_df.schema,
        "event_time",
        by_hour=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if events_table.has(batch_id) or not (staged := events_table.stage(batch_df)):
            return
        new_events_df = events_table.read_folders(staged, batch_df.schema)
        logins_df = _select_logins(new_events_df)
        blocks_df = _select_blocks(new_events_df)
        if events_table.version().folders:
            existing_df = events_table.read_around(staged)
            affected_buckets_df = blocks_df.select(
                "source_ip", LOGIN_LOOKBACK.stretches_in_sight
            )
            logins_df = logins_df.unionByName(
                LOGIN_LOOKBACK.within(_select_logins(existing_df), affected_buckets_df)
            )
            blocks_df = blocks_df.unionByName(_select_blocks(existing_df))
        _upsert_matches(matches_table, logins_df, blocks_df, batch_id)
        # Commit the events last, so that a retried batch does not read its own rows as existing events.
        events_table.append_staged(staged, batch_df.schema, batch_id)

    return start(
        lake.spark,
        create_batch_writer(events_df, process_batch),
        lake.checkpoint(STREAM_NAME),
        every,
    )
