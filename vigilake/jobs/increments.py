"""Incremental merges that apply each ingestion date to a table exactly once.

A date is marked as applied in the same commit that merges it. Only pass complete dates: rows that arrive
later with the same ingestion date are treated as a replay and skipped.
"""

from datetime import date
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from vigilake.concurrency import run_concurrently
from vigilake.functions.time import utc_midnight, utc_date
from vigilake.operators.events import SilverTables, union_bad_events, bad_events
from vigilake.operators.frames import collect_distinct_values, union_all
from vigilake.operators.windows import sliding_sums
from vigilake.schemas import DATE, LONG, TEXT, TIME, schema
from vigilake.sources.lake import Lakehouse
from vigilake.sources.scratch import materialize
from vigilake.sources.table import Table
from vigilake.sources.versions import BatchId
from vigilake.topics import API, AUTH, FIREWALL, TOPICS, Topic

PROFILE_COUNT_COLUMNS = {
    AUTH: "failed_logins",
    FIREWALL: "blocked_connections",
    API: "api_errors",
}
PROFILES_SCHEMA = schema(
    ip=TEXT,
    first_seen=TIME,
    last_seen=TIME,
    **dict.fromkeys(PROFILE_COUNT_COLUMNS.values(), LONG),
    active_dates=ArrayType(DATE),
    change=TEXT,
)


def _delivery_for_date(day: date) -> BatchId:
    return BatchId(day.isoformat())


def _is_unapplied(table: Table) -> Column:
    return ~utc_date("ingestion_timestamp").isin(
        [date.fromisoformat(day) for day in table.version().deliveries]
    )


def merged_gold_table(lake: Lakehouse, topic: Topic) -> Table:
    table_schema = StructType(
        [*topic.gold_schema, *schema(first_merged=DATE, last_merged=DATE)]
    )
    return lake.table(
        f"gold/{topic.metric}_merged", table_schema, split_by="window_start"
    )


def merge_into_gold(lake: Lakehouse, topic: Topic, silver: DataFrame) -> list[date]:
    """Merge each new ingestion date in `silver` into `merged_gold_table`, oldest first, and return the dates.

    Silver is read once. Each merge rewrites only the date partitions of the affected windows, including older
    partitions that receive late-arriving events.
    """
    table = merged_gold_table(lake, topic)
    unapplied_df = silver.filter(_is_unapplied(table)).withColumn(
        "landed", utc_date("ingestion_timestamp")
    )
    events_df = bad_events(unapplied_df, topic)
    counts_df = sliding_sums(
        events_df, [*topic.keys, "landed"], {topic.count_column: lit(1)}
    )
    increments_df = materialize(counts_df, split_by="landed")
    affected_partitions = sorted(
        increments_df.groupBy("landed").agg(collect_set(table.day)).collect()
    )

    def merge_increment(day: date, existing_df: DataFrame) -> DataFrame:
        updates_df = increments_df.filter(col("landed") == day).withColumnRenamed(
            "landed", "first_merged"
        )
        combined_df = existing_df.unionByName(
            updates_df.withColumn("last_merged", lit(day))
        )
        return combined_df.groupBy("window_start", "window_end", *topic.keys).agg(
            F.sum(topic.count_column).alias(topic.count_column),
            F.min("first_merged").alias("first_merged"),
            F.max("last_merged").alias("last_merged"),
        )

    for day, window_days in affected_partitions:
        table.revise(
            partial(merge_increment, day), _delivery_for_date(day), days=window_days
        )
    return [day for day, _ in affected_partitions]


def threat_profiles_table(lake: Lakehouse) -> Table:
    return lake.table("gold/ip_threat_profiles", PROFILES_SCHEMA)


def merge_threat_profiles(lake: Lakehouse, silver: SilverTables) -> list[date]:
    """Upsert bad events from all new ingestion dates into `threat_profiles_table` by IP, and return the dates.

    `change` records how this merge affected each profile. The table is not modified if there are no new dates.
    """
    table = threat_profiles_table(lake)
    unapplied_dfs = {
        topic: df.filter(_is_unapplied(table)) for topic, df in silver.items()
    }
    ingestion_times_df = union_all(
        df.select("ingestion_timestamp") for df in unapplied_dfs.values()
    )
    days = sorted(
        collect_distinct_values(ingestion_times_df, utc_date("ingestion_timestamp"))
    )
    if not days:
        return days

    events_df = union_bad_events(unapplied_dfs).filter(col("ip").isNotNull())
    daily_df = events_df.groupBy("ip", utc_date("event_time").alias("event_date")).agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        *[
            count_if(col("topic") == topic.name).alias(name)
            for topic, name in PROFILE_COUNT_COLUMNS.items()
        ],
    )
    updates_df = daily_df.withColumns(
        {"active_dates": array("event_date"), "change": lit(None).cast("string")}
    )
    is_existing = col("change").isNotNull()
    change = (
        when(bool_and(is_existing), "unchanged")
        .when(bool_or(is_existing), "updated")
        .otherwise("inserted")
    )

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        grouped_by_ip = existing_df.unionByName(updates_df.drop("event_date")).groupBy(
            "ip"
        )
        return grouped_by_ip.agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *[F.sum(name).alias(name) for name in PROFILE_COUNT_COLUMNS.values()],
            # Each IP has at most one existing row plus one new row per date, so the collected list stays small.
            array_distinct(flatten(collect_list("active_dates"))).alias("active_dates"),
            change.alias("change"),
        )

    table.revise(merge_updates, *map(_delivery_for_date, days))
    return days


def run_merges(
    lake: Lakehouse, before: date, since: date | None = None
) -> dict[str, list[date]]:
    """Merge Silver's new ingestion dates earlier than `before` into all tables, and return the dates by table.

    Pass `since` to avoid scanning older dates that previous runs have already merged.
    """
    is_complete = col("ingestion_timestamp") < utc_midnight(before)
    silver = {
        topic: lake.silver(topic).read(since).filter(is_complete) for topic in TOPICS
    }
    merges = {
        merged_gold_table(lake, topic).name: partial(
            merge_into_gold, lake, topic, silver[topic]
        )
        for topic in TOPICS
    }
    merges[threat_profiles_table(lake).name] = partial(
        merge_threat_profiles, lake, silver
    )
    return dict(zip(merges, run_concurrently(lake.spark, call, merges.values())))
