"""Attribute anonymous traffic to its likely account, based on the latest authentication from the same IP."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from vigilake.functions.columns import all_not_null
from vigilake.functions.time import DAY
from vigilake.operators.events import SilverTables, with_event_time
from vigilake.operators.frames import union_all
from vigilake.operators.ordered import build_balanced_blocks, with_preceding_aggregates
from vigilake.sources.scratch import materialize
from vigilake.topics import API, AUTH, FIREWALL, Topic

_TARGET_COLUMNS = {FIREWALL: "destination_ip", API: "endpoint"}


def _is_anonymous() -> Column:
    return coalesce("username", lit("")).isin("", "unknown")


def _select_with_ip_and_time(
    df: DataFrame, topic: Topic, *columns: Column | str
) -> DataFrame:
    """Select `ip`, `at` (event time in epoch microseconds) and `columns`, dropping rows with no IP or event time."""
    key_columns = col(topic.address).alias("ip"), unix_micros("event_time").alias("at")
    return with_event_time(df.filter(all_not_null(topic.address))).select(
        *key_columns, *columns
    )


def _account_sightings(silver: SilverTables) -> DataFrame:
    """Return one account `sighting` per IP and timestamp.

    When the account changes, `took_over` is the last time a different account was seen at that IP.
    """
    authenticated = union_all(
        _select_with_ip_and_time(
            silver[topic].filter(topic.is_good & ~_is_anonymous()), topic, "username"
        )
        for topic in (AUTH, API)
    )
    is_shared = F.min("username") != F.max("username")
    deduplicated = authenticated.groupBy("ip", "at").agg(
        F.min("username").alias("account"), is_shared.alias("is_shared")
    )
    sightings = materialize(
        deduplicated.withColumn("sighting", struct("at", "account"))
    )
    blocks = build_balanced_blocks(sightings, ["ip"], col("at"))
    with_previous = with_preceding_aggregates(
        sightings,
        ["ip"],
        blocks,
        "at",
        {"before": (F.max, "sighting")},
        unique_order=True,
    )
    other_seen_at = when(col("is_shared"), col("at")).when(
        expr("before.account != account"), col("before.at")
    )
    return with_previous.select(
        "ip", "at", "sighting", other_seen_at.alias("took_over")
    )


def attribute_events(silver: SilverTables, lookback_micros: int = DAY) -> DataFrame:
    """Attribute each firewall connection and anonymous API request to the `account` last seen at its IP.

    Only sightings within `lookback_micros` count, and timestamp ties go to the username that sorts first. The result
    is `ambiguous` if multiple accounts were seen in the lookback window. Both columns use running maxima per IP,
    which avoids joining each event to a list of sightings.
    """

    def normalize(topic: Topic, df: DataFrame) -> DataFrame:
        columns = (
            lit(topic.name),
            _TARGET_COLUMNS[topic],
            col(topic.outcome).cast("string"),
        )
        return _select_with_ip_and_time(df, topic, *columns).toDF(
            "ip", "at", "topic", "target", "outcome"
        )

    events = normalize(FIREWALL, silver[FIREWALL]).unionByName(
        normalize(API, silver[API].filter(_is_anonymous()))
    )
    # Shift sightings back one microsecond so they sort before events with the same timestamp.
    timeline = events.unionByName(
        _account_sightings(silver).withColumn("at", col("at") - 1),
        allowMissingColumns=True,
    )
    materialized = materialize(timeline)
    aggregates = {"last": (F.max, "sighting"), "other_seen": (F.max, "took_over")}
    enriched = with_preceding_aggregates(
        materialized,
        ["ip"],
        build_balanced_blocks(materialized, ["ip"], col("at")),
        "at",
        aggregates,
    )
    lookback_start = col("at") - lookback_micros
    recent_sighting = when(col("last.at") >= lookback_start, col("last"))
    return enriched.filter(all_not_null("topic")).select(
        "topic",
        timestamp_micros("at").alias("event_time"),
        "ip",
        "target",
        "outcome",
        recent_sighting["account"].alias("account"),
        timestamp_micros(recent_sighting["at"]).alias("seen_at"),
        coalesce(col("other_seen") >= lookback_start, lit(False)).alias("ambiguous"),
    )
