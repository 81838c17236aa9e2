"""Metrics on late-arriving events, clock skew, and the impact of dropping late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from vigilake.functions.columns import integer_divide, sum_if
from vigilake.functions.time import MINUTE, SECOND, floor_to, micros_between, utc_date
from vigilake.operators.events import (
    SilverTables,
    union_bad_events,
    bad_events,
    with_event_time,
)
from vigilake.operators.frames import union_all
from vigilake.operators.ordered import with_preceding_aggregates
from vigilake.operators.skew import Lookup
from vigilake.operators.windows import WINDOW_MINUTES
from vigilake.sources.scratch import materialize

CANDIDATE_LIMIT_MINUTES = (1, 5, 10, 30, 60, 360, 1440)


def _bad_events_with_prior_max_time(silver: SilverTables) -> DataFrame:
    """Return bad events with `newest_before`, the topic's maximum event time ingested strictly earlier.

    All times are in microseconds.
    """
    events = union_all(
        bad_events(df, topic).select(
            lit(topic.name).alias("topic"),
            lit(topic.lateness_minutes * MINUTE).alias("patience"),
            unix_micros("ingestion_timestamp").alias("landed"),
            unix_micros("event_time").alias("happened"),
        )
        for topic, df in silver.items()
    )
    batch_keys = ["topic", "landed"]
    batches = materialize(
        events.groupBy(*batch_keys).agg(F.max("happened").alias("newest"))
    )
    with_prior_max = with_preceding_aggregates(
        batches,
        ["topic"],
        floor_to(col("landed"), 10 * MINUTE),
        "landed",
        {"newest_before": (F.max, "newest")},
    )
    return Lookup(materialize(with_prior_max.drop("newest")), batch_keys).join(events)


def late_events(silver: SilverTables) -> DataFrame:
    """Count bad events behind the watermark, and the window counts lost by dropping them, per topic and ingestion date.

    An event's watermark is the maximum event time ingested strictly earlier, minus the topic's lateness limit.
    """
    event_time = col("happened")
    watermark = col("newest_before") - col("patience")
    is_late = event_time < watermark
    closed_windows = least(
        integer_divide(watermark - floor_to(event_time, MINUTE), MINUTE),
        lit(WINDOW_MINUTES),
    )
    by_topic_and_date = _bad_events_with_prior_max_time(silver).groupBy(
        "topic", utc_date(timestamp_micros("landed")).alias("ingestion_date")
    )
    return by_topic_and_date.agg(
        count("*").alias("bad_events"),
        count_if(is_late).alias("late_events"),
        sum_if(is_late, closed_windows).alias("lost_counts"),
        (F.max(when(is_late, watermark - event_time)) / SECOND).alias(
            "max_late_seconds"
        ),
    )


def evaluate_lateness_limits(
    silver: SilverTables, limit_minutes: Sequence[int] = CANDIDATE_LIMIT_MINUTES
) -> DataFrame:
    """Compute the count and share of bad events that would be late, per topic and candidate lateness limit."""
    lateness = col("newest_before") - col("happened")
    late_counts = [
        struct(
            lit(limit).alias("limit_minutes"),
            count_if(lateness > limit * MINUTE).alias("late_events"),
        )
        for limit in limit_minutes
    ]
    topic_stats = (
        _bad_events_with_prior_max_time(silver)
        .groupBy("topic")
        .agg(count("*").alias("bad_events"), array(*late_counts).alias("costs"))
    )
    limit_stats = topic_stats.select("topic", inline("costs"), "bad_events")
    return limit_stats.withColumn("late_share", col("late_events") / col("bad_events"))


def restatements(silver: SilverTables) -> DataFrame:
    """Count bad events ingested after their event date, with the latest ingestion time, per topic and event date.

    A report generated at midnight misses these events, so this indicates how long after a date to backfill it.
    """
    missed_count = count_if(utc_date("ingestion_timestamp") > utc_date("event_time"))
    by_topic_and_date = union_bad_events(silver).groupBy(
        "topic", utc_date("event_time").alias("event_date")
    )
    return by_topic_and_date.agg(
        count("*").alias("bad_events"),
        missed_count.alias("missed_at_midnight"),
        (missed_count / count("*")).alias("missed_share"),
        F.max("ingestion_timestamp").alias("last_landed"),
    )


def detect_clock_skew(silver: DataFrame, sender: str) -> DataFrame:
    """Find senders with event times ahead of their Kafka timestamps, with counts per send date.

    A future-dated event advances the shared watermark, which makes other senders' events late.
    """
    clock_skew = micros_between("kafka_timestamp", "event_time")
    by_sender_and_date = with_event_time(silver).groupBy(
        sender, utc_date("kafka_timestamp").alias("sent_date")
    )
    sender_stats = by_sender_and_date.agg(
        count("*").alias("events"),
        count_if(clock_skew > 0).alias("early_events"),
        (F.max(clock_skew) / SECOND).alias("max_lead_seconds"),
    )
    return sender_stats.filter(col("early_events") > 0)
