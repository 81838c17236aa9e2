"""Queries that correlate IP addresses and bad events across topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from vigilake.analytics import attribution, blocklist, cross_topic, threat_intel
from vigilake.functions.time import utc_midnight
from vigilake.jobs.increments import merge_threat_profiles, threat_profiles_table
from vigilake.operators.events import get_latest_date
from vigilake.operators.frames import union_all
from vigilake.sources.datasets import read, read_silver
from vigilake.sources.lake import Lakehouse
from vigilake.streaming.correlation import logins_after_blocks, start_login_correlation
from vigilake.streaming.replay import Replay, run_replays
from vigilake.topics import API, AUTH, FIREWALL


def unified_security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three topics to one event table with a common schema."""
    events_table = Lakehouse.scratch(spark).table(
        "silver/security_events", split_by="event_time"
    )
    events_table.replace(cross_topic.union_topic_events(read_silver(spark, data_dir)))
    return events_table.read()


def ip_threat_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one threat profile per offending IP from history, then merge the latest ingestion date twice."""
    lake = Lakehouse.scratch(spark)
    silver = read_silver(spark, data_dir)
    is_history = col("ingestion_timestamp") < utc_midnight(
        get_latest_date(*silver.values())
    )
    for batch_filter in (is_history, ~is_history, ~is_history):
        merge_threat_profiles(
            lake, {topic: df.filter(batch_filter) for topic, df in silver.items()}
        )
    profiles = (
        threat_profiles_table(lake)
        .read()
        .withColumnRenamed("active_dates", "active_days")
    )
    return profiles.withColumn("active_days", size("active_days").cast("long"))


def cross_topic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with bad events in more than one topic within the same window."""
    return cross_topic.correlated_windows(read_silver(spark, data_dir))


def intrusion_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with a firewall block, then failed logins, then a successful login, over any time span."""
    return cross_topic.intrusion_chains(read_silver(spark, data_dir))


def api_use_after_break_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API access granted to accounts after a likely compromise, including how much went to new clients."""
    return cross_topic.post_compromise_api_usage(
        read(spark, data_dir, AUTH.name), read(spark, data_dir, API.name)
    )


def alert_threshold_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily alert volume for each candidate threshold on the Gold counts, for threshold tuning."""
    return union_all(
        cross_topic.alert_volumes(df, topic)
        for topic, df in read_silver(spark, data_dir).items()
    )


def attacker_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's new attackers that return on later days, for tuning ban durations."""
    return cross_topic.repeat_offender_rates(read_silver(spark, data_dir))


def ban_threshold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bad and benign traffic that one-day bans would have blocked, for tuning the ban threshold."""
    return cross_topic.evaluate_ban_thresholds(read_silver(spark, data_dir))


def top_offenders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by bad event count per topic and day."""
    return cross_topic.top_offenders(read_silver(spark, data_dir))


def bad_event_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bad events per topic and hour, flagging spikes above the preceding day's baseline."""
    return cross_topic.detect_spikes(read_silver(spark, data_dir))


def distinct_attackers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attacker IPs per day and trailing week, by topic and overall."""
    return cross_topic.estimate_distinct_attackers(read_silver(spark, data_dir))


def raw_indicator_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full text of raw messages, including malformed ones, for known malicious IPs."""
    bronze = read(spark, data_dir, "bronze_records")
    ranges = read(spark, data_dir, "threat_ranges")
    return threat_intel.indicator_mentions(bronze, ranges)


def blocked_then_login_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins from IPs recently blocked by the firewall, across a stream restart."""
    lake = Lakehouse.scratch(spark)
    common_cols = ["timestamp", "source_ip"]
    auth = Replay(
        spark,
        data_dir,
        AUTH.name,
        last_days=1,
        columns=[*common_cols, "status", "username"],
    )
    firewall = Replay(
        spark, data_dir, FIREWALL.name, last_days=1, columns=[*common_cols, "action"]
    )
    run_replays(
        partial(start_login_correlation, lake, auth.stream, firewall.stream),
        auth,
        firewall,
        steps_per_run=1,
    )
    return logins_after_blocks(lake).read()


def event_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each connection and anonymous API request to the last account seen at its IP in the prior day."""
    return attribution.attribute_events(read_silver(spark, data_dir))


def firewall_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minimal blocklist of networks that covers all offenders without blocking a benign IP."""
    blocklist_table = Lakehouse.scratch(spark).table("gold/firewall_blocklist")
    blocklist_table.replace(blocklist.build_blocklist(read_silver(spark, data_dir)))
    return blocklist_table.read()
