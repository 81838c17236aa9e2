"""Detections on SSH logins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics import logins
from vigilake.sources.datasets import read
from vigilake.sources.lake import Lakehouse
from vigilake.streaming.alerts import brute_force_alerts, start_brute_force_alerts
from vigilake.streaming.replay import Replay, run_replays
from vigilake.topics import AUTH


def brute_force_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping windows into one incident per brute-force attack."""
    return logins.brute_force_incidents(read(spark, data_dir, AUTH.name))


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely compromises: successful logins shortly after repeated failures from the same IP."""
    return logins.detect_successes_after_failures(read(spark, data_dir, AUTH.name))


def password_spray_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that try many distinct accounts within an hour."""
    return logins.detect_password_spraying(read(spark, data_dir, AUTH.name))


def distributed_account_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts attacked from many IPs at once, a pattern that per-IP counts miss."""
    return logins.detect_distributed_attacks(read(spark, data_dir, AUTH.name))


def new_source_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins from an IP that the account has not used before."""
    return logins.new_source_logins(read(spark, data_dir, AUTH.name))


def dormant_account_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins to accounts inactive for over three days, a possible sign of account takeover."""
    return logins.detect_dormant_account_logins(read(spark, data_dir, AUTH.name))


def auth_message_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose message contradicts their fields, a sign of a faulty producer or log forging."""
    return logins.find_message_mismatches(read(spark, data_dir, AUTH.name))


def attack_campaign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacker IPs into campaigns by shared target accounts."""
    return logins.detect_attack_campaigns(read(spark, data_dir, AUTH.name))


def similar_wordlist_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IPs that try nearly the same usernames, suggesting that they run the same tool."""
    return logins.find_similar_wordlists(read(spark, data_dir, AUTH.name))


def brute_force_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts as failed logins arrive, with a 30-minute cooldown after each, across a stream restart."""
    lake = Lakehouse.scratch(spark)
    replay = Replay(
        spark, data_dir, AUTH.name, last_days=1, columns=["source_ip", "status"]
    )
    run_replays(
        partial(start_brute_force_alerts, lake, replay.stream), replay, steps_per_run=1
    )
    return brute_force_alerts(lake).read()
