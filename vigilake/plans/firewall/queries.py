"""Detections and dashboards on firewall connections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics import firewall, threat_intel
from vigilake.sources.datasets import read
from vigilake.sources.lake import Lakehouse
from vigilake.streaming.replay import Replay, run_replays
from vigilake.streaming.sessions import attack_sessions, start_attack_sessions
from vigilake.topics import FIREWALL


def port_scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that probe many ports or hosts within five minutes."""
    return firewall.detect_port_scans(read(spark, data_dir, FIREWALL.name))


def flood_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts targeted by many distinct sources within five minutes."""
    return firewall.detect_floods(read(spark, data_dir, FIREWALL.name))


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that contact one destination at regular intervals, a sign of command-and-control beaconing."""
    return firewall.detect_beaconing(read(spark, data_dir, FIREWALL.name))


def outbound_volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal hosts with more outbound traffic in one day than in the prior week, a sign of exfiltration."""
    return firewall.detect_outbound_surges(read(spark, data_dir, FIREWALL.name))


def firewall_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic overall and by action, threat level, protocol and device."""
    return firewall.hourly_dashboard(read(spark, data_dir, FIREWALL.name))


def firewall_rule_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that allowed traffic classified as blocked or suspicious."""
    return firewall.find_permissive_rules(read(spark, data_dir, FIREWALL.name))


def newly_opened_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal ports that began allowing external traffic after previously blocking all of it."""
    return firewall.detect_newly_opened_ports(read(spark, data_dir, FIREWALL.name))


def blocked_subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blocked traffic per /8, /16 and /24 subnet, along with the allowed traffic a ban would affect."""
    return firewall.blocked_subnets(read(spark, data_dir, FIREWALL.name))


def heavy_hitter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that each account for at least 0.5% of all blocked traffic."""
    return firewall.heavy_hitters(read(spark, data_dir, FIREWALL.name))


def silent_firewalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each firewall's logs, which are blind spots for every detection."""
    return firewall.detect_logging_gaps(read(spark, data_dir, FIREWALL.name))


def threat_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and allowed traffic by the most specific threat range listed at event time."""
    return threat_intel.range_matches(
        read(spark, data_dir, FIREWALL.name), read(spark, data_dir, "threat_ranges")
    )


def threat_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently blocked IPs missing from the threat feed at event time, as candidates for listing."""
    return threat_intel.unlisted_offenders(
        read(spark, data_dir, FIREWALL.name), read(spark, data_dir, "threat_ranges")
    )


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal hosts reachable after an allowed critical connection, with the earliest time for each."""
    return firewall.detect_lateral_movement(read(spark, data_dir, FIREWALL.name))


def host_exposure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by direct and indirect exposure, using PageRank over allowed traffic."""
    return firewall.host_pagerank(read(spark, data_dir, FIREWALL.name))


def attack_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize blocked connections per IP with a ten-minute inactivity gap, across a stream restart."""
    lake = Lakehouse.scratch(spark)
    replay = Replay(
        spark,
        data_dir,
        FIREWALL.name,
        last_days=1,
        columns=["timestamp", "action", *FIREWALL.keys],
    )
    run_replays(
        partial(start_attack_sessions, lake, replay.stream), replay, steps_per_run=1
    )
    return attack_sessions(lake).read()
