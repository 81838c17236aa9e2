"""Dashboards and detections on API gateway requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics import gateway
from vigilake.sources.datasets import read
from vigilake.sources.lake import Lakehouse
from vigilake.streaming.dedup import start_dedup, unique_messages
from vigilake.streaming.replay import Replay, run_replays
from vigilake.topics import API


def api_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, client and server errors, and latency per endpoint and hour."""
    return gateway.endpoint_health(read(spark, data_dir, API.name))


def api_abnormal_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose error count in a window is anomalous for the endpoint."""
    return gateway.detect_anomalous_clients(read(spark, data_dir, API.name))


def api_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles per endpoint, daily and over the whole period."""
    return gateway.latency_percentiles(read(spark, data_dir, API.name))


def api_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an endpoint's server error rate was at least 25%."""
    return gateway.detect_outages(read(spark, data_dir, API.name))


def api_reused_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request IDs shared by different requests, a sign of replayed traffic or a faulty producer."""
    return gateway.find_reused_request_ids(read(spark, data_dir, API.name))


def api_request_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and replayed API messages, across a stream restart."""
    lake = Lakehouse.scratch(spark)
    replay = Replay(spark, data_dir, API.name, last_days=1)
    run_replays(partial(start_dedup, lake, API, replay.stream), replay, steps_per_run=1)
    return unique_messages(lake, API).read()
