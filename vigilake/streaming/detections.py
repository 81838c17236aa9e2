"""Run the streaming detections on a lakehouse's Silver tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vigilake.sources.lake import Lakehouse
from vigilake.streaming import alerts, correlation, dedup, sessions
from vigilake.streaming.runner import supervise_streams
from vigilake.topics import API, AUTH, FIREWALL, Topic


def run_detections(lake: Lakehouse, every: str | None = None) -> None:
    """Run alerts, attack sessions, login correlation and request deduplication; if one fails, all stop."""

    def read_silver(topic: Topic, stream_name: str) -> DataFrame:
        return lake.silver(topic).read_stream(lake.checkpoint(stream_name))

    def start_queries() -> Iterator[StreamingQuery]:
        yield alerts.start_brute_force_alerts(
            lake, read_silver(AUTH, alerts.STREAM_NAME), every
        )
        yield sessions.start_attack_sessions(
            lake, read_silver(FIREWALL, sessions.STREAM_NAME), every
        )
        auth_df, firewall_df = (
            read_silver(topic, correlation.STREAM_NAME) for topic in (AUTH, FIREWALL)
        )
        yield correlation.start_login_correlation(lake, auth_df, firewall_df, every)
        yield dedup.start_dedup(
            lake, API, read_silver(API, dedup.stream_name(API)), every
        )

    supervise_streams(start_queries())
