"""Group blocked connections into attack sessions per source IP, with a ten-minute inactivity gap.

Spark's `session_window` would shuffle all rows for an IP to one task and, to allow unbounded lateness, emit the full
history after each micro-batch. Instead, the session table holds the state, and only affected dates are rewritten.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr
from pyspark.sql.streaming import StreamingQuery

from vigilake.functions.time import MINUTE, floor_time, add_micros
from vigilake.operators.events import bad_events
from vigilake.operators.frames import collect_distinct_values
from vigilake.operators.ordered import sessionize_intervals
from vigilake.schemas import LONG, TEXT, TIME, schema
from vigilake.sources.lake import Lakehouse
from vigilake.sources.scratch import cached
from vigilake.sources.table import Table, to_partition_date
from vigilake.sources.versions import BatchId
from vigilake.streaming.runner import create_batch_writer, start
from vigilake.topics import FIREWALL

STREAM_NAME = "attack_sessions"
MAX_SESSION_GAP = 10 * MINUTE
SESSIONS_SCHEMA = schema(
    source_ip=TEXT,
    first_event=TIME,
    last_event=TIME,
    blocked_connections=LONG,
    critical_connections=LONG,
)


def attack_sessions(lake: Lakehouse) -> Table:
    return lake.table(
        "detections/attack_sessions", SESSIONS_SCHEMA, split_by="last_event"
    )


def build_partial_sessions(firewall: DataFrame) -> DataFrame:
    """Build one partial session per source IP and `MAX_SESSION_GAP` window, within which no gap can end a session."""
    blocked_df = bad_events(firewall.filter(col("source_ip").isNotNull()), FIREWALL)
    partial_df = blocked_df.groupBy(
        "source_ip", floor_time("event_time", MAX_SESSION_GAP)
    ).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        count("*").alias("blocked_connections"),
        count_if(col("threat_level") == "critical").alias("critical_connections"),
    )
    return partial_df.select(*SESSIONS_SCHEMA.names)


def merge_partial_sessions(partial_df: DataFrame) -> DataFrame:
    """Merge partial sessions for the same source IP that are at most `MAX_SESSION_GAP` apart."""
    sessionized_df = sessionize_intervals(
        partial_df, ["source_ip"], "first_event", "last_event", MAX_SESSION_GAP
    )
    sessions_df = sessionized_df.groupBy("source_ip", "run").agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("blocked_connections").alias("blocked_connections"),
        F.sum("critical_connections").alias("critical_connections"),
    )
    return sessions_df.drop("run")


def _get_affected_dates(table: Table, partial_df: DataFrame) -> set[date]:
    """Return the dates of the gap-padded partial sessions, plus the end dates of multi-day sessions they overlap."""
    bounds_df = partial_df.select(
        "source_ip",
        add_micros("first_event", -MAX_SESSION_GAP),
        add_micros("last_event", MAX_SESSION_GAP),
    )
    bounds_df = bounds_df.toDF("address", "since", "until")
    batch_dates = set(
        collect_distinct_values(
            bounds_df,
            explode(array(to_partition_date("since"), to_partition_date("until"))),
        )
    )
    if not (
        later_dates := {
            day
            for day in table.days() - batch_dates
            if day > min(batch_dates, default=date.max)
        }
    ):
        return batch_dates
    multi_day_df = table.read_days(later_dates).filter(
        to_partition_date("first_event") < table.day
    )
    overlaps = expr(
        "source_ip = address AND first_event <= until AND last_event >= since"
    )
    return batch_dates | set(
        collect_distinct_values(
            multi_day_df.join(bounds_df, overlaps, "left_semi"), table.day
        )
    )


def start_attack_sessions(
    lake: Lakehouse, firewall: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `attack_sessions`, including open sessions. Late rows count and may merge two sessions."""
    table = attack_sessions(lake)

    def upsert_sessions(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(build_partial_sessions(batch_df)) as partial_df:
            if affected_dates := _get_affected_dates(table, partial_df):
                table.revise(
                    lambda existing_df: merge_partial_sessions(
                        existing_df.unionByName(partial_df)
                    ),
                    batch_id,
                    days=affected_dates,
                )

    blocked_df = firewall.filter(FIREWALL.is_bad).select(
        "timestamp", "action", "source_ip", "threat_level"
    )
    return start(
        lake.spark,
        create_batch_writer(blocked_df, upsert_sessions),
        lake.checkpoint(STREAM_NAME),
        every,
    )
