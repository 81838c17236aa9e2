"""Brute-force alerts based on ingestion time, with a cooldown after each alert.

Rolling failure counts are partitioned by time bucket, so a hot IP does not skew a single task as it would
with `applyInPandasWithState`. Only the cooldown step is sequential, and it processes one row per IP and minute
in which the threshold was reached. Rows must arrive in `ingestion_timestamp` order.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from vigilake.functions.columns import zero_if_null
from vigilake.functions.time import MINUTE, floor_to
from vigilake.operators.lookback import Lookback
from vigilake.schemas import LONG, TEXT, TIME, schema
from vigilake.sources.lake import Lakehouse
from vigilake.sources.scratch import cached
from vigilake.sources.table import Table
from vigilake.sources.versions import BatchId
from vigilake.streaming.runner import create_batch_writer, start
from vigilake.topics import AUTH

STREAM_NAME = "brute_force_alerts"
FAILURE_LOOKBACK = Lookback(5 * MINUTE)
ALERTS_SCHEMA = schema(
    source_ip=TEXT, alert_time=TIME, recent_failures=LONG, alert_number=LONG
)
_FAILURE_COUNTS_SCHEMA = schema(source_ip=TEXT, at=LONG, failures=LONG)


def brute_force_alerts(lake: Lakehouse) -> Table:
    return lake.table("detections/brute_force_alerts", ALERTS_SCHEMA)


def _find_threshold_breaches(counts_df: DataFrame, min_failures: int) -> DataFrame:
    """Return the timestamps and rolling counts that reach the threshold, as time-ordered arrays per IP and minute.

    Rows ingested together share a timestamp, so even a hot IP has at most one entry per
    Bronze micro-batch.
    """
    bucket_window = Window.partitionBy("source_ip", "stretch").orderBy("at")
    # Subtract two running sums, because Spark would recompute a sliding frame for every row.
    running_total, expired_total = (
        F.sum("failures").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, end)
        )
        for end in (0, -FAILURE_LOOKBACK.span)
    )
    rolling_df = counts_df.select("*", FAILURE_LOOKBACK.stretches_in_sight).withColumn(
        "recent", running_total - zero_if_null(expired_total)
    )
    return (
        rolling_df.where(
            (col("at") >= col("stretch")) & (col("recent") >= min_failures)
        )
        .groupBy("source_ip", "stretch", floor_to(col("at"), MINUTE).alias("minute"))
        .agg(sort_array(collect_list(struct("at", "recent"))).alias("moments"))
        .select("source_ip", "minute", "moments.at", "moments.recent")
    )


def _get_latest_alerts(alerts_df: DataFrame) -> DataFrame:
    """Return the time and number of the latest alert for each source IP."""
    return alerts_df.groupBy("source_ip").agg(
        *[F.max(name).alias(name) for name in ("alert_time", "alert_number")]
    )


def _apply_alert_cooldown(
    breaches_df: DataFrame, latest_alerts_df: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Scan each IP's breaches in time order and emit an alert for the first one after each cooldown."""
    state_df = latest_alerts_df.withColumns(
        {
            "quiet_until": unix_micros("alert_time") + cooldown_micros,
            "raised": col("alert_number"),
        }
    )
    sorted_df = (
        breaches_df.join(state_df, "source_ip", "left")
        .repartition("source_ip")
        .sortWithinPartitions("source_ip", "minute")
        .select(
            "source_ip",
            "at",
            "recent",
            coalesce("quiet_until", "minute"),
            zero_if_null("raised"),
        )
    )

    def emit_alerts(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_ip = cooldown_end = alert_number = None
        for pdf in pdfs:
            alerts = []
            for (
                source_ip,
                timestamps,
                recent_failures,
                *initial_state,
            ) in pdf.itertuples(index=False, name=None):
                if source_ip != current_ip:
                    current_ip, (cooldown_end, alert_number) = source_ip, initial_state
                while timestamps[-1] >= cooldown_end:
                    index = timestamps.searchsorted(cooldown_end)
                    cooldown_end = timestamps[index] + cooldown_micros
                    alert_number = alert_number + 1
                    alerts.append(
                        (
                            source_ip,
                            timestamps[index],
                            recent_failures[index],
                            alert_number,
                        )
                    )
            if alerts:
                yield pd.DataFrame(
                    alerts,
                    columns=[
                        "source_ip",
                        "alert_time",
                        "recent_failures",
                        "alert_number",
                    ],
                )

    alerts_df = sorted_df.mapInPandas(
        emit_alerts,
        "source_ip string, alert_time long, recent_failures long, alert_number long",
    )
    return alerts_df.withColumn("alert_time", timestamp_micros("alert_time"))


def start_brute_force_alerts(
    lake: Lakehouse,
    auth: DataFrame,
    every: str | None = None,
    min_failures: int = 10,
    quiet_minutes: int = 30,
) -> StreamingQuery:
    """Append an alert when an IP reaches `min_failures` in five minutes, then suppress its alerts for `quiet_minutes`.

    State between micro-batches holds only the last five minutes of failures and each IP's latest alert.
    """
    if quiet_minutes <= 0:
        raise ValueError("quiet_minutes must be positive")
    alerts_table = brute_force_alerts(lake)
    recent_failures_table = lake.table(
        "detections/brute_force_recent_failures", _FAILURE_COUNTS_SCHEMA
    )
    latest_alerts_table = lake.table("detections/brute_force_latest_alerts")
    if not latest_alerts_table.exists():
        latest_alerts_table.replace(_get_latest_alerts(alerts_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if recent_failures_table.has(batch_id):
            return
        failures_df = recent_failures_table.read().unionByName(batch_df)
        with cached(
            failures_df.groupBy("source_ip", "at").agg(
                F.sum("failures").alias("failures")
            )
        ) as counts_df:
            breaches_df = _find_threshold_breaches(counts_df, min_failures)
            # Write order matters: a retried batch must still find the input for each remaining write.
            with cached(
                _apply_alert_cooldown(
                    breaches_df, latest_alerts_table.read(), quiet_minutes * MINUTE
                )
            ) as alerts_df:
                alerts_table.append(alerts_df, batch_id)
                latest_alerts_table.upsert(
                    _get_latest_alerts(alerts_df), ["source_ip"], batch_id
                )
            max_timestamp = counts_df.agg(F.max("at")).scalar()
            recent_failures_table.replace(
                counts_df.where(col("at") > max_timestamp - FAILURE_LOOKBACK.span),
                batch_id,
            )

    failed_logins_df = auth.where(AUTH.is_bad & col("source_ip").isNotNull()).select(
        "source_ip",
        unix_micros("ingestion_timestamp").alias("at"),
        lit(1).alias("failures"),
    )
    return start(
        lake.spark,
        create_batch_writer(failed_logins_df, process_batch),
        lake.checkpoint(STREAM_NAME),
        every,
    )
