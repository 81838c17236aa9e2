"""Dashboards and detections on API gateway requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from vigilake.functions.columns import all_not_null, one_if, percentiles
from vigilake.functions.time import HOUR, floor_time, utc_date
from vigilake.operators.events import with_event_time
from vigilake.operators.gold import to_gold
from vigilake.operators.ordered import sessionize_intervals
from vigilake.operators.skew import with_group_totals
from vigilake.operators.windows import sliding_sums
from vigilake.topics import API


def endpoint_health(api: DataFrame) -> DataFrame:
    """Aggregate requests, errors, clients and latency per hour and endpoint, ignoring negative response times."""
    status = col("status")
    response_time = when(col("response_time_ms") >= 0, col("response_time_ms"))
    by_hour_and_endpoint = with_event_time(api).groupBy(
        floor_time("event_time", HOUR).alias("hour_start"), "endpoint"
    )
    return by_hour_and_endpoint.agg(
        count("*").alias("requests"),
        count_if(status.between(400, 499)).alias("client_errors"),
        count_if(status >= 500).alias("server_errors"),
        (count_if(API.is_bad) / count("*")).alias("error_rate"),
        count_distinct("client_ip").alias("client_count"),
        avg(response_time).alias("avg_response_ms"),
        F.max(response_time).alias("max_response_ms"),
    )


def detect_anomalous_clients(api: DataFrame, min_z_score: float = 3.0) -> DataFrame:
    """Find Gold windows whose error count is more than `min_z_score` standard deviations above the endpoint mean."""
    windows = to_gold(api.filter(all_not_null(*API.keys)), API)
    errors = col(API.count_column)
    with_endpoint_stats = with_group_totals(
        windows,
        ["endpoint"],
        ["window_start", "client_ip"],
        avg(errors).alias("endpoint_mean"),
        stddev_pop(errors).alias("endpoint_stddev"),
    )
    z_score = try_divide(errors - col("endpoint_mean"), "endpoint_stddev")
    scored_windows = with_endpoint_stats.select(
        *windows.columns, "endpoint_mean", "endpoint_stddev", z_score.alias("z_score")
    )
    # The epsilon keeps results at the threshold deterministic regardless of floating-point summation order.
    return scored_windows.filter(col("z_score") > min_z_score + 1e-9)


def latency_percentiles(api: DataFrame) -> DataFrame:
    """Compute response-time percentiles per endpoint and date, and per endpoint overall (with a null date)."""
    valid_requests = with_event_time(
        api.filter(all_not_null("endpoint") & (col("response_time_ms") >= 0))
    )
    with_event_date = valid_requests.withColumn("event_date", utc_date("event_time"))
    return with_event_date.groupingSets(
        [["endpoint", "event_date"], ["endpoint"]], "endpoint", "event_date"
    ).agg(
        count("*").alias("requests"),
        *percentiles("response_time_ms", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99)
    )


def detect_outages(
    api: DataFrame, min_errors: int = 5, min_error_percent: int = 25
) -> DataFrame:
    """Merge each endpoint's overlapping or adjacent failing windows into outages.

    A failing window has at least `min_errors` server errors, making up at least `min_error_percent` of its requests.
    """
    metrics = {"requests": lit(1), "errors": one_if(col("status") >= 500)}
    windows = sliding_sums(
        with_event_time(api.filter(all_not_null("endpoint"))), ["endpoint"], metrics
    )
    requests = col("requests")
    errors = col("errors")
    failing_windows = windows.filter(
        (errors >= min_errors) & (errors * 100 >= requests * min_error_percent)
    )
    by_outage = sessionize_intervals(
        failing_windows, ["endpoint"], "window_start", "window_end"
    ).groupBy("endpoint", "run")
    return by_outage.agg(
        F.min("window_start").alias("outage_start"),
        F.max("window_end").alias("outage_end"),
        F.max(errors).alias("peak_errors"),
        F.max(errors / requests).alias("peak_error_rate"),
    ).drop("run")


def find_reused_request_ids(api: DataFrame) -> DataFrame:
    """Find request IDs shared by distinct requests, a sign of replayed traffic or a faulty ID generator.

    Requests are deduplicated by timestamp, client, method and endpoint, so redeliveries do not count as reuse.
    Empty and all-zero IDs are ignored because senders use them as placeholders for a missing ID.
    """
    has_id = col("request_id").rlike("[^0-]")
    by_request = api.filter(has_id).groupBy(
        "request_id", "client_ip", "timestamp", "method", "endpoint"
    )
    first_sent = F.min("kafka_timestamp").alias("kafka_timestamp")
    by_request_id = by_request.agg(first_sent).groupBy("request_id")
    id_stats = by_request_id.agg(
        count("*").alias("requests"),
        coalesce(F.min("client_ip") != F.max("client_ip"), lit(False)).alias(
            "across_clients"
        ),
        F.min("kafka_timestamp").alias("first_use"),
        F.max("kafka_timestamp").alias("last_reuse"),
    )
    return id_stats.filter(col("requests") > 1)
