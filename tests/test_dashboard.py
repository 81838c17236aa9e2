"""Test the firewall dashboard with and without data skew from a single source IP."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import at, make_event, make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.test_plan_shapes import plan
from vigilake.analytics.firewall import DASHBOARD_DIMENSIONS, hourly_dashboard
from vigilake.operators.skew import count_with_hot_keys
from vigilake.topics import FIREWALL

EVEN = "string(id)"
FLOODED = "if(id % 10 < 9, '192.0.2.1', string(id))"


def make_hourly_traffic_df(spark, source_ip_expr: str) -> DataFrame:
    """Return 32,000 connections in 32 partitions."""
    columns = [
        "'2026-01-01T00:00:00Z' timestamp",
        f"{source_ip_expr} source_ip",
        "id bytes_transferred",
    ]
    dimensions = [f"string(id % 3) AS {name}" for name in DASHBOARD_DIMENSIONS]
    return spark.range(0, 32_000, 1, 32).selectExpr(*columns, *dimensions)


@pytest.mark.parametrize(("source_ip", "shuffles_of_totals"), [(EVEN, 1), (FLOODED, 2)])
def test_connections_are_shuffled_once(spark, source_ip, shuffles_of_totals):
    shuffles = [
        line
        for line in plan(
            hourly_dashboard(make_hourly_traffic_df(spark, source_ip))
        ).splitlines()
        if "Exchange" in line
    ]
    assert [", source_ip#" in line for line in shuffles] == [
        False
    ] * shuffles_of_totals + [True]


def test_hot_key_is_spread_across_partitions(spark, monkeypatch):
    firewall_df = make_hourly_traffic_df(spark, FLOODED)
    repartitioned_dfs = []
    repartition = type(firewall_df).repartition
    monkeypatch.setattr("vigilake.analytics.firewall._CONNECTIONS_PER_TASK", 1000)
    monkeypatch.setattr(
        type(firewall_df),
        "repartition",
        lambda *args: repartitioned_dfs.append(repartition(*args))
        or repartitioned_dfs[-1],
    )
    totals_df = (
        hourly_dashboard(firewall_df)
        .filter("dimension = 'all'")
        .select("connections", "sources")
    )
    assert collect_rows(totals_df) == [(32_000, 3201)]
    assert (
        max(
            count
            for _, count in collect_rows(
                repartitioned_dfs[0].groupBy(spark_partition_id()).count()
            )
        )
        < 8000
    )


@pytest.mark.parametrize("repeats", [1, 400])
@pytest.mark.parametrize("flooder", ["192.0.2.1", "", None])
def test_counts_are_exact_for_hot_key_with_nulls_and_duplicates(
    spark, flooder, repeats
):
    base_event = make_event(
        at(), source_ip=flooder, action="blocked", bytes_transferred=10
    )
    non_utc_event = base_event | {
        "timestamp": "2026-03-02T05:50:00+05:45",
        "action": None,
        "bytes_transferred": -1,
    }
    other_events = [
        make_event(at(), source_ip=f"198.51.100.{host}", action="blocked")
        for host in range(100)
    ]
    edge_cases = [
        non_utc_event,
        make_event(at(hours=1), source_ip=flooder),
        base_event | {"timestamp": "never"},
        {},
    ]
    firewall_df = make_df(
        spark,
        [base_event] * repeats + other_events + edge_cases,
        FIREWALL.silver_schema,
    ).repartition(5)
    hot_ip_count = int(flooder is not None)
    null_dimensions = ("all", "threat_level", "protocol", "firewall_id")
    expected = [
        (
            at(),
            "action",
            "blocked",
            repeats + 100,
            repeats + 100,
            10 * repeats,
            100 + hot_ip_count,
        ),
        (at(), "action", None, 1, 0, 0, hot_ip_count),
        *[
            (
                at(),
                name,
                None,
                repeats + 101,
                repeats + 100,
                10 * repeats,
                100 + hot_ip_count,
            )
            for name in null_dimensions
        ],
        *[
            (at(hours=1), name, None, 1, 0, 0, hot_ip_count)
            for name in ("action", *null_dimensions)
        ],
    ]
    assert_same_rows(hourly_dashboard(firewall_df), expected)


def test_detects_hot_key_with_one_in_a_thousand_rows_among_unique_keys(spark):
    key = when(col("id") % 1000 == 0, -1).otherwise(col("id"))
    total, hot_keys = count_with_hot_keys(spark.range(0, 10**6, 1, 20), key)
    assert total == 10**6 and list(hot_keys) == [-1] and 1000 <= hot_keys[-1] < 2000
