"""Check physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame

from vigilake.analytics.firewall import DASHBOARD_DIMENSIONS, hourly_dashboard
from vigilake.operators.silver import to_silver
from vigilake.plans.catalog import all_queries
from vigilake.sources import datasets
from vigilake.topics import AUTH


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    df.collect()
    return plan(df).partition("== Initial Plan ==")[0]


def test_gold_prunes_columns_pushes_down_filter_and_shuffles_once(spark, data_dirs):
    gold_plan = plan(all_queries()["brute_force_windows"](spark, data_dirs["awkward"]))
    assert "EqualTo(status,failed)" in gold_plan
    assert (
        "ReadSchema: struct<timestamp:string,source_ip:string,status:string>"
        in gold_plan
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#", gold_plan) == [
        ("page", "source_ip")
    ]


def test_filters_on_silver_do_not_repeat_json_parsing(spark, data_dirs):
    silver = to_silver(
        datasets.read(spark, data_dirs["awkward"], "bronze_records"), AUTH.payload
    )
    assert (
        plan(silver.filter(AUTH.is_bad).filter("port > 0")).count("from_json")
        == plan(silver).count("from_json")
        == 2
    )


def test_both_payload_parses_share_one_depth_check(spark, data_dirs):
    silver = to_silver(
        datasets.read(spark, data_dirs["awkward"], "bronze_records"), AUTH.payload
    )
    assert plan(silver).count("aggregate(") == 1


@pytest.mark.parametrize(
    ("query", "scans"),
    [("top_offenders_daily", 3), ("offset_gap_ranges", 1), ("api_abnormal_clients", 1)],
)
def test_plan_branches_reuse_file_scans(spark, data_dirs, query, scans):
    assert (
        final_plan(all_queries()[query](spark, data_dirs["awkward"])).count("FileScan")
        == scans
    )


def test_dashboard_shuffles_ips_before_expanding_dimensions(spark, data_dirs):
    dashboard_plan = plan(
        all_queries()["firewall_dashboard_rollup"](spark, data_dirs["awkward"])
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", dashboard_plan)
    assert shuffle_keys and not any(
        "source_ip" in keys and "dimension" in keys for keys in shuffle_keys
    )


@pytest.mark.parametrize("connections", [10**7, 10**8])
def test_dashboard_limits_connections_per_task(spark, connections):
    columns = [f"string(id) AS {name}" for name in ("source_ip", *DASHBOARD_DIMENSIONS)]
    firewall = spark.range(connections).selectExpr(
        "'2026-01-01T00:00:00Z' timestamp", "id bytes_transferred", *columns
    )
    partition_counts = re.findall(
        r"source_ip#\w+, (\d+)\), REPARTITION_BY_NUM", plan(hourly_dashboard(firewall))
    )
    assert (
        len(partition_counts) == 1 and connections / int(partition_counts[0]) <= 200_000
    )


def test_dashboard_aggregates_by_ip_only_in_bounded_partitions(spark):
    columns = [f"string(id) AS {name}" for name in ("source_ip", *DASHBOARD_DIMENSIONS)]
    single_partition_df = spark.range(0, 10**7, 1, 1)
    firewall = single_partition_df.selectExpr(
        "'2026-01-01T00:00:00Z' timestamp", "id bytes_transferred", *columns
    )
    stages = re.split(r"(Exchange .*|Range .*)", plan(hourly_dashboard(firewall)))
    inputs = [
        source
        for stage, source in zip(stages[::2], stages[1::2])
        if re.search(r"keys=\[[^]]*source_ip", stage)
    ]
    assert inputs and all("REPARTITION_BY_NUM" in source for source in inputs)
