"""Jobs that write files or keep state must produce the same rows when tasks are killed mid-run and retried."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_same_rows, run_duckdb_query
from vigilake.plans.catalog import all_queries
from vigilake.plans.statements import expected_sql

QUERIES_THAT_WRITE = [
    "api_request_dedup_stream",
    "attack_campaign_components",
    "attack_sessions_stream",
    "bronze_quarantine",
    "gold_incremental_merge",
    "hourly_maintenance",
    "lakehouse_end_to_end",
    "serving_append_history",
]


def kill_newest_task(spark: SparkSession) -> bool:
    """Kill the most recently started task attempt and return whether it was still running."""
    context = spark.sparkContext._jsc.sc()
    latest_task_id = context.taskScheduler().nextTaskId() - 1
    return context.killTaskAttempt(latest_task_id, True, "lost on purpose")


@pytest.fixture(scope="module")
def disturbed(spark, data_dirs) -> dict[str, pa.Table]:
    def run_query(query: str) -> pa.Table:
        return all_queries()[query](spark, data_dirs["awkward"]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures, killed_task_count = {
            query: pool.submit(run_query, query) for query in QUERIES_THAT_WRITE
        }, 0
        while not all(future.done() for future in futures.values()):
            time.sleep(0.5)
            killed_task_count += kill_newest_task(spark)
    assert killed_task_count > 0
    return {query: future.result() for query, future in futures.items()}


@pytest.mark.parametrize("query", QUERIES_THAT_WRITE)
def test_result_matches_reference_sql_after_task_retries(disturbed, data_dirs, query):
    assert_same_rows(
        disturbed[query],
        run_duckdb_query(data_dirs["awkward"], expected_sql(all_queries()[query])),
    )
