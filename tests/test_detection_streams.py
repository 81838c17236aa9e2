"""Test that streaming detections match their reference SQL regardless of batching, restarts and replays."""

import random
from collections.abc import Callable
from itertools import groupby

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.builders import (
    FileStreamSource,
    at,
    make_event,
    make_failed_login,
    delete_last_commit,
    make_df,
)
from tests.comparison import assert_same_rows, run_duckdb_query, select
from vigilake.jobs.increments import merge_into_gold, merged_gold_table
from vigilake.plans.catalog import all_queries
from vigilake.plans.statements import expected_sql
from vigilake.sources.table import parse_folder_date, period_of
from vigilake.streaming.alerts import brute_force_alerts, start_brute_force_alerts
from vigilake.streaming.correlation import logins_after_blocks, start_login_correlation
from vigilake.streaming.dedup import start_dedup, unique_messages
from vigilake.streaming.detections import run_detections
from vigilake.streaming.runner import supervise_streams
from vigilake.streaming.sessions import attack_sessions, start_attack_sessions
from vigilake.topics import API, AUTH, FIREWALL, Topic

NUM_BATCHES = 3


@pytest.fixture
def awkward(data_dirs) -> str:
    return data_dirs["awkward"]


def get_expected_result(data_dir: str, query_name: str):
    return run_duckdb_query(data_dir, expected_sql(all_queries()[query_name]))


def make_shuffled_batches(data_dir: str, topic: Topic) -> list[list[dict]]:
    all_rows = select(data_dir, f"FROM {topic.name}")
    random.Random(4).shuffle(all_rows)
    return [all_rows[i::NUM_BATCHES] for i in range(NUM_BATCHES)]


def run_with_crashes(
    start_query: Callable[[], StreamingQuery],
    checkpoint: str,
    batches_by_source: dict[FileStreamSource, list[list]],
) -> None:
    """Restart the stream for each batch, forcing a replay of the previous batch."""
    for batches in zip(*batches_by_source.values()):
        for source, batch in zip(batches_by_source, batches):
            source.add(batch)
        supervise_streams([start_query()])
        delete_last_commit(checkpoint)


def test_sessions_do_not_depend_on_arrival_order(spark, tmp_path, lake, awkward):
    source = FileStreamSource(spark, tmp_path, FIREWALL.silver_schema)
    batches_by_source = {source: make_shuffled_batches(awkward, FIREWALL)}
    run_with_crashes(
        lambda: start_attack_sessions(lake, source.stream),
        lake.checkpoint("attack_sessions"),
        batches_by_source,
    )
    assert_same_rows(
        attack_sessions(lake).read(),
        get_expected_result(awkward, "attack_sessions_stream"),
    )


def test_late_row_merges_two_sessions_across_midnight(spark, tmp_path, lake):
    source = FileStreamSource(spark, tmp_path, FIREWALL.silver_schema)
    for event_times in ([at(-5), at(15), at(25, microseconds=1)], [at(5)]):
        source.add(
            make_event(ts, source_ip="a", action="blocked") for ts in event_times
        )
        supervise_streams([start_attack_sessions(lake, source.stream)])
    expected = [
        ("a", at(-5), at(15), 3, 0),
        ("a", at(25, microseconds=1), at(25, microseconds=1), 1, 0),
    ]
    assert_same_rows(attack_sessions(lake).read(), expected)


def test_login_correlation_does_not_depend_on_arrival_order(
    spark, tmp_path, lake, awkward
):
    auth, firewall = (
        FileStreamSource(spark, tmp_path, topic.silver_schema)
        for topic in (AUTH, FIREWALL)
    )
    batches_by_source = {
        auth: make_shuffled_batches(awkward, AUTH),
        firewall: make_shuffled_batches(awkward, FIREWALL),
    }
    checkpoint = lake.checkpoint("logins_after_blocks")
    run_with_crashes(
        lambda: start_login_correlation(lake, auth.stream, firewall.stream),
        checkpoint,
        batches_by_source,
    )
    assert_same_rows(
        logins_after_blocks(lake).read(),
        get_expected_result(awkward, "blocked_then_login_stream"),
    )


@pytest.mark.parametrize("step", [1, -1], ids=["login first", "block first"])
def test_block_matches_login_across_midnight(spark, tmp_path, lake, step):
    auth, firewall = (
        FileStreamSource(spark, tmp_path, topic.silver_schema)
        for topic in (AUTH, FIREWALL)
    )
    login = make_event(at(7), source_ip="a", status="success")
    block = make_event(at(-3), source_ip="a", action="blocked")
    for source, row in [(auth, login), (firewall, block)][::step]:
        source.add([row, row])
        supervise_streams([start_login_correlation(lake, auth.stream, firewall.stream)])
    assert_same_rows(logins_after_blocks(lake).read(), [("a", None, at(7), 2, at(-3))])


def test_removes_duplicates_across_restarts(spark, tmp_path, lake, awkward):
    source = FileStreamSource(spark, tmp_path, API.silver_schema)
    checkpoint = lake.checkpoint(f"dedup_{API.name}")
    run_with_crashes(
        lambda: start_dedup(lake, API, source.stream),
        checkpoint,
        {source: make_shuffled_batches(awkward, API)},
    )
    assert_same_rows(
        unique_messages(lake, API).read(),
        get_expected_result(awkward, "api_request_dedup_stream"),
    )


def test_heavily_repeated_message_is_deduplicated_before_shuffle(spark, tmp_path, lake):
    source = FileStreamSource(spark, tmp_path, API.silver_schema)
    near_duplicates = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null")]
    messages = [
        make_event(at(), method=method, endpoint=endpoint)
        for method, endpoint in near_duplicates
    ]
    source.add([messages[0]] * 30_000 + messages)
    query = start_dedup(lake, API, source.stream)
    supervise_streams([query])
    assert_same_rows(
        unique_messages(lake, API).read().select("method", "endpoint"), near_duplicates
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_alerts_do_not_depend_on_batch_boundaries(spark, tmp_path, lake, awkward):
    sorted_rows = select(awkward, "FROM auth_logs ORDER BY ingestion_timestamp")
    ingestion_groups = [
        list(group)
        for _, group in groupby(sorted_rows, key=lambda row: row["ingestion_timestamp"])
    ]
    groups_per_batch = len(ingestion_groups) // 5 + 1
    source = FileStreamSource(spark, tmp_path, AUTH.silver_schema)
    batches_by_source = {
        source: [
            sum(ingestion_groups[i : i + groups_per_batch], [])
            for i in range(0, len(ingestion_groups), groups_per_batch)
        ]
    }
    run_with_crashes(
        lambda: start_brute_force_alerts(lake, source.stream),
        lake.checkpoint("brute_force_alerts"),
        batches_by_source,
    )
    assert_same_rows(
        brute_force_alerts(lake).read(),
        get_expected_result(awkward, "brute_force_alerts_stream"),
    )


def test_recent_failures_and_alert_cooldowns_persist_across_restarts(
    spark, tmp_path, lake
):
    source = FileStreamSource(spark, tmp_path, AUTH.silver_schema)
    batches = [[at(0)] * 9, [at(4)], [at(34, microseconds=-1)] * 10 + [at(34)]]
    batches_by_source = {
        source: [[make_failed_login(ts, "a") for ts in batch] for batch in batches]
    }
    run_with_crashes(
        lambda: start_brute_force_alerts(lake, source.stream),
        lake.checkpoint("brute_force_alerts"),
        batches_by_source,
    )
    assert_same_rows(
        brute_force_alerts(lake).read(), [("a", at(4), 10, 1), ("a", at(34), 11, 2)]
    )


def test_jobs_handle_extreme_timestamps(spark, lake):
    """Windows around the minimum and maximum ISO-8601 timestamps fall outside Python's date range."""
    extreme_events = [
        make_event(at(), source_ip="a") | {"timestamp": text}
        for text in ("0001-01-01", "9999-12-31T23:59:59Z")
    ]
    logins = [
        row | {"status": status}
        for row in extreme_events
        for status in ("failed", "success")
    ]
    lake.silver(AUTH).append(make_df(spark, logins, AUTH.silver_schema))
    blocks_df = make_df(
        spark,
        [row | {"action": "blocked"} for row in extreme_events],
        FIREWALL.silver_schema,
    )
    lake.silver(FIREWALL).append(blocks_df)
    run_detections(lake)
    merge_into_gold(lake, AUTH, lake.silver(AUTH).read())
    tables = (
        attack_sessions(lake),
        logins_after_blocks(lake),
        merged_gold_table(lake, AUTH),
    )
    assert [table.read().count() for table in tables] == [2, 2, 10]


def test_late_row_rewrites_only_date_partitions_of_affected_sessions(
    spark, tmp_path, lake
):
    def ingest_and_get_rewritten_days(event_times: list, source_ip: str) -> set[int]:
        folders_before = set(attack_sessions(lake).version().folders)
        source.add(
            make_event(ts, source_ip=source_ip, action="blocked") for ts in event_times
        )
        supervise_streams([start_attack_sessions(lake, source.stream)])
        return {
            (parse_folder_date(folder) - at().date()).days
            for folder in folders_before - set(attack_sessions(lake).version().folders)
        }

    source = FileStreamSource(spark, tmp_path, FIREWALL.silver_schema)
    ingest_and_get_rewritten_days([at(days=day, hours=12) for day in range(6)], "daily")
    ingest_and_get_rewritten_days(
        [at(minute) for minute in range(0, 3 * 1440 + 1, 10)], "steady"
    )
    assert ingest_and_get_rewritten_days([at(hours=5)], "other") == {0}
    assert ingest_and_get_rewritten_days([at(hours=5)], "steady") == {0, 3}
    assert_same_rows(
        attack_sessions(lake).read().filter("source_ip = 'steady'"),
        [("steady", at(), at(days=3), 434, 0)],
    )


def test_late_block_rewrites_only_hour_partition_of_matching_logins(
    spark, tmp_path, lake
):
    auth, firewall = (
        FileStreamSource(spark, tmp_path, topic.silver_schema)
        for topic in (AUTH, FIREWALL)
    )
    auth.add(
        make_event(at(5, hours=hour), source_ip="a", status="success")
        for hour in range(5)
    )
    folder_snapshots = []
    for hours in (range(5), [2]):
        firewall.add(
            make_event(at(-1, hours=hour), source_ip="a", action="blocked")
            for hour in hours
        )
        supervise_streams([start_login_correlation(lake, auth.stream, firewall.stream)])
        folder_snapshots.append(set(logins_after_blocks(lake).version().folders))
    assert list(map(period_of, folder_snapshots[0] - folder_snapshots[1])) == [
        at(hours=2)
    ]
    assert_same_rows(
        logins_after_blocks(lake).read().select("blocked_before"), [(1,)] * 4 + [(2,)]
    )
