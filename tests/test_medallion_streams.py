import time
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests.builders import (
    FileStreamSource,
    at,
    make_event,
    make_failed_login,
    delete_last_commit,
    make_record,
)
from tests.comparison import assert_same_rows, collect_rows
from vigilake import schemas
from vigilake.concurrency import run_concurrently
from vigilake.jobs.reconcile import layer_counts
from vigilake.operators.bronze import to_bronze
from vigilake.operators.gold import to_gold
from vigilake.sources.broker import Kafka, RecordFiles
from vigilake.sources.jdbc import Database
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.streaming import medallion
from vigilake.streaming.progress import health_table
from vigilake.streaming.runner import (
    default_state_partitions,
    start_append_stream,
    supervise_streams,
)
from vigilake.topics import AUTH, FIREWALL


@pytest.fixture
def logins(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, AUTH.silver_schema)


@pytest.fixture
def broker(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, schemas.WIRE_SCHEMA)


def max_failed_attempts_by_ip(table: Table) -> dict[str, int]:
    return dict(collect_rows(table.read().groupBy("source_ip").max("failed_attempts")))


def test_windows_are_half_open_and_null_is_a_grouping_key(lake, logins):
    logins.add(
        [
            make_failed_login(at(5), None),
            make_failed_login(at(5, microseconds=-1), None),
            make_event(at(5), status="Failed"),
        ]
    )
    supervise_streams([medallion.start_gold(lake, AUTH, logins.stream)])
    expected_counts = [1, 2, 2, 2, 2, 1]
    assert_same_rows(
        lake.gold(AUTH).read(),
        [
            (at(start), at(start + 5), None, n)
            for start, n in enumerate(expected_counts)
        ],
    )


def test_processing_is_exactly_once_across_restarts_and_micro_batch_replays(
    lake, broker
):
    def run_and_count_rows() -> tuple:
        medallion.run_lakehouse(
            lake, RecordFiles(broker.path), topics=[AUTH], with_health=True
        )
        return (
            *collect_rows(layer_counts(lake, [AUTH]))[0][1:],
            lake.serving(AUTH).read().count(),
        )

    # The malformed value is synthetic test data.
    broker.add(
        [
            make_record(AUTH, 0, make_failed_login(at())),
            make_record(AUTH, 1, make_failed_login(at())) | {"value": b"\xff{"},
        ]
    )
    assert run_and_count_rows() == (2, 2, 5, 5, 5)
    broker.add(
        [
            make_record(AUTH, 2, make_failed_login(at())),
            make_record(FIREWALL, 0, make_event(at())),
        ]
    )
    assert run_and_count_rows() == (3, 3, 5, 10, 10)
    for stream_name in ("bronze_auth_logs", "silver_auth_logs", "gold_brute_force"):
        delete_last_commit(lake.checkpoint(stream_name))
    assert run_and_count_rows() == (3, 3, 5, 10, 10)
    broker.add([make_record(AUTH, 3, make_failed_login(at()))])
    assert run_and_count_rows() == (4, 4, 5, 15, 15)
    assert_same_rows(
        health_table(lake).read().select("batch_id"), [(0,), (1,), (2,)] * 3
    )


def test_stream_recovers_from_crash_between_gold_and_serving_writes(
    spark, tmp_path, database, logins, monkeypatch
):
    lake = Lakehouse(spark, str(tmp_path / "lake"), database)
    logins.add([make_failed_login(at())])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Lakehouse, "serving")
        supervise_streams([medallion.start_gold(lake, AUTH, logins.stream)])
    supervise_streams([medallion.start_gold(lake, AUTH, logins.stream)])
    assert lake.gold(AUTH).version().number == 1
    assert_same_rows(lake.serving(AUTH).read(), lake.gold(AUTH).read())


def test_empty_result_skips_gold_and_serving_writes(lake, logins):
    logins.add([make_event(at(), status="success")])
    supervise_streams([medallion.start_gold(lake, AUTH, logins.stream)])
    assert not lake.gold(AUTH).exists() and not lake.serving(AUTH).exists()


def test_serving_table_in_replace_mode_matches_gold_after_retry(lake, logins):
    for minute in (0, 1):
        logins.add([make_failed_login(at(minute))])
        supervise_streams(
            [medallion.start_gold(lake, AUTH, logins.stream, serving="replace")]
        )
    delete_last_commit(lake.checkpoint("gold_brute_force"))
    supervise_streams(
        [medallion.start_gold(lake, AUTH, logins.stream, serving="replace")]
    )
    assert lake.serving(AUTH).version().number == 2
    assert_same_rows(
        lake.serving(AUTH).read(), to_gold(lake.spark.read.parquet(logins.path), AUTH)
    )


@pytest.mark.parametrize(
    ("start", "table", "expected", "state_groups"),
    [
        # Each of the three IPs has windows spanning two state pages, and no state is evicted.
        (medallion.start_gold, Lakehouse.gold, {"a": 3, "b": 2, "c": 1}, 6),
        (
            medallion.start_gold_changes,
            medallion.gold_changes,
            {"a": 3, "b": 2, "c": 1},
            16,
        ),
        (
            medallion.start_gold_upserts,
            medallion.upserted_gold,
            {"a": 2, "b": 2, "c": 1},
            5,
        ),
        (medallion.start_closed_windows, medallion.closed_windows, {"a": 2, "b": 2}, 5),
    ],
)
def test_only_bounded_state_streams_drop_late_events(
    lake, logins, start, table, expected, state_groups
):
    batches = [
        [
            make_failed_login(at(), "a"),
            make_failed_login(at(), "a"),
            make_failed_login(at(60), "b"),
        ],
        [
            make_failed_login(at(), "a"),
            make_failed_login(at(59), "b"),
            make_failed_login(at(120), "c"),
        ],
    ]
    for batch in batches:
        logins.add(batch)
        supervise_streams([query := start(lake, AUTH, logins.stream)])
    assert max_failed_attempts_by_ip(table(lake, AUTH)) == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal == state_groups


def test_upsert_retry_is_idempotent_and_preserves_state(lake, logins):
    for _ in range(3):
        logins.add([make_failed_login(at(), "a")])
        supervise_streams([medallion.start_gold_upserts(lake, AUTH, logins.stream)])
        delete_last_commit(lake.checkpoint("gold_brute_force_upserts"))
    assert (
        collect_rows(
            medallion.upserted_gold(lake, AUTH).read().select("failed_attempts")
        )
        == [(3,)] * 5
    )


def test_database_upserts_apply_exactly_once_despite_outage_and_retry(
    spark, tmp_path, database, logins
):
    lake = Lakehouse(spark, str(tmp_path / "lake"), database)

    def run_upserts(target_lake: Lakehouse) -> None:
        supervise_streams(
            [
                medallion.start_gold_upserts(
                    target_lake, AUTH, logins.stream, is_served=True
                )
            ]
        )

    logins.add(make_failed_login(at(), ip) for ip in ("a", "", None))
    run_upserts(lake)
    logins.add([make_failed_login(at(1), None)])
    with pytest.raises(StreamingQueryException):
        run_upserts(Lakehouse(spark, lake.root, Database("jdbc:derby:memory:missing")))
    run_upserts(lake)
    delete_last_commit(lake.checkpoint("gold_brute_force_upserts"))
    logins.add([make_failed_login(at(2), "a"), make_failed_login(at(2), None)])
    run_upserts(lake)
    for table in (lake.serving(AUTH), medallion.upserted_gold(lake, AUTH)):
        assert_same_rows(table.read(), to_gold(spark.read.parquet(logins.path), AUTH))


def test_gold_layer_rejects_upsert_serving_mode(lake):
    with pytest.raises(ValueError, match="upserts"):
        medallion.run_lakehouse(lake, layers=["gold"], serving="upsert")


def test_one_failing_stream_stops_the_others(lake, logins, broker):
    logins.add([make_failed_login(at())])
    healthy_query = medallion.start_bronze(lake, AUTH, broker.stream, every="1 second")
    failing_df = logins.stream.withColumn(
        "source_ip", raise_error("boom").cast("string")
    )
    with pytest.raises(StreamingQueryException):
        supervise_streams(
            [
                healthy_query,
                medallion.start_gold(lake, AUTH, failing_df, every="1 second"),
            ]
        )
    assert not healthy_query.isActive


def test_all_layers_run_concurrently_from_empty_lake(spark, lake, broker):
    def produce_and_stop_streams() -> None:
        try:
            deadline = time.monotonic() + 120
            while len(spark.streams.active) < 3 and time.monotonic() < deadline:
                time.sleep(0.2)
            broker.add([make_record(AUTH, 0, make_failed_login(at()))])
            while not lake.serving(AUTH).exists() and time.monotonic() < deadline:
                time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

    def run_pipeline() -> None:
        medallion.run_lakehouse(
            lake, RecordFiles(broker.path), topics=[AUTH], every="200 milliseconds"
        )

    run_concurrently(spark, lambda job: job(), [run_pipeline, produce_and_stop_streams])
    assert collect_rows(layer_counts(lake, [AUTH])) == [(AUTH.name, 1, 1, 5, 5)]


def test_starting_stream_preserves_session_config(spark, lake, logins):
    conf_before = dict(spark.conf.getAll)
    supervise_streams([medallion.start_gold(lake, AUTH, logins.stream)])
    assert spark.conf.getAll == conf_before


def test_kafka_starts_at_earliest_offset_unless_overridden():
    options = Kafka("broker.example:9092").source_options(AUTH)
    assert (options["subscribe"], options["startingOffsets"]) == (
        "auth_logs",
        "earliest",
    )
    assert (
        Kafka("", {"startingOffsets": "latest"}).source_options(AUTH)["startingOffsets"]
        == "latest"
    )


def test_restart_without_checkpoint_raises_instead_of_skipping_records(lake, broker):
    broker.add([make_record(AUTH, 0, make_failed_login(at()))])
    supervise_streams([medallion.start_bronze(lake, AUTH, broker.stream)])
    with pytest.raises(RuntimeError, match="streamed into before"):
        start_append_stream(
            lake.bronze(AUTH),
            to_bronze(broker.stream),
            lake.checkpoint("elsewhere"),
            every=None,
        )


@pytest.mark.parametrize(
    ("master", "cores", "partitions"),
    [("local[2]", 2, 2), ("yarn", 2, 200), ("yarn", 900, 900)],
)
def test_default_state_partitions_enforces_minimum_on_clusters(
    master, cores, partitions
):
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    assert default_state_partitions(SimpleNamespace(sparkContext=context)) == partitions
