import json
from contextlib import nullcontext
from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    FileStreamSource,
    at,
    make_event,
    make_failed_login,
    make_df,
    make_record,
)
from tests.comparison import assert_same_rows, collect_rows
from vigilake import schemas
from vigilake.cli import main
from vigilake.functions.time import utc_today
from vigilake.jobs import daily
from vigilake.jobs.daily import backfill_reports, extract_metrics, run_daily
from vigilake.jobs.hourly import run_hourly
from vigilake.jobs.increments import (
    merge_into_gold,
    merge_threat_profiles,
    merged_gold_table,
    threat_profiles_table,
)
from vigilake.jobs.rebuild import (
    refresh_gold,
    reprocess_silver,
    quarantine_invalid_rows,
)
from vigilake.jobs.reconcile import audit_gold
from vigilake.operators.gold import to_gold
from vigilake.operators.silver import allow_quoted_integer
from vigilake.sources.broker import RecordFiles
from vigilake.sources.lake import Lakehouse
from vigilake.sources.versions import WriteConflict
from vigilake.streaming.alerts import brute_force_alerts
from vigilake.streaming.medallion import run_lakehouse, upserted_gold
from vigilake.topics import API, AUTH, FIREWALL, TOPICS

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def store_gold(lake, logins, topic=AUTH) -> None:
    refresh_gold(lake, topic, make_df(lake.spark, logins, topic.silver_schema))


def test_top_ip_is_ranked_by_peak_window_count_not_total_events(lake):
    steady_logins = [make_failed_login(at(hours=hour), "steady") for hour in range(5)]
    store_gold(
        lake,
        [
            *steady_logins,
            *[make_failed_login(at(30), ip) for ip in (None, "b", "c")] * 2,
            *[make_failed_login(at(31), "a")] * 2,
        ],
    )
    assert collect_rows(extract_metrics(lake, AUTH)) == [(AUTH.name, 65, 13, "b")]


@pytest.mark.parametrize(
    ("logins", "summary"),
    [([], (0, 0, "None")), ([make_failed_login(at(), None)], (5, 1, None))],
)
def test_metrics_distinguish_empty_gold_table_from_null_ip(lake, logins, summary):
    store_gold(lake, logins)
    assert collect_rows(extract_metrics(lake, AUTH)) == [(AUTH.name, *summary)]


def test_daily_job_upserts_database_rows_by_date(spark, tmp_path, database):
    lake = Lakehouse(spark, str(tmp_path / "lake"), database)
    for day, failures in [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3), (TUESDAY, 3)]:
        store_gold(lake, [make_failed_login(at(), "a")] * failures)
        run_daily(lake, [AUTH], day)
    assert lake.report(AUTH).read().columns == [
        "report_date",
        "total_attempts",
        "top_ip",
    ]
    assert_same_rows(lake.report(AUTH).read(), [(MONDAY, 5, "a"), (TUESDAY, 15, "a")])


def test_topic_without_gold_table_fails_without_blocking_other_reports(lake):
    store_gold(lake, [make_failed_login(at(), "a")])
    store_gold(lake, [], API)
    with pytest.raises(ExceptionGroup, match="no Gold table for firewall_events"):
        run_daily(lake)
    reports = [collect_rows(lake.report(topic).read()) for topic in TOPICS]
    assert reports == [[(utc_today(), 5, "a")], [], [(utc_today(), 0, "None")]]


def test_daily_job_skips_export_when_vacuum_fails(lake, monkeypatch):
    store_gold(lake, [make_failed_login(at())])
    monkeypatch.setattr(daily, "vacuum_topic", lambda *_: 1 / 0)
    with pytest.raises(ExceptionGroup):
        run_daily(lake, [AUTH])
    assert not lake.report(AUTH).exists()


def test_backfill_groups_by_window_start_date_and_preserves_other_dates(lake):
    store_gold(lake, [make_failed_login(at(days=1, minutes=1), "a")])
    run_daily(lake, [AUTH], date(2026, 1, 1))
    for _ in range(2):
        history_df = backfill_reports(lake, AUTH)
    assert_same_rows(
        history_df.drop("topic"), [(MONDAY, 3, 0, 1, "a"), (TUESDAY, 2, 1, 1, "a")]
    )
    assert_same_rows(
        lake.report(AUTH).read(),
        [(date(2026, 1, 1), 5, "a"), (MONDAY, 3, "a"), (TUESDAY, 2, "a")],
    )


def test_hourly_job_processes_only_topics_that_pass_quality_check(spark, lake):
    for topic, valid_count in [(AUTH, 19), (FIREWALL, 18)]:
        bronze_records = [
            make_record(topic, offset, make_failed_login(at()))
            for offset in range(valid_count + 1)
        ]
        bronze_records[0]["raw_json"] = None
        lake.bronze(topic).append(
            make_df(spark, bronze_records, schemas.BRONZE_SCHEMA).repartition(3)
        )
        lake.silver(topic).append(
            make_df(
                spark, [make_failed_login(at())] * valid_count, topic.silver_schema
            ).repartition(3)
        )
    for _ in range(2):
        outcomes = [tuple(outcome)[1:] for outcome in run_hourly(lake)]
        assert outcomes == [(20, 1, "passed"), (19, 1, "failed"), (0, 0, "failed")]
    assert [len(lake.silver(topic).read().inputFiles()) for topic in TOPICS] == [
        1,
        3,
        0,
    ]
    assert [lake.gold(topic).exists() for topic in TOPICS] == [True, False, False]
    assert collect_rows(extract_metrics(lake, AUTH).select("bad_events")) == [(19,)]


def test_valid_history_does_not_mask_recent_malformed_records(spark, lake):
    valid_record = make_record(AUTH, 0, make_failed_login(at()))
    malformed_record = make_record(AUTH, 1, make_failed_login(at(days=1))) | {
        "raw_json": None
    }
    lake.bronze(AUTH).append(
        make_df(spark, [valid_record] * 40 + [malformed_record], schemas.BRONZE_SCHEMA)
    )
    outcomes = [run_hourly(lake, [AUTH], since=day)[0][1:] for day in (TUESDAY, MONDAY)]
    assert outcomes == [(1, 1, "failed"), (41, 1, "passed")]


def test_merge_updates_windows_with_late_events_and_skips_applied_dates(spark, lake):
    on_time = make_failed_login(at(30), "a")
    late = make_failed_login(at(30), "a", landed=at(days=1))
    batches = [[on_time], [on_time, late], [late]]
    applied_dates = [
        merge_into_gold(lake, AUTH, make_df(spark, batch, AUTH.silver_schema))
        for batch in batches
    ]
    assert applied_dates == [[MONDAY], [TUESDAY], []]
    assert [row[2:] for row in collect_rows(merged_gold_table(lake, AUTH).read())] == [
        ("a", 2, MONDAY, TUESDAY)
    ] * 5


@pytest.mark.parametrize(
    ("rival_lands", "count"),
    [(at(30), 1), (at(days=1), 2)],
    ids=["same date", "other date"],
)
def test_concurrent_merges_apply_each_date_once(
    spark, lake, before_next_commit, rival_lands, count
):
    def merge(ingested_at) -> None:
        merge_into_gold(
            lake,
            AUTH,
            make_df(
                spark,
                [make_failed_login(at(30), "a", landed=ingested_at)],
                AUTH.silver_schema,
            ),
        )

    before_next_commit(lambda: merge(rival_lands))
    with pytest.raises(WriteConflict) if count == 2 else nullcontext():
        merge(at(30))
    merge(at(30))
    assert (
        collect_rows(merged_gold_table(lake, AUTH).read().select(AUTH.count_column))
        == [(count,)] * 5
    )


def test_partially_overlapping_concurrent_merge_fails_and_can_be_retried(
    spark, lake, before_next_commit
):
    def merge(num_days: int) -> list[date]:
        logins = [make_failed_login(at(days=day), "a") for day in range(num_days)]
        return merge_threat_profiles(
            lake, {AUTH: make_df(spark, logins, AUTH.silver_schema)}
        )

    before_next_commit(lambda: merge(1))
    with pytest.raises(RuntimeError, match="run again"):
        merge(2)
    assert merge(2) == [TUESDAY]
    assert collect_rows(
        threat_profiles_table(lake).read().select("ip", "failed_logins")
    ) == [("a", 2)]


def test_audit_detects_errors_that_cancel_out_in_total(spark):
    def make_silver_df(*source_ips: str | None):
        matching_day_logins = [make_failed_login(at(days=1, minutes=30), None)]
        return make_df(
            spark,
            [
                *(make_failed_login(at(30), ip) for ip in source_ips),
                *matching_day_logins,
            ],
            AUTH.silver_schema,
        )

    silver_df = make_silver_df(None, "lost", "short", "short", "doubled")
    gold_df = to_gold(make_silver_df(None, "stray", "short", "doubled"), AUTH)
    audit_df = audit_gold(
        gold_df.union(gold_df.filter("source_ip = 'doubled'")), silver_df, AUTH
    )
    assert_same_rows(
        audit_df.drop("topic"),
        [(MONDAY, 20, 5, 5, 5, 5, False), (TUESDAY, 5, 0, 0, 0, 0, True)],
    )


def test_cli_audit_fails_until_gold_is_refreshed(spark, lake, capsys):
    bad_timestamp_login = make_failed_login(at(), "a") | {"timestamp": "0001-01-01"}
    lake.silver(AUTH).append(make_df(spark, [bad_timestamp_login], AUTH.silver_schema))
    assert main(["audit", lake.root, AUTH.name]) == 1
    findings = map(json.loads, capsys.readouterr().out.splitlines())
    assert [
        (finding["window_date"], finding["missing_rows"]) for finding in findings
    ] == [("0000-12-31", 4), ("0001-01-01", 1)]
    refresh_gold(lake, AUTH)
    assert (
        main(["audit", lake.root, AUTH.name, "--table", "gold/brute_force_metrics"])
        == 0
    )


def test_every_row_is_either_accepted_or_quarantined(spark, lake):
    # These malformed messages are synthetic test data.
    reason_by_payload = {
        " ": "empty",
        "[{}]": "not_an_object",
        '{"port": "22"}': "wrong_type",
        "{}": "no_event_time",
    }
    valid_record = make_record(AUTH, 0, make_failed_login(at(), "a"))
    bronze_df = make_df(
        spark,
        [
            valid_record,
            valid_record,
            *(valid_record | {"raw_json": payload} for payload in reason_by_payload),
        ],
        schemas.BRONZE_SCHEMA,
    )
    accepted_table, quarantine_table = quarantine_invalid_rows(lake, AUTH, bronze_df)
    assert_same_rows(
        accepted_table.read(),
        make_df(spark, [make_failed_login(at(), "a")] * 2, AUTH.silver_schema),
    )
    assert_same_rows(
        quarantine_table.read().select("raw_json", "reason"), reason_by_payload.items()
    )


def test_schema_evolution_requires_silver_stream_to_be_caught_up(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.WIRE_SCHEMA)
    evolved_schema = StructType([*API.payload, *schemas.schema(site=schemas.TEXT)])

    def ingest(offset: int, *layers: str) -> None:
        message = json.dumps({"site": f"site-{offset}", "status": "404"})
        source.add(
            [make_record(API, offset, make_event(at())) | {"value": message.encode()}]
        )
        run_lakehouse(lake, RecordFiles(source.path), layers, [API])

    ingest(0, "bronze", "silver")
    ingest(1, "bronze")
    with pytest.raises(RuntimeError, match="caught up"):
        reprocess_silver(lake, API, lake.bronze(API).read(), evolved_schema)
    ingest(2, "bronze", "silver")
    reprocess_silver(
        lake,
        API,
        lake.bronze(API).read(),
        allow_quoted_integer(evolved_schema, "status", r"\d{3}"),
    )
    ingest(3, "bronze", "silver")
    assert_same_rows(
        lake.silver(API).read().select("site", "status"),
        [(f"site-{offset}", 404) for offset in range(4)],
    )


def test_cli_daily_operations_end_to_end(spark, lake, tmp_path, capsys):
    def run_cli(command: str, *args: str, expected_exit_code: int = 0) -> list[dict]:
        assert main([command, lake.root, *args]) == expected_exit_code
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    source = FileStreamSource(spark, tmp_path, schemas.WIRE_SCHEMA)
    source.add(
        make_record(AUTH, offset, make_failed_login(at(30), "a"))
        for offset in range(10)
    )
    run_cli("stream", "--records", source.path, "--topic", AUTH.name)
    run_cli("detect")
    assert brute_force_alerts(lake).read().count() == 1
    assert [line["merged_files"] for line in run_cli("compact", AUTH.name)] == [1, 1]
    assert [line["status"] for line in run_cli("hourly", expected_exit_code=1)] == [
        "passed",
        "failed",
        "failed",
    ]
    assert [line["stale_files"] for line in run_cli("vacuum", AUTH.name)] == [1, 1]
    assert run_cli("extract", AUTH.name) == [
        {"topic": AUTH.name, "total": 50, "bad_events": 10, "top_ip": "a"}
    ]
    run_cli("daily", "--topic", AUTH.name, "--date", "2026-03-03")
    run_cli("backfill", AUTH.name)
    assert_same_rows(lake.report(AUTH).read(), [(MONDAY, 50, "a"), (TUESDAY, 50, "a")])
    assert [
        line["silver_rows"] for line in run_cli("reconcile", "--topic", AUTH.name)
    ] == [10]
    assert run_cli("tidy", "gold/brute_force_metrics")[0]["stale_files"] > 0
    run_cli("stream", "--layer", "upserts", "--topic", AUTH.name)
    assert_same_rows(upserted_gold(lake, AUTH).read(), lake.gold(AUTH).read())
    assert (
        "no Gold table"
        in run_cli("extract", API.name, expected_exit_code=1)[0]["error"]
    )
    tomorrow = str(utc_today() + timedelta(days=1))
    assert [
        len(line["merged_dates"]) for line in run_cli("merge", "--before", tomorrow)
    ] == [1, 0, 0, 1]
    assert collect_rows(
        threat_profiles_table(lake).read().select("ip", "failed_logins")
    ) == [("a", 10)]
    assert run_cli("quarantine", AUTH.name) == []
    run_cli("query", "brute_force_incidents", "--output", str(tmp_path / "incidents"))
    assert collect_rows(spark.read.parquet(str(tmp_path / "incidents"))) == [
        ("a", at(26), at(35), 10, 10, 0)
    ]


def test_cli_recovers_from_replay_and_schema_drift(spark, lake, tmp_path, capsys):
    original_record = make_record(AUTH, 0, make_failed_login(at())) | {
        "raw_json": json.dumps({"site": "north", "port": 2**40})
    }
    bronze_records = [
        original_record,
        original_record | {"ingestion_timestamp": at(60)},
        make_record(AUTH, 1, make_failed_login(at())) | {"raw_json": None},
    ]
    lake.bronze(AUTH).append(make_df(spark, bronze_records, schemas.BRONZE_SCHEMA))
    assert main(["repair", lake.root, AUTH.name, str(tmp_path / "repaired")]) == 0
    assert json.loads(capsys.readouterr().out) == {"records": 2, "dropped_rows": 1}
    for fields in ("site string", "port bigint"):
        assert main(["reprocess", lake.root, AUTH.name, "--fields", fields]) == 0
    assert_same_rows(
        lake.silver(AUTH).read().select("site", "port"),
        [("north", 2**40)] * 2 + [(None, None)],
    )
    hourly_args = ["hourly", lake.root, "--topic", AUTH.name]
    assert [main(hourly_args), main([*hourly_args, "--max-malformed", "100"])] == [1, 0]


@pytest.mark.parametrize("command", ["compact", "vacuum", "extract"])
@pytest.mark.parametrize("topic", [[], ["audit_logs"]], ids=["missing", "unknown"])
def test_cli_rejects_missing_or_unknown_topic(lake, command, topic):
    with pytest.raises(SystemExit) as exc_info:
        main([command, lake.root, *topic])
    assert exc_info.value.code != 0
