"""Test that streams reading from a table or directory either consume every row or fail."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import FileStreamSource, at, make_failed_login, make_record
from tests.comparison import assert_same_rows, collect_rows
from tests.test_maintenance import LakeFeeder, utc_now_plus
from vigilake import schemas
from vigilake.jobs.compaction import compact_topic
from vigilake.jobs.rebuild import refresh_gold, reprocess_silver
from vigilake.jobs.retention import Cleanup, vacuum_topic
from vigilake.operators.gold import to_gold
from vigilake.sources import files
from vigilake.sources.broker import RecordFiles
from vigilake.sources.followers import ConsumerRegistry
from vigilake.streaming.alerts import brute_force_alerts, start_brute_force_alerts
from vigilake.streaming.medallion import (
    LAYERS,
    checkpoint,
    closed_windows,
    run_lakehouse,
    start_gold,
    upserted_gold,
)
from vigilake.streaming.runner import start_append_stream, supervise_streams
from vigilake.topics import AUTH


def test_rows_ingested_together_reach_ordered_streams_in_one_batch(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path, AUTH.silver_schema)
    silver = lake.silver(AUTH)
    for _ in range(3):
        source.add(
            [*[make_failed_login(at(), "a")] * 4, make_failed_login(at(60), "b")]
        )
    supervise_streams(
        [start_append_stream(silver, source.stream, lake.checkpoint("landing"), None)]
    )
    assert len(silver.read().inputFiles()) > 1
    run_lakehouse(lake, layers=["upserts", "closed"], topics=[AUTH])
    supervise_streams(
        [alert_query := start_brute_force_alerts(lake, silver.read_stream())]
    )
    assert [progress.numInputRows for progress in alert_query.recentProgress] == [15]
    assert collect_rows(brute_force_alerts(lake).read()) == [("a", at(), 12, 1)]
    assert_same_rows(upserted_gold(lake, AUTH).read(), to_gold(silver.read(), AUTH))
    assert_same_rows(
        closed_windows(lake, AUTH).read(),
        to_gold(silver.read().filter("source_ip = 'a'"), AUTH),
    )


def test_restored_archive_file_is_ingested_regardless_of_age(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.WIRE_SCHEMA)
    for offset, days_old in enumerate([0, 8, 4000]):
        existing_files = set(Path(source.path).iterdir())
        source.add([make_record(AUTH, offset, make_failed_login(at()))])
        (new_file,) = set(Path(source.path).iterdir()) - existing_files
        os.utime(new_file, (time.time() - days_old * 86_400,) * 2)
        run_lakehouse(lake, RecordFiles(source.path), ["bronze"], [AUTH])
    assert_same_rows(lake.bronze(AUTH).read().select("offset"), [(0,), (1,), (2,)])


def test_vacuum_deletes_current_run_files_only_after_stopped_stream_reads_them(
    lake, tmp_path
):
    feed = LakeFeeder(lake, tmp_path)
    feed()
    feed(["bronze"])
    compact_topic(lake, AUTH)
    assert vacuum_topic(lake, AUTH, utc_now_plus(days=400))["bronze"] == Cleanup(
        deleted_files=1, stale_files=1
    )
    run_lakehouse(lake, layers=["silver"], topics=[AUTH])
    assert lake.bronze(AUTH).read().count() == lake.silver(AUTH).read().count() == 4
    assert vacuum_topic(lake, AUTH, utc_now_plus(days=400))["bronze"] == Cleanup(
        deleted_files=1
    )


def test_vacuum_lists_but_does_not_delete_batches_from_previous_run(
    lake, tmp_path, monkeypatch
):
    feed = LakeFeeder(lake, tmp_path)
    feed(["bronze"])
    monkeypatch.setattr(files, "_numbered_here", {})
    feed(["bronze"])
    compact_topic(lake, AUTH)
    cleanup = vacuum_topic(lake, AUTH, utc_now_plus(hours=169))["bronze"]
    assert (cleanup.deleted_files, cleanup.listed_files) == (1, 1)


def test_stream_fails_if_unread_files_were_deleted(lake, tmp_path, monkeypatch):
    feed = LakeFeeder(lake, tmp_path)
    feed()
    feed(["bronze"])
    compact_topic(lake, AUTH)
    monkeypatch.setattr(ConsumerRegistry, "unread", lambda registry: [])
    vacuum_topic(lake, AUTH, utc_now_plus(hours=169))
    with pytest.raises(FileNotFoundError, match="yet to read"):
        feed()


def test_stream_does_not_resume_on_reprocessed_table(lake, tmp_path):
    feed = LakeFeeder(lake, tmp_path)
    feed(LAYERS)
    reprocess_silver(lake, AUTH, lake.bronze(AUTH).read(), AUTH.payload)
    refresh_gold(lake, AUTH)
    with pytest.raises(RuntimeError, match="was replaced"):
        feed(LAYERS)
    Path(checkpoint(lake, "gold", AUTH)).rename(tmp_path / "retired")
    feed(LAYERS)
    assert collect_rows(
        lake.gold(AUTH).read().select("failed_attempts").distinct()
    ) == [(6,)]


def test_running_stream_does_not_overwrite_reprocessed_counts(lake, tmp_path):
    feed = LakeFeeder(lake, tmp_path)
    feed()
    gold_query = start_gold(
        lake, AUTH, lake.silver(AUTH).read_stream(), every="100 milliseconds"
    )
    try:
        gold_query.processAllAvailable()
        reprocess_silver(lake, AUTH, lake.bronze(AUTH).read(), AUTH.payload)
        refresh_gold(lake, AUTH)
        refreshed_version = lake.gold(AUTH).version().number
        feed()
        with pytest.raises(StreamingQueryException, match="was replaced"):
            gold_query.processAllAvailable()
    finally:
        gold_query.stop()
    assert lake.gold(AUTH).version().number == refreshed_version
