from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from tests.builders import FileStreamSource, at, make_failed_login, make_df, make_record
from tests.comparison import assert_same_rows, collect_rows
from tests.test_plan_shapes import plan
from vigilake import schemas
from vigilake.jobs.compaction import compact_table, compact_topic
from vigilake.jobs.inventory import stored_folders
from vigilake.jobs.retention import RETENTION, Cleanup, vacuum_table, vacuum_topic
from vigilake.operators.gold import to_gold
from vigilake.sources import files
from vigilake.sources.broker import RecordFiles
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.streaming.dedup import start_dedup, unique_messages
from vigilake.streaming.medallion import (
    closed_windows,
    run_lakehouse,
    start_closed_windows,
)
from vigilake.streaming.runner import start_append_stream, supervise_streams
from vigilake.topics import AUTH


class LakeFeeder:
    """Streams two records into a lakehouse per call, creating new small files each time."""

    def __init__(self, lake: Lakehouse, source_dir: Path):
        self.lake = lake
        self.inbox = FileStreamSource(lake.spark, source_dir, schemas.WIRE_SCHEMA)
        self.sent = 0

    def __call__(self, layers=("bronze", "silver")) -> None:
        self.inbox.add(
            make_record(AUTH, self.sent + i, make_failed_login(at())) for i in range(2)
        )
        self.sent += 2
        run_lakehouse(self.lake, RecordFiles(self.inbox.path), layers, [AUTH])


def make_logins_df(spark, day_offsets):
    return make_df(
        spark,
        [make_failed_login(at(days=day)) for day in day_offsets],
        AUTH.silver_schema,
    )


def count_data_files(table: Table) -> int:
    return (
        table.read_folders(table.version().folders, table.schema())
        .select("_metadata.file_path")
        .distinct()
        .count()
    )


def list_files(root: str) -> set[Path]:
    return {path for path in Path(root).rglob("*") if path.is_file()}


def utc_now_plus(**timedelta_kwargs) -> datetime:
    return datetime.now(UTC) + timedelta(**timedelta_kwargs)


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(spark, lake):
    table = lake.silver(AUTH)
    for day_offsets in ([0, 0, 1], [0, 1, 1], [2]):
        table.append(make_logins_df(spark, day_offsets))
    rows_before = collect_rows(table.read())
    untouched_files = table.read_days([at(days=2).date()]).inputFiles()
    assert compact_table(table) >= 4
    assert count_data_files(table) == 3 and set(untouched_files) < set(
        table.read().inputFiles()
    )
    assert_same_rows(table.read(), rows_before)
    assert compact_table(table) == 0


def test_compaction_does_not_list_stale_files(spark, lake, monkeypatch):
    table, listed_folders = lake.silver(AUTH), []
    table.append(make_logins_df(spark, [0, 1]))
    table.replace(make_logins_df(spark, [2]))
    table.append(make_logins_df(spark, [2]))
    current_folders = set(table.version().folders)

    def spy_stored_folders(listing_df):
        listed_folders.extend(
            folder for (folder,) in collect_rows(listing_df.select("folder"))
        )
        return stored_folders(listing_df)

    monkeypatch.setattr("vigilake.jobs.compaction.stored_folders", spy_stored_folders)
    assert compact_table(table) == 2
    assert set(listed_folders) == current_folders


def test_compaction_splits_large_partition_of_identical_rows_across_files(spark, lake):
    table = lake.silver(AUTH)
    table.append(make_logins_df(spark, [0] * 600).repartition(30))
    total_bytes = sum(
        path.stat().st_size for path in Path(table.folder.path).rglob("*.parquet")
    )
    compact_table(table, target_bytes=total_bytes // 3 + 1)
    rows_per_file = [
        count
        for _, count in collect_rows(table.read().groupBy(input_file_name()).count())
    ]
    assert (
        len(rows_per_file) == 3
        and sum(rows_per_file) == 600
        and min(rows_per_file) > 100
    )


def test_downstream_streams_do_not_reprocess_compacted_rows(lake, tmp_path):
    ingest = LakeFeeder(lake, tmp_path)
    ingest(layers=("bronze", "silver", "gold"))
    ingest(layers=["bronze"])
    gold_files = list_files(f"{lake.root}/gold")
    assert compact_topic(lake, AUTH) == {"bronze": 2, "silver": 1}
    assert list_files(f"{lake.root}/gold") == gold_files
    ingest(layers=("bronze", "silver", "gold"))
    assert lake.bronze(AUTH).read().count() == lake.silver(AUTH).read().count() == 6
    assert collect_rows(
        lake.gold(AUTH).read().select("failed_attempts").distinct()
    ) == [(6,)]


def test_compaction_preserves_concurrent_appends(spark, lake, tmp_path, monkeypatch):
    ingest = LakeFeeder(lake, tmp_path)
    table = lake.silver(AUTH)
    ingest()
    original_stage = table.stage

    def stage_with_concurrent_writes(compacted_df):
        ingest()
        lake.silver(AUTH).append(make_logins_df(spark, [0]))
        staged = original_stage(compacted_df)
        assert table.read().count() == 5
        return staged

    monkeypatch.setattr(table, "stage", stage_with_concurrent_writes)
    assert compact_table(table) == 1
    assert table.read().count() == 5


def test_compaction_aborts_on_concurrent_overwrite(spark, lake, monkeypatch):
    table = lake.silver(AUTH)
    table.append(make_logins_df(spark, [0, 0]).repartition(2))
    table.append(make_logins_df(spark, [0]))
    original_stage = table.stage
    monkeypatch.setattr(
        table,
        "stage",
        lambda *args: lake.silver(AUTH).replace(make_logins_df(spark, [5]))
        or original_stage(*args),
    )
    with pytest.raises(RuntimeError, match="another job"):
        compact_table(table)
    assert table.read().count() == 1


def test_bronze_compaction_failure_skips_silver(spark, lake, tmp_path, monkeypatch):
    LakeFeeder(lake, tmp_path)()
    monkeypatch.setattr(Table, "stage", lambda *_: 1 / 0)
    with pytest.raises(ExceptionGroup, match="division by zero"):
        compact_topic(lake, AUTH)
    assert [
        (table.version().number, table.read().count())
        for table in lake.maintained(AUTH).values()
    ] == [(0, 2)] * 2


def test_vacuum_deletes_replaced_files_only_after_retention_period(spark, lake):
    table = lake.silver(AUTH)
    table.append(make_logins_df(spark, [0, 1]))
    table.replace(make_logins_df(spark, [2]))
    expires_at = datetime.fromtimestamp(table.version().committed_at, UTC) + RETENTION
    assert vacuum_table(table, expires_at - timedelta(milliseconds=1)) == Cleanup(
        deleted_files=0, stale_files=2
    )
    assert vacuum_table(table, expires_at + timedelta(milliseconds=1)) == Cleanup(
        deleted_files=2, stale_files=0
    )
    assert vacuum_table(table, utc_now_plus(days=4000)) == Cleanup()
    assert table.read().count() == 1


def test_vacuum_deletes_uncommitted_files_after_retention_period(spark, lake):
    table = lake.silver(AUTH)
    table.append(make_logins_df(spark, [0]))
    table.stage(make_logins_df(spark, [1]))
    assert vacuum_table(table) == Cleanup(stale_files=1)
    assert vacuum_table(table, utc_now_plus(hours=169)) == Cleanup(deleted_files=1)


def test_streams_resume_after_vacuum(spark, tmp_path):
    lake = Lakehouse.scratch(spark)
    ingest = LakeFeeder(lake, tmp_path)
    ingest(layers=("bronze", "silver", "gold"))
    compact_topic(lake, AUTH)
    ingest()
    gold_and_checkpoint_files = list_files(f"{lake.root}/gold") | list_files(
        f"{lake.root}/checkpoints"
    )
    assert vacuum_topic(lake, AUTH, utc_now_plus(hours=169)) == dict.fromkeys(
        ("bronze", "silver"), Cleanup(deleted_files=1)
    )
    assert gold_and_checkpoint_files <= list_files(lake.root)
    ingest()
    assert lake.bronze(AUTH).read().count() == lake.silver(AUTH).read().count() == 6


def test_expired_files_from_earlier_runs_are_listed_but_not_deleted(
    spark, lake, monkeypatch
):
    table = lake.silver(AUTH)
    table.append(make_logins_df(spark, [0, 1]))
    old_files = {Path(path.removeprefix("file:")) for path in table.read().inputFiles()}
    table.replace(make_logins_df(spark, [2]))
    monkeypatch.setattr(files, "_made_here", set())
    result = vacuum_table(table, utc_now_plus(hours=169))
    assert (result.deleted_files, result.stale_files, result.listed_files) == (0, 2, 2)
    assert {
        Path(path.removeprefix("file:"))
        for (path,) in collect_rows(spark.read.text(result.deletion_list))
    } == old_files
    assert old_files <= list_files(lake.root)


def test_vacuum_dry_run_lists_files_without_deleting(spark, lake):
    table = lake.silver(AUTH)
    table.append(make_logins_df(spark, [0]))
    table.replace(make_logins_df(spark, [1]))
    dry_run_result = vacuum_table(table, utc_now_plus(hours=169), dry_run=True)
    assert (
        dry_run_result.deleted_files,
        spark.read.text(dry_run_result.deletion_list).count(),
    ) == (0, 1)
    assert vacuum_table(table, utc_now_plus(hours=169)) == Cleanup(deleted_files=1)


def test_new_stream_reads_rows_whose_original_files_were_vacuumed(spark, tmp_path):
    lake = Lakehouse.scratch(spark)
    ingest = LakeFeeder(lake, tmp_path)
    lake.silver(AUTH).append(make_logins_df(spark, [0, 1]))
    for layers in (
        ("bronze", "silver"),
        ("bronze", "silver", "gold"),
        ("bronze", "silver", "gold"),
    ):
        ingest(layers)
        compact_topic(lake, AUTH)
        assert (
            vacuum_topic(lake, AUTH, utc_now_plus(hours=169))["silver"].deleted_files
            > 0
        )
    assert lake.silver(AUTH).read().count() == 8
    assert_same_rows(lake.gold(AUTH).read(), to_gold(lake.silver(AUTH).read(), AUTH))


def test_compaction_supports_unpartitioned_tables(spark, lake):
    for day_offsets in ([0], [1], [2]):
        lake.table("notes").append(make_logins_df(spark, day_offsets))
    table = Table.open(spark, f"{lake.root}/notes")
    assert compact_table(table) == 3 and count_data_files(table) == 1
    assert_same_rows(table.read(), make_logins_df(spark, [0, 1, 2]))


@pytest.mark.parametrize(
    ("start", "output", "total"),
    [(start_dedup, unique_messages, 3), (start_closed_windows, closed_windows, 10)],
)
def test_compaction_supports_stream_only_tables_opened_by_path(
    spark, lake, tmp_path, start, output, total
):
    source = FileStreamSource(spark, tmp_path, AUTH.silver_schema)
    for hour_offsets in ([1, 2], [1, 3]):
        source.add(make_failed_login(at(hours=hour)) for hour in hour_offsets)
        supervise_streams([start(lake, AUTH, source.stream)])
        assert compact_table(Table.open(spark, output(lake, AUTH).folder.path)) > 0
    assert (
        output(lake, AUTH).read().count() == total
        and count_data_files(output(lake, AUTH)) == 1
    )


def test_compacting_small_partition_avoids_single_task_scan_of_large_batch(
    spark, lake, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, AUTH.silver_schema)
    table = lake.silver(AUTH)
    plans = []
    for _ in range(3):
        source.add([make_failed_login(at())] + [make_failed_login(at(days=1))] * 50)
    supervise_streams(
        [start_append_stream(table, source.stream, lake.checkpoint("landing"), None)]
    )
    original_stage = table.stage
    monkeypatch.setattr(
        table,
        "stage",
        lambda compacted_df: plans.append(plan(compacted_df))
        or original_stage(compacted_df),
    )
    compact_table(table)
    assert all(
        "GreaterThanOrEqual(ingestion_timestamp" in plan_text for plan_text in plans
    )
    assert sorted(
        ("Coalesce" in plan_text, "Exchange" in plan_text) for plan_text in plans
    ) == [(False, True), (True, False)]
    assert_same_rows(table.read(), spark.read.parquet(source.path))
