from datetime import date
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.builders import at
from tests.comparison import assert_same_rows
from vigilake.concurrency import run_concurrently
from vigilake.operators.frames import create_local_df
from vigilake.schemas import LONG, TEXT, TIME, schema
from vigilake.sources import table as tables
from vigilake.sources.files import Folder
from vigilake.sources.jdbc import Database, JdbcTable
from vigilake.sources.scratch import create_scratch_folder
from vigilake.sources.table import Table
from vigilake.sources.versions import BatchId, VersionLog, WriteConflict

COUNTS = schema(moment=TIME, name=TEXT, total=LONG)
FIRST = [(at(), "a", 1), (at(days=1), None, 2)]
SECOND = [(at(days=1), "b", 3), (at(days=2), "c", 4)]


@pytest.fixture
def counts(spark):
    return lambda rows: create_local_df(spark, rows, COUNTS)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), split_by="moment")


@pytest.fixture(params=["lake", "database"])
def any_table(request, spark, table) -> Table | JdbcTable:
    return (
        table
        if request.param == "lake"
        else JdbcTable(spark, request.getfixturevalue("database"), "counts")
    )


def test_append_creates_table_and_accumulates_rows(any_table, counts):
    any_table.append(counts(FIRST))
    any_table.append(counts(FIRST))
    assert_same_rows(any_table.read(), FIRST * 2)


def test_replace_overwrites_existing_rows(any_table, counts):
    any_table.replace(counts(FIRST))
    any_table.replace(counts(SECOND))
    assert_same_rows(any_table.read(), SECOND)


def test_upsert_preserves_other_keys_and_is_idempotent(any_table, counts):
    for rows in (FIRST, SECOND, SECOND):
        any_table.upsert(counts(rows), ["moment"])
    assert_same_rows(any_table.read(), [FIRST[0], *SECOND])


def test_batch_is_applied_once_per_source(any_table, counts):
    for source, batch_number in [
        ("one", 0),
        ("one", 1),
        ("one", 1),
        ("one", 0),
        ("two", 0),
    ]:
        any_table.append(counts(FIRST), BatchId(source, batch_number))
    assert_same_rows(any_table.read(), FIRST * 3)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(any_table, counts):
    any_table.replace(counts(FIRST))
    failing_column = when(col("name") == "c", raise_error("boom")).otherwise(
        col("total")
    )
    with pytest.raises(PySparkException):
        any_table.replace(
            counts(SECOND).repartition(2).withColumn("total", failing_column),
            BatchId("stream"),
        )
    assert_same_rows(any_table.read(), FIRST)
    any_table.replace(counts(SECOND), BatchId("stream"))
    assert_same_rows(any_table.read(), SECOND)


def test_task_retry_does_not_duplicate_rows_in_jdbc_table(
    spark, database, counts, monkeypatch
):
    table = JdbcTable(spark, database, "counts")
    pending_retries = [True]
    original_write = table._write

    def duplicate_first_append(df, name, mode, **options):
        original_write(df, name, mode, **options)
        if mode == "append" and pending_retries and pending_retries.pop():
            original_write(df, name, mode, **options)

    monkeypatch.setattr(table, "_write", duplicate_first_append)
    table.append(counts(FIRST))
    assert_same_rows(table.read(), FIRST)


def test_database_repr_omits_credentials():
    # Dummy password, used only in this test.
    assert "swordfish" not in repr(
        Database("jdbc:postgresql://db.example/metrics", {"password": "swordfish"})
    )


def test_reader_keeps_snapshot_when_rows_and_schema_are_replaced(table, counts):
    table.replace(counts(FIRST))
    snapshot = table.read()
    table.replace(counts(SECOND).drop("name"))
    assert_same_rows(snapshot, FIRST)
    assert_same_rows(
        table.read(), [(timestamp, total) for timestamp, _, total in SECOND]
    )


def test_upsert_rewrites_only_affected_date_partitions(table, counts):
    table.replace(counts(FIRST))
    unaffected_files = table.read_days([date(2026, 3, 2)]).inputFiles()
    table.upsert(counts(SECOND), ["moment"])
    assert unaffected_files and set(unaffected_files) < set(table.read().inputFiles())


@pytest.mark.parametrize("split_by", ["moment", None])
def test_empty_micro_batches_add_no_folders(spark, tmp_path, counts, split_by):
    table = Table(spark, str(tmp_path / "table"), split_by=split_by)
    table.append(counts([]), BatchId("stream"))
    assert table.has(BatchId("stream")) and not table.version().folders
    assert table.read().schema == COUNTS and table.read().isEmpty()


def test_current_version_is_resolved_and_cannot_be_committed_twice(table):
    stale_log = VersionLog(table.folder)
    for version in range(20):
        assert (
            VersionLog(table.folder).current().number
            == table.version().number
            == version
        )
        assert version % 7 or stale_log.current().number == version
        table.commit([], COUNTS)
    with pytest.raises(FileExistsError):
        table.versions.add(table.version())


def test_repeated_appends_keep_folder_count_bounded(table, counts, monkeypatch):
    monkeypatch.setattr(tables, "_CROWDED_FOLDERS", 3)
    for _ in range(10):
        table.append(counts(FIRST))
        assert len(table.version().folders) <= 2 * 3
    assert_same_rows(table.read(), FIRST * 10)


def test_database_rejects_duplicate_of_upserted_key(spark, database, counts):
    table = JdbcTable(spark, database, "counts")
    table.upsert(counts(FIRST), ["moment"])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(counts(SECOND))
    assert_same_rows(table.read(), FIRST)


@pytest.mark.parametrize(
    "stored", [[], [(at(), "a", 1)]], ids=["new date", "stored date"]
)
def test_concurrent_upserts_do_not_lose_updates(
    table, counts, before_next_commit, stored
):
    rows = [(at(1), "ours", 2)]
    concurrent_rows = [(at(1), "theirs", 3), (at(2), "theirs", 4)]
    table.replace(counts(stored))
    before_next_commit(lambda: table.upsert(counts(concurrent_rows), ["moment"]))
    with pytest.raises(WriteConflict):
        table.upsert(counts(rows), ["moment"])
    table.upsert(counts(rows), ["moment"])
    assert_same_rows(table.read(), [*stored, *rows, concurrent_rows[1]])


def test_same_batch_from_concurrent_writers_is_applied_once(
    table, counts, before_next_commit
):
    before_next_commit(lambda: table.append(counts(FIRST), BatchId("stream")))
    table.append(counts(FIRST), BatchId("stream"))
    assert_same_rows(table.read(), FIRST)


def test_concurrent_commits_get_distinct_versions(spark, table):
    batch_ids = [BatchId(f"job-{number}") for number in range(8)]
    run_concurrently(
        spark,
        lambda batch_id: table.commit([], COUNTS, deliveries=[batch_id]),
        batch_ids,
    )
    assert table.version().number == len(batch_ids) and table.version().has_all(
        batch_ids
    )


def test_reading_missing_table_without_schema_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_only_folders_created_by_this_process_can_be_deleted(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    owned = folder.fresh_name("work-")
    unowned = f"work-{uuid4().hex}"
    for name in (owned, unowned):
        folder.ensure(name)
    for name in (unowned, "", f"{owned}/../{unowned}"):
        with pytest.raises(PermissionError):
            folder.delete_own(name)
    folder.delete_own(owned)
    assert folder.subfolders("") == [unowned]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = create_scratch_folder(spark)
    second_path = create_scratch_folder(spark)
    assert first_path != second_path and Path(first_path).is_dir()
    assert checkpoint_dir is None or first_path.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
