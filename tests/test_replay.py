from functools import partial
from pathlib import Path

import pytest

from tests.builders import at, make_failed_login, make_df
from tests.comparison import collect_rows
from vigilake.session import preferring
from vigilake.sources import datasets
from vigilake.sources.files import Folder
from vigilake.streaming import medallion
from vigilake.streaming.progress import health_table, recording_progress
from vigilake.streaming.replay import Replay, run_replays
from vigilake.streaming.runner import create_batch_writer, start
from vigilake.topics import AUTH

ARRIVALS = {
    "a": at(),
    "b": at(days=1),
    "c": at(days=2, microseconds=-1),
    "d": at(days=2),
    "e": at(days=4),
}


@pytest.fixture
def exported(spark, tmp_path: Path) -> str:
    logins = make_df(
        spark,
        [make_failed_login(timestamp, ip) for ip, timestamp in ARRIVALS.items()],
        AUTH.silver_schema,
    )
    logins.write.parquet(datasets.location(str(tmp_path), AUTH.name))
    return str(tmp_path)


def collect_batches_and_run_count(
    lake, replay: Replay, **options
) -> tuple[list[str], int]:
    batches, runs = [], []
    writer = create_batch_writer(
        replay.stream.select("source_ip"),
        lambda batch, _: batches.append(sorted(collect_rows(batch))),
    )
    run_replays(
        partial(start, lake.spark, writer, lake.checkpoint("test")),
        replay,
        watch=runs.append,
        **options
    )
    return ["".join(ip for (ip,) in batch) for batch in batches], len(runs)


@pytest.mark.parametrize(("per_run", "runs"), [(None, 1), (1, 3)])
def test_replays_history_then_one_batch_per_non_empty_date(
    spark, lake, exported, per_run, runs
):
    replay = Replay(spark, exported, AUTH.name, last_days=3)
    assert collect_batches_and_run_count(lake, replay, steps_per_run=per_run) == (
        ["abc", "d", "e"],
        runs,
    )


def test_long_replay_is_split_into_runs(spark, lake, exported):
    assert collect_batches_and_run_count(
        lake, Replay(spark, exported, AUTH.name), steps_per_run=3
    ) == (["a", "bc", "d", "e"], 2)


def test_stream_is_stopped_during_non_atomic_file_moves(
    spark, lake, exported, monkeypatch
):
    monkeypatch.setattr(Folder, "moves_atomically", False)
    assert collect_batches_and_run_count(
        lake, Replay(spark, exported, AUTH.name, last_days=1)
    ) == (["abcd", "e"], 2)


def test_lakehouse_table_can_be_replayed(spark, lake, exported):
    lake.silver(AUTH).append(datasets.read(spark, exported, AUTH.name))
    assert collect_batches_and_run_count(
        lake, Replay(spark, lake.root, AUTH.name, last_days=1)
    ) == (["abcd", "e"], 1)


@pytest.mark.parametrize(
    "start_stream", [medallion.start_gold_upserts, medallion.start_closed_windows]
)
def test_daily_replay_bounds_state_and_records_all_progress_updates(
    spark, lake, exported, start_stream
):
    replay = Replay(spark, exported, AUTH.name)
    low_retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "3"}
    with preferring(spark, low_retention_conf), recording_progress(
        lake
    ) as record_progress:
        run_replays(
            partial(start_stream, lake, AUTH, replay.stream),
            replay,
            watch=record_progress,
        )
    batches = collect_rows(
        health_table(lake)
        .read()
        .filter("input_rows > 0")
        .select("input_rows", "state_groups")
    )
    assert sorted(input_rows for input_rows, _ in batches) == [1, 1, 1, 2]
    assert (
        max(state_groups for _, state_groups in batches)
        <= 15
        < sum(input_rows for input_rows, _ in batches) * 5
    )
