"""Check that materialized intermediate results are deleted as soon as they are no longer needed."""

from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from vigilake.operators.graph import connected_components
from vigilake.sources import scratch
from vigilake.sources.scratch import keeping_last, materialize


@pytest.fixture
def shared(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(scratch, "_shared_root", lambda spark: str(tmp_path))
    return tmp_path


def count_materialized_results(scratch_root: Path) -> int:
    return len(list(scratch_root.glob("*/rows")))


def test_loop_retains_only_last_iteration(spark, shared):
    components = connected_components(spark.range(20).selectExpr("id", "id + 1"))
    assert count_materialized_results(shared) == 1
    assert_same_rows(components, [(node, 0) for node in range(21)])


def test_externally_written_data_is_never_deleted(spark, shared):
    spark.range(3).write.parquet(str(shared / "input" / "rows"))
    input_df = spark.read.parquet(str(shared / "input" / "rows"))
    assert materialize(input_df, in_place_of=input_df).count() == input_df.count() == 3


def test_nested_scopes_retain_last_and_preexisting_results(spark, shared):
    existing_df = materialize(spark.range(3))
    with keeping_last():
        with keeping_last():
            inner_df = materialize(materialize(existing_df))
        assert count_materialized_results(shared) == 2
        last_df = materialize(inner_df)
    assert (
        count_materialized_results(shared),
        existing_df.count(),
        last_df.count(),
    ) == (2, 3, 3)


def test_scope_deletes_its_results_on_error(spark, shared):
    with pytest.raises(ZeroDivisionError), keeping_last():
        materialize(spark.range(3))
        raise ZeroDivisionError
    assert count_materialized_results(shared) == 0
