import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pyarrow as pa
import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from vigilake.plans.catalog import all_queries
from vigilake.session import get_spark
from vigilake.sources.jdbc import Database
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        # An unusual UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_spark("vigilake tests", settings)
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def before_next_commit(monkeypatch) -> Callable[[Callable[[], object]], None]:
    """Simulate a concurrent job with a hook that runs after the next write computes its rows but before it commits."""
    original_commit, hooks = Table.commit, []

    def commit_with_hook(*args, **kwargs) -> None:
        if hooks:
            hooks.pop()()
        original_commit(*args, **kwargs)

    monkeypatch.setattr(Table, "commit", commit_with_hook)
    return hooks.append


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Provide an in-memory Derby database embedded in the Spark JVM; it opens no port."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of exported tables for the realistic, edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return {
        "realistic": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Callable[[str, str], pa.Table]:
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(query: str, tables: str) -> pa.Table:
        return all_queries()[query](spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if _needs_result(item, request.module)
    ]
    unique_cases = dict.fromkeys((case["query"], case["tables"]) for case in cases)
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(run_query, *case) for case in unique_cases}
    yield lambda query, tables: futures[query, tables].result()
    pool.shutdown(cancel_futures=True)


def _needs_result(item: pytest.Item, module) -> bool:
    return item.module is module and "result" in item.fixturenames


@pytest.fixture
def result(results, query: str, tables: str) -> pa.Table:
    """Return the output of the catalog query that the test is parametrized with."""
    return results(query, tables)


@pytest.fixture
def data_dir(data_dirs, tables: str) -> str:
    return data_dirs[tables]
