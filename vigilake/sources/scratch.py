"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from vigilake.sources.files import Folder, write_files

# The scratch folder backing each `materialize` result, and the results of the innermost `keeping_last` block.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_dfs: ContextVar[list[DataFrame]] = ContextVar("steps")


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    root = Folder(spark, _shared_root(spark))
    name = root.fresh_name("vigilake-")
    root.ensure(name)
    root.delete_own(name, at_exit=True)
    return root / name


def _release_storage(materialized_df: DataFrame) -> None:
    if folder := _scratch_folders.pop(materialized_df, None):
        Folder(materialized_df.sparkSession, folder).delete_own("rows")


def materialize(
    rows: DataFrame, split_by: str | None = None, in_place_of: DataFrame | None = None
) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    Files are partitioned by `split_by` to allow partition pruning. In a loop, pass the previous iteration's result
    as `in_place_of`: if this function materialized it, its files are deleted once the new write succeeds.
    """
    folder = create_scratch_folder(rows.sparkSession)
    write_files(rows, f"{folder}/rows", split_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/rows"
    )
    _scratch_folders[materialized_df] = folder
    _intermediate_dfs.get([]).append(materialized_df)
    if in_place_of is not None:
        _release_storage(in_place_of)
    return materialized_df


@contextmanager
def keeping_last() -> Iterator[None]:
    """On exit, release everything this thread materialized inside the block except the last result.

    If the block raises, the last result is released too.
    """
    intermediate_dfs: list[DataFrame] = []
    outer_dfs = _intermediate_dfs.get([])
    token = _intermediate_dfs.set(intermediate_dfs)
    try:
        yield
        if intermediate_dfs:
            outer_dfs.append(intermediate_dfs.pop())
    finally:
        _intermediate_dfs.reset(token)
        for df in intermediate_dfs:
            _release_storage(df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
