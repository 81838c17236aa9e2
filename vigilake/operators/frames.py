"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality expression, such as a date."""
    return [row[0] for row in df.select(column).distinct().collect()]


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `existing_df` with `updates_df` upserted, matching `keys` with null-safe equality."""
    join_condition = [
        col(f"stored.{key}").eqNullSafe(col(f"updates.{key}")) for key in keys
    ]
    unchanged_df = existing_df.alias("stored").join(
        updates_df.select(*keys).alias("updates"), join_condition, "left_anti"
    )
    return unchanged_df.unionByName(updates_df)
