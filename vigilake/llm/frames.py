"""Shared operator helpers for document keys, result columns and sampling."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from vigilake.functions.columns import evaluate_once
from vigilake.session import preferring

_MATERIALIZE_SETTINGS = {
    # Each step is materialized to a table, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def materialization_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager enabling skew join optimization and eager shuffle cleanup for `materialize` steps."""
    return preferring(spark, _MATERIALIZE_SETTINGS)


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name), lit("")))


def document_key() -> Column:
    """Build a composite key that identifies documents despite null or duplicate IDs. Sorts by `doc_id`, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`. The text is only shuffled if there are duplicate IDs."""
    if docs_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_df
    return docs_df.dropDuplicates(["doc_id", "text"])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add or replace a top-level column for each of its fields."""
    tmp_col = unique_column_name(df, "_fields")
    tmp_df = df.withColumn(tmp_col, evaluate_once(struct_col))
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_document_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join `results_df` on its `document` key, replacing same-named columns. Unmatched documents get nulls."""
    result_cols = [name for name in results_df.columns if name != "document"]
    join_key = unique_column_name(docs_df, "_document")
    keyed_df = docs_df.withColumn(join_key, document_key()).drop(*result_cols)
    return keyed_df.join(
        results_df.withColumnRenamed("document", join_key), join_key, "left"
    ).drop(join_key)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
