"""Migration of a lakehouse to a new root path, optionally changing the storage format."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    when,
)

from vigilake.concurrency import run_concurrently
from vigilake.functions.columns import one_if, zero_if_null, row_digest, sum_if
from vigilake.schemas import TEXT, TIME
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.topics import TOPICS, Topic

# One row of statistics per layer and topic. Unlike Python's datetime, Arrow supports any timestamp a table can store.
LakeStats = dict[tuple[str, Topic], pa.Table]


def _checksum(digest: Sequence[Column], repeats: Column | None = None) -> Column:
    """Aggregate row digests into an order-independent checksum that accounts for duplicate rows."""
    digest_parts = [part.cast("decimal(20, 0)") for part in digest]
    return array(
        *[F.sum(part if repeats is None else part * repeats) for part in digest_parts]
    ).alias("checksum")


def _count_and_checksum(rows: DataFrame) -> pa.Table:
    """Compute the row count and checksum in a single scan, without shuffling the rows."""
    return rows.agg(
        count("*").alias("row_count"), _checksum(row_digest(rows.columns))
    ).toArrow()


def _get_tables(
    lake: Lakehouse, topics: Sequence[Topic]
) -> dict[tuple[str, Topic], Table]:
    return {
        (layer, topic): table
        for topic in topics
        for layer, table in lake.layers(topic).items()
    }


def copy_table(
    source: Table, target: Table, source_stats: pa.Table | None = None
) -> pa.Table:
    """Copy a table's current rows, then read the copy back and commit it only if it matches the source.

    Returns the compared statistics, by default the row count and checksum. If `source_stats` from `describe_rows`
    is provided, the copy's full statistics are validated against it, which avoids a second scan of the source.
    """
    rows = source.read()
    staged_folders = target.stage(rows)
    staged_df = target.read_folders(staged_folders, rows.schema)
    if source_stats is None:
        expected_stats, actual_stats = run_concurrently(
            target.spark, _count_and_checksum, [rows, staged_df]
        )
    else:
        expected_stats = source_stats
        actual_stats = describe_rows(staged_df).toArrow()
    if actual_stats != expected_stats:
        raise RuntimeError(
            f"the copy of {source.folder.path} as {target.storage_format} differs from it"
        )
    target.commit(staged_folders, source.schema())
    return actual_stats


def migrate_lake(
    source: Lakehouse,
    target: Lakehouse,
    topics: Sequence[Topic] = TOPICS,
    descriptions: LakeStats | None = None,
) -> LakeStats:
    """Copy the topics' Bronze, Silver and Gold tables to a lakehouse where none of them exist yet.

    The source is not modified. A new copy contains no stale files, so any tool can read its folder directly.
    Checkpoints are not copied.

    Returns the `copy_table` statistics for each table. If the source's `descriptions` from `describe_lake` are
    provided, the result describes the target and can be passed to a subsequent migration. A table that has changed
    since its statistics were computed fails validation.
    """
    src_tables = _get_tables(source, topics)
    dst_tables = _get_tables(target, topics)
    src_stats = descriptions or {}
    if existing_paths := [
        table.folder.path for table in dst_tables.values() if table.exists()
    ]:
        raise FileExistsError(f"tables exist already: {', '.join(existing_paths)}")
    keys = [key for key, table in src_tables.items() if table.exists()]
    stats = run_concurrently(
        source.spark,
        lambda key: copy_table(src_tables[key], dst_tables[key], src_stats.get(key)),
        keys,
    )
    return dict(zip(keys, stats))


def describe_lake(lake: Lakehouse, topics: Sequence[Topic] = TOPICS) -> LakeStats:
    """Compute `describe_rows` statistics for the topics' Bronze, Silver and Gold tables."""
    tables = _get_tables(lake, topics)
    stats = run_concurrently(
        lake.spark, lambda table: describe_rows(table.read()).toArrow(), tables.values()
    )
    return dict(zip(tables, stats))


def describe_rows(rows: DataFrame) -> DataFrame:
    """Compute one row of statistics that a format conversion must preserve.

    These are the total and distinct row counts, non-null value count, string bytes, latest timestamp and checksum.
    The input is scanned once. Only the digest of each distinct row is shuffled; the metrics are aggregated map-side.
    """
    string_cols, time_cols = (
        [field.name for field in rows.schema if field.dataType == dtype]
        for dtype in (TEXT, TIME)
    )
    low, high = row_digest(rows.columns)
    metrics_df = rows.select(
        low.alias("low"),
        high.alias("high"),
        sum(one_if(col(name).isNotNull()) for name in rows.columns).alias("values"),
        sum(
            zero_if_null(octet_length(name)).cast("long") for name in string_cols
        ).alias("bytes"),
        array_max(array(*time_cols)).alias("time"),
    )
    exploded_df = metrics_df.withColumn("is_total", explode(lit([False, True])))
    is_total = col("is_total")
    digest = [when(~is_total, col(part)).alias(part) for part in ("low", "high")]
    aggregated_df = exploded_df.groupBy("is_total", *digest).agg(
        count("*").alias("rows"),
        F.sum(when(is_total, col("values"))).alias("values"),
        F.sum(when(is_total, col("bytes"))).alias("bytes"),
        F.max(when(is_total, col("time"))).alias("time"),
    )
    return aggregated_df.agg(
        sum_if(is_total, "rows").alias("row_count"),
        count_if(~is_total).alias("distinct_rows"),
        zero_if_null(F.sum("values")).alias("filled_values"),
        zero_if_null(F.sum("bytes")).alias("text_bytes"),
        F.max("time").alias("latest_time"),
        _checksum([col("low"), col("high")], repeats=col("rows")),
    )
