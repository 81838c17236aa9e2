"""Storage audits and maintenance plans built from an object store listing and a commit log, for any table format."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from vigilake.functions.columns import zero_if_null, integer_divide, sum_if, verdict
from vigilake.functions.time import micros_between, utc_date
from vigilake.operators.ordered import with_preceding_aggregates
from vigilake.operators.skew import salt, with_group_totals

TARGET_FILE_BYTES = 2**30
RETENTION = timedelta(hours=168)

TABLE_KEY_COLUMNS = ["layer", "topic"]
_MAINTAINED_LAYERS = ("bronze", "silver")
_SMALLEST_SIZE_CLASS = 64


def _latest_commit_time(action: str) -> Column:
    return F.max(when(col("action") == action, col("committed_at")))


def _is_live() -> Column:
    """Return whether a file is live: it was added and has no strictly later remove action."""
    return coalesce(
        _latest_commit_time("add") >= _latest_commit_time("remove"),
        _latest_commit_time("add").isNotNull(),
    ).alias("is_live")


def file_states(listing: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per file in the listing or commit log, with `is_present` and `is_live` flags."""
    file_records = listing.unionByName(actions, allowMissingColumns=True)
    return file_records.groupBy("path", *TABLE_KEY_COLUMNS).agg(
        F.max("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
        F.max("modified_at").isNotNull().alias("is_present"),
        _is_live(),
        _latest_commit_time("remove").alias("removed_at"),
    )


def file_timeline(actions: DataFrame) -> DataFrame:
    """Compute live file changes and the end-of-day live file count, per table and commit date.

    Short-lived files were added and removed on the same date. A steadily rising live file count means that
    compaction is falling behind.
    """
    commit_date = utc_date("committed_at").alias("commit_date")
    by_file_and_date = actions.filter(col("action").isin("add", "remove")).groupBy(
        "path", *TABLE_KEY_COLUMNS, commit_date
    )
    states = by_file_and_date.agg(
        _is_live(), _latest_commit_time("add").isNotNull().alias("was_added")
    ).withColumn(
        "was_live",
        lag("is_live", default=False).over(
            Window.partitionBy("path", *TABLE_KEY_COLUMNS).orderBy("commit_date")
        ),
    )
    is_live = col("is_live")
    was_live = col("was_live")
    daily_changes = states.groupBy(*TABLE_KEY_COLUMNS, "commit_date").agg(
        count_if(is_live & ~was_live).alias("gained_files"),
        count_if(was_live & ~is_live).alias("dropped_files"),
        count_if(col("was_added") & ~is_live & ~was_live).alias("short_lived_files"),
    )
    cumulative_window = Window.partitionBy(*TABLE_KEY_COLUMNS).orderBy("commit_date")
    return daily_changes.withColumn(
        "live_files",
        F.sum(col("gained_files") - col("dropped_files")).over(cumulative_window),
    )


def check_file_integrity(listing: DataFrame, actions: DataFrame) -> DataFrame:
    """Check that each table's live files exist and are non-empty, and report live and reclaimable storage."""
    is_live = col("is_live")
    is_present = col("is_present")
    by_table = file_states(listing, actions).groupBy(*TABLE_KEY_COLUMNS)
    table_stats = by_table.agg(
        count_if(is_live).alias("live_files"),
        count_if(is_live & ~is_present).alias("missing_files"),
        count_if(is_live & (col("size_bytes") <= 0)).alias("empty_files"),
        sum_if(is_live, "size_bytes").alias("live_bytes"),
        count_if(~is_live & is_present).alias("stale_files"),
        sum_if(~is_live, "size_bytes").alias("stale_bytes"),
    )
    is_healthy = (col("live_files") > 0) & (
        col("missing_files") + col("empty_files") == 0
    )
    return table_stats.withColumn("status", verdict(is_healthy))


def _maintained_files(listing: DataFrame, actions: DataFrame) -> DataFrame:
    return file_states(listing, actions).filter(
        col("layer").isin(*_MAINTAINED_LAYERS) & col("is_present")
    )


def expired_files(
    listing: DataFrame, actions: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Find Bronze and Silver files unused for longer than `retention`, as of the listing's latest modification time."""
    as_of_time = listing.agg(F.max("modified_at")).scalar()
    unused_files = _maintained_files(listing, actions).filter(~col("is_live"))
    candidates = unused_files.select(
        "path",
        *TABLE_KEY_COLUMNS,
        "size_bytes",
        when(col("removed_at").isNull(), "orphan").otherwise("removed").alias("reason"),
        greatest("modified_at", "removed_at").alias("unused_since"),
    )
    return candidates.filter(
        micros_between("unused_since", as_of_time)
        > retention // timedelta(microseconds=1)
    )


def plan_compaction_groups(
    listing: DataFrame, actions: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Pack each Bronze and Silver table's small live files into groups of at most `target_bytes`.

    Bin packing is sequential, so this uses a running sum instead. A file that fits into the target `n` times
    is padded to `n / (n - 1)` times its size. Padded sizes are summed, large files first, and a new group
    starts at each multiple of `target_bytes`. The padding leaves room for a file that crosses a group
    boundary. No file is padded to more than twice its size, so worst-case average utilization is 50%, or 98%
    for groups of tiny files.
    """
    size = col("size_bytes")
    small_files = _maintained_files(listing, actions).filter(
        col("is_live") & (size > 0) & (size < target_bytes)
    )
    size_class = least(
        integer_divide(lit(target_bytes), size), lit(_SMALLEST_SIZE_CLASS)
    )
    padded_size = when(size_class == 1, target_bytes).otherwise(
        integer_divide(size * size_class + size_class - 2, size_class - 1)
    )
    with_offsets = with_preceding_aggregates(
        small_files.select(
            "path", *TABLE_KEY_COLUMNS, size, padded_size.alias("claim")
        ),
        TABLE_KEY_COLUMNS,
        block=struct(size_class, salt("path")),
        order="path",
        totals={"claimed": (F.sum, "claim")},
        unique_order=True,
    )
    with_group_ids = with_offsets.withColumn(
        "group_id", integer_divide(zero_if_null("claimed"), target_bytes)
    )
    with_group_sizes = with_group_totals(
        with_group_ids,
        [*TABLE_KEY_COLUMNS, "group_id"],
        ["path"],
        F.sum(size).alias("group_bytes"),
    )
    return with_group_sizes.select(
        "path", *TABLE_KEY_COLUMNS, size, "group_id", "group_bytes"
    )
