"""Order-dependent calculations over groups that are too large for one task.

A window partitioned by key sorts all of that key's rows in one task. These operators range-partition each key
into blocks, process the blocks in parallel, and propagate only one summary row per block.
A key with a null block is not split, and passing `block=None` disables splitting for all keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    call_function,
    col,
    lead,
    lit,
    percentile_approx,
    try_element_at,
    when,
    xxhash64,
)

from vigilake.functions.columns import all_not_null, zero_if_null
from vigilake.functions.time import micros_between
from vigilake.operators.skew import get_shuffle_partitions

Aggregate = Callable[[str], Column]

# Up to this many rows, sorting in a single task is faster than splitting into blocks.
UNCUT_ROWS = 200_000


def build_balanced_blocks(
    rows: DataFrame, keys: Sequence[str], order: Column
) -> Column | None:
    """Return a block ID expression that splits hot keys, or None if no key is too large for one task.

    Fixed-width blocks would put a whole burst into one task, so the boundaries are quantiles of the integer
    `order`. Smaller keys get a null block and are not split. Sketches find the hot keys and boundaries in one pass.
    """
    num_blocks = 2 * get_shuffle_partitions(rows)
    key_hash = xxhash64(*keys)
    row_count, quantiles, top_keys = rows.agg(
        F.count("*"),
        percentile_approx(
            order,
            [block / num_blocks for block in range(1, num_blocks)],
            10 * num_blocks,
        ),
        call_function("approx_top_k", key_hash, lit(num_blocks), lit(20 * num_blocks)),
    ).first()
    hot_keys = [
        key
        for key, count in top_keys or ()
        if count > max(UNCUT_ROWS, row_count / num_blocks)
    ]
    if not hot_keys:
        return None
    boundaries = lit(sorted(set(quantiles)))

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, index + step) <= order, index + step
        ).otherwise(index)

    # Binary search for the number of boundaries at or below the row's `order` value.
    steps = lit([2**power for power in reversed(range(num_blocks.bit_length()))])
    return when(key_hash.isin(hot_keys), aggregate(steps, lit(0), advance))


def get_block_boundaries(
    points_df: DataFrame, keys: Sequence[str], point_col: str, block: Column
) -> DataFrame:
    """Return each non-empty block's last point (`earlier`) and the next block's first (`later`, or null), per key."""
    bounds_df = points_df.groupBy(*keys, block.alias("_block")).agg(
        F.min(point_col).alias("_first"), F.max(point_col).alias("earlier")
    )
    next_block_start = lead("_first").over(Window.partitionBy(*keys).orderBy("_block"))
    return bounds_df.select(*keys, "earlier", next_block_start.alias("later"))


def pair_consecutive_points(
    points_df: DataFrame, keys: Sequence[str], point_col: str, block: Column | None
) -> DataFrame:
    """Pair each key's consecutive points as `earlier` and `later`. `block` must be non-decreasing in `point_col`."""
    blocks_df = points_df.withColumn("_block", lit(0) if block is None else block)
    next_point = lead(point_col).over(
        Window.partitionBy(*keys, "_block").orderBy(point_col)
    )
    pairs_df = blocks_df.select(
        *keys, col(point_col).alias("earlier"), next_point.alias("later")
    )
    if block is not None:
        pairs_df = pairs_df.unionByName(
            get_block_boundaries(
                blocks_df.filter(all_not_null("_block")), keys, point_col, col("_block")
            )
        )
    return pairs_df.filter(all_not_null("later"))


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: str,
    totals: Mapping[str, tuple[Aggregate, str]],
    unique_order: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's strictly preceding rows, ordered by `block` and then `order`.

    Args:
        order: A non-null sort column. It must be an integer unless `unique_order` declares that it has no ties.
        totals: Maps each output column to an aggregate function and its input column. The function must be able
            to merge its own partial results (sum, min or max). The output is null where no rows precede.
    """
    aggs = {output_col: agg(output_col) for output_col, (agg, _) in totals.items()}
    inputs = {
        output_col: col(input_col) for output_col, (_, input_col) in totals.items()
    }
    blocks_df = rows.withColumns(
        {"_block": lit(0) if block is None else block, **inputs}
    )
    if block is not None:
        by_block = blocks_df.filter(all_not_null("_block")).groupBy(*keys, "_block")
        block_aggs_df = by_block.agg(
            *[agg.alias(output_col) for output_col, agg in aggs.items()]
        )
        preceding_blocks = (
            Window.partitionBy(*keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = block_aggs_df.withColumns(
            {output_col: agg.over(preceding_blocks) for output_col, agg in aggs.items()}
        )
        # Carry-over rows have a null `order`, so they sort first within their block.
        blocks_df = blocks_df.unionByName(carry_df, allowMissingColumns=True)

    block_window = Window.partitionBy(*keys, "_block").orderBy(asc_nulls_first(order))
    frame_between = (
        block_window.rowsBetween if unique_order else block_window.rangeBetween
    )
    preceding_rows = frame_between(Window.unboundedPreceding, -1)
    result_df = blocks_df.withColumns(
        {output_col: agg.over(preceding_rows) for output_col, agg in aggs.items()}
    )
    return result_df.filter(all_not_null(order)).drop("_block")


def sessionize_intervals(
    intervals_df: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: int = 0
) -> DataFrame:
    """Add a session ID (`run`) that groups a key's intervals separated by at most `max_gap` microseconds.

    Each key's intervals are sorted in one task, so pre-aggregate them to a bounded number per period.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = intervals_df.withColumn(
        "run", zero_if_null((micros_between(prev_max_end, start) > max_gap).cast("int"))
    )
    return flagged_df.withColumn("run", F.sum("run").over(window))
