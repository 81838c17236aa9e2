"""Sliding event-time windows: five minutes long, half-open, and starting on every whole minute.

Spark's `window` replicates every event five times before aggregating. Here a key's adjacent windows are packed
into one row, called a page, until after the shuffle. Pages are aggregated map-side and shuffled by key and time,
so even a heavily skewed key is distributed evenly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count_if,
    explode,
    getbit,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from vigilake.functions.columns import all_not_null, integer_divide
from vigilake.functions.time import MINUTE, floor_to, add_micros
from vigilake.operators.skew import Lookup
from vigilake.sources.scratch import materialize

WINDOW_MINUTES = 5
WINDOW = WINDOW_MINUTES * MINUTE

# Windows per page. Sums use one column per window; distinct counts use one bit of a bitmask per window.
_SUMS_PER_PAGE = 8
_BITS_PER_PAGE = 64


def event_minute() -> Column:
    """Truncate the event time to its `minute`, in microseconds since the epoch."""
    return floor_to(unix_micros("event_time"), MINUTE).alias("minute")


def explode_minutes(start: str, end: str) -> Column:
    """Generate one row per `event_minute` from `start` (inclusive) to `end` (exclusive)."""
    return explode(
        sequence(unix_micros(start), unix_micros(end) - MINUTE, lit(MINUTE))
    ).alias("minute")


def window_end() -> Column:
    return add_micros("window_start", WINDOW).alias("window_end")


def _assign_pages(events: DataFrame, windows_per_page: int) -> DataFrame:
    """Assign each event to its one or two pages, adding the page start (`page`) and minute offset (`place`)."""
    page_micros = windows_per_page * MINUTE
    event_micros = unix_micros("event_time")
    page_start = floor_to(event_micros, page_micros)
    return (
        events.withColumn("page", explode(array(page_start - page_micros, page_start)))
        .withColumn(
            "place", integer_divide(event_micros - col("page"), MINUTE).cast("int")
        )
        .filter(col("place") < windows_per_page + WINDOW_MINUTES - 1)
    )


def _window_start(slot: Column | int) -> Column:
    return timestamp_micros(col("page") + lit(slot).cast("long") * MINUTE).alias(
        "window_start"
    )


def sliding_sums(
    events: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute sums per sliding window and key, omitting empty windows. Supports batch and streaming input.

    `amounts` maps each output column to a non-null expression to sum. Null keys form their own groups.
    """

    def aggregate_window(slot: int) -> Column:
        is_in_window = col("place").between(slot, slot + WINDOW_MINUTES - 1)
        sums = [F.sum(when(is_in_window, col(name))).alias(name) for name in amounts]
        return struct(_window_start(slot), *sums)

    projected = events.select(
        "event_time", *keys, *[amount.alias(name) for name, amount in amounts.items()]
    )
    pages = _assign_pages(projected, _SUMS_PER_PAGE).groupBy("page", *keys)
    return (
        pages.agg(array(*map(aggregate_window, range(_SUMS_PER_PAGE))).alias("windows"))
        .select(*keys, inline("windows"))
        .filter(all_not_null(*amounts))
        .select("window_start", window_end(), *keys, *amounts)
    )


def sliding_distinct_counts(
    events: DataFrame, key: str, varieties: Mapping[str, str]
) -> DataFrame:
    """Compute exact distinct counts of non-null values in several columns, per `window_start` and key.

    `varieties` maps each output column to the column to count. The windows containing a value are encoded
    as a bitmask, so the value is shuffled about once per hour of data instead of five times per minute.
    """
    value_structs = [
        struct(lit(index).alias("variety"), col(column).cast("string").alias("value"))
        for index, column in enumerate(varieties.values())
    ]
    first_slot = col("place") - (WINDOW_MINUTES - 1)
    base_mask = lit(2**WINDOW_MINUTES - 1).cast("long")
    slot_mask = when(
        first_slot >= 0, call_function("shiftleft", base_mask, first_slot)
    ).otherwise(call_function("shiftright", base_mask, -first_slot))
    return (
        _assign_pages(events, _BITS_PER_PAGE)
        .select(key, "page", "place", inline(array(*value_structs)))
        .filter(all_not_null("value"))
        .groupBy(key, "page", "variety", "value")
        .agg(bit_or(slot_mask).alias("slots"))
        .withColumn("slot", explode(sequence(lit(0), lit(_BITS_PER_PAGE - 1))))
        .filter(getbit("slots", "slot") == 1)
        .groupBy(_window_start(col("slot")), key)
        .agg(
            *[
                count_if(col("variety") == index).alias(name)
                for index, name in enumerate(varieties)
            ]
        )
    )


def find_high_cardinality_windows(
    events: DataFrame,
    key: str,
    varieties: Mapping[str, str],
    at_least: int,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Find windows where a key has `at_least` distinct values in any `varieties` column, with row counts and sums.

    Windows with fewer than `at_least` rows cannot qualify, so they are pruned before counting distinct values.
    """
    totals = sliding_sums(events, [key], {"rows": lit(1), **amounts})
    candidates = materialize(totals.filter(col("rows") >= at_least))
    lookup = Lookup(
        candidates.select(
            key, explode_minutes("window_start", "window_end")
        ).distinct(),
        [key, "minute"],
    )
    candidate_events = lookup.join(events.select("*", event_minute()), "left_semi")
    window_counts = candidates.join(
        sliding_distinct_counts(candidate_events, key, varieties), ["window_start", key]
    )
    high_cardinality = window_counts.filter(greatest(lit(0), *varieties) >= at_least)
    return high_cardinality.select(
        "window_start", "window_end", key, *varieties, "rows", *amounts
    )
