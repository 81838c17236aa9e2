"""Compare paged sliding windows with Spark's built-in `window`, across page boundaries and the Unix epoch."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, greatest, lit, window

from tests.comparison import assert_same_rows
from vigilake.operators import skew
from vigilake.operators.frames import create_local_df
from vigilake.operators.windows import sliding_sums, find_high_cardinality_windows
from vigilake.schemas import LONG, TEXT, TIME, schema


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    rng = random.Random(6)

    def make_event() -> tuple:
        offset = timedelta(
            minutes=rng.randrange(-140, 140),
            microseconds=rng.choice([0, -1, 30_000_000]),
        )
        key = rng.choices(["hot", "cold", "", None], [80, 10, 5, 5])[0]
        return (
            datetime(1970, 1, 1) + offset,
            key,
            rng.choice([None, *range(-2, 9)]),
            rng.choice([None, *"abcdefg"]),
        )

    return create_local_df(
        spark,
        [make_event() for _ in range(700)],
        schema(event_time=TIME, key=TEXT, port=LONG, host=TEXT),
    )


def aggregate_by_window(events: DataFrame, *aggregates) -> DataFrame:
    grouped = events.groupBy(window("event_time", "5 minutes", "1 minute"), "key").agg(
        *aggregates
    )
    return grouped.select("window.*", "*").drop("window")


def test_sliding_sums_preserve_null_keys_and_zero_sum_windows(events):
    amount = coalesce("port", lit(0))
    assert_same_rows(
        sliding_sums(events, ["key"], {"total": amount}),
        aggregate_by_window(events, F.sum(amount)),
    )


@pytest.mark.parametrize(
    ("at_least", "broadcast_bytes"), [(1, 2**20), (6, 2**20), (6, 0)]
)
def test_distinct_counts_are_exact(events, at_least, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    keyed = events.dropna(subset="key")
    distinct_columns = {"ports": "port", "hosts": "host"}
    counts = [
        count_distinct(column).alias(name) for name, column in distinct_columns.items()
    ]
    expected = aggregate_by_window(keyed, *counts, count("*")).filter(
        greatest(*distinct_columns) >= at_least
    )
    assert_same_rows(
        find_high_cardinality_windows(keyed, "key", distinct_columns, at_least, {}),
        expected,
    )
