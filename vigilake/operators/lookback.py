"""Aggregate a key's events over a lookback window before each probe row, in linear time and without a range join.

All rows have a microsecond timestamp in the `at` column; event rows also have a `weight`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, stack, when

from vigilake.functions.columns import zero_if_null
from vigilake.functions.time import floor_to
from vigilake.operators.ordered import build_balanced_blocks, with_preceding_aggregates
from vigilake.operators.skew import Lookup


@dataclass(frozen=True)
class Lookback:
    """A window of `span` microseconds ending at a probe's timestamp, which is included if `with_own_instant` is set."""

    span: int
    with_own_instant: bool = True

    @property
    def stretch(self) -> Column:
        """The row's time bucket, of width `span`. A probe's window overlaps only its own bucket and the previous one."""
        return floor_to(col("at"), self.span).alias("stretch")

    @property
    def stretches_in_sight(self) -> Column:
        """One row per time bucket (`stretch`) whose probes may have this row in their lookback window."""
        return explode(array(self.stretch, self.stretch + self.span)).alias("stretch")

    def near(
        self, events_df: DataFrame, probes_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Prune events to the buckets overlapping a probe window for the same key; the rest cannot affect the result."""
        probe_buckets = explode(array(self.stretch, self.stretch - self.span)).alias(
            "stretch"
        )
        return self.within(events_df, probes_df.select(*keys, probe_buckets))

    def within(self, df: DataFrame, buckets_df: DataFrame) -> DataFrame:
        """Filter rows to the time buckets in `buckets_df`, which holds the key columns and `stretch`."""
        bucket_lookup = Lookup(buckets_df.distinct(), buckets_df.columns)
        return bucket_lookup.join(df.select("*", self.stretch), "left_semi").drop(
            "stretch"
        )

    def with_total_and_latest(
        self, probes_df: DataFrame, events_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add the `total` weight and `latest` timestamp (null if none) of the key's events in each probe's window."""
        return _sweep_lookback(
            probes_df,
            events_df,
            keys,
            nearest=int(not self.with_own_instant),
            farthest=self.span,
        )

    def with_total_and_earliest(
        self, probes_df: DataFrame, events_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Like `with_total_and_latest`, but add the `earliest` timestamp by sweeping in reverse time order."""
        reversed_dfs = [
            df.withColumn("at", -col("at")) for df in (probes_df, events_df)
        ]
        result_df = _sweep_lookback(
            *reversed_dfs,
            keys,
            nearest=-self.span,
            farthest=-int(not self.with_own_instant)
        )
        return result_df.withColumns(
            {"at": -col("at"), "earliest": -col("latest")}
        ).drop("latest")


def _sweep_lookback(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    nearest: int,
    farthest: int,
) -> DataFrame:
    """Add `total` and `latest` for events between `nearest` and `farthest` microseconds before each probe.

    Each event's weight is added to a running sum when it enters the window and subtracted when it exits.
    """
    at, weight = col("at"), col("weight")
    enter_delta = (at + nearest - 1, weight, at)
    exit_delta = (at + farthest, -weight, at)
    deltas_df = events_df.select(
        *keys, stack(lit(2), *enter_delta, *exit_delta).alias("at", "change", "seen_at")
    )
    timeline_df = probes_df.unionByName(deltas_df, allowMissingColumns=True)
    aggs = {"total": (F.sum, "change"), "latest": (F.max, "seen_at")}
    return (
        with_preceding_aggregates(
            timeline_df, keys, build_balanced_blocks(timeline_df, keys, at), "at", aggs
        )
        .filter(col("change").isNull())
        .withColumns(
            {
                "total": zero_if_null("total"),
                "latest": when(col("latest") >= at - farthest, col("latest")),
            }
        )
        .drop("change", "seen_at")
    )
