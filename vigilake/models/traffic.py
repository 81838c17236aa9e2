"""Classify connections as blocked, allowed or suspicious from historical class frequencies.

Classes are counted per feature combination at several levels of granularity. Each level's counts are smoothed with
its parent level's estimate, so frequent combinations rely on their own counts and unseen ones back off to coarser
levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    get,
    lit,
    size,
    substring_index,
    when,
)

from vigilake.analytics.quality import DOMAINS
from vigilake.functions.columns import zero_if_null, sum_if
from vigilake.operators.skew import Lookup
from vigilake.sources.scratch import materialize
from vigilake.topics import FIREWALL

CLASSES = sorted(DOMAINS[FIREWALL]["traffic_class"])

# Weight of the parent level's estimate, as a pseudocount. At one or less, it never overrides the observed majority.
_PRIOR_ROWS = 1.0

_LEVELS = range(4)


def _feature_hierarchy() -> Column:
    """Return a connection's features, coarsest first. Level n uses the first n; null is its own category."""
    return array("action", "threat_level", substring_index("source_ip", ".", 1))


@dataclass(frozen=True)
class TrafficClassifier:
    """Backoff classifier that stores class counts by feature combination (`_situation`) for each level."""

    levels: Sequence[Lookup]

    @classmethod
    def fit(cls, firewall_df: DataFrame) -> "TrafficClassifier":
        """Count all labelled rows in one pass. Every feature combination is kept, regardless of cardinality."""
        grouped = firewall_df.filter(col("traffic_class").isin(CLASSES)).groupBy(
            _feature_hierarchy().alias("traits"), "traffic_class"
        )
        feature_prefixes = array(*[F.slice("traits", 1, level) for level in _LEVELS])
        exploded_df = grouped.count().withColumn(
            "_situation", explode(feature_prefixes)
        )
        class_counts = array(
            *[sum_if(col("traffic_class") == label, "count") for label in CLASSES]
        )
        counts_df = materialize(
            exploded_df.groupBy("_situation").agg(class_counts.alias("_counts"))
        )
        return cls(
            [
                Lookup(counts_df.filter(size("_situation") == level), ["_situation"])
                for level in _LEVELS
            ]
        )

    def predict(self, firewall_df: DataFrame) -> DataFrame:
        """Add `predicted_class` and its probability, `confidence`. Both are null if there was no training data."""
        scored_df = firewall_df.withColumn(
            "_shares", lit([1 / len(CLASSES)] * len(CLASSES))
        )
        counts = [zero_if_null(col("_counts")[i]) for i in range(len(CLASSES))]
        smoothed_counts = [
            count + _PRIOR_ROWS * col("_shares")[i] for i, count in enumerate(counts)
        ]
        probabilities = array(
            *[smoothed / (sum(counts) + _PRIOR_ROWS) for smoothed in smoothed_counts]
        )
        for level, lookup in enumerate(self.levels):
            scored_df = lookup.join(
                scored_df.withColumn(
                    "_situation", F.slice(_feature_hierarchy(), 1, level)
                ),
                "left",
            )
            scored_df = scored_df.withColumn("_shares", probabilities).drop(
                "_situation", "_counts"
            )
        confidence = when(lit(not self.levels[0].is_empty), array_max("_shares"))
        predicted_class = get(
            lit(CLASSES), array_position("_shares", confidence).cast("int") - 1
        )
        return scored_df.withColumns(
            {"predicted_class": predicted_class, "confidence": confidence}
        ).drop("_shares")
