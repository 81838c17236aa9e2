"""Reconciliation checks that detect lost or duplicated records between layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit

from vigilake.functions.columns import zero_if_null
from vigilake.functions.time import utc_date
from vigilake.operators.frames import union_all
from vigilake.operators.gold import to_gold
from vigilake.sources.lake import Lakehouse
from vigilake.topics import TOPICS, Topic


def layer_counts(lake: Lakehouse, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Return `bronze_rows`, `silver_rows`, `gold_rows` and the sum of Gold's counts per topic, as of this call."""

    def tag_rows(topic: Topic, layer: str, df: DataFrame) -> DataFrame:
        weight = col(topic.count_column) if layer == "gold" else lit(0)
        return df.select(
            lit(topic.name).alias("topic"),
            lit(layer).alias("layer"),
            weight.alias("weight"),
        )

    layers = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}
    layer_dfs = [
        tag_rows(topic, layer, table(topic).read())
        for topic in topics
        for layer, table in layers.items()
    ]
    # Add a placeholder row per topic so that empty topics still appear in the result.
    placeholder_dfs = [
        tag_rows(topic, "none", lake.spark.range(1, numPartitions=1))
        for topic in topics
    ]
    return (
        union_all([*layer_dfs, *placeholder_dfs])
        .groupBy("topic")
        .agg(
            *[
                count_if(col("layer") == layer).alias(f"{layer}_rows")
                for layer in layers
            ],
            zero_if_null(F.sum("weight")).alias("gold_total"),
        )
    )


def audit_gold(gold: DataFrame, silver: DataFrame, topic: Topic) -> DataFrame:
    """Compare a Gold or serving table with counts recomputed from Silver, per window start date.

    A row is missing or surplus if its window and keys exist on only one side, miscounted if the counts differ,
    and repeated if it is a duplicate within the table. Comparing only totals would let these errors cancel out.
    """
    keys = ["window_start", *topic.keys]
    stored_df = gold.select(*keys, col(topic.count_column).alias("stored"))
    expected_df = to_gold(silver, topic).select(
        *keys, col(topic.count_column).alias("expected")
    )
    grouped_by_key = stored_df.unionByName(
        expected_df, allowMissingColumns=True
    ).groupBy(*keys)
    windows_df = grouped_by_key.agg(
        F.max("stored").alias("stored"),
        count("stored").alias("copies"),
        F.max("expected").alias("expected"),
    )
    stored = col("stored")
    expected = col("expected")
    return windows_df.groupBy(
        lit(topic.name).alias("topic"), utc_date("window_start").alias("window_date")
    ).agg(
        count(expected).alias("expected_rows"),
        count_if(stored.isNull()).alias("missing_rows"),
        count_if(expected.isNull()).alias("surplus_rows"),
        count_if(stored != expected).alias("miscounted_rows"),
        (F.sum("copies") - count(stored)).alias("repeated_rows"),
        bool_and(stored.eqNullSafe(expected) & (col("copies") == 1)).alias("is_exact"),
    )
