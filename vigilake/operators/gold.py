"""Gold aggregations: bad event counts per sliding window and key, and summaries of those counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from vigilake.functions.columns import zero_if_null, integer_divide, sum_if
from vigilake.functions.time import floor_time, utc_date
from vigilake.operators.events import bad_events
from vigilake.operators.windows import WINDOW, WINDOW_MINUTES, sliding_sums
from vigilake.topics import Topic

# Placeholder reported as the top IP when a Gold table is empty.
MISSING_IP = "None"


def to_gold(silver_df: DataFrame, topic: Topic) -> DataFrame:
    """Build the topic's Gold table from a batch or stream. No threshold applies; each event counts in five windows."""
    return sliding_sums(
        bad_events(silver_df, topic), topic.keys, {topic.count_column: lit(1)}
    )


def watermark_bad_events(silver_df: DataFrame, topic: Topic) -> DataFrame:
    """Filter a stream to bad events and watermark it with the topic's allowed lateness."""
    return bad_events(silver_df, topic).withWatermark(
        "event_time", f"{topic.lateness_minutes} minutes"
    )


def count_by_window(events_df: DataFrame, topic: Topic) -> DataFrame:
    """Compute Gold counts with one group per window, for streams that emit or evict windows individually."""
    window = F.window("event_time", f"{WINDOW_MINUTES} minutes", "1 minute")
    counts_df = events_df.groupBy(window, *topic.keys).count()
    return counts_df.select("window.*", *topic.keys, "count").toDF(
        *topic.gold_schema.names
    )


def to_common_schema(gold_df: DataFrame, topic: Topic) -> DataFrame:
    """Project a Gold table to the schema shared by all topics. `detail` holds the second key, if any."""
    detail = col(topic.keys[1]) if len(topic.keys) > 1 else lit(None).cast("string")
    return gold_df.select(
        lit(topic.name).alias("topic"),
        "window_start",
        "window_end",
        col(topic.address).alias("ip"),
        detail.alias("detail"),
        col(topic.count_column).alias("event_count"),
    )


def _peak_row(topic: Topic) -> Column:
    """Select the Gold row with the highest count, breaking ties by earliest window, then smallest IP."""
    address = col(topic.address)
    return F.min(
        struct(
            -col(topic.count_column),
            "window_start",
            address.isNull(),
            address.alias("ip"),
        )
    )


def summarise(gold_df: DataFrame, topic: Topic) -> DataFrame:
    """Aggregate a Gold table to one row: its `total`, the underlying `bad_events` count and the peak row's `top_ip`."""
    total = zero_if_null(F.sum(topic.count_column))
    peak_row = _peak_row(topic)
    return gold_df.agg(
        total.alias("total"),
        integer_divide(total, WINDOW_MINUTES).alias("bad_events"),
        when(peak_row.isNull(), MISSING_IP).otherwise(peak_row["ip"]).alias("top_ip"),
    )


def summarise_gold(gold_df: DataFrame, topic: Topic) -> DataFrame:
    """Compute the `summarise` metrics and `peak_count` per `report_date`, the UTC date of the window start."""
    # Every fifth sliding window forms a tumbling window, so those count each of the day's events exactly once.
    is_tumbling_window = floor_time("window_start", WINDOW) == col("window_start")
    return gold_df.groupBy(utc_date("window_start").alias("report_date")).agg(
        F.sum(topic.count_column).alias("total"),
        sum_if(is_tumbling_window, topic.count_column).alias("bad_events"),
        F.max(topic.count_column).alias("peak_count"),
        _peak_row(topic)["ip"].alias("top_ip"),
    )
