"""Add event times to Silver rows and project them to a common schema across topics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vigilake.functions.columns import evaluate_once
from vigilake.functions.time import parse_event_time, utc_date, utc_today
from vigilake.operators.frames import union_all
from vigilake.topics import Topic

SilverTables = Mapping[Topic, DataFrame]


def with_event_time(silver_df: DataFrame) -> DataFrame:
    """Parse `timestamp` into `event_time`, dropping rows where it cannot be parsed."""
    parsed_df = silver_df.withColumn(
        "event_time", evaluate_once(parse_event_time(col("timestamp")))
    )
    return parsed_df.filter(col("event_time").isNotNull())


def bad_events(silver_df: DataFrame, topic: Topic) -> DataFrame:
    """Return the rows counted in Gold: failed logins, blocked connections or error responses with an event time."""
    return with_event_time(silver_df.filter(topic.is_bad))


def union_bad_events(silver_tables: SilverTables) -> DataFrame:
    """The bad events of all topics as `topic`, `ip`, `event_time` and `ingestion_timestamp`."""
    return union_all(
        bad_events(silver_df, topic).select(
            lit(topic.name).alias("topic"),
            col(topic.address).alias("ip"),
            "event_time",
            "ingestion_timestamp",
        )
        for topic, silver_df in silver_tables.items()
    )


def get_latest_date(*dfs: DataFrame, column: str = "ingestion_timestamp") -> date:
    """Return the latest UTC date in a timestamp column across the DataFrames, or today if they are empty."""
    timestamps_df = union_all(df.select(column) for df in dfs)
    return timestamps_df.agg(utc_date(F.max(column))).first()[0] or utc_today()
