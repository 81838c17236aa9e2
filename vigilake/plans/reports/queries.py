"""Daily summaries of the Gold tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vigilake.concurrency import run_concurrently
from vigilake.functions.columns import one_if
from vigilake.functions.time import utc_midnight
from vigilake.jobs.daily import backfill_reports, extract_metrics, report_topic
from vigilake.jobs.rebuild import refresh_gold
from vigilake.operators.events import bad_events, get_latest_date
from vigilake.operators.frames import union_all
from vigilake.operators.gold import to_gold
from vigilake.operators.windows import sliding_sums
from vigilake.sources import datasets
from vigilake.sources.lake import Lakehouse
from vigilake.sources.scratch import materialize
from vigilake.topics import TOPICS, Topic


def _build_gold_snapshots(
    silver: DataFrame, topic: Topic, landed: Sequence[Column]
) -> list[DataFrame]:
    """Build one Gold snapshot per filter condition in `landed`, in a single pass over Silver."""
    indicators = {
        f"count_{index}": one_if(condition) for index, condition in enumerate(landed)
    }
    counts_df = materialize(
        sliding_sums(bad_events(silver, topic), topic.keys, indicators)
    )
    *keys, count_col = topic.gold_schema.names
    return [
        counts_df.select(*keys, col(name).alias(count_col)).filter(col(count_col) > 0)
        for name in indicators
    ]


def daily_metrics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic's stored Gold table in one row: its total and the IP with the highest window count."""
    lake = Lakehouse.scratch(spark)
    silver = datasets.read_silver(spark, data_dir)
    run_concurrently(
        spark, lambda topic: refresh_gold(lake, topic, silver[topic]), TOPICS
    )
    return union_all(extract_metrics(lake, topic) for topic in TOPICS)


def daily_security_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job three times and return the report tables.

    The job runs once for the day before the latest date, then for the latest date at noon and at end of day.
    """
    lake = Lakehouse.scratch(spark)
    silver = datasets.read_silver(spark, data_dir)
    latest = get_latest_date(*silver.values())
    ingested_at = col("ingestion_timestamp")
    report_dates = latest - timedelta(days=1), latest, latest
    filters = (
        ingested_at < utc_midnight(latest),
        ingested_at < utc_midnight(latest) + timedelta(hours=12),
        lit(True),
    )

    def run_topic_reports(topic: Topic) -> None:
        for report_date, gold_df in zip(
            report_dates, _build_gold_snapshots(silver[topic], topic, filters)
        ):
            lake.gold(topic).replace(gold_df)
            report_topic(lake, topic, report_date)

    run_concurrently(spark, run_topic_reports, TOPICS)
    return union_all(
        lake.report(topic)
        .read()
        .select(lit(topic.name), "*")
        .toDF("topic", "report_date", "total", "top_ip")
        for topic in TOPICS
    )


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report tables with the total and top IP address for each date."""
    lake = Lakehouse.scratch(spark)
    silver = datasets.read_silver(spark, data_dir)
    dfs = run_concurrently(
        spark,
        lambda topic: backfill_reports(lake, topic, to_gold(silver[topic], topic)),
        TOPICS,
    )
    return union_all(dfs)
