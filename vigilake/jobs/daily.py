"""The daily job: vacuum tables and update the report tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vigilake.concurrency import run_concurrently
from vigilake.functions.time import utc_today
from vigilake.jobs.retention import Cleanup, vacuum_topic
from vigilake.operators.gold import summarise, summarise_gold
from vigilake.sources.lake import Lakehouse
from vigilake.topics import TOPICS, Topic


def _read_gold(lake: Lakehouse, topic: Topic) -> DataFrame:
    """Read a topic's Gold table. Raise if it is missing, since reporting zero attacks would hide a broken stream."""
    gold = lake.gold(topic)
    if not gold.exists():
        raise FileNotFoundError(f"no Gold table for {topic.name} at {gold.folder.path}")
    return gold.read()


def _upsert_report(lake: Lakehouse, topic: Topic, summary_df: DataFrame) -> None:
    report_df = summary_df.select(
        "report_date", col("total").alias(topic.report_total), "top_ip"
    )
    lake.report(topic).upsert(report_df, ["report_date"])


def extract_metrics(lake: Lakehouse, topic: Topic) -> DataFrame:
    """Summarise a topic's entire stored Gold table in one row: `topic`, `total`, `bad_events` and `top_ip`."""
    return summarise(_read_gold(lake, topic), topic).select(
        lit(topic.name).alias("topic"), "*"
    )


def report_topic(
    lake: Lakehouse, topic: Topic, report_date: date
) -> dict[str, Cleanup]:
    """Vacuum the topic, summarise Gold and upsert the row for `report_date`. Nothing is exported if a step fails."""
    cleanup_results = vacuum_topic(lake, topic)
    _upsert_report(
        lake,
        topic,
        extract_metrics(lake, topic).withColumn("report_date", lit(report_date)),
    )
    return cleanup_results


def run_daily(
    lake: Lakehouse, topics: Sequence[Topic] = TOPICS, report_date: date | None = None
) -> list[dict[str, Cleanup]]:
    """Generate each topic's report, dated today (UTC) by default. A failed topic does not block the others."""
    day = report_date or utc_today()
    return run_concurrently(
        lake.spark, lambda topic: report_topic(lake, topic, day), topics
    )


def backfill_reports(
    lake: Lakehouse, topic: Topic, gold: DataFrame | None = None
) -> DataFrame:
    """Upsert per-date metrics from `gold` or the stored Gold table, and return the full daily summaries."""
    history = lake.table(f"reports/{topic.report_table}_history")
    history.replace(
        summarise_gold(_read_gold(lake, topic) if gold is None else gold, topic)
    )
    _upsert_report(lake, topic, history.read())
    return history.read().select(lit(topic.name).alias("topic"), "*")
