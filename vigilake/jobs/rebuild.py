"""Batch jobs that rebuild a table from its upstream layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from vigilake.functions.columns import verdict
from vigilake.functions.time import parse_event_time
from vigilake.operators.bronze import RECORD_ID, deduplicate_records
from vigilake.operators.gold import to_gold
from vigilake.operators.silver import parse_payloads, to_silver
from vigilake.sources.datasets import write_by_topic
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.topics import Topic


def refresh_gold(
    lake: Lakehouse, topic: Topic, silver: DataFrame | None = None
) -> None:
    """Overwrite a topic's Gold table with counts from `silver`, which defaults to the entire stored Silver table."""
    lake.gold(topic).replace(
        to_gold(lake.silver(topic).read() if silver is None else silver, topic)
    )


def reprocess_silver(
    lake: Lakehouse, topic: Topic, bronze: DataFrame, payload_schema: StructType
) -> None:
    """Overwrite a topic's Silver table by reparsing `bronze` with a new payload schema.

    If a stream writes to the table, let it catch up with Bronze and stop it first. The job fails if the stream is
    behind, since it would later append duplicate rows. After a restart, the stream uses the new schema.
    Downstream streams hold counts of the old rows in their state and refuse to resume from their checkpoints. A
    running stream that updates Gold counts fails before it publishes its next micro-batch.
    """
    silver = lake.silver(topic)
    if silver.is_streamed() and silver.read().count() != bronze.count():
        raise RuntimeError(
            f"the Silver stream of {topic.name} has not caught up with Bronze"
        )
    silver.replace(to_silver(bronze, payload_schema))


def repair_bronze(bronze: DataFrame, path: str) -> DataFrame:
    """Deduplicate Bronze into a new table per topic under `path`, keeping first ingestions. Bronze is not modified."""
    return write_by_topic(deduplicate_records(bronze), path)


def quarantine_invalid_rows(
    lake: Lakehouse, topic: Topic, bronze: DataFrame
) -> tuple[Table, Table]:
    """Split Bronze into a table of accepted, parsed rows and a quarantine table of invalid rows with their `reason`.

    A row is invalid if it would silently lose fields in Silver or miss every window in Gold. Messages are parsed
    and written once, partitioned by validation result; only the few invalid rows are then copied to quarantine.
    """
    accepted_table = lake.table(f"accepted/{topic.name}")
    quarantine_table = lake.table(f"quarantine/{topic.name}")
    no_event_time = when(parse_event_time(col("timestamp")).isNull(), "no_event_time")
    validated_df = parse_payloads(bronze, topic.payload).withColumn(
        "reason", coalesce("fault", no_event_time)
    )
    is_invalid = col("reason").isNotNull()
    output_df = validated_df.withColumns(
        {name: when(is_invalid, col(name)) for name in (*RECORD_ID, "raw_json")}
    )
    partitions = accepted_table.stage_parts(
        output_df.drop("key", "fault"), "verdict", verdict(~is_invalid)
    )
    passed, failed = (
        [partitions[label]] if label in partitions else []
        for label in ("passed", "failed")
    )
    quarantine_schema = output_df.select(
        *RECORD_ID, "ingestion_timestamp", "raw_json", "reason"
    ).schema
    quarantine_table.replace(accepted_table.read_folders(failed, quarantine_schema))
    accepted_table.commit(passed, topic.silver_schema, in_place_of=None)
    return accepted_table, quarantine_table
