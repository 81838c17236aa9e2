"""The streaming medallion pipeline: broker to Bronze to Silver to Gold and the serving tables.

Each layer and topic has its own streaming query and checkpoint. Layers communicate only through persisted
tables, so they can run in one application or in three.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vigilake.operators.bronze import to_bronze
from vigilake.operators.events import bad_events
from vigilake.operators.gold import to_gold, watermark_bad_events, count_by_window
from vigilake.operators.silver import to_silver
from vigilake.sources.broker import Broker
from vigilake.sources.lake import Lakehouse
from vigilake.sources.scratch import cached
from vigilake.sources.table import Table
from vigilake.sources.versions import BatchId
from vigilake.streaming.progress import (
    observe_events,
    observe_input,
    recording_progress,
)
from vigilake.streaming.runner import (
    create_batch_writer,
    drain_batch,
    start,
    start_append_stream,
    supervise_streams,
    skip_applied_batches,
    fail_if_table_replaced,
)
from vigilake.topics import TOPICS, Topic

LAYERS = ("bronze", "silver", "gold")

# Incremental ways to maintain the Gold counts, each in its own table. Per-batch output does not grow with history.
GOLD_VARIANTS = ("upserts", "closed", "changes")

# 'append' adds the full result after each micro-batch, preserving history; 'replace' overwrites the previous result.
# 'upsert' also keeps only the latest result, but writes just the changed windows and needs the 'upserts' variant.
ServingMode = Literal["append", "replace", "upsert"]


def checkpoint(lake: Lakehouse, layer: str, topic: Topic) -> str:
    """Return the checkpoint location for the stream of a layer or Gold variant."""
    if layer in GOLD_VARIANTS:
        return lake.checkpoint(f"gold_{topic.metric}_{layer}")
    return lake.checkpoint(
        f"gold_{topic.metric}" if layer == "gold" else f"{layer}_{topic.name}"
    )


def start_bronze(
    lake: Lakehouse, topic: Topic, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of raw broker records to the topic's Bronze table."""
    return start_append_stream(
        lake.bronze(topic), to_bronze(records), checkpoint(lake, "bronze", topic), every
    )


def start_silver(
    lake: Lakehouse, topic: Topic, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of Bronze rows to the topic's Silver table, parsed with that table's current schema."""
    parsed_df = to_silver(bronze, lake.payload(topic))
    return start_append_stream(
        lake.silver(topic), parsed_df, checkpoint(lake, "silver", topic), every
    )


def publish(
    lake: Lakehouse,
    topic: Topic,
    counts: DataFrame,
    delivery: BatchId,
    serving: ServingMode,
) -> None:
    """Overwrite the Gold table with `counts`, then write them to the serving table.

    An empty result changes neither table. A retry after a crash performs only the writes that did not
    complete. The serving table is loaded from the persisted Gold table, so the counts are computed once.
    """
    gold_table = lake.gold(topic)
    if gold_table.has(delivery):
        drain_batch(counts)
    else:
        gold_table.replace(counts, delivery, unless_empty=True)
    if gold_table.has(delivery):
        serving_table = lake.serving(topic)
        write = {"append": serving_table.append, "replace": serving_table.replace}[
            serving
        ]
        write(gold_table.read(), delivery)


def start_gold(
    lake: Lakehouse,
    topic: Topic,
    silver: DataFrame,
    every: str | None = None,
    serving: ServingMode = "append",
) -> StreamingQuery:
    """Aggregate a stream of Silver rows and publish the complete counts after each micro-batch.

    Late events are never dropped, so state and output cover all history. Use `start_gold_upserts` for a cost
    that does not grow with history.
    """
    process_batch = fail_if_table_replaced(
        lake.silver(topic), partial(publish, lake, topic, serving=serving)
    )
    writer = create_batch_writer(to_gold(silver, topic), process_batch)
    return start(
        lake.spark,
        writer.outputMode("complete"),
        checkpoint(lake, "gold", topic),
        every,
    )


def upserted_gold(lake: Lakehouse, topic: Topic) -> Table:
    return lake.table(
        f"gold/{topic.metric}_upserted",
        topic.gold_schema,
        split_by="window_start",
        by_hour=True,
    )


def start_gold_upserts(
    lake: Lakehouse,
    topic: Topic,
    silver: DataFrame,
    every: str | None = None,
    is_served: bool = False,
) -> StreamingQuery:
    """Upsert the windows changed by each micro-batch into `upserted_gold`.

    A window's state is evicted once the topic's watermark passes it; events arriving after that are dropped.
    With `is_served`, the same windows are then upserted into the serving table.
    """
    gold_table = upserted_gold(lake, topic)
    keys = ["window_start", *topic.keys]
    upsert_gold = skip_applied_batches(
        gold_table,
        lambda updates_df, delivery: gold_table.upsert(updates_df, keys, delivery),
    )

    def upsert_gold_and_serving(updates_df: DataFrame, delivery: BatchId) -> None:
        with cached(updates_df):
            upsert_gold(updates_df, delivery)
            if gold_table.has(delivery):
                lake.serving(topic).upsert(updates_df, keys, delivery)

    process_batch = fail_if_table_replaced(
        lake.silver(topic), upsert_gold_and_serving if is_served else upsert_gold
    )
    writer = create_batch_writer(
        count_by_window(watermark_bad_events(silver, topic), topic), process_batch
    ).outputMode("update")
    return start(lake.spark, writer, checkpoint(lake, "upserts", topic), every)


def closed_windows(lake: Lakehouse, topic: Topic) -> Table:
    return lake.table(
        f"gold/{topic.metric}_closed", topic.gold_schema, split_by="window_start"
    )


def start_closed_windows(
    lake: Lakehouse, topic: Topic, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each window to `closed_windows` once, when the topic's watermark passes it, and evict its state."""
    table = closed_windows(lake, topic)
    counts = count_by_window(watermark_bad_events(silver, topic), topic)
    table.declare()
    return start_append_stream(table, counts, checkpoint(lake, "closed", topic), every)


def gold_changes(lake: Lakehouse, topic: Topic) -> Table:
    return lake.table(f"gold/{topic.metric}_changes", topic.gold_schema)


def start_gold_changes(
    lake: Lakehouse, topic: Topic, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append every update of a window's count to `gold_changes`, however late. The highest count is the current one."""
    changes_table = gold_changes(lake, topic)
    counts = count_by_window(
        observe_events(bad_events(observe_input(silver), topic)), topic
    )
    process_batch = fail_if_table_replaced(
        lake.silver(topic), skip_applied_batches(changes_table, changes_table.append)
    )
    writer = create_batch_writer(counts, process_batch).outputMode("update")
    return start(lake.spark, writer, checkpoint(lake, "changes", topic), every)


def run_lakehouse(
    lake: Lakehouse,
    broker: Broker | None = None,
    layers: Sequence[str] = LAYERS,
    topics: Sequence[Topic] = TOPICS,
    every: str | None = None,
    serving: ServingMode = "append",
    with_health: bool = False,
) -> None:
    """Run the streams of the selected `LAYERS` or `GOLD_VARIANTS` for the given topics; if one fails, all stop.

    With a trigger interval (`every`), they run concurrently until stopped. Otherwise each layer processes its
    backlog in turn. `with_health` records each micro-batch's progress in the lake's health table.
    """
    start_functions = {
        "bronze": start_bronze,
        "silver": start_silver,
        "gold": partial(start_gold, serving=serving),
        "upserts": partial(start_gold_upserts, is_served=serving == "upsert"),
        "closed": start_closed_windows,
        "changes": start_gold_changes,
    }
    if not set(layers) <= start_functions.keys():
        raise ValueError(
            f"unknown layer in {list(layers)}; choose from {', '.join(start_functions)}"
        )
    if "bronze" in layers and broker is None:
        raise ValueError("the Bronze layer needs a broker to read from")
    if serving == "upsert" and "gold" in layers:
        raise ValueError(
            "serving by 'upsert' needs the layer 'upserts' in place of 'gold'"
        )

    def read_source(layer: str, topic: Topic) -> DataFrame:
        if layer == "bronze":
            return broker.subscribe(lake.spark, topic)
        upstream_table = lake.bronze(topic) if layer == "silver" else lake.silver(topic)
        return upstream_table.read_stream(checkpoint(lake, layer, topic))

    selected_layers = [layer for layer in start_functions if layer in layers]
    with recording_progress(lake) if with_health else nullcontext() as progress_monitor:
        for layer_group in (
            [selected_layers] if every else [[layer] for layer in selected_layers]
        ):
            streams = product(layer_group, topics)
            supervise_streams(
                (
                    start_functions[layer](
                        lake, topic, read_source(layer, topic), every
                    )
                    for layer, topic in streams
                ),
                progress_monitor,
            )
