"""Command-line interface, run with `python -m vigilake <command> ...` or through `spark-submit`.

Commands print their results as JSON lines and exit with a non-zero status on failure, so that any scheduler
can run them.
"""

import argparse
import json
import os
import traceback
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vigilake.analytics.quality import MAX_MALFORMED_PERCENT
from vigilake.functions.time import utc_today
from vigilake.jobs.compaction import compact_table, compact_topic
from vigilake.jobs.daily import backfill_reports, extract_metrics, run_daily
from vigilake.jobs.hourly import run_hourly
from vigilake.jobs.increments import run_merges
from vigilake.jobs.migration import migrate_lake
from vigilake.jobs.rebuild import (
    refresh_gold,
    repair_bronze,
    reprocess_silver,
    quarantine_invalid_rows,
)
from vigilake.jobs.reconcile import audit_gold, layer_counts
from vigilake.jobs.retention import Cleanup, vacuum_table, vacuum_topic
from vigilake.operators.bronze import to_messages
from vigilake.plans.catalog import all_queries
from vigilake.session import get_spark
from vigilake.sources.broker import Kafka, RecordFiles
from vigilake.sources.files import FORMATS
from vigilake.sources.jdbc import Database
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.streaming.detections import run_detections
from vigilake.streaming.medallion import (
    GOLD_VARIANTS,
    LAYERS,
    ServingMode,
    run_lakehouse,
)
from vigilake.topics import TOPICS, Topic, get_topic

Command = Callable[[Lakehouse, argparse.Namespace], int | None]


def _emit(**record) -> None:
    print(json.dumps(record, default=str))


def _emit_rows(summary: DataFrame) -> None:
    for row in summary.collect():
        _emit(**row.asDict())


def _emit_cleanups(topic: Topic, cleanups: Mapping[str, Cleanup]) -> None:
    for layer, cleanup in cleanups.items():
        _emit(topic=topic.name, layer=layer, **asdict(cleanup))


def stream(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Run the Bronze, Silver and Gold streams."""
    broker = _kafka_from_args(args) if args.kafka else args.records
    run_lakehouse(
        lake,
        broker,
        args.layer or LAYERS,
        args.topic or TOPICS,
        args.every,
        args.serving,
        args.health,
    )


def detect(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Run the streaming detections on Silver."""
    run_detections(lake, args.every)


def hourly(lake: Lakehouse, args: argparse.Namespace) -> int:
    """Validate Bronze, compact and refresh Gold; fails if a topic does not pass."""
    validations = run_hourly(lake, args.topic or TOPICS, args.max_malformed, args.since)
    for validation in validations:
        _emit(**validation._asdict())
    return 0 if all(validation.passed for validation in validations) else 1


def daily(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Clean up, summarise Gold and upsert the day's report rows."""
    topics = args.topic or TOPICS
    for topic, cleanups in zip(topics, run_daily(lake, topics, args.date)):
        _emit_cleanups(topic, cleanups)


def merge(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Merge Silver's finished dates into the incremental Gold tables and the threat profiles."""
    for table, merged_dates in run_merges(
        lake, args.before or utc_today(), args.since
    ).items():
        _emit(table=table, merged_dates=merged_dates)


def compact(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Merge the small files of a topic's Bronze and Silver tables."""
    for layer, merged_files in compact_topic(lake, args.topic).items():
        _emit(topic=args.topic.name, layer=layer, merged_files=merged_files)


def vacuum(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Write deletion lists of the expired files of a topic's Bronze and Silver tables."""
    _emit_cleanups(args.topic, vacuum_topic(lake, args.topic))


def tidy(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Compact any other table under the root, such as a Gold or serving table, and list its expired files."""
    table = Table.open(lake.spark, f"{lake.root}/{args.table}")
    _emit(
        table=args.table,
        merged_files=compact_table(table),
        **asdict(vacuum_table(table)),
    )


def migrate(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Copy Bronze, Silver and Gold to a new root and storage format, and verify the copies."""
    target = Lakehouse(lake.spark, args.target, storage_format=args.target_format)
    migrate_lake(lake, target, args.topic or TOPICS)
    _emit_rows(layer_counts(target, args.topic or TOPICS))


def extract(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Print the summary of a topic's Gold table."""
    _emit_rows(extract_metrics(lake, args.topic))


def refresh(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Rebuild a topic's Gold table from all of Silver."""
    refresh_gold(lake, args.topic)


def reprocess(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Rebuild a topic's Silver table from Bronze, with new or retyped fields. Stop its stream first."""
    changed_fields = StructType.fromDDL(args.fields) if args.fields else []
    payload_fields = {
        field.name: field for field in (*lake.payload(args.topic), *changed_fields)
    }
    reprocess_silver(
        lake,
        args.topic,
        lake.bronze(args.topic).read(),
        StructType(list(payload_fields.values())),
    )


def repair(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Copy a topic's Bronze table, dropping re-ingested duplicate records."""
    repaired = repair_bronze(lake.bronze(args.topic).read(), args.output)
    _emit_rows(
        repaired.selectExpr(
            "count(*) AS records", "coalesce(sum(landings - 1), 0) AS dropped_rows"
        )
    )


def quarantine(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Split a topic's Bronze rows into a table of valid rows and a quarantine table of invalid rows."""
    _, quarantine_table = quarantine_invalid_rows(
        lake, args.topic, lake.bronze(args.topic).read()
    )
    _emit_rows(quarantine_table.read().groupBy("topic", "reason").count())


def backfill(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Upsert per-date metrics into a topic's report table."""
    _emit_rows(backfill_reports(lake, args.topic))


def resend(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Publish a topic's Silver rows to a Kafka cluster again."""
    _kafka_from_args(args).send(to_messages(lake.silver(args.topic).read(), args.topic))


def reconcile(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Print the row counts of each topic's layers."""
    _emit_rows(layer_counts(lake, args.topic or TOPICS))


def audit(lake: Lakehouse, args: argparse.Namespace) -> int:
    """Print the dates on which a topic's Gold table differs from a recount of Silver; fails if there are any."""
    gold = (
        Table.open(lake.spark, f"{lake.root}/{args.table}")
        if args.table
        else lake.gold(args.topic)
    )
    audit_results = audit_gold(gold.read(), lake.silver(args.topic).read(), args.topic)
    # Cast to string because a faulty clock can produce a date outside Python's supported range.
    mismatches = (
        audit_results.filter("NOT is_exact")
        .withColumn("window_date", audit_results.window_date.cast("string"))
        .collect()
    )
    for row in sorted(mismatches):
        _emit(**row.asDict())
    return 1 if mismatches else 0


def query(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Run a predefined query on a lakehouse or a folder of exported tables."""
    result = all_queries()[args.name](lake.spark, lake.root)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _topic(name: str) -> Topic:
    try:
        return get_topic(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    source_group.add_argument(
        "--records",
        type=RecordFiles,
        metavar="PATH",
        help="Parquet files of broker records",
    )
    parser.add_argument(
        "--layer",
        choices=LAYERS + GOLD_VARIANTS,
        action="append",
        help="default: the first three",
    )
    parser.add_argument(
        "--serving",
        choices=get_args(ServingMode),
        default="append",
        help="default: append",
    )
    parser.add_argument(
        "--health", action="store_true", help="store a row about each micro-batch"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vigilake", description="A lakehouse for security telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers: dict[Command, argparse.ArgumentParser] = {}
    topic_commands = (
        compact,
        vacuum,
        extract,
        refresh,
        reprocess,
        repair,
        quarantine,
        backfill,
        resend,
        audit,
    )
    for command in (
        stream,
        detect,
        hourly,
        daily,
        merge,
        *topic_commands,
        tidy,
        migrate,
        reconcile,
        query,
    ):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(
            command=command, jdbc_url=None, state_partitions=None, format="parquet"
        )
        parsers[command].add_argument("root", help="the folder that holds the tables")
    for command in parsers.keys() - {tidy, query}:
        parsers[command].add_argument(
            "--format", choices=FORMATS, default="parquet", help="default: parquet"
        )
    for command in topic_commands:
        parsers[command].add_argument("topic", type=_topic)
    for command in (stream, hourly, daily, migrate, reconcile):
        parsers[command].add_argument(
            "--topic", type=_topic, action="append", help="default: all"
        )
    for command in (stream, detect):
        parsers[command].add_argument(
            "--every", help="trigger interval; default: catch up and stop"
        )
        parsers[command].add_argument(
            "--state-partitions", type=int, help="fixed at a stream's first start"
        )
    for command in (stream, daily, backfill):
        parsers[command].add_argument(
            "--jdbc-url", help="serving database; default: tables under the root"
        )
        parsers[command].add_argument(
            "--jdbc-option", type=_setting, action="append", metavar="NAME=VALUE"
        )
    for command in (stream, resend):
        parsers[command].add_argument(
            "--kafka-option", type=_setting, action="append", metavar="NAME=VALUE"
        )
    for command in (hourly, merge):
        parsers[command].add_argument(
            "--since",
            type=date.fromisoformat,
            help="first date to examine; default: all",
        )
    _add_stream_options(parsers[stream])
    parsers[hourly].add_argument(
        "--max-malformed", type=float, default=MAX_MALFORMED_PERCENT, metavar="PERCENT"
    )
    parsers[reprocess].add_argument(
        "--fields", help="as in 'site string, schema_rev int'"
    )
    parsers[repair].add_argument("output", help="a new Parquet folder")
    parsers[merge].add_argument(
        "--before",
        type=date.fromisoformat,
        help="first unfinished date; default: today (UTC)",
    )
    parsers[daily].add_argument(
        "--date", type=date.fromisoformat, help="report date; default: today (UTC)"
    )
    parsers[resend].add_argument("kafka", metavar="servers")
    parsers[audit].add_argument(
        "--table",
        help="the path below the root of another table with the topic's counts",
    )
    parsers[migrate].add_argument("target", help="the new root")
    parsers[migrate].add_argument("target_format", choices=FORMATS)
    parsers[tidy].add_argument("table", help="its path below the root")
    parsers[query].add_argument("name", choices=all_queries(), metavar="name")
    parsers[query].add_argument(
        "--output", help="a new Parquet folder; default: show the first rows"
    )
    return parser


def _kafka_from_args(args: argparse.Namespace) -> Kafka:
    return Kafka(args.kafka, dict(args.kafka_option or ()))


def _database_from_args(args: argparse.Namespace) -> Database | None:
    """Build the JDBC config, if any. Credentials come from the environment to keep them out of process listings."""
    if args.jdbc_url is None:
        return None
    env_vars = {"user": "VIGILAKE_JDBC_USER", "password": "VIGILAKE_JDBC_PASSWORD"}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    return Database(args.jdbc_url, credentials | dict(args.jdbc_option or ()))


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    lake = Lakehouse(
        get_spark(f"vigilake {args.command.__name__}"),
        args.root,
        _database_from_args(args),
        args.format,
    )
    if args.state_partitions:
        lake.spark.conf.set("spark.sql.shuffle.partitions", args.state_partitions)
    try:
        return args.command(lake, args) or 0
    except Exception as error:
        traceback.print_exception(error)
        _emit(command=args.command.__name__, error=str(error))
        return 1
