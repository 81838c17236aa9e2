"""Data quality checks for Bronze and Silver: malformed records, schema drift and domain violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    get,
    inline,
    length,
    lit,
    map_values,
    posexplode_outer,
    reverse,
    size,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from vigilake.functions.columns import zero_if_null, sum_if, verdict
from vigilake.functions.json import json_type, mark_strings, member_names, parse_members
from vigilake.functions.time import utc_date
from vigilake.operators.events import bad_events
from vigilake.operators.frames import create_local_df
from vigilake.operators.silver import with_parse_fault
from vigilake.schemas import TEXT, schema
from vigilake.topics import API, AUTH, FIREWALL, Topic

MAX_MALFORMED_PERCENT = 5

# The values that producers are expected to send, by topic and field.
_PORTS = range(1, 65536)
DOMAINS = {
    AUTH: {"status": ("failed", "success"), "port": _PORTS},
    FIREWALL: {
        "traffic_class": ("blocked", "allowed", "suspicious"),
        "action": ("blocked", "dropped", "rejected", "allowed"),
        "protocol": ("TCP", "UDP", "ICMP"),
        "threat_level": ("low", "medium", "high", "critical"),
        "source_port": _PORTS,
        "destination_port": _PORTS,
        "bytes_transferred": range(2**63),
    },
    API: {
        "method": ("GET", "POST", "PUT", "DELETE"),
        "status": range(100, 600),
        "response_time_ms": range(2**31),
    },
}


def topic_quality(
    bronze: DataFrame,
    topic: Topic,
    *group_columns: Column,
    max_percent: float = MAX_MALFORMED_PERCENT
) -> DataFrame:
    """Compute the ratio of malformed Bronze rows and a pass/fail status for a topic, overall or per group."""
    counts = (
        with_parse_fault(bronze, topic.payload)
        .groupBy(*group_columns)
        .agg(count("*").alias("row_count"), count("fault").alias("malformed_rows"))
    )
    row_count = col("row_count")
    malformed_count = col("malformed_rows")
    return counts.select(
        lit(topic.name).alias("topic"),
        "*",
        try_divide(malformed_count, row_count).alias("malformed_ratio"),
        verdict(
            (row_count > 0) & (malformed_count * 100 <= row_count * max_percent)
        ).alias("status"),
    )


def schema_drift(bronze: DataFrame, topic: Topic) -> DataFrame:
    """Report each top-level field and JSON type observed in a topic's messages.

    Includes the row count, the first and last seen timestamps, and whether the schema declares the field.
    """
    raw = col("raw_json")
    marked = col("marked")
    names = col("names")
    parsed = bronze.withColumn("marked", parse_members(mark_strings(raw))).withColumns(
        {
            "names": member_names(raw, marked),
            "types": transform(map_values(marked), json_type),
        }
    )
    # There are few distinct message schemas, so aggregate before exploding. Use an outer explode because
    # Catalyst would infer filters from an inner one that parse every message again.
    schema_counts = parsed.groupBy("names", "types").agg(
        count("*").alias("row_count"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    members = schema_counts.select("*", posexplode_outer(names).alias("place", "field"))
    is_last_occurrence = col("place") == size(names) - array_position(
        reverse(names), col("field")
    )
    return (
        members.filter(is_last_occurrence)
        .groupBy(
            lit(topic.name).alias("topic"),
            "field",
            get("types", "place").alias("json_type"),
            col("field").isin(topic.payload.names).alias("declared"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _value_counts(silver: DataFrame, fields: list[str]) -> DataFrame:
    """Return the `count` of each `value` per `field`. The fields must be all strings or all numeric."""
    return (
        silver.unpivot([], fields, "field", "value").groupBy("field", "value").count()
    )


def field_profile(silver: DataFrame, topic: Topic) -> DataFrame:
    """Profile each payload column: null count, exact distinct count, and min/max value (length for strings)."""
    integer_fields = [
        field.name
        for field in topic.payload
        if isinstance(field.dataType, IntegralType)
    ]
    string_fields = [name for name in topic.payload.names if name not in integer_fields]
    integer_values = _value_counts(silver, integer_fields).select(
        "field", "count", col("value").cast("long").alias("magnitude")
    )
    string_lengths = _value_counts(silver, string_fields).select(
        "field", "count", length("value").alias("magnitude")
    )
    all_fields = create_local_df(
        silver.sparkSession, zip(topic.payload.names), schema(field=TEXT)
    )
    return (
        integer_values.unionByName(string_lengths)
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy(lit(topic.name).alias("topic"), "field")
        .agg(
            zero_if_null(F.sum("count")).alias("row_count"),
            sum_if(col("magnitude").isNull(), "count").alias("null_count"),
            count("magnitude").alias("distinct_count"),
            F.min("magnitude").alias("min_value"),
            F.max("magnitude").alias("max_value"),
        )
    )


def domain_violations(silver: DataFrame, topic: Topic) -> DataFrame:
    """Report values outside `DOMAINS`, such as a wrong-case status that Gold's exact-match filter would miss."""

    def build_domain_check(field: str, domain: range | tuple[str, ...]) -> Column:
        value = col(field)
        is_valid = (
            value.between(domain[0], domain[-1])
            if isinstance(domain, range)
            else value.isin(*domain)
        )
        return struct(
            lit(field).alias("field"),
            when(~is_valid, value.cast("string")).alias("bad_value"),
        )

    checks = array(
        *[build_domain_check(field, domain) for field, domain in DOMAINS[topic].items()]
    )
    return (
        silver.select(inline(checks), "ingestion_timestamp")
        .filter(col("bad_value").isNotNull())
        .groupBy(lit(topic.name).alias("topic"), "field", "bad_value")
        .agg(
            count("*").alias("row_count"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
    )


def duplicate_event_counts(silver: DataFrame, topic: Topic) -> DataFrame:
    """Count duplicates among the bad events that Gold aggregates, per event date.

    Rows are duplicates if their entire payloads are equal, regardless of when they were produced or ingested.
    """
    messages = (
        silver.filter(topic.is_bad)
        .groupBy(*topic.payload.names)
        .agg(count("*").alias("copies"))
    )
    event_date = utc_date("event_time").alias("event_date")
    by_date = bad_events(messages, topic).groupBy(
        lit(topic.name).alias("topic"), event_date
    )
    return by_date.agg(
        F.sum("copies").alias("bad_events"),
        (F.sum("copies") - count("*")).alias("repeated_events"),
        F.max("copies").alias("most_copies"),
        (F.sum("copies") / count("*")).alias("inflation"),
    )
