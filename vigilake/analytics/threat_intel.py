"""Match traffic against a threat intelligence feed of known malicious IP ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
)

from vigilake.functions.columns import all_not_null, evaluate_once
from vigilake.functions.network import (
    cidr_base,
    cidr_prefix_length,
    ipv4_to_long,
    network_size,
)
from vigilake.operators.events import with_event_time
from vigilake.operators.skew import Lookup
from vigilake.sources.scratch import materialize
from vigilake.topics import FIREWALL

# Feed entries are replicated to every /16 bucket they overlap, which turns the range join into an equi-join.
_BUCKET_BITS = 16


def _bucketed_listings(ranges: DataFrame) -> Lookup:
    """Build a lookup of valid feed entries, with one row per entry and /16 bucket (`shelf`).

    Each row holds the range's `first` and `last` address. The lowest `precedence` value has the highest priority.
    """
    cidr, prefix_length, first_address, confidence = map(
        col, ("cidr", "length", "first", "confidence")
    )
    valid_ranges = ranges.withColumns(
        {"length": cidr_prefix_length(cidr), "first": cidr_base(cidr)}
    ).filter(all_not_null("length"))
    last_address = first_address + network_size(prefix_length) - 1
    feed_entries = valid_ranges.select(
        explode(
            sequence(
                shiftright(first_address, _BUCKET_BITS),
                shiftright(last_address, _BUCKET_BITS),
            )
        ).alias("shelf"),
        first_address,
        last_address.alias("last"),
        "listed_at",
        "expires_at",
        struct(
            -prefix_length, confidence.isNull(), -confidence.cast("long"), "range_id"
        ).alias("precedence"),
        struct("range_id", cidr, "category").alias("listing"),
    )
    return Lookup(materialize(feed_entries), ["shelf"])


def _bucketed_connections(firewall: DataFrame) -> DataFrame:
    """Return connections from IPv4 sources, with their `event_time`, numeric `address` and /16 bucket (`shelf`)."""
    ipv4_connections = (
        with_event_time(firewall)
        .withColumn("address", evaluate_once(ipv4_to_long(col("source_ip"))))
        .filter(all_not_null("address"))
    )
    bucket = shiftright("address", _BUCKET_BITS).alias("shelf")
    return ipv4_connections.select(
        "source_ip", "action", "event_time", "address", bucket
    )


def _is_covered() -> Column:
    """Return whether a feed entry contains a connection's address and was active at its event time."""
    event_time = col("event_time")
    is_active = (col("listed_at") <= event_time) & (
        col("expires_at").isNull() | (event_time < col("expires_at"))
    )
    return col("address").between(col("first"), col("last")) & is_active


def range_matches(firewall: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count connections per source IP and the best-matching feed entry at event time.

    Entries are ranked by longest prefix, then highest confidence, then smallest id. An anti join drops matches
    that a higher-priority entry also covers, which avoids shuffling rows just to rank their matches.
    """
    feed_lookup = _bucketed_listings(ranges)
    connections = _bucketed_connections(firewall)
    matches = feed_lookup.join(connections, condition=_is_covered()).select(
        *connections.columns, col("precedence").alias("to_beat"), "listing.*"
    )
    best_matches = feed_lookup.join(
        matches, "left_anti", _is_covered() & (col("precedence") < col("to_beat"))
    )
    return best_matches.groupBy("source_ip", "range_id", "cidr", "category").agg(
        count("*").alias("connections"),
        count_if(col("action") == "allowed").alias("allowed_connections"),
        F.max("event_time").alias("last_seen"),
    )


def unlisted_offenders(
    firewall: DataFrame, ranges: DataFrame, min_blocks: int = 10
) -> DataFrame:
    """Find IPv4 addresses that were blocked at least `min_blocks` times while no feed entry covered them."""
    blocked_connections = _bucketed_connections(firewall.filter(FIREWALL.is_bad))
    by_source = (
        _bucketed_listings(ranges)
        .join(blocked_connections, "left_anti", _is_covered())
        .groupBy("source_ip")
    )
    source_stats = by_source.agg(
        count("*").alias("unlisted_blocks"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return source_stats.filter(col("unlisted_blocks") >= min_blocks)


def indicator_mentions(bronze: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the raw messages that contain each /32 indicator anywhere, per topic, including malformed messages."""
    cidr = col("cidr")
    indicators = ranges.filter(cidr.endswith("/32")).select(
        left(cidr, length(cidr) - 3).alias("indicator")
    )
    tokens = array_distinct(regexp_extract_all("raw_json", lit("[0-9.]+"), 0))
    candidates = bronze.select(
        explode(tokens).alias("indicator"), "topic", "kafka_timestamp"
    )
    mentions = Lookup(indicators.distinct(), ["indicator"]).join(
        candidates, "left_semi"
    )
    return mentions.groupBy("indicator", "topic").agg(
        count("*").alias("row_count"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
