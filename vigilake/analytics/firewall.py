"""Detections and dashboards on firewall connections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    rpad,
    spark_partition_id,
    struct,
    unix_date,
    unix_micros,
    when,
)

from vigilake.analytics.quality import DOMAINS
from vigilake.functions.columns import (
    all_not_null,
    evaluate_once,
    one_if,
    zero_if_null,
    sum_if,
)
from vigilake.functions.network import (
    ipv4_to_long,
    long_to_ipv4,
    is_internal_ip,
    network_base,
)
from vigilake.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    utc_date,
)
from vigilake.operators.events import bad_events, with_event_time
from vigilake.operators.graph import earliest_arrivals, page_rank
from vigilake.operators.ordered import (
    get_block_boundaries,
    build_balanced_blocks,
    pair_consecutive_points,
)
from vigilake.operators.skew import Lookup, count_with_hot_keys
from vigilake.operators.windows import WINDOW, find_high_cardinality_windows, window_end
from vigilake.sources.scratch import materialize
from vigilake.topics import FIREWALL

HOST_PAIR_COLUMNS = ["source_ip", "destination_ip"]
DASHBOARD_DIMENSIONS = ("action", "threat_level", "protocol", "firewall_id")

# A dashboard task holds up to five entries per connection, so it needs far more memory than its shuffle size suggests.
_CONNECTIONS_PER_TASK = 200_000

_HOUR_PREFIX_LENGTH = len("YYYY-MM-DDTHH")


def _is_allowed() -> Column:
    return col("action") == "allowed"


def _non_negative_bytes() -> Column:
    """Return `bytes_transferred`, treating null and negative values as zero."""
    return greatest("bytes_transferred", lit(0))


def detect_port_scans(firewall: DataFrame, min_targets: int = 10) -> DataFrame:
    """Find sliding windows in which a source IP contacts at least `min_targets` distinct ports or hosts."""
    scans = find_high_cardinality_windows(
        with_event_time(firewall.filter(all_not_null("source_ip"))),
        "source_ip",
        varieties={"ports": "destination_port", "hosts": "destination_ip"},
        at_least=min_targets,
        amounts={"allowed_connections": one_if(_is_allowed())},
    )
    scan_kind = (
        when(col("hosts") < min_targets, "ports")
        .when(col("ports") < min_targets, "hosts")
        .otherwise("both")
    )
    return scans.select(
        "window_start",
        "window_end",
        "source_ip",
        "ports",
        "hosts",
        scan_kind.alias("scan_kind"),
        col("rows").alias("connections"),
        "allowed_connections",
    )


def detect_floods(firewall: DataFrame, min_sources: int = 20) -> DataFrame:
    """Find sliding windows in which a host is targeted by at least `min_sources` distinct source IPs."""
    floods = find_high_cardinality_windows(
        with_event_time(firewall.filter(all_not_null("destination_ip"))),
        "destination_ip",
        varieties={"sources": "source_ip"},
        at_least=min_sources,
        amounts={
            "blocked_connections": one_if(FIREWALL.is_bad),
            "total_bytes": _non_negative_bytes(),
        },
    )
    return floods.withColumnRenamed("rows", "connections")


def detect_beaconing(
    firewall: DataFrame, min_contacts: int = 10, min_regular_percent: int = 80
) -> DataFrame:
    """Find host pairs that connect at regular intervals, meaning gaps within 10% of the pair's median gap.

    The exact median is computed from a histogram of each pair's gaps. Gaps sum to at most the observed time span, so
    the number of distinct gaps grows only with the square root of that span, regardless of the number of contacts.
    """
    connections = firewall.filter(all_not_null(*HOST_PAIR_COLUMNS)).select(
        *HOST_PAIR_COLUMNS, "timestamp"
    )
    # Most pairs have too few connections to qualify, so filter them out before parsing or sorting timestamps.
    frequent_pairs = materialize(
        connections.groupBy(*HOST_PAIR_COLUMNS)
        .count()
        .filter(col("count") >= min_contacts)
        .select(*HOST_PAIR_COLUMNS)
    )
    candidates = Lookup(frequent_pairs, HOST_PAIR_COLUMNS).join(
        connections, "left_semi"
    )
    contacts = materialize(
        with_event_time(candidates).select(*HOST_PAIR_COLUMNS, "event_time").distinct()
    )
    gaps = pair_consecutive_points(
        contacts,
        HOST_PAIR_COLUMNS,
        "event_time",
        build_balanced_blocks(contacts, HOST_PAIR_COLUMNS, unix_micros("event_time")),
    )
    histogram = gaps.groupBy(
        *HOST_PAIR_COLUMNS, micros_between("earlier", "later").alias("gap")
    ).agg(
        F.count("*").alias("gaps"),
        F.min("earlier").alias("first_seen"),
        F.max("later").alias("last_seen"),
    )
    pair_window = Window.partitionBy(*HOST_PAIR_COLUMNS)
    gap = col("gap")
    period = col("period")
    reaches_median = 2 * F.sum("gaps").over(pair_window.orderBy(gap)) >= F.sum(
        "gaps"
    ).over(pair_window)
    with_upper_gap = histogram.withColumn("upper_gap", when(reaches_median, gap))
    with_period = with_upper_gap.withColumn(
        "period", F.min("upper_gap").over(pair_window)
    )
    pair_stats = with_period.groupBy(*HOST_PAIR_COLUMNS).agg(
        (F.sum("gaps") + 1).alias("contacts"),
        (F.min(period) / SECOND).alias("period_seconds"),
        sum_if(F.abs(gap - period) * 10 <= period, "gaps").alias("regular_gaps"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    is_periodic = (
        col("regular_gaps") * 100 >= (col("contacts") - 1) * min_regular_percent
    )
    return pair_stats.filter((col("contacts") >= min_contacts) & is_periodic)


def detect_outbound_surges(
    firewall: DataFrame, min_bytes: int = 1_000_000
) -> DataFrame:
    """Find days on which an internal host's outbound bytes exceed its total for the previous seven days."""
    is_outbound = (
        is_internal_ip("source_ip")
        & ~is_internal_ip("destination_ip")
        & (col("bytes_transferred") > 0)
    )
    transfers = (
        with_event_time(firewall.filter(_is_allowed() & is_outbound))
        .groupBy(*HOST_PAIR_COLUMNS, utc_date("event_time").alias("event_date"))
        .agg(F.sum("bytes_transferred").alias("sent_bytes"))
    )
    sent_bytes = col("sent_bytes")
    daily_totals = transfers.groupBy("source_ip", "event_date").agg(
        F.sum(sent_bytes).alias("sent_bytes"),
        F.min(struct(-sent_bytes, "destination_ip")).alias("top"),
    )
    previous_week_window = (
        Window.partitionBy("source_ip")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-7, -1)
    )
    with_previous_week = daily_totals.select(
        "source_ip",
        "event_date",
        sent_bytes,
        zero_if_null(F.sum(sent_bytes).over(previous_week_window)).alias(
            "previous_week_bytes"
        ),
        col("top.destination_ip").alias("top_destination"),
    )
    return with_previous_week.filter(
        (sent_bytes >= min_bytes) & (sent_bytes > col("previous_week_bytes"))
    )


def hourly_dashboard(firewall: DataFrame) -> DataFrame:
    """Aggregate hourly traffic overall (dimension 'all') and by each of `DASHBOARD_DIMENSIONS`.

    Connections are repartitioned once by hour and source IP before being exploded by dimension, so the exact
    distinct IP count does not shuffle every connection five times. Rows are counted first so that the partition
    count scales with the input and per-task memory stays bounded, regardless of the number of rows per file.

    That count also detects hot keys: (hour, source IP) pairs that would fill over half a partition. These are salted
    with the input partition ID. Detection is an estimate based on the unparsed hour prefix; it affects only
    partitioning, never the results.
    """
    hour_ip_key = concat_ws(
        "", rpad("timestamp", _HOUR_PREFIX_LENGTH, " "), "source_ip"
    )
    row_count, top_key_counts = count_with_hot_keys(firewall, hour_ip_key)
    num_partitions = max(
        firewall.sparkSession.sparkContext.defaultParallelism,
        row_count // _CONNECTIONS_PER_TASK + 1,
    )
    hot_keys = [
        key
        for key, count in top_key_counts.items()
        if count > row_count / num_partitions / 2
    ]
    hot_ips = {key[_HOUR_PREFIX_LENGTH:] for key in hot_keys}
    # Without hot keys the `reader` salt is always null, and grouping by it would trigger an extra shuffle.
    keys = (
        ["hour_start", "source_ip", "reader"]
        if hot_keys
        else ["hour_start", "source_ip"]
    )

    labels = {"all": lit(None).cast("string")} | {
        name: col(name) for name in DASHBOARD_DIMENSIONS
    }
    metrics = {
        "connections": lit(1),
        "blocked_connections": one_if(FIREWALL.is_bad),
        "total_bytes": _non_negative_bytes(),
    }
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    # Only hot IPs can span multiple partitions within an hour, so only they need a distinct count.
    source_count = F.count("source_ip") - F.count("flooder") + count_distinct("flooder")
    return (
        with_event_time(firewall)
        .withColumn("hour_start", floor_time("event_time", HOUR))
        .withColumn("reader", when(hour_ip_key.isin(hot_keys), spark_partition_id()))
        .select(*keys, *DASHBOARD_DIMENSIONS, "bytes_transferred")
        .repartition(num_partitions, *keys)
        .withColumns(metrics)
        .select("*", posexplode(array(*labels.values())).alias("dimension", "label"))
        .groupBy(*keys, "dimension", "label")
        .agg(*sum_exprs)
        .withColumn("flooder", when(col("source_ip").isin(hot_ips), col("source_ip")))
        .groupBy("hour_start", "dimension", "label")
        .agg(*sum_exprs, source_count.alias("sources"))
        .withColumn("dimension", lit(list(labels))[col("dimension")])
    )


def blocked_by_protocol(firewall: DataFrame) -> DataFrame:
    """Aggregate blocked connections and bytes per source IP and protocol in five-minute tumbling windows."""
    blocked_events = bad_events(firewall, FIREWALL).withColumn(
        "window_start", floor_time("event_time", WINDOW)
    )
    return blocked_events.groupBy(
        "window_start", window_end(), "source_ip", "protocol"
    ).agg(
        F.count("*").alias("blocked_connections"),
        F.sum(_non_negative_bytes()).alias("blocked_bytes"),
    )


def find_permissive_rules(firewall: DataFrame) -> DataFrame:
    """Find rules that allowed traffic classified as blocked or suspicious, with its highest threat level."""
    threat_levels = lit(list(DOMAINS[FIREWALL]["threat_level"]))
    is_flagged = col("traffic_class").isin("blocked", "suspicious")
    max_threat_rank = F.max(
        when(is_flagged, array_position(threat_levels, col("threat_level")))
    )
    by_rule = firewall.filter(_is_allowed()).groupBy("firewall_id", "rule_name")
    rule_stats = by_rule.agg(
        F.count("*").alias("allowed_connections"),
        count_if(is_flagged).alias("leaks"),
        (count_if(is_flagged) / F.count("*")).alias("leak_share"),
        count_distinct(when(is_flagged, col("source_ip"))).alias("leak_sources"),
        get(threat_levels, max_threat_rank.cast("int") - 1).alias("worst_level"),
    )
    return rule_stats.filter(col("leaks") > 0)


def detect_newly_opened_ports(firewall: DataFrame, min_blocks: int = 3) -> DataFrame:
    """Find internal ports that blocked at least `min_blocks` external connections before first allowing one.

    A previously closed port that starts allowing traffic suggests a rule change or a bypass.
    """
    service_keys = ["destination_ip", "destination_port"]
    inbound = firewall.filter(
        is_internal_ip("destination_ip")
        & ~is_internal_ip("source_ip")
        & all_not_null("destination_port")
    )
    allowed_by_service = with_event_time(inbound.filter(_is_allowed())).groupBy(
        *service_keys
    )
    open_ports = materialize(
        allowed_by_service.agg(
            F.min("event_time").alias("opened_at"),
            F.count("*").alias("allowed_connections"),
            count_distinct("source_ip").alias("allowed_sources"),
        )
    )
    blocked_events = bad_events(inbound, FIREWALL).select(*service_keys, "event_time")
    blocked_before_open = Lookup(open_ports, service_keys).join(
        blocked_events, condition=col("event_time") < col("opened_at")
    )
    port_stats = blocked_before_open.groupBy(*open_ports.columns).agg(
        F.count("*").alias("blocked_before"), F.min("event_time").alias("shut_since")
    )
    return port_stats.filter(col("blocked_before") >= min_blocks)


def blocked_subnets(
    firewall: DataFrame, prefix_lengths: tuple[int, ...] = (8, 16, 24)
) -> DataFrame:
    """Aggregate blocked traffic per IPv4 subnet, along with the allowed traffic a subnet ban would affect."""
    source_counts = (
        firewall.filter(FIREWALL.is_bad | _is_allowed())
        .groupBy("source_ip")
        .agg(
            count_if(FIREWALL.is_bad).alias("blocked"),
            count_if(_is_allowed()).alias("allowed"),
        )
        .withColumn("address", evaluate_once(ipv4_to_long(col("source_ip"))))
        .filter(col("address").isNotNull())
        .withColumn("prefix_length", explode(lit(list(prefix_lengths))))
    )
    prefix_length = col("prefix_length")
    subnet_stats = source_counts.groupBy(
        network_base(col("address"), prefix_length).alias("network"), prefix_length
    ).agg(
        F.sum("blocked").alias("blocked_connections"),
        count_if(col("blocked") > 0).alias("blocked_sources"),
        F.sum("allowed").alias("allowed_connections"),
    )
    cidr = concat_ws("/", long_to_ipv4(col("network")), prefix_length.cast("string"))
    return subnet_stats.filter(col("blocked_connections") > 0).withColumn(
        "network", cidr
    )


def heavy_hitters(firewall: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find source IPs that account for at least 1/`share_denominator` of blocked connections. Counts are exact."""
    blocked_events = firewall.filter(FIREWALL.is_bad & all_not_null("source_ip"))
    counts = blocked_events.groupBy("source_ip").agg(
        F.count("*").alias("estimated_blocks")
    )
    with_total = counts.withColumn(
        "total_blocks", counts.agg(F.sum("estimated_blocks")).scalar()
    )
    return with_total.filter(
        col("estimated_blocks") * share_denominator >= col("total_blocks")
    )


def detect_logging_gaps(firewall: DataFrame, threshold_minutes: int = 30) -> DataFrame:
    """Find gaps longer than `threshold_minutes` in each firewall's logs, marked `ongoing` if logging has not resumed."""
    events = with_event_time(firewall.filter(all_not_null("firewall_id")))
    threshold_micros = threshold_minutes * MINUTE
    # A gap longer than the threshold cannot fit in a block of that length, so only block boundaries need checking.
    boundaries = get_block_boundaries(
        events,
        ["firewall_id"],
        "event_time",
        floor_time("event_time", threshold_micros),
    )
    boundaries = materialize(
        boundaries.filter(
            col("later").isNull()
            | (micros_between("earlier", "later") > threshold_micros)
        )
    )
    gaps = boundaries.select(
        "firewall_id",
        col("earlier").alias("silent_from"),
        coalesce("later", boundaries.agg(F.max("earlier")).scalar()).alias(
            "silent_until"
        ),
        col("later").isNull().alias("ongoing"),
    )
    return gaps.filter(micros_between("silent_from", "silent_until") > threshold_micros)


def detect_lateral_movement(firewall: DataFrame) -> DataFrame:
    """Find internal hosts reachable by a time-ordered path from an allowed external connection rated critical."""
    inbound = firewall.filter(_is_allowed() & is_internal_ip("destination_ip"))
    entry_points = with_event_time(
        inbound.filter(
            ~is_internal_ip("source_ip") & (col("threat_level") == "critical")
        )
    )
    internal_edges = with_event_time(inbound.filter(is_internal_ip("source_ip")))
    reachable_hosts = earliest_arrivals(
        entry_points.select("destination_ip", "event_time"),
        internal_edges.select(*HOST_PAIR_COLUMNS, "event_time"),
    )
    return reachable_hosts.toDF("host", "reached_at", "min_hops")


def host_pagerank(firewall: DataFrame) -> DataFrame:
    """Compute the PageRank of each host in the graph of allowed connections, excluding self-loops."""
    connections = firewall.filter(
        _is_allowed() & (col("source_ip") != col("destination_ip"))
    )
    return page_rank(connections.select(*HOST_PAIR_COLUMNS)).withColumnRenamed(
        "node", "host"
    )
