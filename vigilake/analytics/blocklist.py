"""Build a minimal CIDR blocklist that covers every offender and no benign IP."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    last,
    length,
    lit,
    when,
)

from vigilake.functions.columns import all_not_null, evaluate_once
from vigilake.functions.network import (
    ipv4_to_long,
    long_to_ipv4,
    is_internal_ip,
    network_base,
)
from vigilake.operators.events import SilverTables
from vigilake.operators.frames import union_all

MIN_PREFIX_LENGTH = 24


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the prefix length of the smallest network containing both addresses."""
    return when(left == right, 32).otherwise(32 - length(F.bin(left.bitwiseXOR(right))))


def _external_ip_event_counts(silver: SilverTables) -> DataFrame:
    """Count `bad` and `good` events across all topics for each external IPv4 `address`, encoded as a long."""
    events = union_all(
        df.select(topic.address, topic.is_bad, topic.is_good).toDF("ip", "bad", "good")
        for topic, df in silver.items()
    )
    by_external_ip = events.filter(~is_internal_ip("ip")).groupBy("ip")
    counts = by_external_ip.agg(
        count_if("bad").alias("bad"), count_if("good").alias("good")
    )
    return counts.withColumn("address", evaluate_once(ipv4_to_long(col("ip")))).filter(
        all_not_null("address")
    )


def build_blocklist(silver: SilverTables, min_bad_events: int = 10) -> DataFrame:
    """Return the fewest CIDR blocks, each as narrow as possible, with offender counts and totals for all covered IPs.

    An offender has at least `min_bad_events` bad events and more bad events than good. A benign IP has at least one
    good event and no more bad events than good. The nearest benign IPs on either side of an address determine the
    widest network around it that can be blocked; offenders in the same such network are merged into one entry.
    Each group is bounded by the 256 addresses of a /24, the widest network allowed.
    """
    address = col("address")
    bad_count = col("bad")
    good_count = col("good")
    offender_ip = when(
        (bad_count >= min_bad_events) & (bad_count > good_count), address
    )
    benign_ip = when((good_count > 0) & (good_count >= bad_count), address)
    ip_counts = _external_ip_event_counts(silver).withColumn(
        "widest", network_base(address, lit(MIN_PREFIX_LENGTH))
    )

    nearest_benign_ips = (
        last(benign_ip, ignorenulls=True).over(
            Window.partitionBy("widest").orderBy(sort_order)
        )
        for sort_order in (address.asc(), address.desc())
    )
    min_safe_prefix = greatest(
        lit(MIN_PREFIX_LENGTH),
        *[_common_prefix_length(address, ip) + 1 for ip in nearest_benign_ips]
    )
    candidates = ip_counts.withColumn("clear", min_safe_prefix).filter(
        benign_ip.isNull()
    )

    subnet_window = Window.partitionBy("widest", network_base(address, col("clear")))
    with_bounds = candidates.withColumns(
        {
            "low": F.min(offender_ip).over(subnet_window),
            "high": F.max(offender_ip).over(subnet_window),
        }
    )
    prefix_length = col("prefix_length")
    with_prefix = with_bounds.withColumn(
        "prefix_length", _common_prefix_length(col("low"), col("high"))
    )
    covered_ips = with_prefix.filter(
        network_base(address, prefix_length) == network_base(col("low"), prefix_length)
    )
    entries = covered_ips.groupBy("widest", "low", "prefix_length").agg(
        count(offender_ip).alias("offenders"),
        F.sum(bad_count).alias("bad_events"),
        F.sum(good_count).alias("good_events"),
    )
    cidr = concat_ws(
        "/",
        long_to_ipv4(network_base(col("low"), prefix_length)),
        prefix_length.cast("string"),
    )
    return entries.select(
        cidr.alias("network"), prefix_length, "offenders", "bad_events", "good_events"
    )
