"""Cross-topic analytics on IP addresses and bad events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    xxhash64,
)

from vigilake.analytics.logins import detect_successes_after_failures
from vigilake.functions.columns import all_not_null, one_if, zero_if_null, sum_if
from vigilake.functions.time import DAY, HOUR, floor_time, micros_between, utc_date
from vigilake.operators.events import (
    SilverTables,
    union_bad_events,
    bad_events,
    with_event_time,
)
from vigilake.operators.frames import union_all
from vigilake.operators.gold import to_gold
from vigilake.operators.skew import Lookup
from vigilake.operators.windows import sliding_sums
from vigilake.sources.scratch import materialize
from vigilake.topics import API, AUTH, FIREWALL, Topic

CANDIDATE_BAN_THRESHOLDS = (1, 3, 10, 30, 100, 300)
CANDIDATE_ALERT_THRESHOLDS = (1, 2, 3, 5, 10, 20, 50, 100)

# Maps each unified column to its source column per topic, or None if the topic has no equivalent.
_COMMON_COLUMNS = {
    AUTH: {"username": "username", "target": None},
    FIREWALL: {"username": None, "target": "destination_ip"},
    API: {"username": "username", "target": "endpoint"},
}

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_HLL_PRECISION_BITS = 14


def union_topic_events(silver: SilverTables) -> DataFrame:
    """Union all topics into a common schema, keeping only rows with an event time."""
    return union_all(
        with_event_time(df).select(
            lit(topic.name).alias("topic"),
            "event_time",
            col(topic.address).alias("ip"),
            *[
                (col(source) if source else lit(None)).cast("string").alias(name)
                for name, source in _COMMON_COLUMNS[topic].items()
            ],
            col(topic.outcome).cast("string").alias("outcome"),
            coalesce(topic.is_bad, lit(False)).alias("is_bad"),
        )
        for topic, df in silver.items()
    )


def _dated_bad_events(silver: SilverTables) -> DataFrame:
    return (
        union_bad_events(silver)
        .filter(all_not_null("ip"))
        .withColumn("event_date", utc_date("event_time"))
    )


def correlated_windows(silver: SilverTables) -> DataFrame:
    """Return the sliding windows in which an IP has bad events in at least two topics."""
    count_exprs = {
        topic.count_column: one_if(col("topic") == topic.name) for topic in silver
    }
    topic_count = sum(one_if(col(name) > 0) for name in count_exprs)
    return (
        sliding_sums(_dated_bad_events(silver), ["ip"], count_exprs)
        .withColumn("topics", topic_count)
        .filter(col("topics") >= 2)
    )


def intrusion_chains(silver: SilverTables) -> DataFrame:
    """Find IPs with a firewall block, then a failed login, then a successful login, over any time span.

    Each step is the earliest matching event strictly after the previous step. `accounts` counts the distinct
    accounts logged into after the failure.
    """

    def join_next_step(
        chains: DataFrame, previous_time_col: str, events: DataFrame
    ) -> GroupedData:
        chain_lookup = Lookup(materialize(chains), ["source_ip"])
        return chain_lookup.join(
            events, condition=col("event_time") > col(previous_time_col)
        ).groupBy(*chains.columns)

    auth, firewall = (
        silver[topic].filter(all_not_null("source_ip")) for topic in (AUTH, FIREWALL)
    )
    min_event_time = F.min("event_time")
    first_blocks = (
        bad_events(firewall, FIREWALL)
        .groupBy("source_ip")
        .agg(min_event_time.alias("first_blocked"))
    )
    first_failures = join_next_step(
        first_blocks, "first_blocked", bad_events(auth, AUTH)
    ).agg(min_event_time.alias("first_failure"))
    logins = join_next_step(
        first_failures,
        "first_failure",
        with_event_time(auth.filter(col("status") == "success")),
    )
    return logins.agg(
        min_event_time.alias("first_login"),
        count_distinct("username").alias("accounts"),
    )


def post_compromise_api_usage(auth: DataFrame, api: DataFrame) -> DataFrame:
    """Summarize each account's successful API requests after its first suspected compromise.

    A client is new if it had no successful request for the account up to that time.
    """
    compromises = (
        detect_successes_after_failures(auth)
        .filter(all_not_null("username"))
        .groupBy("username")
    )
    account_lookup = Lookup(
        materialize(compromises.agg(F.min("login_time").alias("broken_into_at"))),
        ["username"],
    )
    successful_requests = with_event_time(
        api.filter(
            all_not_null("username", "client_ip") & col("status").between(200, 299)
        )
    )
    is_post_compromise = col("event_time") > col("broken_into_at")
    client_stats = (
        account_lookup.join(
            successful_requests.select("username", "client_ip", "event_time")
        )
        .groupBy("username", "broken_into_at", "client_ip")
        .agg(
            count_if(is_post_compromise).alias("requests"),
            bool_and(is_post_compromise).alias("is_new"),
            F.max("event_time").alias("last_request"),
        )
    )
    active_clients = client_stats.filter(col("requests") > 0).groupBy(
        "username", "broken_into_at"
    )
    return active_clients.agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("clients"),
        count_if("is_new").alias("new_clients"),
        sum_if(col("is_new"), "requests").alias("new_client_requests"),
        F.max("last_request").alias("last_request"),
    )


def alert_volumes(
    silver: DataFrame,
    topic: Topic,
    thresholds: Sequence[int] = CANDIDATE_ALERT_THRESHOLDS,
) -> DataFrame:
    """Count the Gold `windows` that reach each candidate threshold, and their distinct `addresses`, per date.

    Gold applies no threshold itself. These are the alert counts a dashboard would produce with one, either per
    window or deduplicated by IP and date. Thresholds that are not reached on a date produce no row.
    """
    count = col(topic.count_column)
    window_date = utc_date("window_start").alias("window_date")
    threshold_counts = [
        struct(
            lit(threshold).alias("min_count"),
            count_if(count >= threshold).alias("windows"),
        )
        for threshold in thresholds
    ]
    by_date_and_ip = to_gold(silver.filter(all_not_null(topic.address)), topic).groupBy(
        window_date, topic.address
    )
    return (
        by_date_and_ip.agg(array(*threshold_counts).alias("tallies"))
        .select("window_date", inline("tallies"))
        .filter(col("windows") > 0)
        .groupBy(lit(topic.name).alias("topic"), "window_date", "min_count")
        .agg(F.sum("windows").alias("windows"), F.count("*").alias("addresses"))
    )


def repeat_offender_rates(silver: SilverTables) -> DataFrame:
    """Compute day-N retention of offending IPs, with cohorts defined by topic and date of first bad event.

    The day at which the share levels off indicates how long to retain a ban or threat list entry.
    """
    active_days = (
        _dated_bad_events(silver).select("topic", "ip", "event_date").distinct()
    )
    with_first_date = active_days.withColumn(
        "first_date", F.min("event_date").over(Window.partitionBy("topic", "ip"))
    )
    by_cohort_day = with_first_date.groupBy(
        "topic", "first_date", datediff("event_date", "first_date").alias("days_later")
    )
    # Every IP in a cohort is active on its first date, so the maximum count is the cohort size.
    cohort_size = F.max("addresses").over(Window.partitionBy("topic", "first_date"))
    return by_cohort_day.agg(F.count("*").alias("addresses")).withColumn(
        "share", col("addresses") / cohort_size
    )


def evaluate_ban_thresholds(
    silver: SilverTables, thresholds: Sequence[int] = CANDIDATE_BAN_THRESHOLDS
) -> DataFrame:
    """Backtest banning an IP for the next day once its daily bad event count reaches each candidate threshold.

    Bans are computed from the recorded traffic, so attempts during a ban can renew it.
    """
    events = union_topic_events(silver).filter(all_not_null("ip"))
    daily_counts = events.groupBy(
        "ip", unix_date(utc_date("event_time")).alias("day")
    ).agg(count_if("is_bad").alias("bad"), count_if(~col("is_bad")).alias("other"))
    previous_day_window = Window.partitionBy("ip").orderBy("day").rangeBetween(-1, -1)

    def build_ban_metrics(threshold: int) -> Column:
        is_banned = col("bad_before") >= threshold
        return struct(
            lit(threshold).alias("min_bad_events"),
            count_if(col("bad") >= threshold).alias("bans"),
            sum_if(is_banned, "bad").alias("bad_events_stopped"),
            sum_if(is_banned, "other").alias("other_events_stopped"),
            try_divide(sum_if(is_banned, "bad"), F.sum("bad")).alias(
                "bad_share_stopped"
            ),
        )

    with_previous_day = daily_counts.withColumn(
        "bad_before", F.sum("bad").over(previous_day_window)
    )
    return with_previous_day.agg(
        array(*map(build_ban_metrics, thresholds)).alias("costs")
    ).select(inline("costs"))


def top_offenders(silver: SilverTables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` IPs by bad event count per topic and date, with their share and previous-day count."""
    group_keys = ["topic", "event_date"]
    count = col("bad_events")
    # Filter null join keys up front so that both uses of `counts` share one scan and shuffle.
    counts = (
        _dated_bad_events(silver)
        .filter(all_not_null(*group_keys))
        .groupBy(*group_keys, "ip")
        .agg(F.count("*").alias("bad_events"))
    )
    totals = counts.groupBy(*group_keys).agg(F.sum(count).alias("total"))
    previous_day_window = (
        Window.partitionBy("topic", "ip")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    # Spark pushes the limit on `position` down to each task, so few rows reach a date's final ranking.
    top_ips = (
        counts.withColumn(
            "previous_day_events", zero_if_null(F.sum(count).over(previous_day_window))
        )
        .withColumn(
            "position",
            row_number().over(
                Window.partitionBy(*group_keys).orderBy(count.desc(), "ip")
            ),
        )
        .filter(col("position") <= top_n)
    )
    share = (count / col("total")).alias("share")
    return top_ips.join(totals, group_keys).select(
        *group_keys, "position", "ip", count, share, "previous_day_events"
    )


def detect_spikes(
    silver: SilverTables, factor: int = 3, min_events: int = 10
) -> DataFrame:
    """Flag spikes in hourly bad event counts against the mean of the preceding 24 clock hours.

    Each topic's first 24 hours are excluded.
    """
    hourly_counts = (
        union_bad_events(silver)
        .groupBy("topic", floor_time("event_time", HOUR).alias("hour_start"))
        .count()
    )
    topic_window = Window.partitionBy("topic").orderBy(unix_micros("hour_start"))
    count = col("count")
    previous_24h_count = zero_if_null(
        F.sum("count").over(topic_window.rangeBetween(-DAY, -1))
    )
    with_baseline = hourly_counts.select(
        "topic",
        "hour_start",
        count.alias("bad_events"),
        (previous_24h_count / 24).alias("baseline"),
        ((count >= min_events) & (count * 24 > previous_24h_count * factor)).alias(
            "is_spike"
        ),
        micros_between(F.min("hour_start").over(topic_window), "hour_start").alias(
            "history"
        ),
    )
    return with_baseline.filter(col("history") >= DAY).drop("history")


def estimate_distinct_attackers(silver: SilverTables) -> DataFrame:
    """Estimate distinct offending IPs per date and trailing week, by topic and overall (topic 'all').

    Events are aggregated into one HyperLogLog sketch per topic and date; all rollups are unions of those sketches.
    """
    # Hash the IPs first because sketches ignore empty strings.
    topic_sketches = (
        _dated_bad_events(silver)
        .groupBy("topic", "event_date")
        .agg(
            F.count("*").alias("bad_events"),
            hll_sketch_agg(xxhash64("ip"), _HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    daily_sketches = (
        topic_sketches.withColumn("topic", explode(array("topic", lit("all"))))
        .groupBy("topic", "event_date")
        .agg(
            F.sum("bad_events").alias("bad_events"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    trailing_week_window = (
        Window.partitionBy("topic").orderBy(unix_date("event_date")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "topic",
        "event_date",
        "bad_events",
        hll_sketch_estimate("sketch").alias("day_attackers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_week_window)).alias(
            "week_attackers"
        ),
    )
