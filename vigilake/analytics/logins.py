"""Detections on SSH logins."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    struct,
    substr,
    timestamp_micros,
    unix_micros,
    when,
)

from vigilake.functions.columns import all_not_null
from vigilake.functions.time import DAY, HOUR, MINUTE, floor_time, micros_between
from vigilake.operators.events import bad_events, with_event_time
from vigilake.operators.gold import to_gold
from vigilake.operators.graph import connected_components
from vigilake.operators.lookback import Lookback
from vigilake.operators.ordered import (
    get_block_boundaries,
    build_balanced_blocks,
    sessionize_intervals,
    with_preceding_aggregates,
)
from vigilake.operators.similarity import find_similar_sets
from vigilake.operators.skew import Lookup, with_group_totals
from vigilake.operators.windows import event_minute, explode_minutes
from vigilake.sources.scratch import materialize
from vigilake.topics import AUTH

_STANDARD_MESSAGE_PATTERN = r"(?s)^SSH login (failed|success) for user (.*)\z"


def _is_success() -> Column:
    return col("status") == "success"


def _hourly_attempts(auth: DataFrame) -> DataFrame:
    """Count `failures` and flag whether any login `succeeded`, per hour, source IP and username."""
    attempts = with_event_time(
        auth.filter(
            all_not_null("source_ip", "username") & (AUTH.is_bad | _is_success())
        )
    )
    return attempts.groupBy(
        floor_time("event_time", HOUR).alias("hour_start"), "source_ip", "username"
    ).agg(
        count_if(AUTH.is_bad).alias("failures"),
        bool_or(_is_success()).alias("succeeded"),
    )


def _failed_login_pairs(auth: DataFrame) -> DataFrame:
    return auth.filter(AUTH.is_bad & all_not_null("source_ip", "username")).select(
        "source_ip", "username"
    )


def brute_force_incidents(auth: DataFrame, min_failures: int = 10) -> DataFrame:
    """Merge each IP's overlapping or adjacent windows with at least `min_failures` failures into incidents."""
    attempts = auth.filter(all_not_null("source_ip"))
    flagged_windows = to_gold(attempts, AUTH).filter(
        col(AUTH.count_column) >= min_failures
    )
    sessions = sessionize_intervals(
        flagged_windows, ["source_ip"], "window_start", "window_end"
    ).groupBy("source_ip", "run")
    incidents = materialize(
        sessions.agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            F.max(AUTH.count_column).alias("peak_attempts"),
        ).drop("run")
    )
    # Bucketing by minute turns the range join into an equi-join and spreads a long attack across join keys.
    incident_lookup = Lookup(
        incidents.select("*", explode_minutes("incident_start", "incident_end")),
        ["source_ip", "minute"],
    )
    return (
        incident_lookup.join(
            bad_events(attempts, AUTH).select("source_ip", event_minute(), "username")
        )
        .groupBy(*incidents.columns)
        .agg(
            count("*").alias("failed_attempts"),
            count_distinct("username").alias("usernames"),
        )
    )


def detect_successes_after_failures(
    auth: DataFrame, min_failures: int = 5, lookback_minutes: int = 10
) -> DataFrame:
    """Find likely compromises: logins with at least `min_failures` failures from the same IP in the lookback window."""
    lookback = Lookback(lookback_minutes * MINUTE, with_own_instant=False)
    login_keys = ["source_ip", "username"]
    attempts = with_event_time(auth.filter(all_not_null("source_ip"))).select(
        *login_keys, "status", unix_micros("event_time").alias("at")
    )
    logins = materialize(attempts.filter(_is_success()).drop("status").distinct())
    nearby_failures = lookback.near(attempts.filter(AUTH.is_bad), logins, ["source_ip"])
    failures = materialize(
        nearby_failures.groupBy(*logins.columns).agg(count("*").alias("weight"))
    )
    by_source = lookback.with_total_and_earliest(
        logins, failures, ["source_ip"]
    ).withColumnRenamed("total", "failures")
    suspicious_logins = materialize(by_source.filter(col("failures") >= min_failures))
    return lookback.with_total_and_latest(
        suspicious_logins, failures.filter(all_not_null("username")), login_keys
    ).select(
        *login_keys,
        timestamp_micros("at").alias("login_time"),
        "failures",
        col("total").alias("same_user_failures"),
        timestamp_micros("earliest").alias("first_failure"),
    )


def detect_password_spraying(auth: DataFrame, min_usernames: int = 10) -> DataFrame:
    """Find source IPs with failed logins for at least `min_usernames` distinct accounts within a clock hour."""
    by_hour_and_source = _hourly_attempts(auth).groupBy("hour_start", "source_ip")
    hourly_stats = by_hour_and_source.agg(
        count_if(col("failures") > 0).alias("usernames"),
        F.sum("failures").alias("failed_attempts"),
        F.max("failures").alias("max_per_username"),
        count_if("succeeded").alias("opened_accounts"),
    )
    return hourly_stats.filter(col("usernames") >= min_usernames)


def detect_distributed_attacks(auth: DataFrame, min_sources: int = 5) -> DataFrame:
    """Find accounts with failed logins from at least `min_sources` IPs within a clock hour.

    A source is unfamiliar if it had never logged in to the account before that hour.
    """
    hour = col("hour_start")
    first_login = F.min(when(col("succeeded"), hour)).over(
        Window.partitionBy("username", "source_ip")
    )
    attempts = _hourly_attempts(auth).withColumn(
        "is_unfamiliar", coalesce(first_login >= hour, lit(True))
    )
    by_hour_and_user = attempts.filter(col("failures") > 0).groupBy(hour, "username")
    hourly_stats = by_hour_and_user.agg(
        count("*").alias("sources"),
        F.sum("failures").alias("failed_attempts"),
        count_if("is_unfamiliar").alias("unfamiliar_sources"),
    )
    return hourly_stats.filter(col("sources") >= min_sources)


def new_source_logins(auth: DataFrame) -> DataFrame:
    """Return each account's first login from each IP, with the time and IP of its previous login.

    Logins with no earlier login on the account are excluded.
    """
    logins = with_event_time(
        auth.filter(_is_success() & all_not_null("username", "source_ip"))
    )
    distinct_logins = materialize(
        logins.select(
            "username", "source_ip", unix_micros("event_time").alias("at")
        ).distinct()
    )
    first_logins = distinct_logins.groupBy("username", "source_ip").agg(
        F.min("at").alias("at"), lit(1).alias("debut")
    )
    # The minimum of this key is the latest login, with ties broken by the smallest source IP.
    recency_key = struct((-col("at")).alias("negated_time"), "source_ip")
    timeline = with_preceding_aggregates(
        first_logins.unionByName(
            distinct_logins.select("username", "at", recency_key.alias("visit")),
            allowMissingColumns=True,
        ),
        ["username"],
        block=build_balanced_blocks(distinct_logins, ["username"], col("at")),
        order="at",
        totals={"known_sources": (F.sum, "debut"), "previous": (F.min, "visit")},
    )
    return timeline.filter(all_not_null("debut", "previous")).select(
        "username",
        "source_ip",
        timestamp_micros("at").alias("first_login"),
        "known_sources",
        timestamp_micros(-col("previous.negated_time")).alias("previous_login"),
        col("previous.source_ip").alias("previous_ip"),
    )


def detect_dormant_account_logins(auth: DataFrame, inactive_days: int = 3) -> DataFrame:
    """Find logins that follow a gap of more than `inactive_days` on the account, with the last login before the gap.

    Timestamp ties are broken by source IP: the smallest counts as the first login and the largest as the last.
    """
    logins = with_event_time(
        auth.filter(_is_success() & all_not_null("username", "source_ip"))
    )
    login_events = logins.withColumn("login", struct("event_time", "source_ip"))
    # A qualifying gap is longer than one block, so only block boundaries need to be checked.
    boundaries = get_block_boundaries(
        login_events,
        ["username"],
        "login",
        floor_time("event_time", inactive_days * DAY),
    )
    return boundaries.filter(
        micros_between("earlier.event_time", "later.event_time") > inactive_days * DAY
    ).select(
        "username",
        col("later.event_time").alias("login_time"),
        "later.source_ip",
        col("earlier.event_time").alias("previous_login"),
        col("earlier.source_ip").alias("previous_ip"),
    )


def find_message_mismatches(auth: DataFrame) -> DataFrame:
    """Find rows whose standard-format message disagrees with their `status` or `username` column."""
    parsed = auth.filter(col("message").rlike(_STANDARD_MESSAGE_PATTERN)).select(
        "kafka_timestamp",
        "source_ip",
        "username",
        "status",
        regexp_extract("message", _STANDARD_MESSAGE_PATTERN, 2).alias("message_user"),
        regexp_extract("message", _STANDARD_MESSAGE_PATTERN, 1).alias("message_status"),
    )
    return parsed.filter(
        "NOT (message_user <=> username AND message_status <=> status)"
    )


def detect_attack_campaigns(auth: DataFrame, min_failures: int = 3) -> DataFrame:
    """Cluster source IPs into campaigns using connected components.

    An edge links an IP to each account on which it has at least `min_failures` failed logins.
    """
    # Prefixes prevent IP and username collisions, and ensure that a component's minimum node is an IP.
    source_prefix, account_prefix = "a", "u"
    edges = (
        _failed_login_pairs(auth)
        .groupBy("source_ip", "username")
        .count()
        .filter(col("count") >= min_failures)
    )
    nodes = connected_components(
        edges.select(
            concat(lit(source_prefix), "source_ip"),
            concat(lit(account_prefix), "username"),
        )
    )
    is_source = col("node").startswith(source_prefix)
    size_aggs = [
        count_if(is_source).alias("campaign_sources"),
        count_if(~is_source).alias("campaign_usernames"),
    ]
    return (
        with_group_totals(nodes, ["component"], ["node"], *size_aggs)
        .filter(is_source)
        .select(
            substr("node", lit(2)).alias("source_ip"),
            substr("component", lit(2)).alias("campaign"),
            "campaign_sources",
            "campaign_usernames",
        )
    )


def find_similar_wordlists(
    auth: DataFrame, min_similarity: Fraction = Fraction(3, 5), min_usernames: int = 10
) -> DataFrame:
    """Find all IP pairs whose sets of failed usernames have a Jaccard similarity of at least `min_similarity`."""
    pairs = find_similar_sets(_failed_login_pairs(auth), min_similarity, min_usernames)
    return pairs.toDF("source_a", "source_b", "shared_names", "similarity")
