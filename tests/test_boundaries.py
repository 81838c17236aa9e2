"""Boundary tests with manually computed results at, just inside and just outside each limit. All events are synthetic."""

from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from tests.builders import at, make_event, make_failed_login, make_df
from tests.comparison import assert_same_rows
from vigilake import schemas
from vigilake.analytics import (
    cross_topic,
    firewall,
    gateway,
    lateness,
    logins,
    quality,
    storage,
    threat_intel,
)
from vigilake.operators.gold import to_gold
from vigilake.topics import API, AUTH, FIREWALL, Topic

OUTSIDE, INSIDE = "192.0.2.1", "10.0.0.1"


@pytest.fixture
def silver(spark) -> Callable[[Topic, list[dict]], DataFrame]:
    return lambda topic, events: make_df(spark, events, topic.silver_schema)


def day(offset: int) -> date:
    return at(days=offset).date()


def make_login(
    event_time: datetime, source_ip: str = OUTSIDE, username: str = "root"
) -> dict:
    return make_event(
        event_time, source_ip=source_ip, username=username, status="success"
    )


def make_connection(
    event_time: datetime, action: str, source_ip: str = OUTSIDE, port: int = 22
) -> dict:
    return make_event(
        event_time,
        action=action,
        source_ip=source_ip,
        destination_ip=INSIDE,
        destination_port=port,
    )


def test_window_includes_start_and_excludes_end(silver):
    auth_df = silver(
        AUTH, [make_failed_login(at()), make_failed_login(at(5)), make_login(at())]
    )
    counts_df = to_gold(auth_df, AUTH).select("window_start", "failed_attempts")
    assert_same_rows(counts_df, [(at(minute), 1) for minute in range(-4, 6)])


def test_outage_requires_five_errors_and_25_percent_error_rate(silver):
    def make_requests(
        endpoint: str, minute: int, errors: int, non_errors: int = 0
    ) -> list[dict]:
        return [
            make_event(at(minute), endpoint=endpoint, status=status)
            for status in [500] * errors + [499] * non_errors
        ]

    requests = (
        make_requests("/quarter", 0, 5, 15)
        + make_requests("/diluted", 0, 5, 16)
        + make_requests("/few", 0, 4)
    )
    requests += (
        make_requests("/twice", 0, 5)
        + make_requests("/twice", 9, 6, 6)
        + make_requests("/twice", 19, 5)
    )
    expected = [
        ("/quarter", at(-4), at(5), 5, 0.25),
        ("/twice", at(-4), at(14), 6, 1.0),
    ]
    assert_same_rows(
        gateway.detect_outages(silver(API, requests)),
        [*expected, ("/twice", at(15), at(24), 5, 1.0)],
    )


def test_request_id_reuse_ignores_redeliveries_and_placeholder_ids(silver):
    id_usages = [
        ("shared", 0, "a"),
        ("shared", 0, "b"),
        ("again", 0, "a"),
        ("again", 2, "a"),
    ]
    id_usages += [
        (request_id, minute, "a")
        for request_id in ("", "0000-00", None)
        for minute in (0, 1)
    ]
    requests = [
        make_event(at(minute), request_id=request_id, client_ip=client)
        for request_id, minute, client in id_usages
    ]
    requests += [
        make_event(at(), ingested_at, request_id="resent", client_ip="a")
        for ingested_at in (at(), at(9))
    ]
    expected = [("shared", 2, True, at(), at()), ("again", 2, False, at(), at(2))]
    assert_same_rows(gateway.find_reused_request_ids(silver(API, requests)), expected)


def test_account_is_dormant_only_after_more_than_three_days(silver):
    reactivated_at = at(days=3, microseconds=1)
    events = [
        make_login(at(), username="punctual"),
        make_login(at(days=3), username="punctual"),
    ]
    events += [make_login(ts, ip) for ts in (at(), reactivated_at) for ip in "ab"]
    auth_df = silver(AUTH, [*events, make_failed_login(at(days=2), username="root")])
    assert_same_rows(
        logins.detect_dormant_account_logins(auth_df),
        [("root", reactivated_at, "a", at(), "b")],
    )


def test_event_is_late_only_if_it_lags_previously_ingested_events_beyond_limit(silver):
    first_batch = [make_failed_login(at(10)), make_failed_login(at(), landed=at(10))]
    second_batch = [
        make_failed_login(ts, landed=at(11))
        for ts in (at(9), at(9, microseconds=-1), at(4))
    ]
    lateness_df = lateness.evaluate_lateness_limits(
        {AUTH: silver(AUTH, first_batch + second_batch)}, [1, 5, 6]
    )
    assert_same_rows(
        lateness_df,
        [
            (AUTH.name, 1, 2, 5, 0.4),
            (AUTH.name, 5, 1, 5, 0.2),
            (AUTH.name, 6, 0, 5, 0.0),
        ],
    )


def test_clock_skew_requires_event_time_after_send_time(silver):
    clock_skews = [("exact", 0), ("slow", -60), ("fast", 1.5), ("fast", 0)]
    events = [
        make_event(at(seconds=skew), at(), firewall_id=name)
        for name, skew in clock_skews
    ]
    assert_same_rows(
        lateness.detect_clock_skew(silver(FIREWALL, events), "firewall_id"),
        [("fast", day(0), 2, 1, 1.5)],
    )


def test_threat_range_includes_start_time_and_last_ip_but_excludes_expiry(
    spark, silver
):
    threat_range = {
        "range_id": 1,
        "cidr": "192.0.2.0/30",
        "listed_at": at(1),
        "expires_at": at(3),
    }
    connections = [
        make_connection(at(minute), "blocked", f"192.0.2.{host}")
        for minute in range(4)
        for host in (3, 4)
    ]
    connections += [
        make_connection(at(), action, "192.0.2.9") for action in ("blocked", "allowed")
    ]
    unlisted_df = threat_intel.unlisted_offenders(
        silver(FIREWALL, connections),
        make_df(spark, [threat_range], schemas.THREAT_RANGES_SCHEMA),
        2,
    )
    assert_same_rows(
        unlisted_df, [("192.0.2.3", 2, at(), at(3)), ("192.0.2.4", 4, at(), at(3))]
    )


def test_intrusion_chain_steps_are_strictly_ordered(silver):
    blocks = [make_connection(at(1), "blocked", ip) for ip in "abc"]
    attempts = [
        make_failed_login(at(minute), ip)
        for ip, minute in [("a", 0), ("a", 2), ("b", 1), ("c", 2)]
    ]
    attempts += [make_login(at(2), ip, "early") for ip in "abc"]
    attempts += [
        make_login(at(days=9), "a"),
        make_login(at(days=10), "a"),
        make_login(at(days=10), "a", "admin"),
    ]
    chains_df = cross_topic.intrusion_chains(
        {AUTH: silver(AUTH, attempts), FIREWALL: silver(FIREWALL, blocks)}
    )
    assert_same_rows(chains_df, [("a", at(1), at(2), at(days=9), 2)])


def test_ban_applies_only_to_next_day(silver):
    events = [make_failed_login(at(days=offset)) for offset in (0, 0, 1, 3)] + [
        make_login(at(days=offset)) for offset in (0, 1, 2)
    ]
    impact_df = cross_topic.evaluate_ban_thresholds(
        {AUTH: silver(AUTH, events)}, [1, 2, 3]
    )
    assert_same_rows(
        impact_df, [(1, 3, 1, 2, 0.25), (2, 1, 1, 1, 0.25), (3, 0, 0, 0, 0.0)]
    )


def test_duplicates_match_on_payload_regardless_of_ingestion_time(silver):
    events = [
        make_failed_login(at()),
        make_failed_login(at()),
        make_failed_login(at(), landed=at(days=1)),
        make_failed_login(at(), port=22),
        make_login(at()),
    ]
    assert_same_rows(
        quality.duplicate_event_counts(silver(AUTH, events), AUTH),
        [(AUTH.name, day(0), 4, 2, 3, 2.0)],
    )


def test_restatements_count_events_ingested_at_or_after_midnight(silver):
    ingestion_times = [at(), at(days=1, microseconds=-1), at(days=1), at(days=2)]
    restated_df = lateness.restatements(
        {
            AUTH: silver(
                AUTH, [make_failed_login(at(), landed=ts) for ts in ingestion_times]
            )
        }
    )
    assert_same_rows(restated_df, [(AUTH.name, day(0), 4, 2, 0.5, at(days=2))])


def test_live_file_count_uses_latest_action_and_prefers_add_on_tie(spark):
    log = [
        ("brief", "add", at()),
        ("brief", "remove", at(1)),
        ("tied", "add", at()),
        ("tied", "remove", at()),
    ]
    log += [
        ("back", action, at(days=offset))
        for offset, action in enumerate(["add", "remove", "add", "add"])
    ]
    actions = [
        dict(zip(("path", "action", "committed_at"), entry), layer="bronze", topic="t")
        for entry in log
    ]
    timeline_df = storage.file_timeline(
        make_df(spark, actions, schemas.FILE_ACTIONS_SCHEMA)
    ).drop("layer", "topic")
    changes = [(2, 0, 1, 2), (0, 1, 0, 1), (1, 0, 0, 2), (0, 0, 0, 2)]
    assert_same_rows(
        timeline_df, [(day(offset), *change) for offset, change in enumerate(changes)]
    )


def test_newly_opened_port_requires_three_strictly_earlier_external_blocks(silver):
    events = [
        make_connection(at(minute), "blocked", port=port)
        for minute in range(3)
        for port in (22, 23, 24)
    ]
    events += [
        make_connection(at(3), "allowed"),
        make_connection(at(4), "allowed"),
        make_connection(at(2), "allowed", port=23),
    ]
    events += [
        make_connection(at(1), "allowed", "10.0.0.2"),
        make_connection(at(3), "allowed", "10.0.0.2", port=24),
    ]
    assert_same_rows(
        firewall.detect_newly_opened_ports(silver(FIREWALL, events)),
        [(INSIDE, 22, at(3), 2, 1, 3, at())],
    )


def test_counts_only_successful_requests_strictly_after_compromise(silver):
    attempts = [
        *[make_failed_login(at())] * 5,
        make_login(at(1)),
        *[make_failed_login(at(), "b")] * 4,
        make_login(at(1), "b", "lucky"),
    ]
    calls = [
        (1, "known", 200),
        (2, "known", 200),
        (3, "new", 299),
        (4, "new", 200),
        (5, "refused", 300),
    ]
    requests = [
        make_event(at(minute), username=username, client_ip=client, status=status)
        for minute, client, status in calls
        for username in ("root", "lucky")
    ]
    usage_df = cross_topic.post_compromise_api_usage(
        silver(AUTH, attempts), silver(API, requests)
    )
    assert_same_rows(usage_df, [("root", at(1), 3, 2, 1, 2, at(4))])


def test_alerts_are_grouped_by_window_start_date(silver):
    auth_df = silver(
        AUTH, [make_failed_login(at(1), ip) for ip in ("a", "a", "b", None)]
    )
    volumes_df = cross_topic.alert_volumes(auth_df, AUTH, [1, 2, 3]).drop("topic")
    assert_same_rows(
        volumes_df,
        [(day(-1), 1, 6, 2), (day(-1), 2, 3, 1), (day(0), 1, 4, 2), (day(0), 2, 2, 1)],
    )


def test_attacker_cohort_is_first_seen_date(silver):
    offences = [("a", 0), ("a", 0), ("a", 2), ("b", 0), ("c", 2), (None, 1)]
    auth_df = silver(
        AUTH,
        [
            *(make_failed_login(at(days=offset), ip) for ip, offset in offences),
            make_login(at(days=1), "b"),
        ],
    )
    rates_df = cross_topic.repeat_offender_rates({AUTH: auth_df}).drop("topic")
    assert_same_rows(
        rates_df, [(day(0), 0, 2, 1.0), (day(0), 2, 1, 0.5), (day(2), 0, 1, 1.0)]
    )
