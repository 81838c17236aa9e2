"""Test attribution and the blocklist against manually computed results."""

from tests.builders import at, make_event, make_failed_login, make_df
from tests.comparison import assert_same_rows
from vigilake.analytics.attribution import attribute_events
from vigilake.analytics.blocklist import build_blocklist
from vigilake.topics import AUTH, TOPICS


def test_attributes_events_within_24_hours_of_login(spark):
    login_history = [
        (at(), "bo"),
        (at(), "al"),
        (at(hours=2), "bo"),
        (at(hours=3), "unknown"),
    ]
    logins = [
        make_event(ts, source_ip="a", status="success", username=name)
        for ts, name in login_history
    ]
    expected = [
        (at(microseconds=-1), None, None, False),
        (at(), "al", at(), True),
        (at(hours=24), "bo", at(hours=2), True),
        (at(hours=24, microseconds=1), "bo", at(hours=2), False),
        (at(hours=26), "bo", at(hours=2), False),
        (at(hours=26, microseconds=1), None, None, False),
    ]
    topic_rows = logins, [make_event(case[0], source_ip="a") for case in expected], []
    attributed_df = attribute_events(
        {
            topic: make_df(spark, rows, topic.silver_schema)
            for topic, rows in zip(TOPICS, topic_rows)
        }
    )
    assert_same_rows(
        attributed_df.select("event_time", "account", "seen_at", "ambiguous"), expected
    )


def test_blocklist_excludes_legitimate_ips_and_uses_smallest_covering_cidrs(spark):
    counts = {
        "192.0.2.1": (10, 0),
        "192.0.2.6": (10, 9),
        "192.0.2.7": (3, 0),
        "192.0.2.9": (9, 0),
    }
    counts |= {
        "192.0.2.64": (10, 10),
        "192.0.2.65": (11, 0),
        "10.0.0.1": (20, 0),
        "192.0.2.02": (20, 0),
    }
    counts |= {"198.51.100.0": (10, 0), "198.51.100.255": (10, 0)}
    logins = [
        make_failed_login(at(), ip)
        for ip, (failures, _) in counts.items()
        for _ in range(failures)
    ]
    logins += [
        make_event(at(), source_ip=ip, status="success")
        for ip, (_, successes) in counts.items()
        for _ in range(successes)
    ]
    expected = [
        ("192.0.2.0/29", 29, 2, 23, 9),
        ("192.0.2.65/32", 32, 1, 11, 0),
        ("198.51.100.0/24", 24, 2, 20, 0),
    ]
    assert_same_rows(
        build_blocklist({AUTH: make_df(spark, logins, AUTH.silver_schema)}), expected
    )
