import ipaddress
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from vigilake.functions.network import (
    cidr_base,
    cidr_prefix_length,
    ipv4_to_long,
    long_to_ipv4,
)
from vigilake.functions.time import HOUR, floor_time, parse_event_time, utc_date
from vigilake.schemas import TEXT, TIME, schema
from vigilake.session import object_store_settings, preferring
from vigilake.topics import AUTH, get_topic


def make_text_df(spark, values):
    return make_df(spark, [{"text": value} for value in values], schema(text=TEXT))


def test_event_time_parses_iso_formats_to_utc(spark):
    expected = {
        "2026-03-02T10:15:00.123456+00:00": datetime(2026, 3, 2, 10, 15, 0, 123456),
        "2026-03-02T10:15:00+00:00": datetime(2026, 3, 2, 10, 15),
        "2026-03-02 10:15:00.5Z": datetime(2026, 3, 2, 10, 15, 0, 500000),
        "2026-03-02T10:15:00": datetime(2026, 3, 2, 10, 15),
        "2026-03-02T10:15": datetime(2026, 3, 2, 10, 15),
        "2026-03-02T10:15+01:00": datetime(2026, 3, 2, 9, 15),
        "2026-03-02T01:00:00+05:30": datetime(2026, 3, 1, 19, 30),
        "2026-03-02T23:00:00-0500": datetime(2026, 3, 3, 4),
        "2026-03-02T23:00:00-05": datetime(2026, 3, 3, 4),
        "  2026-03-02  ": datetime(2026, 3, 2),
        "2024-02-29": datetime(2024, 2, 29),
        "1969-12-31T23:59:59.999999+00:00": datetime(1969, 12, 31, 23, 59, 59, 999999),
    }
    assert_same_rows(
        make_text_df(spark, expected).select("text", parse_event_time(col("text"))),
        expected.items(),
    )


def test_event_time_ignores_dst_in_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap = datetime(2026, 3, 8, 2, 30, 0, 1)
    dst_overlap = datetime(2026, 11, 1, 1, 30, 0, 1)
    timestamps = [
        dst_gap,
        dst_overlap,
        datetime(1, 1, 2, 0, 0, 0, 1),
        datetime(9999, 12, 30, 23, 59, 59, 999999),
    ]
    expected = {
        ts.isoformat() + zone: ts
        for ts in timestamps
        for zone in ("", "Z", "+00:00", "-00:00")
    }
    assert_same_rows(
        make_text_df(session, expected).select("text", parse_event_time(col("text"))),
        expected.items(),
    )


def test_event_time_is_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "now",
        "2026",
        "2026-03",
        "2026-3-2",
        "10:15:00",
        "T10:15:00",
        "2026-03-02T",
        "2026-02-29",
    ]
    invalid += [
        "2026-03-02T24:00:00Z",
        "2026-03-02T10:61:00+00:00",
        "2026-03-02T10:15:00.1234567+00:00",
    ]
    invalid += [
        "2026-03-02T10:15:00 Europe/Paris",
        "2026-03-02T10:15:00Z\n",
        "2026-03-02T10:15:00+25:00",
    ]
    invalid += ["2026-02-30T10:15:00.123456+00:00", "2026-03-02T10:15:60.123456+00:00"]
    parsed_df = make_text_df(spark, invalid).select(
        "text", parse_event_time(col("text"))
    )
    assert_same_rows(parsed_df, [(text, None) for text in invalid])


def test_hour_and_date_truncation_uses_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2026, 3, 2, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    timestamps_df = make_df(spark, [{"at": ts} for ts in timestamps], schema(at=TIME))
    truncated_df = timestamps_df.select(floor_time("at", HOUR), utc_date("at"))
    assert collect_rows(truncated_df) == [
        (datetime(2026, 3, 2, 23), date(2026, 3, 2)),
        (datetime(1969, 12, 31, 23), date(1969, 12, 31)),
    ]


def test_ipv4_conversion_round_trips(spark):
    valid = ["0.0.0.0", "10.0.200.9", "245.199.0.255", "255.255.255.255"]
    ip_long = ipv4_to_long(col("text"))
    converted_df = make_text_df(spark, valid).select(
        ip_long.alias("number"), long_to_ipv4(ip_long)
    )
    assert_same_rows(
        converted_df, [(int(ipaddress.ip_address(text)), text) for text in valid]
    )


def test_ipv4_to_long_is_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "01.2.3.4",
        " 1.2.3.4",
        "1.2.3.4\n",
        "::1",
        "١.2.3.4",
    ]
    assert (
        make_text_df(spark, invalid)
        .filter(ipv4_to_long(col("text")).isNotNull())
        .isEmpty()
    )


def test_cidr_parsing_ignores_host_bits_and_rejects_invalid_prefix_lengths(spark):
    expected = {"10.1.2.3/8": (10 << 24, 8), "9.9.9.9/0": (0, 0), "0.0.0.7/32": (7, 32)}
    expected |= dict.fromkeys(
        ["10.0.0.0/33", "10.0.0.0/08", "10.0.0.0/", "10.0.0.0", "/8"], (None, None)
    )
    parsed_df = make_text_df(spark, expected).select(
        "text", cidr_base(col("text")), cidr_prefix_length(col("text"))
    )
    assert_same_rows(
        parsed_df, [(text, *network) for text, network in expected.items()]
    )


def test_topic_names_match_exactly():
    assert get_topic("auth_logs") is AUTH
    with pytest.raises(ValueError, match="unknown topic"):
        get_topic("Auth_logs")


def test_object_store_is_configured_only_if_endpoint_env_var_is_set():
    assert object_store_settings({}) == {}
    settings = object_store_settings({"AWS_ENDPOINT_URL": "http://store.example"})
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store.example"


def test_preferred_settings_respect_session_config_and_are_unset_on_last_exit(spark):
    session = spark.newSession()
    preferred = {"test.chosen": "ours", "test.open": "ours"}
    session.conf.set("test.chosen", "theirs")
    with pytest.raises(ZeroDivisionError), preferring(session, preferred):
        with preferring(session, preferred):
            pass
        assert [session.conf.get(name) for name in preferred] == ["theirs", "ours"]
        raise ZeroDivisionError
    assert [session.conf.get(name, None) for name in preferred] == ["theirs", None]
