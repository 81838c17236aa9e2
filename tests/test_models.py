import random
from datetime import timedelta
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit

from tests.builders import at, make_event, make_failed_login, make_df
from tests.comparison import assert_same_rows, records, collect_rows
from vigilake.models.anomaly import client_anomaly_scores
from vigilake.models.behaviour import cluster_by_behaviour
from vigilake.models.forecast import backtest, forecast
from vigilake.models.templates import extract_message_templates
from vigilake.models.traffic import CLASSES, TrafficClassifier
from vigilake.operators.frames import create_local_df
from vigilake.schemas import LONG, TEXT, TIME, schema
from vigilake.topics import API, AUTH, FIREWALL

TRAFFIC_CLASS_BY_THREAT_LEVEL = {
    "low": "allowed",
    "high": "suspicious",
    "critical": "blocked",
    None: "blocked",
}


def make_connections_df(spark, num_rows: int, seed: int):
    rng = random.Random(seed)
    byte_counts = [None, -1, 0, 9]
    events = [
        make_event(
            at(),
            threat_level=level,
            traffic_class=TRAFFIC_CLASS_BY_THREAT_LEVEL[level],
            bytes_transferred=rng.choice(byte_counts),
        )
        for level in rng.choices(list(TRAFFIC_CLASS_BY_THREAT_LEVEL), k=num_rows)
    ]
    return make_df(spark, events, FIREWALL.silver_schema)


def test_classifier_learns_rule_without_label_leakage(spark):
    classifier = TrafficClassifier.fit(make_connections_df(spark, 200, seed=1))
    holdout_df = make_connections_df(spark, 50, seed=2).withColumn(
        "traffic_class", lit("allowed")
    )
    for row in records(classifier.predict(holdout_df)):
        assert (
            row["predicted_class"] == TRAFFIC_CLASS_BY_THREAT_LEVEL[row["threat_level"]]
            and 0.8 < row["confidence"] <= 1
        )


@pytest.mark.parametrize(
    ("label", "prediction"),
    [("blocked", "blocked"), ("suspicious", "suspicious"), ("Blocked", None)],
)
def test_classifier_handles_single_class_or_no_valid_labels(spark, label, prediction):
    traffic_df = make_connections_df(spark, 20, seed=1).withColumn(
        "traffic_class", lit(label)
    )
    scored_df = TrafficClassifier.fit(traffic_df).predict(traffic_df)
    outcomes_df = scored_df.select("predicted_class", isnull("confidence")).distinct()
    assert collect_rows(outcomes_df) == [(prediction, prediction is None)]


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_cluster_count_matches_distinct_points_up_to_k(spark, kinds):
    logins = [
        make_failed_login(at(), f"{group}-{member}")
        for group in range(kinds)
        for member in range(3)
        for _ in range(2**group)
    ]
    clustered_df = cluster_by_behaviour(
        {
            AUTH: make_df(
                spark, [*logins, make_failed_login(at(), None)], AUTH.silver_schema
            )
        }
    )
    assert clustered_df.select("failed_logins", "cluster").distinct().count() == kinds
    assert {
        cluster for (cluster,) in collect_rows(clustered_df.select("cluster"))
    } == set(range(min(kinds, 5)))


def test_identical_clients_have_zero_anomaly_score(spark):
    requests_df = make_df(
        spark,
        [make_event(at(), client_ip=ip) for ip in ("a", "b", None)],
        API.silver_schema,
    )
    assert_same_rows(
        client_anomaly_scores(requests_df),
        [("a", 1, 0, 0, 0, 0.0), ("b", 1, 0, 0, 0, 0.0)],
    )


def make_office_traffic(num_days: int) -> list[dict]:
    """Generate events from 09:00 to 17:00: 40 per hour on weekdays and 10 per hour on weekends."""
    hours = [
        at(days=day, hours=hour) for day in range(num_days) for hour in range(9, 17)
    ]
    return [
        make_event(hour)
        for hour in hours
        for _ in range(40 if hour.weekday() < 5 else 10)
    ]


def test_forecast_learns_daily_and_weekly_seasonality_without_data_leakage(spark):
    def forecast_by_hour(logins: list[dict]) -> dict:
        backtest_df = backtest({AUTH: make_df(spark, logins, AUTH.silver_schema)})
        return dict(collect_rows(backtest_df.select("hour_start", "forecast_rows")))

    predictions = forecast_by_hour(make_office_traffic(28))
    friday = at(days=25, hours=12)
    assert (
        predictions[friday] == pytest.approx(40, abs=4)
        and predictions[friday - timedelta(hours=9)] == 0
    )
    assert predictions[friday + timedelta(days=1)] < 20
    assert (
        forecast_by_hour(make_office_traffic(28) + [make_event(friday)] * 500)
        == predictions
    )


def test_forecast_is_zero_without_a_training_period(spark):
    backtest_df = backtest(
        {AUTH: make_df(spark, make_office_traffic(2), AUTH.silver_schema)}
    )
    assert collect_rows(
        backtest_df.agg(count("*"), F.sum("actual_rows"), F.max("forecast_rows"))
    ) == [(72, 640, 0.0)]


def test_templates_mask_variable_tokens_and_flag_rare_and_new_messages(spark):
    # The usernames and log lines are synthetic test data.
    names = [
        prefix + suffix
        for prefix in "abcdef"
        for suffix in ("ana", "bel", "cor", "dan", "eli")
    ]
    lines = [
        f"Login {result} for {name}"
        for result in ("refused", "granted")
        for name in names
    ]
    lines += ["Login refused for root"] * 2000 + ["Login refused for two  words", None]
    lines += [f"{name} logged out" for name in names]
    lines += [f"Peer 192.0.2.{number} left after {number}.5 ms" for number in range(9)]
    logins = [make_event(at(), message=line) for line in lines] + [
        make_event(at(days=2), message=f"Bad key {'c0ffee' * 900}")
    ]
    templates_df = extract_message_templates(make_df(spark, logins, AUTH.silver_schema))
    assert_same_rows(
        templates_df.select("template", "messages", "is_rare", "is_new"),
        [
            ("Login refused for <*>", 2031, False, False),
            ("Login granted for <*>", 30, False, False),
            ("<*> logged out", 30, False, False),
            ("Peer <ip> left after <num> ms", 9, False, False),
            ("Bad key <hex>", 1, True, True),
        ],
    )


def test_templates_do_not_mask_new_messages_or_infrequent_outcomes(spark):
    # The usernames and log lines are synthetic test data.
    names = [
        prefix + suffix
        for prefix in "abcdefghijklmnopqrs"
        for suffix in ("ana", "bel", "cor", "dan", "eli")
    ]
    lines = [f"SSH login failed for user {name}" for name in names] * 20 + [
        "SSH daemon restarted"
    ] * 50
    lines += [f"SSH login success for user {name}" for name in names[:5]]
    new_event = make_event(at(days=2), message="SSH host key replaced by remote peer")
    logins = [new_event, *(make_event(at(), message=line) for line in lines)]
    templates_df = extract_message_templates(make_df(spark, logins, AUTH.silver_schema))
    baseline_templates = [
        "SSH login failed for user <*>",
        "SSH login success for user <*>",
        "SSH daemon restarted",
    ]
    expected = [
        (new_event["message"], True, True),
        *((template, False, False) for template in baseline_templates),
    ]
    assert_same_rows(templates_df.select("template", "is_rare", "is_new"), expected)


def test_classifier_distinguishes_thousands_of_feature_combinations(spark):
    rng = random.Random(3)
    actions = ("blocked", "dropped", "rejected", "allowed")
    events = [
        make_event(
            at(),
            source_ip=f"{octet}.0.0.1",
            action=action,
            threat_level=level,
            traffic_class=rng.choice(CLASSES),
        )
        for octet, action, level in product(
            range(1, 224), actions, TRAFFIC_CLASS_BY_THREAT_LEVEL
        )
    ]
    traffic_df = make_df(spark, events, FIREWALL.silver_schema)
    assert TrafficClassifier.fit(traffic_df).predict(traffic_df).filter(
        "predicted_class = traffic_class"
    ).count() == len(events)


def test_forecast_mae_is_within_tolerance_of_hourly_mean_baseline(spark):
    patterns = {
        "step up": lambda hour: 100 if hour >= 7 * 24 else 10,
        "step down": lambda hour: 10 if hour >= 7 * 24 else 100,
        "trend": lambda hour: 10 + hour // 3,
        "bursts": lambda hour: 900 if hour % 37 == 0 else 20,
    }
    hourly_counts = [
        (name, at(hours=hour), pattern(hour))
        for name, pattern in patterns.items()
        for hour in range(14 * 24)
    ]
    volume_df = create_local_df(
        spark, hourly_counts, schema(topic=TEXT, hour_start=TIME, actual_rows=LONG)
    )
    forecast_df = forecast(
        volume_df, list(patterns), at().date(), at(days=11).date(), 3
    )
    mae_by_pattern = dict(
        collect_rows(
            forecast_df.groupBy("topic").agg(
                expr("avg(abs(forecast_rows - actual_rows))")
            )
        )
    )
    for name, pattern in patterns.items():
        hourly_means = [
            fmean(pattern(day * 24 + hour) for day in range(11)) for hour in range(24)
        ]
        assert mae_by_pattern[name] <= 0.5 + 1.1 * fmean(
            abs(pattern(hour) - hourly_means[hour % 24]) for hour in range(264, 336)
        )
