"""Validate queries with non-exact results against brute force, a round trip or holdout data."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows, records, collect_rows, select
from vigilake.analytics.storage import TARGET_FILE_BYTES
from vigilake.topics import API, AUTH, TOPICS, Topic


def parametrize_query(query: str, *dataset_names: str):
    cases = [(query, name) for name in dataset_names or ("realistic", "awkward")]
    return pytest.mark.parametrize(("query", "tables"), cases)


@parametrize_query("bronze_ingest_stream")
def test_bronze_stores_every_subscribed_record_as_text(result, data_dir):
    def decode(raw: bytes | None) -> str | None:
        return None if raw is None else raw.decode(errors="replace")

    wire = select(data_dir, "FROM wire WHERE topic IN (FROM topics)")
    expected = [
        (
            decode(r["key"]),
            decode(r["value"]),
            r["topic"],
            r["partition"],
            r["offset"],
            r["sent"],
        )
        for r in wire
    ]
    assert_same_rows(result.drop_columns("ingestion_timestamp"), expected)
    assert result["ingestion_timestamp"].null_count == 0


@parametrize_query("wire_encode")
def test_encoded_messages_round_trip(result, data_dir):
    decoded = Counter(
        (topic, key, sent, *json.loads(value).items())
        for topic, key, value, sent in collect_rows(result)
    )
    assert decoded == Counter(
        (
            topic.name,
            None,
            row["kafka_timestamp"],
            *((name, row[name]) for name in topic.payload.names),
        )
        for topic in TOPICS
        for row in select(data_dir, f"FROM {topic.name}")
    )


def _count_bounds(data_dir: str, topic: Topic) -> list[dict]:
    """Return the on-time and total event counts for each Gold row, and whether its window has closed."""
    return select(
        data_dir,
        f"""
        SELECT window_start, ip, detail, count(*) FILTER (is_late IS NOT TRUE) AS timely, count(*) AS total,
            window_start + INTERVAL 5 MINUTE <= max(last_cutoff) AS is_closed
        FROM (SELECT *, $window_start FROM (
            SELECT *, max(event_time - patience) OVER () AS last_cutoff, event_time < max(event_time - patience)
                OVER (ORDER BY landed GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
            FROM (SELECT *, INTERVAL {topic.lateness_minutes} MINUTE AS patience FROM bad WHERE topic = '{topic.name}')
        ))
        GROUP BY window_start, ip, detail
        """,
    )


@parametrize_query("gold_update_upsert_stream")
def test_upserted_counts_miss_only_late_events(result, data_dir):
    counts = {
        (start, ip, endpoint): count
        for start, _, ip, endpoint, count in collect_rows(result)
    }
    assert len(counts) == result.num_rows
    for group in _count_bounds(data_dir, API):
        assert (
            group["timely"]
            <= counts.pop((group["window_start"], group["ip"], group["detail"]), 0)
            <= group["total"]
        )
    assert not counts


@parametrize_query("gold_closed_windows_stream")
def test_only_closed_windows_are_emitted_without_duplicates(result, data_dir):
    counts = {(start, ip): count for start, _, ip, count in collect_rows(result)}
    assert len(counts) == result.num_rows
    for group in _count_bounds(data_dir, AUTH):
        if group["is_closed"]:
            assert (
                group["timely"]
                <= counts.pop((group["window_start"], group["ip"]), 0)
                <= group["total"]
            )
    assert not counts


@parametrize_query("stream_progress_health")
def test_progress_metrics_match_input_data(result, data_dir):
    expected = select(
        data_dir,
        """
        FROM (SELECT landed::DATE AS day, count(*) AS input_rows FROM auth GROUP BY ALL), (
            SELECT count(DISTINCT (window_start, ip)) FILTER (landed::DATE = day) AS updated,
                count(DISTINCT (window_start, ip)) AS held, max(event_time) AS newest
            FROM bad_in_windows WHERE topic = 'auth_logs' AND landed::DATE <= day
        )
        """,
    )
    assert_same_rows(
        result.drop_columns("duration_ms"), [tuple(day.values()) for day in expected]
    )
    assert min(result["duration_ms"].to_pylist()) >= 0


@parametrize_query("compaction_plan")
def test_compaction_group_size_and_count_are_bounded(result, data_dir):
    small_files = select(
        data_dir,
        f"""SELECT path, layer, topic, size_bytes FROM files
        WHERE is_live AND layer <> 'gold' AND size_bytes > 0 AND size_bytes < {TARGET_FILE_BYTES}""",
    )
    assert_same_rows(
        result.select(range(4)), [tuple(file.values()) for file in small_files]
    )
    groups = defaultdict(Counter)
    for _, layer, topic, size, group, _ in collect_rows(result):
        groups[layer, topic][group] += size
    assert all(
        groups[layer, topic][group] == total
        for _, layer, topic, _, group, total in collect_rows(result)
    )
    for sizes in groups.values():
        assert max(sizes.values()) <= TARGET_FILE_BYTES
        assert len(sizes) <= 1 + 2 * sizes.total() / TARGET_FILE_BYTES


def _assert_percentiles(estimates: list, sorted_values: list) -> None:
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = max(math.floor((quantile - 0.005) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + 0.005) * len(sorted_values)), len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@parametrize_query("ingest_lag_percentiles")
def test_lag_percentiles_are_within_their_rank_error(result, data_dir):
    groups = select(
        data_dir,
        """SELECT topic, "partition", list_sort(list((epoch_us(landed) - epoch_us(sent)) / 1e6)) AS lags
        FROM bronze GROUP BY ALL""",
    )
    lags = {(group["topic"], group["partition"]): group["lags"] for group in groups}
    for topic, partition, count, mean_lag, max_lag, *estimates in collect_rows(result):
        sorted_lags = lags.pop((topic, partition))
        assert (count, mean_lag, max_lag) == (
            len(sorted_lags),
            pytest.approx(np.mean(sorted_lags)),
            sorted_lags[-1],
        )
        _assert_percentiles(estimates, sorted_lags)
    assert not lags


@parametrize_query("api_latency_percentiles")
def test_latency_percentiles_are_within_their_rank_error(result, data_dir):
    groups = select(
        data_dir,
        """SELECT endpoint, event_time::DATE AS day, list_sort(list(response_time_ms)) AS times FROM api
        WHERE endpoint IS NOT NULL AND response_time_ms >= 0 AND event_time IS NOT NULL
        GROUP BY endpoint, ROLLUP (day)""",
    )
    latencies = {(group["endpoint"], group["day"]): group["times"] for group in groups}
    for endpoint, day, count, *estimates in collect_rows(result):
        assert count == len(latencies[endpoint, day])
        _assert_percentiles(estimates, latencies.pop((endpoint, day)))
    assert not latencies


@parametrize_query("distinct_attackers_approx")
def test_attacker_estimates_are_within_five_percent(result, data_dir):
    events = select(
        data_dir,
        "SELECT unnest([topic, 'all']) AS topic, event_time::DATE AS day, ip FROM bad",
    )
    daily_ips = defaultdict(list)
    for event in events:
        if event["ip"] is not None:
            daily_ips[event["topic"], event["day"].toordinal()].append(event["ip"])
    assert result.num_rows == len(daily_ips)
    for topic, day, count, *estimates in collect_rows(result):
        assert count == len(daily_ips[topic, day.toordinal()])
        for days, estimate in zip((1, 7), estimates):
            exact = len(
                {
                    ip
                    for offset in range(days)
                    for ip in daily_ips.get((topic, day.toordinal() - offset), [])
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


@parametrize_query("api_client_anomaly_scores")
def test_anomaly_scores_are_mahalanobis_distances(result, data_dir):
    clients = select(
        data_dir,
        """SELECT client_ip, count(*) AS n, count(*) FILTER (status >= 400) AS errors,
            count(DISTINCT endpoint) AS endpoints, count(DISTINCT user_agent) AS agents
        FROM api WHERE client_ip IS NOT NULL GROUP BY client_ip""",
    )
    features = np.array(
        [
            [
                np.log1p(c["n"]),
                c["errors"] / c["n"],
                *np.log1p([c["endpoints"], c["agents"]]),
            ]
            for c in clients
        ]
    )
    precision = np.linalg.inv(np.cov(features.T, bias=True) + 0.001 * np.eye(4))
    scores = [
        float(deviation @ precision @ deviation)
        for deviation in features - features.mean(axis=0)
    ]
    assert_same_rows(
        result, [(*client.values(), score) for client, score in zip(clients, scores)]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def _best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    rng, costs = np.random.default_rng(0), []
    unique_points, weights = np.unique(points, axis=0, return_counts=True)
    for _ in range(60):
        centroids = rng.choice(unique_points, num_clusters, replace=False)
        for _ in range(30):
            labels = _squared_distances(unique_points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    np.average(unique_points[labels == k], 0, weights[labels == k])
                    for k in set(labels)
                ]
            )
        costs.append(_squared_distances(unique_points, centroids).min(axis=1) @ weights)
    return min(costs)


@parametrize_query("source_behaviour_clusters")
def test_clusters_converge_with_near_optimal_cost(result, data_dir):
    counts_sql = ", ".join(
        f"count(*) FILTER (source = {source} AND coalesce(is_bad, false) = {is_bad})"
        for source in range(3)
        for is_bad in (True, False)
    )
    sources_sql = " UNION ALL ".join(
        f"SELECT {source} AS source, {topic.address} AS ip, {topic.bad_when} AS is_bad FROM {topic.name}"
        for source, topic in enumerate(TOPICS)
    )
    activity = select(
        data_dir,
        f"SELECT ip, {counts_sql} FROM ({sources_sql}) WHERE ip IS NOT NULL GROUP BY ip",
    )
    assert_same_rows(
        result.drop_columns("cluster"), [tuple(row.values()) for row in activity]
    )

    points = np.log1p([row[1:-1] for row in collect_rows(result)])
    labels = result["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    distances = _squared_distances(
        points, np.array([points[labels == k].mean(axis=0) for k in range(5)])
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(points)), labels].sum() <= 1.2 * _best_kmeans_cost(
        points, 5
    )


@parametrize_query("firewall_traffic_classifier", "realistic")
def test_classifier_is_comparable_to_lookup_baseline_on_holdout_days(result, data_dir):
    (baseline,) = select(
        data_dir,
        """
        WITH labelled AS (
            SELECT traffic_class, (action, threat_level, split_part(source_ip, '.', 1))::VARCHAR AS situation,
                landed::DATE >= (SELECT max(landed)::DATE - 2 FROM firewall) AS is_held_out
            FROM firewall WHERE traffic_class IN ('blocked', 'allowed', 'suspicious')
        )
        SELECT count(*) AS scored, avg((traffic_class = coalesce(guess, 'blocked'))::INTEGER) AS accuracy
        FROM labelled
        LEFT JOIN (SELECT situation, mode(traffic_class) AS guess FROM labelled WHERE NOT is_held_out GROUP BY ALL)
            USING (situation)
        WHERE is_held_out
        """,
    )
    scored = [
        row
        for row in records(result)
        if row["traffic_class"] in ("blocked", "allowed", "suspicious")
    ]
    accuracy = np.mean(
        [row["predicted_class"] == row["traffic_class"] for row in scored]
    )
    assert len(scored) == baseline["scored"]
    assert accuracy >= baseline["accuracy"] - 0.01
    assert np.mean([row["confidence"] for row in scored]) == pytest.approx(
        accuracy, abs=0.03
    )


@parametrize_query("event_volume_forecast")
def test_forecast_is_comparable_to_hourly_mean_baseline_on_holdout_days(
    result, data_dir
):
    hourly_counts = select(
        data_dir,
        " UNION ALL ".join(
            f"""SELECT '{topic.name}' AS topic, date_trunc('hour', timezone('UTC', kafka_timestamp)) AS hour_start,
            count(*) AS volume FROM {topic.name} GROUP BY ALL"""
            for topic in TOPICS
        ),
    )
    volume = Counter(
        {(row["topic"], row["hour_start"]): row["volume"] for row in hourly_counts}
    )
    holdout_start = min(hour for _, hour, _, _ in collect_rows(result))
    training_days = (holdout_start.date() - min(hour for _, hour in volume).date()).days
    assert (
        result.num_rows == 216
        and (max(hour for _, hour in volume) - holdout_start).days == 2
    )
    hourly_mean = Counter()
    errors = Counter()
    baseline_errors = Counter()
    for (topic, hour), count in volume.items():
        hourly_mean[topic, hour.hour] += count / training_days * (hour < holdout_start)
    for topic, hour, actual, forecast in collect_rows(result):
        assert actual == volume[topic, hour] and forecast >= 0
        errors[topic] += abs(forecast - actual) / 72
        baseline_errors[topic] += abs(hourly_mean[topic, hour.hour] - actual) / 72
    assert all(errors[topic] <= 0.5 + 1.1 * baseline_errors[topic] for topic in errors)


@parametrize_query("auth_message_templates")
def test_templates_account_for_every_message(result, data_dir):
    (messages,) = select(data_dir, "SELECT count(message) AS total FROM auth_logs")
    assert sum(result["messages"].to_pylist()) == messages["total"]
    assert sum(result["share"].to_pylist()) == pytest.approx(1)
    assert (
        max(records(result), key=lambda row: row["messages"])["template"]
        == "SSH login failed for user <*>"
    )


@parametrize_query("lakehouse_retention_cycle", "realistic", "empty")
def test_weekly_cleanups_delete_streamed_files_without_data_loss(result, data_dir):
    def count_by_topic(view: str) -> dict[str, tuple[int, int]]:
        early_sql = (
            "count(*) FILTER (sent < (SELECT max(sent)::DATE FROM wire)) AS early"
        )
        rows = select(
            data_dir,
            f"SELECT topic, {early_sql}, count(*) AS n FROM {view} WHERE origin = 'wire' GROUP BY 1",
        )
        return defaultdict(
            lambda: (0, 0), {row["topic"]: (row["early"], row["n"]) for row in rows}
        )

    messages = count_by_topic("messages")
    gold = count_by_topic("bad_payloads_in_windows")
    assert result.num_rows == 12
    for run, topic, *counts, replaced, deleted in collect_rows(result):
        assert counts == [
            messages[topic][run >= 2],
            messages[topic][run >= 3],
            gold[topic][run >= 4],
        ]
        assert (replaced > 0) == (counts[0] > 0) and (deleted == replaced) == (
            run in (1, 4) or not replaced
        )
