"""Queries with a small-input fast path must return the same rows on the large-input code path."""

import pytest

from tests.comparison import assert_same_rows
from vigilake.concurrency import run_concurrently
from vigilake.operators import ordered, skew
from vigilake.plans.catalog import all_queries

QUERIES_WITH_FAST_PATHS = [
    "auth_message_templates",
    "beaconing_pairs",
    "blocked_then_login_stream",
    "bronze_replay_dedup",
    "brute_force_incidents",
    "consumer_lag_by_partition",
    "firewall_traffic_classifier",
    "flood_targets",
    "host_exposure_rank",
    "intrusion_chains",
    "late_event_audit",
    "lateral_movement_reach",
    "login_success_after_failures",
    "new_source_logins",
    "raw_indicator_search",
    "threat_feed_gaps",
    "threat_range_matches",
]


@pytest.fixture(scope="module")
def both_ways(spark, data_dirs) -> dict[str, tuple]:
    def run_queries() -> list:
        queries = [all_queries()[name] for name in QUERIES_WITH_FAST_PATHS]
        return run_concurrently(
            spark, lambda query: query(spark, data_dirs["awkward"]).toArrow(), queries
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "BROADCAST_BYTES", 0)
        patch.setattr(ordered, "UNCUT_ROWS", 0)
        large_input_results = run_queries()
    return dict(zip(QUERIES_WITH_FAST_PATHS, zip(large_input_results, run_queries())))


@pytest.mark.parametrize("query", QUERIES_WITH_FAST_PATHS)
def test_large_input_path_matches_fast_path(both_ways, query):
    assert_same_rows(*both_ways[query])
