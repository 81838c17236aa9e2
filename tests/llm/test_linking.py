import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import lit, struct

from tests.comparison import collect_rows
from tests.llm.corpus import make_df
from vigilake.llm import linking
from vigilake.llm.linking import linked_groups
from vigilake.sources.scratch import materialize


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def count_shuffled_rows(df, column: str | None = None) -> int:
    """Execute `df` and count its shuffled rows, limited to exchanges containing `column` if given."""

    def sum_shuffle_records(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        is_matching_exchange = plan.nodeName() == "Exchange" and column in (
            None,
            *plan.schema().fieldNames(),
        )
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def groups_and_verified_pairs(
    spark, postings: list[tuple], edge_condition: str
) -> tuple[dict, Counter]:
    verified = Counter()

    def verify(pairs):
        verified.update(collect_rows(pairs))
        return pairs.filter(edge_condition)

    members = make_df(spark, postings, "bucket bigint, node bigint").select(
        "bucket", struct("node").alias("member")
    )
    return (
        dict(
            collect_rows(linked_groups(members, lambda left, right: lit(True), verify))
        ),
        verified,
    )


def test_groups_match_brute_force_and_no_pair_is_verified_twice(spark):
    buckets = [sorted(random.Random(seed).sample(range(150), 6)) for seed in range(30)]
    edges = [
        pair
        for nodes in buckets
        for pair in combinations(nodes, 2)
        if sum(pair) % 7 == 0
    ]
    postings = [
        (bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes
    ]
    groups, verified = groups_and_verified_pairs(spark, postings, "(a + b) % 7 = 0")
    assert groups == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert max(verified.values()) == 1


def test_comparisons_are_linear_for_large_group(spark):
    postings = [(bucket, node) for bucket in range(2) for node in range(5000)]
    groups, verified = groups_and_verified_pairs(
        spark, postings, "b < 4998 OR a = 1234 AND b = 4999"
    )
    assert (
        groups == {node: 0 for node in range(5000) if node != 4998}
        and len(verified) < 3 * 5000
    )


def test_comparisons_are_linear_for_large_groups_not_containing_pivot(spark):
    postings = [(bucket, node) for bucket in range(4) for node in range(1000)]
    groups, verified = groups_and_verified_pairs(
        spark, postings, "a > 0 AND a % 2 = b % 2"
    )
    assert (
        groups == {node: 2 - node % 2 for node in range(1, 1000)}
        and max(verified.values()) == 1
    )
    assert sum(a % 2 == b % 2 for a, b in verified) < 20 * 1000


def test_comparisons_do_not_grow_with_shared_bucket_count(spark):
    postings = [(bucket, node) for bucket in range(100) for node in range(300)]
    groups, verified = groups_and_verified_pairs(spark, postings, "a > 0")
    assert groups == dict.fromkeys(range(1, 300), 1) and max(verified.values()) == 1
    assert len(verified) < 10 * 300


def test_single_edge_merges_two_large_groups(spark):
    edge_condition = "a > 0 AND a % 2 = b % 2 OR a = 77 AND b = 198"
    groups, _ = groups_and_verified_pairs(
        spark, [(0, node) for node in range(200)], edge_condition
    )
    assert groups == dict.fromkeys(range(1, 200), 1)


def test_small_buckets_are_not_rematerialized_on_each_pass_over_large_bucket(
    spark, monkeypatch
):
    buckets = [range(100), *(range(start, start + 5) for start in range(96, 196, 4))]
    materialized_counts = []

    def materialize_spy(df, **options):
        if "bucket" in df.columns:
            materialized_counts.append(df.filter("bucket > 0").count())
        return materialize(df, **options)

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    edges = [
        (a, b)
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if a % 2 == b % 2 == 1
    ]
    postings = [
        (bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes
    ]
    groups, verified = groups_and_verified_pairs(
        spark, postings, "a % 2 = 1 AND b % 2 = 1"
    )
    assert (
        groups
        == reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )
        and max(verified.values()) == 1
    )
    assert sum(materialized_counts) == len(postings) - 100
