"""Compute exact connected components from candidate buckets, without comparing all pairs within a component.

A *posting* is a row with a `bucket` and a `member`, a struct whose `node` field identifies the record. Two nodes are
linked if they share a bucket, their members pass a cheap filter there, and the pair passes an expensive verification.

Every member is first compared with its bucket's pivot (the minimum member), which connects most of a large cluster
of near duplicates at linear cost. A node left unconnected in a large bucket, e.g. when the pivot is not one of the
duplicates, is compared with a limited number of candidates regardless of how many buckets it is in, and the limit
grows each round. Finally, all pairs that are still unconnected are compared, so the components are the same as those
from an all-pairs comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from vigilake.functions.columns import integer_divide
from vigilake.llm.frames import deterministic_uniform
from vigilake.operators.graph import connected_components
from vigilake.operators.skew import Lookup, explode_salts, salt, with_group_totals
from vigilake.sources.scratch import materialize

CandidatePredicate = Callable[[Column, Column], Column]
PairVerifier = Callable[[DataFrame], DataFrame]

_MEMBERS_PER_TILE = 512
_LARGE_BUCKET_THRESHOLD = 2000
_SAMPLE_FRACTION = 0.01

# A bucket outside the largest thousand holds less than a thousandth of the postings.
_MAX_SALTED_BUCKETS = 1000

# An unresolved node probes this many of its buckets, sampling several members for each allowed comparison.
_PROBED_BUCKETS = 2
_PROBES_PER_ATTEMPT = 8
_INITIAL_CANDIDATE_LIMIT = 4
_CANDIDATE_GROWTH_FACTOR = 16

# In a bucket up to this size every member would be sampled, so each round would cost as much as an all-pairs join.
_SMALL_BUCKET_SIZE = _INITIAL_CANDIDATE_LIMIT * _PROBES_PER_ATTEMPT


def with_pivots(postings: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each bucket's `pivot` and size (`members`) to the remaining postings.

    Regular buckets need one shuffle. The largest are salted instead; sampling is used only to identify them.
    """
    sampled_counts = (
        postings.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("bucket")
        .count()
        .orderBy(desc("count"))
    )
    large_buckets = sampled_counts.filter(
        col("count") >= _LARGE_BUCKET_THRESHOLD * _SAMPLE_FRACTION
    ).take(_MAX_SALTED_BUCKETS)
    is_large = col("bucket").isin([row["bucket"] for row in large_buckets])
    window = Window.partitionBy("bucket")
    fields = postings.schema["member"].dataType.names
    # Most postings are singletons. Shuffle them as flat columns and drop them before computing pivots.
    counted = (
        postings.filter(~is_large)
        .select("bucket", "member.*")
        .withColumn("members", F.count("*").over(window))
    )
    non_singletons = counted.filter("members > 1").select(
        "bucket", struct(*fields).alias("member"), "members"
    )
    result = non_singletons.withColumn("pivot", F.min("member").over(window))
    if large_buckets:
        aggregates = F.min("member").alias("pivot"), F.count("*").alias("members")
        result = result.unionByName(
            with_group_totals(
                postings.filter(is_large), ["bucket"], ["member.node"], *aggregates
            )
        )
    return materialize(result)


def build_paired_node_lookup(pairs: DataFrame) -> Lookup:
    """Build a lookup of each distinct `node` in the materialized pairs (`a`, `b`).

    A verification pass needs only a small subset of the nodes. A semi join against this lookup keeps the other nodes'
    data from being shuffled again in every pass.
    """
    return Lookup(
        pairs.select(explode(array("a", "b")).alias("node")).distinct(), ["node"]
    )


def join_node_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join `nodes` (id, attribute) to both sides of the pairs (`a`, `b`), adding the attribute as `of_a` and `of_b`."""
    return pairs.join(nodes.toDF("a", "of_a"), "a").join(nodes.toDF("b", "of_b"), "b")


def _distinct_pairs(
    rows: DataFrame,
    other_col: str,
    is_candidate: CandidatePredicate,
    *extra_cols: Column
) -> DataFrame:
    nodes = col("member.node"), col(other_col)["node"]
    candidates = rows.filter(
        (nodes[0] != nodes[1]) & is_candidate(col("member"), col(other_col))
    )
    return candidates.select(
        least(*nodes).alias("a"), greatest(*nodes).alias("b"), *extra_cols
    ).distinct()


def _join_within_buckets(
    probes: DataFrame, targets: DataFrame, targets_per_bucket: Column
) -> DataFrame:
    """Join each probe's `member` to every target (as `partner`) in the same bucket with a different `component`.

    A large bucket's targets are salted into tiles, based on the estimate `targets_per_bucket`, and each tile is
    joined to the probes in a separate task.
    """
    num_tiles = integer_divide(targets_per_bucket, _MEMBERS_PER_TILE) + 1
    replicated = probes.select(
        "bucket", explode_salts(num_tiles).alias("tile"), "member", "component"
    )
    salted = targets.select(
        "bucket", salt("member.node", buckets=num_tiles), "member", "component"
    )
    joined = replicated.join(
        salted.toDF("bucket", "tile", "partner", "partner_component"),
        ["bucket", "tile"],
    )
    return joined.filter("component != partner_component")


def find_cross_component_pairs(
    probes: DataFrame, targets: DataFrame, is_candidate: CandidatePredicate
) -> DataFrame:
    """Return the probe-target pairs (`a`, `b`) that share a bucket, differ in `component` and pass the filter."""
    return _distinct_pairs(
        _join_within_buckets(probes, targets, col("members")), "partner", is_candidate
    )


def _top_n_per_key(rows: DataFrame, key: str, order: Column, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count).drop("rank")


def _sample_candidate_pairs(
    probes: DataFrame,
    targets: DataFrame,
    is_candidate: CandidatePredicate,
    seen: DataFrame,
    limit: int,
) -> DataFrame:
    """Sample up to `limit` of the `find_cross_component_pairs` results per probe node, excluding pairs in `seen`.

    All nodes rank buckets and sampled targets in the same order, so near duplicates link to a few common nodes.
    """
    sample_size = least("members", lit(limit * _PROBES_PER_ATTEMPT))
    probes = _top_n_per_key(probes, "member.node", xxhash64("bucket"), _PROBED_BUCKETS)
    joined = _join_within_buckets(
        probes,
        targets.filter(
            deterministic_uniform("member.node") * col("members") < sample_size
        ),
        sample_size,
    )
    probe_node = col("member.node").alias("seeker")
    priority = deterministic_uniform("partner.node").alias("preference")
    unseen = _distinct_pairs(
        joined, "partner", is_candidate, probe_node, priority
    ).join(seen, ["a", "b"], "anti")
    return (
        _top_n_per_key(unseen, "seeker", col("preference"), limit)
        .select("a", "b")
        .distinct()
    )


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    """Set column `name` to the component of `node_col`. A node without edges is its own component."""
    joined = rows.join(
        components.toDF("_node", "_component"), col(node_col) == col("_node"), "left"
    )
    return joined.withColumn(name, coalesce("_component", node_col)).drop(
        "_node", "_component"
    )


def _get_unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of buckets that span multiple components, each with its `component`.

    The `strays` column counts a bucket's members outside its `largest` component.
    """
    labelled = _with_component(
        postings.select("bucket", "member", "members"),
        components,
        "member.node",
        "component",
    )
    sizes = labelled.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    bucket_stats = sizes.groupBy("bucket").agg(
        largest, (F.sum("count") - F.max("count")).alias("strays")
    )
    return materialize(
        labelled.join(bucket_stats.filter("strays > 0"), "bucket"), in_place_of=postings
    )


def _find_small_bucket_pairs(
    postings: DataFrame, components: DataFrame, is_candidate: CandidatePredicate
) -> DataFrame:
    """Find the same pairs as `find_cross_component_pairs`, for buckets too small to need salting."""
    labelled = _with_component(
        postings.select("bucket", "member"), components, "member.node", "component"
    )
    buckets = labelled.groupBy("bucket").agg(
        collect_list(struct("member", "component")).alias("placed")
    )
    pairs = buckets.select("placed", inline("placed")).select(
        "*", inline("placed").alias("partner", "other")
    )
    return _distinct_pairs(pairs.filter("component < other"), "partner", is_candidate)


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by the new edges (`a`, `b`)."""
    component_edges = _with_component(
        _with_component(edges.select("a", "b"), components, "a", "a"),
        components,
        "b",
        "b",
    )
    merged = connected_components(component_edges.distinct())
    relabelled = _with_component(components, merged, "component", "component")
    return materialize(relabelled.union(merged).distinct(), in_place_of=components)


def linked_groups(
    postings: DataFrame, is_candidate: CandidatePredicate, verify: PairVerifier
) -> DataFrame:
    """Return every linked `node` with its `component`, identified by the component's minimum node.

    Args:
        is_candidate: The filter on two members of a bucket. It must be symmetric.
        verify: Filters node pairs (`a`, `b`) down to the true matches. It never receives the same pair twice.
    """
    shared_postings = with_pivots(postings)
    seen = materialize(_distinct_pairs(shared_postings, "pivot", is_candidate))
    components = materialize(connected_components(verify(seen).select("a", "b")))
    non_pivots = shared_postings.filter("members > 2 AND member.node != pivot.node")
    is_small = col("members") <= _SMALL_BUCKET_SIZE
    unresolved = _get_unresolved_postings(non_pivots.filter(~is_small), components)
    is_outside_largest = col("component") != col("largest")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return pairs if pairs.isEmpty() else materialize(verify(pairs))

    limit = _INITIAL_CANDIDATE_LIMIT
    while not unresolved.filter(col("members") > limit * _PROBES_PER_ATTEMPT).isEmpty():
        pairs = materialize(
            _sample_candidate_pairs(
                unresolved.filter(is_outside_largest),
                unresolved,
                is_candidate,
                seen,
                limit,
            )
        )
        edges = verify_pairs(pairs)
        seen = seen.union(pairs)
        if not edges.isEmpty():
            components = _merged(components, edges)
            unresolved = _get_unresolved_postings(unresolved, components)
        limit *= _CANDIDATE_GROWTH_FACTOR

    small_bucket_pairs = _find_small_bucket_pairs(
        non_pivots.filter(is_small), components, is_candidate
    )
    remaining = small_bucket_pairs.union(
        find_cross_component_pairs(
            unresolved.filter(is_outside_largest), unresolved, is_candidate
        )
    )
    edges = verify_pairs(
        materialize(remaining.distinct().join(seen, ["a", "b"], "anti"))
    )
    return components if edges.isEmpty() else _merged(components, edges)
