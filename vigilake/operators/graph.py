"""Graph algorithms implemented as iterative joins.

Each intermediate result replaces the previous one in shared storage, which keeps query plans short.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    try_divide,
    when,
)

from vigilake.functions.columns import zero_if_null, integer_divide
from vigilake.operators.skew import Lookup, explode_salts, salt, with_group_totals
from vigilake.sources.scratch import materialize

_EDGES_PER_SHARD = 20_000
_ITERATIONS_PER_PLAN = 5


def _explode_rows(*rows: tuple[Column | str, ...], names: tuple[str, ...]) -> Column:
    """Expand each input row into one row per tuple in `rows`, with the columns `names`."""
    return stack(lit(len(rows)), *[value for row in rows for value in row]).alias(
        *names
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency_df = edges_df.select(
        _explode_rows(("low", "high"), ("high", "low"), names=("node", "neighbour"))
    )
    with_min_df = with_group_totals(
        adjacency_df, ["node"], ["neighbour"], F.min("neighbour").alias("least")
    )
    larger_df = with_min_df.filter(col("neighbour") > col("node"))
    return larger_df.select(
        least("node", "least").alias("low"), col("neighbour").alias("high")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_df = with_group_totals(
        edges_df, ["high"], ["low"], F.min("low").alias("least")
    )
    member = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return with_min_df.select(
        col("least").alias("low"), member.alias("high")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        _explode_rows(
            ("low", lit(False)), ("high", lit(True)), names=("node", "is_high")
        )
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("is_high") & (F.count("*") > 1)).alias("is_between")
    )
    return nodes_df.filter("is_between").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given a two-column edge list without self-loops.

    Alternates the small-star and large-star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They never increase the edge count, and converge in a logarithmic number of iterations even
    on long chains.
    """
    stars_df = materialize(
        edges_df.toDF("a", "b").select(
            least("a", "b").alias("low"), greatest("a", "b").alias("high")
        )
    )
    while not _is_star_forest(stars_df):
        stars_df = materialize(_large_star(_small_star(stars_df)), in_place_of=stars_df)
    return stars_df.select(
        _explode_rows(("low", "low"), ("high", "low"), names=("node", "component"))
    ).distinct()


def earliest_arrivals(sources_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Find nodes reachable from `sources_df` (node, time) via `edges_df` (from, to, time) at strictly increasing times.

    Returns each reachable `node`, its earliest `arrival` and its minimum `hops`, counting the source as one hop.
    Iteration k finds the earliest arrivals within k hops, expanding only nodes that the previous one improved.
    """
    edges_df = materialize(edges_df.toDF("node", "target", "time"))
    initial_df = (
        sources_df.toDF("node", "time")
        .groupBy("node")
        .agg(F.min("time").alias("arrival"))
    )
    reached_df = materialize(
        initial_df.withColumns({"hops": lit(1), "improved": lit(True)})
    )
    for hops in count(2):
        frontier = Lookup(
            reached_df.filter("improved").select("node", "arrival"), ["node"]
        )
        if frontier.is_empty:
            break
        out_edges_df = frontier.join(edges_df, condition=col("time") > col("arrival"))
        candidates_df = out_edges_df.select(
            col("target").alias("node"),
            col("time").alias("offer"),
            lit(hops).alias("hops"),
        )
        candidate_arrival = F.min("offer")
        current_arrival = F.min("arrival")
        by_node = reached_df.unionByName(
            candidates_df, allowMissingColumns=True
        ).groupBy("node")
        reached_df = materialize(
            by_node.agg(
                least(candidate_arrival, current_arrival).alias("arrival"),
                F.min("hops").alias("hops"),
                coalesce(
                    candidate_arrival < current_arrival, current_arrival.isNull()
                ).alias("improved"),
            ),
            in_place_of=reached_df,
        )
    return reached_df.drop("improved")


def _vertex_struct(
    vertex_id: Column, out_degree: Column, propagates_rank: Column
) -> Column:
    """Build a struct of a node's ID, the shard count for its outgoing edges, and whether it propagates incoming rank."""
    num_shards = integer_divide(out_degree, _EDGES_PER_SHARD) + 1
    return struct(
        vertex_id.cast("long").alias("id"),
        num_shards.alias("shards"),
        propagates_rank.alias("relays"),
    )


def _index_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its degrees and `vertex` struct, materialized to keep the generated IDs stable."""
    endpoints_df = edges_df.select(
        _explode_rows(
            ("sender", lit(True)), ("receiver", lit(False)), names=("node", "sends")
        )
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count_if(~col("sends")).alias("in_degree"),
        count_if("sends").alias("out_degree"),
    )
    vertex = _vertex_struct(
        monotonically_increasing_id(),
        col("out_degree"),
        least("in_degree", "out_degree") > 0,
    )
    return materialize(degrees_df.withColumn("vertex", vertex))


def _build_weighted_edges(
    edges_df: DataFrame, nodes_df: DataFrame, hub: Column, damping: float
) -> DataFrame:
    """Compute the fraction of rank (`weight`) that each vertex (`id`, `shard`) contributes to each `target`.

    The cube's subtotals become the hub's edges: each source's total outgoing weight, each target's share of its
    sources' base rank, and the total base rank propagated.
    """
    weight = try_divide(lit(damping), "out_degree")
    source_lookup = Lookup(
        nodes_df.select("node", "vertex", weight).toDF("sender", "source", "weight"),
        ["sender"],
    )
    target_lookup = Lookup(
        nodes_df.select("node", "vertex").toDF("receiver", "target"), ["receiver"]
    )
    weights_df = (
        target_lookup.join(source_lookup.join(edges_df))
        .cube("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    source = coalesce("source", hub)
    target = coalesce("target", hub)
    shard = salt(target["id"], buckets=source["shards"])
    active_df = weights_df.filter(source["relays"])
    return materialize(
        active_df.select(source["id"], shard, target, "weight").toDF(
            "id", "shard", "target", "weight"
        )
    )


def page_rank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its degrees and PageRank `score`, given a (from, to) edge list.

    A score is the sum of incoming contributions plus a base rank shared by all nodes: the rank not propagated
    along edges, including that of dangling nodes, divided evenly. A virtual hub vertex holds the base rank. Its
    edges sum all contributions and redistribute the base, so each iteration is a single join with no separate
    global aggregation.
    """
    edges_df = materialize(edges_df.toDF("sender", "receiver").distinct())
    nodes_df = _index_nodes(edges_df)
    num_nodes = max(nodes_df.count(), 1)
    hub = _vertex_struct(lit(-1), lit(num_nodes), lit(True))
    weighted_edges_df = _build_weighted_edges(edges_df, nodes_df, hub, damping)

    shards = explode_salts(col("vertex.shards")).alias("shard")
    inflow = F.sum(col("flow") * col("weight"))
    flow = when(col("target") == hub, (1 - inflow) / num_nodes).otherwise(inflow)
    flows_df = checkpoint_df = edges_df.sparkSession.range(1).select(
        hub.alias("vertex"), lit(1 / num_nodes).alias("flow")
    )
    for iteration in range(1, iterations + 1):
        # Dangling nodes have no outgoing edges, so their inflow is only computed in the last iteration.
        active_edges_df = (
            weighted_edges_df
            if iteration == iterations
            else weighted_edges_df.filter("target.relays")
        )
        salted_df = flows_df.select("vertex.id", shards, "flow")
        flows_df = (
            active_edges_df.join(salted_df, ["id", "shard"])
            .groupBy("target")
            .agg(flow)
            .toDF("vertex", "flow")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            flows_df = checkpoint_df = materialize(flows_df, in_place_of=checkpoint_df)

    base_rank = flows_df.filter(col("vertex") == hub).agg(F.max("flow")).scalar()
    scored_df = nodes_df.join(flows_df, "vertex", "left").withColumn(
        "score", zero_if_null("flow") + base_rank
    )
    return scored_df.select("node", "in_degree", "out_degree", "score")
