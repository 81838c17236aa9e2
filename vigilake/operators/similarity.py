"""An exact Jaccard self-join by prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008).

When each set is sorted by ascending item frequency, two similar sets must share an item in their prefixes.
Only prefix items generate candidate pairs, which avoids joining on each set's most frequent items. Identical
sets are deduplicated before comparison, and no set is ever collected into a single row or task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    desc,
    greatest,
    least,
    lit,
    md5,
    sha2,
    struct,
    substring,
    unhex,
)

from vigilake.functions.columns import integer_divide
from vigilake.operators.skew import (
    SALT_BUCKETS,
    explode_salts,
    salt,
    get_shuffle_partitions,
    with_group_totals,
)
from vigilake.sources.scratch import materialize

_PARTNERS_PER_TILE = 128


def _meets_ratio(numerator: Column, min_ratio: Fraction, denominator: Column) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _tile_count(group_size_col: str) -> Column:
    return integer_divide(col(group_size_col), _PARTNERS_PER_TILE) + 1


def _join_tiles(probe_df: DataFrame, salted_df: DataFrame, join_key: str) -> DataFrame:
    """Join on `join_key` and the `tile` salt column.

    The partition count is explicit because Spark would otherwise size tasks based on the small input.
    """
    return (
        probe_df.repartition(get_shuffle_partitions(probe_df), join_key, "tile")
        .join(salted_df, [join_key, "tile"])
        .drop("tile")
    )


def _fingerprint() -> Column:
    """Return an order-independent hash of a group's items, from sums of two 60-bit slices of their SHA-256 digests."""
    digest = sha2(col("item").cast("string"), 256)
    sums = [
        F.sum(conv(substring(digest, start, 15), 16, 10).cast("decimal(38, 0)"))
        for start in (1, 16)
    ]
    return unhex(md5(concat_ws(":", *[total.cast("string") for total in sums])))


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the items that could be its first match with a similar set.

    The `left` column counts the items remaining from that rank onward. Items are ranked in buckets of equal
    frequency and salt rather than individually. This makes prefixes slightly longer, but only a small histogram
    needs sorting, even for the largest set.
    """
    bucketed = sets.withColumn("rarity", col("frequency") * SALT_BUCKETS + salt("item"))
    frequency_desc_window = Window.partitionBy("set_id").orderBy(desc("rarity"))
    histogram = bucketed.groupBy("set_id", "size", "rarity").count()
    cumulative_counts = histogram.withColumn(
        "left", F.sum("count").over(frequency_desc_window)
    )
    prefix_buckets = cumulative_counts.filter(
        _meets_ratio(col("left"), threshold, col("size"))
    )
    return bucketed.join(
        prefix_buckets.select("set_id", "rarity", "left"), ["set_id", "rarity"]
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`small`, `large`) set pairs with compatible sizes and overlapping prefixes."""
    prefixes = _build_prefixes(sets, threshold)
    # Matching a set of equal or greater size requires more overlap, so a shorter prefix suffices.
    short_prefixes = prefixes.filter(
        _meets_ratio(col("left"), 2 * threshold / (1 + threshold), col("size"))
    )
    small = short_prefixes.select(
        "item", "set_id", "size", "left", explode_salts(_tile_count("frequency"))
    )
    large = prefixes.select(
        "item",
        "set_id",
        "size",
        "left",
        salt("set_id", buckets=_tile_count("frequency")),
    )
    matches = _join_tiles(
        small.toDF("item", "small", "small_size", "small_left", "tile"),
        large.toDF("item", "large", "large_size", "large_left", "tile"),
        "item",
    )
    max_overlap = least("small_left", "large_left")
    could_qualify = _meets_ratio(
        max_overlap, threshold, col("small_size") + col("large_size") - max_overlap
    )
    is_ordered = struct("small_size", "small") < struct("large_size", "large")
    return (
        matches.filter(is_ordered & could_qualify)
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidates that meet the threshold, with their intersection size (`shared`) and Jaccard `similarity`."""
    salted = sets.select(
        col("set_id").alias("small"),
        "item",
        salt("item", buckets=_tile_count("size")).alias("tile"),
    )
    probes = _join_tiles(
        candidates.withColumn("tile", explode_salts(_tile_count("small_size"))),
        salted,
        "small",
    )
    shared_items = probes.join(
        sets.select(col("set_id").alias("large"), "item"), ["large", "item"]
    )
    pairs = shared_items.groupBy(*candidates.columns).agg(count("*").alias("shared"))
    intersection_size = col("shared")
    union_size = col("small_size") + col("large_size") - intersection_size
    similar = pairs.filter(_meets_ratio(intersection_size, threshold, union_size))
    return similar.select(
        "small",
        "large",
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def _with_owners(pairs: DataFrame, owners: DataFrame, side: str) -> DataFrame:
    """Expand each pair to one row per owner of the set on the given side, adding a `<side>_owner` column."""
    side_owners = owners.withColumnsRenamed({"set_id": side, "owner": f"{side}_owner"})
    replicated_pairs = pairs.join(side_owners.select(side, "tile").distinct(), side)
    return _join_tiles(
        replicated_pairs, side_owners.select(side, "tile", f"{side}_owner"), side
    )


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find pairs of owners whose item sets have a Jaccard similarity of at least `threshold`.

    `memberships` must have two columns, in the order (owner, item). Returns `owner_a` < `owner_b`, the number of
    `shared` items and the `similarity`. Owners with fewer than `min_size` distinct items are excluded.
    """
    items = memberships.toDF("owner", "item").distinct()
    hashed = with_group_totals(
        items,
        ["owner"],
        ["item"],
        count("*").alias("size"),
        _fingerprint().alias("set_id"),
    )
    hashed = materialize(hashed.filter(col("size") >= min_size))
    distinct_sets = hashed.drop("owner").distinct()
    sets_with_frequency = with_group_totals(
        distinct_sets, ["item"], ["set_id"], count("*").alias("frequency")
    )
    sets = materialize(sets_with_frequency.filter(col("frequency") > 1))
    owners = with_group_totals(
        hashed.drop("item").distinct(),
        ["set_id"],
        ["owner"],
        count("*").alias("owners"),
    )
    owners = materialize(
        owners.withColumn("tile", salt("owner", buckets=_tile_count("owners")))
    )

    exact_matches = owners.filter(col("owners") > 1).select(
        "set_id", "set_id", "size", lit(1.0)
    )
    near_matches = _verify_candidates(
        _generate_candidate_pairs(sets, threshold), sets, threshold
    )
    set_pairs = near_matches.union(exact_matches.toDF(*near_matches.columns).distinct())
    pairs = _with_owners(_with_owners(set_pairs, owners, "small"), owners, "large")
    small_owner = col("small_owner")
    large_owner = col("large_owner")
    return pairs.filter(
        (col("small") != col("large")) | (small_owner < large_owner)
    ).select(
        least(small_owner, large_owner).alias("owner_a"),
        greatest(small_owner, large_owner).alias("owner_b"),
        "shared",
        "similarity",
    )
