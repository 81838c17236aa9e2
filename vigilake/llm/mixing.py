"""Mix sources to target weights by Poisson resampling, using only Spark's built-in functions.

A source that must supply twice its size has a sampling rate of 2. Each of its documents is then repeated a
Poisson-distributed number of times with that mean. The random draw is a hash of the document, so it needs no
coordination and is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    factorial,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vigilake.functions.columns import evaluate_once, zero_if_null
from vigilake.llm.frames import deterministic_uniform, unique_column_name
from vigilake.operators.skew import Lookup, get_shuffle_partitions
from vigilake.sources.scratch import materialize

_COPIES_PER_BLOCK = 1024
_PARTITION_BYTES = 128 * 2**20


def _log_factorial(count: Column) -> Column:
    """Compute log(count!) exactly up to 20!, the largest that fits in a long, and by Stirling's series above that."""
    n = count.cast("double")
    series = (
        (n + 0.5) * log(n)
        - n
        + math.log(2 * math.pi) / 2
        + 1 / (12 * n)
        - 1 / (360 * n * n * n)
    )
    return when(count <= 20, log(factorial(count))).otherwise(series)


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`, or 0 if `mean` is not positive.

    Terms are computed in log space to avoid underflow for a large mean. The sum covers only a range around the
    mean; the probability mass outside it is negligible at double precision.
    """
    half_width = 9 * sqrt(mean) + 9
    lower = greatest(floor(mean - half_width), lit(0))
    upper = ceil(mean + half_width)

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        mass = acc["mass"] + exp(count * log(mean) - mean - _log_factorial(count))
        return when(acc["mass"] > probability, acc).otherwise(
            struct(count.alias("count"), mass.alias("mass"))
        )

    initial = struct(lower.alias("count"), lit(0.0).alias("mass"))
    return when(
        mean > 0, aggregate(sequence(lower, upper), initial, accumulate_cdf)["count"]
    ).otherwise(0)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    budget: float | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `size`, `text_bytes`, `target_share` of the mixture and required sampling `rate` per `source`.

    A null source is treated like any other. A source of size 0 gets no share, and the other shares sum to 1.

    Args:
        weights: The relative weight of each source. Unlisted sources are excluded.
        temperature: Without `weights`, each source is weighted by its size to the power of 1 / temperature.
        budget: The total size of the mixture. Defaults to the size of `docs`.
        size: A document's size. Defaults to its text length in characters. Null and negative sizes count as 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [budget or 0, *(weights or {}).values()]
    ):
        raise ValueError(
            "the temperature must be positive, and the budget and weights finite and not negative"
        )
    doc_size = greatest(
        (length("text") if size is None else size).cast("double"), lit(0.0)
    )
    totals = F.sum(doc_size).alias("size"), zero_if_null(
        F.sum(octet_length("text"))
    ).alias("text_bytes")
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = [
            when(col("source").eqNullSafe(name), float(share))
            for name, share in weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0.0))
    sources = materialize(
        docs.groupBy("source")
        .agg(*totals)
        .withColumn("weight", when(col("size") > 0, weight))
    )
    total_weight, total_size = sources.agg(
        zero_if_null(F.sum("weight")), zero_if_null(F.sum("size"))
    ).first()
    share = zero_if_null(try_divide("weight", lit(total_weight)))
    rate = zero_if_null(
        try_divide(share * (total_size if budget is None else budget), "size")
    )
    return sources.select(
        "source", "size", "text_bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the per-source rates from `compute_sampling_rates`, and return all copies in random order.

    Adds `rate`, the document's number of `copies`, the zero-based `copy` index, and `shuffle_key`, by which the
    result is globally sorted. The rows and their order depend on `seed` but not on how `docs` is partitioned.

    Documents sampled zero times are dropped, as are those whose source has no rate. Null ids and null or empty texts
    are sampled normally; rows with the same id and text get the same count. Empty input gives empty output.
    """
    max_rate, output_bytes = rates.agg(
        zero_if_null(F.max("rate")), zero_if_null(F.sum(expr("rate * text_bytes")))
    ).first()
    # Wrap the join key in an array for a null-safe join: arrays containing null compare equal.
    join_key = array("source").alias("source")
    wrapped = docs.drop("rate").select(join_key, struct("*").alias("row"))
    with_rates = (
        Lookup(rates.select(join_key, "rate"), ["source"])
        .join(wrapped)
        .select("row.*", "rate")
    )

    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    block_col = unique_column_name(docs, "_block")
    sampled = with_rates.withColumn(
        "copies",
        evaluate_once(poisson_quantile(col("rate"), deterministic_uniform(doc_hash))),
    ).filter("copies > 0")
    blocks = sampled.withColumn(
        block_col, explode(sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_BLOCK)))
    )
    num_partitions = max(
        get_shuffle_partitions(docs), math.ceil(output_bytes / _PARTITION_BYTES)
    )
    if max_rate > _COPIES_PER_BLOCK:
        # Avoid skew: a tiny source with a large share would otherwise be exploded in the few tasks that read it.
        blocks = blocks.repartition(num_partitions, doc_hash, block_col)
    last_copy = least(col(block_col) + _COPIES_PER_BLOCK, "copies") - 1
    copies = blocks.withColumn("copy", explode(sequence(block_col, last_copy))).drop(
        block_col
    )

    # The keys are uniform, so equal-width range partitions give a global sort without the sampling pass of `orderBy`.
    keyed = copies.withColumn("shuffle_key", deterministic_uniform(doc_hash, "copy"))
    partitioned = keyed.repartitionById(
        num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")
