"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from vigilake.functions.columns import all_not_null

SALT_BUCKETS = 256
BROADCAST_BYTES = 64 * 2**20

# Any key outside the top 1,000 holds less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
_SAMPLE_FRACTION = 0.01

# A sketch of this size captures every key that holds at least 0.1% of the rows.
_MAX_TRACKED_KEYS = 4 * _MAX_SALTED_KEYS


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(*columns: Column | str, buckets: Column | int = SALT_BUCKETS) -> Column:
    """Hash `columns` into a salt bucket that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(buckets))


def explode_salts(buckets: Column | int = SALT_BUCKETS) -> Column:
    """Generate one row for each possible `salt` value."""
    return explode(sequence(lit(0).cast("long"), lit(buckets) - 1))


def count_with_hot_keys(rows: DataFrame, key: Column) -> tuple[int, dict]:
    """Return the exact row count and approximate counts of the hottest keys, using one scan and fixed memory."""
    sketch = expr(f"approx_top_k(key, {_MAX_SALTED_KEYS}, {_MAX_TRACKED_KEYS})")
    total, hot_key_counts = (
        rows.select(key.alias("key")).agg(count("*"), sketch).first()
    )
    return total, dict(hot_key_counts)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but without sending a whole group to one task.

    Rows are joined to the aggregates on `keys` and a salt derived from `salt_cols`. A group's aggregates are
    replicated only to the salts it uses, so small groups add no overhead. Rows with a null key are dropped.
    """
    salted = rows.filter(all_not_null(*keys)).withColumn("_salt", salt(*salt_cols))
    group_totals = salted.groupBy(*keys).agg(
        *totals, collect_set("_salt").alias("_salt")
    )
    return salted.join(
        group_totals.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


class Lookup:
    """A lookup table joined on `keys` that is expected, but not guaranteed, to be small.

    Measuring its size triggers one action, so materialize it first if it is expensive to compute. A small table
    is broadcast to avoid a shuffle. A larger one falls back to a shuffle join with the hot keys salted.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self._entries, self._keys = lookup_df, list(keys)
        size_bytes = (
            lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        self._fits = size_bytes <= BROADCAST_BYTES
        self.is_empty = size_bytes == 0

    def join(
        self, rows: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join `rows` to the lookup table on its keys and `condition`. Supports inner, left, semi and anti joins."""
        if self._fits:
            lookup_df, keys = broadcast(self._entries), self._keys
        else:
            (rows, lookup_df), keys = self._salted(rows), [*self._keys, "_salt"]
        aliases = {key: f"_entry_{key}" for key in keys}
        predicates = [col(key) == col(aliases[key]) for key in keys] + (
            [] if condition is None else [condition]
        )
        return rows.join(lookup_df.withColumnsRenamed(aliases), predicates, how).drop(
            "_salt", *aliases.values()
        )

    def _salted(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add `_salt` to both sides of the join. Sampling affects which keys are salted, never the join result.

        The salt is derived from the input partition ID, so identical rows are distributed as well.
        """
        key_hash = xxhash64(
            *[
                col(key).try_cast(dtype)
                for key, dtype in rows.dtypes
                if key in self._keys
            ]
        )
        key_counts = rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
        hot_key_hashes = [
            row[0] for row in key_counts.orderBy(desc("count")).take(_MAX_SALTED_KEYS)
        ]
        buckets = when(
            key_hash.isin(hot_key_hashes), get_shuffle_partitions(rows)
        ).otherwise(1)
        return (
            rows.withColumn("_salt", (spark_partition_id() % buckets).cast("long")),
            self._entries.withColumn("_salt", explode_salts(buckets)),
        )
