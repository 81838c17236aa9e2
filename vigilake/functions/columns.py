"""General-purpose column expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how downstream filters use it.

    Catalyst inlines a projected expression into each filter that it pushes down, which would repeat a
    regex match or a JSON parse. Wrapping the expression in a generator prevents this.
    """
    return explode(array(expr))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def one_if(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if there are none."""
    return zero_if_null(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike `/`, this stays exact beyond 2^53."""
    return call_function("div", dividend, lit(divisor))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Fingerprint a row with two 64-bit hashes. `xxhash64` skips nulls, so per-column null flags are hashed too."""
    return [xxhash64(lit(seed), *columns, *map(isnull, columns)) for seed in (1, 2)]


def verdict(passed: Column) -> Column:
    return when(passed, "passed").otherwise("failed")


def percentiles(value: Column | str, **quantiles: float) -> list[Column]:
    """Compute named approximate percentiles from one fixed-size mergeable sketch, with at most 0.1% rank error."""
    estimates = percentile_approx(value, list(quantiles.values()), accuracy=1000)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
