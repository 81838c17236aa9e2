import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)
from vigilake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def exact_quantile(mean: float, level: float) -> int:
    cdf = accumulate(
        math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count()
    )
    return (
        next(n for n, cumulative_prob in enumerate(cdf) if cumulative_prob > level)
        if mean
        else 0
    )


def test_quantiles_are_exact_for_small_and_large_means(spark):
    means = (0.0, 1e-4, 0.7, 3.0, 21.5, 900.0, 20_000.0)
    levels = (1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999)
    cases = [(mean, level) for mean in means for level in levels]
    quantile = poisson_quantile(col("mean"), col("level"))
    result = make_df(spark, cases, "mean double, level double").select("*", quantile)
    assert collect_rows(result) == [(*case, exact_quantile(*case)) for case in cases]


def test_sampling_rates_follow_weights_or_temperature(spark):
    docs = make_df(
        spark,
        [(1, "a" * 90, "big"), (2, "a" * 10, None), (3, None, "void")],
        DOCS_SCHEMA,
    )
    expected_temperature_rates = [
        ("big", 0.75, 75 / 90),
        (None, 0.25, 2.5),
        ("void", 0.0, 0.0),
    ]
    assert_same_rows(
        compute_sampling_rates(docs).select("source", "target_share", "rate"),
        expected_temperature_rates,
    )
    weighted_rates = compute_sampling_rates(
        docs, {None: 1, "void": 5, "absent": 5}, budget=30
    )
    assert_same_rows(
        weighted_rates.select("source", "rate"),
        [("big", 0.0), (None, 3.0), ("void", 0.0)],
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"big": -1})


def test_mixture_matches_weights_and_order_is_independent_of_partitioning(spark):
    docs = make_df(
        spark,
        [
            (doc_id, "same", "web" if doc_id >= 1000 else "books")
            for doc_id in range(10_000)
        ],
        DOCS_SCHEMA,
    )
    rates = compute_sampling_rates(docs, {"web": 0.6, "books": 0.4})
    mixed = records(mix_sources(docs, rates))
    assert Counter(row["source"] for row in mixed) == pytest.approx(
        {"web": 6000, "books": 4000}, rel=0.05
    )
    assert sum(row["source"] == "books" for row in mixed[:1000]) == pytest.approx(
        400, rel=0.15
    )
    sampled_web_ids = {row["doc_id"] for row in mixed if row["source"] == "web"}
    assert len(sampled_web_ids) == pytest.approx(
        9000 * (1 - math.exp(-6000 / 9000)), rel=0.05
    )
    assert [row["shuffle_key"] for row in mixed] == sorted(
        {row["shuffle_key"] for row in mixed}
    )
    assert (
        records(mix_sources(docs.repartition(5), rates))
        == mixed
        != records(mix_sources(docs, rates, seed=1))
    )


def test_small_source_is_upsampled_in_blocks(spark):
    docs = make_df(spark, [(1, "a", "rare")], DOCS_SCHEMA)
    mixed = records(mix_sources(docs, compute_sampling_rates(docs, budget=5000)))
    assert (
        sorted(row["copy"] for row in mixed) == list(range(mixed[0]["copies"]))
        and 4700 < len(mixed) < 5300
    )


def test_sampling_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(*row, None) for row in EDGE_CASE_ROWS], DOCS_SCHEMA)
    )
    mixed = records(
        mix_sources(
            docs,
            compute_sampling_rates(docs, budget=12 * len(EDGE_CASE_ROWS), size=lit(1)),
        )
    )
    assert_conflicting_columns_preserved(mixed)
    sample_counts = Counter(
        (row["doc_id"], row["text"], row["copies"]) for row in mixed
    )
    assert {
        key[:2]: n_rows / key[2] for key, n_rows in sample_counts.items()
    } == Counter(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], DOCS_SCHEMA)
    assert mix_sources(docs, compute_sampling_rates(docs)).isEmpty()
