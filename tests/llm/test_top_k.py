import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns
from vigilake.llm.top_k import ColumnarBlock, quantize, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        result += [
            (query_id, rank, vec_id, min(-score, 2**63 - 1))
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return result


@pytest.mark.parametrize("spread", [1, 100])
def test_pruning_reduces_multiplications_and_stays_exact_with_ties(spread):
    vectors = np.rint(
        np.random.default_rng(spread).normal(0, spread, (3000, 32))
    ).astype(int)
    vectors[1000:2000] = vectors[0]
    block = ColumnarBlock(np.arange(3000), vectors.T.astype(float))
    candidates = list(enumerate(vectors.tolist()))
    for query_id in range(20):
        ids, scores = block.search(vectors[query_id].astype(float), query_id, 5)
        assert list(zip(ids, scores)) == [
            row[2:] for row in brute_force_top_k([candidates[query_id]], candidates, 5)
        ]
    assert block.products < 0.7 * 20 * vectors.size


def test_multi_block_search_matches_brute_force(spark):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-4, 5, (900, 12)).tolist())
    )
    queries = make_df(spark, vectors[::3], VECTORS_SCHEMA)
    candidates = with_conflicting_columns(make_df(spark, vectors, VECTORS_SCHEMA))
    result = top_inner_products(queries, candidates, 4, block_components=2500)
    assert_same_rows(result, brute_force_top_k(vectors[::3], vectors, 4))


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [0, 0, 0]),
        (3, []),
        (4, [-5]),
        (5, [2**60 + 1, 0, 1]),
        (6, [9, 1, 1, 1]),
    ]
    vectors = make_df(
        spark,
        [*valid_rows, valid_rows[0], (7, None), (8, [1, None, 1]), (None, [9, 9, 9])],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        top_inner_products(vectors, vectors, 10),
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 10),
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert all(
        top_inner_products(*inputs, 3).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors = make_df(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert collect_rows(vectors.select(quantize(col("embedding"), 256))) == [
        ([128, -1, None, None, None],)
    ]
