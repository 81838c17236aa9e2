"""Exact top-k maximum inner product search, using branch and bound over a columnar layout.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Each block of candidates is
stored with one row per dimension. Scores are accumulated a few dimensions at a time, starting with the query's
largest-magnitude components. After each step, the residual norms of the query and candidate give an upper bound on
the remaining score, and candidates that can no longer reach the top k are pruned.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    floor,
    isnull,
    monotonically_increasing_id,
    row_number,
    size,
    transform,
    when,
)

from vigilake.functions.columns import all_not_null, evaluate_once, zero_if_null
from vigilake.llm.workers import ship_package
from vigilake.operators.skew import explode_salts, salt, get_shuffle_partitions
from vigilake.sources.scratch import materialize

_STEPS = 8
_MAX_EXACT_DOUBLE = 2.0**52
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if x is null or not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x * scale))

    return transform(vector.cast("array<double>"), quantize_component)


class ColumnarBlock:
    """Candidate vectors with one row of `columns` per dimension. `products` counts multiplications across searches."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self.ids = ids
        self.columns = columns
        self.products = 0
        self._squares = np.square(columns.astype(float))
        # Inflate the squared norms slightly so the bounds hold despite rounding error.
        self._masses = self._squares.sum(axis=0) * (1 + 1e-9)

    def _scores(
        self, query: np.ndarray, dims: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        self.products += len(dims) * len(candidates)
        return query[dims] @ _submatrix(self.columns, dims, candidates)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, excluding any whose id is `query_id`."""
        active = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids), self.columns.dtype)
        residual_sq_norms = self._masses
        remaining_dims = np.argsort(-np.abs(query))[: np.count_nonzero(query)]
        threshold = -math.inf
        dims_per_step = -(-len(query) // _STEPS)
        num_probes = 8 * k
        while len(remaining_dims):
            dims = remaining_dims[:dims_per_step]
            remaining_dims = remaining_dims[dims_per_step:]
            scores = scores + self._scores(query, dims, active)
            if len(active) <= num_probes:
                continue
            # Fully score the best candidates so far to get a lower bound on the k-th best score.
            probes = np.argpartition(scores, -num_probes)[-num_probes:]
            probes = probes[self.ids[active[probes]] != query_id]
            if len(probes) >= k:
                threshold = max(
                    threshold,
                    np.sort(
                        scores[probes]
                        + self._scores(query, remaining_dims, active[probes])
                    )[-k],
                )
            residual_sq_norms = residual_sq_norms - _submatrix(
                self._squares, dims, active
            ).sum(axis=0)
            can_qualify = threshold - scores <= np.sqrt(
                residual_sq_norms * np.square(query[remaining_dims].astype(float)).sum()
            )
            # Fancy indexing costs more than reading whole rows, so defer pruning until most candidates can be dropped.
            if 4 * np.count_nonzero(can_qualify) <= len(self.ids):
                active = active[can_qualify]
                scores = scores[can_qualify]
                residual_sq_norms = residual_sq_norms[can_qualify]
        is_eligible = (self.ids[active] != query_id) & (scores >= threshold)
        ids = self.ids[active[is_eligible]]
        scores = scores[is_eligible]
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]


def _submatrix(matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        matrix[rows]
        if len(columns) == matrix.shape[1]
        else matrix[rows[:, None], columns]
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Return a matrix with one zero-padded vector per row."""
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        num_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        query_matrix = _to_padded_matrix(queries["vector"], num_dims)
        candidate_matrix = _to_padded_matrix(candidates["vector"], num_dims)
        score_bound = math.prod(
            np.linalg.norm(matrix, axis=1).max()
            for matrix in (query_matrix, candidate_matrix)
        )
        # Doubles are fast and exact for integers below this limit. Otherwise use arbitrary-precision Python ints.
        dtype = float if score_bound < _MAX_EXACT_DOUBLE else object
        block = ColumnarBlock(
            candidates["vec_id"].to_numpy(),
            np.ascontiguousarray(candidate_matrix.T, dtype),
        )
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), query_matrix.astype(dtype)
        ):
            ids, scores = block.search(query, query_id, k)
            results.append(
                [
                    np.full(len(ids), query_id),
                    ids,
                    np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
                ]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _index_vectors(vectors_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the valid vectors with a unique `number`, and estimate their total component count after padding."""
    typed_df = vectors_df.select(
        col("vec_id").cast("long"),
        evaluate_once(col("vector").cast("array<bigint>")).alias("vector"),
    )
    valid_df = typed_df.filter(all_not_null("vec_id") & ~exists("vector", isnull))
    indexed_df = materialize(
        valid_df.withColumn("number", monotonically_increasing_id())
    )
    return (
        indexed_df,
        indexed_df.agg(count("*") * (zero_if_null(F.max(size("vector"))) + 1)).first()[
            0
        ],
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    block_components: int = 2**21,
) -> DataFrame:
    """Return the top `k` candidates per query by inner product: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. They are partitioned into blocks
    of about `block_components` values, and each pair of blocks is searched in one task, so nothing is broadcast.

    Candidates with the query's own id are excluded. Ties go to the smaller id, and a query with fewer than `k`
    candidates returns them all. Rows with a null id, vector or component are dropped; shorter vectors are
    zero-padded. Queries are deduplicated but candidates are not, and different queries with the same id share a
    ranking. Scores are clipped to the int64 range. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(candidates_df.sparkSession)
    indexed_queries_df, query_components = _index_vectors(
        queries_df.select("vec_id", "vector").distinct()
    )
    indexed_candidates_df, candidate_components = _index_vectors(candidates_df)
    num_query_blocks = query_components // block_components + 1
    # Use smaller candidate blocks, down to a minimum size, when tasks would otherwise sit idle.
    blocks_for_parallelism = min(
        get_shuffle_partitions(indexed_candidates_df) // num_query_blocks,
        16 * candidate_components // block_components,
    )
    num_candidate_blocks = max(
        candidate_components // block_components + 1, blocks_for_parallelism
    )

    def group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
        tiled_df = df.select(
            "vec_id",
            "vector",
            query_block.alias("row"),
            candidate_block.alias("column"),
        )
        return tiled_df.groupBy("row", "column")

    query_tiles = group_by_tile(
        indexed_queries_df,
        salt("number", buckets=num_query_blocks),
        explode_salts(num_candidate_blocks),
    )
    candidate_tiles = group_by_tile(
        indexed_candidates_df,
        explode_salts(num_query_blocks),
        salt("number", buckets=num_candidate_blocks),
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    matches_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda queries, candidates: _search_tile(queries, candidates, k), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
