"""k-nearest-neighbour search using a block matrix join over int8-quantised vectors.

A matrix product of the int8 codes gives the pairwise distances between two blocks of quantised
vectors. By the triangle inequality, the exact distance differs from the quantised one by at most
the sum of the two quantisation errors, so nearly all pairs can be pruned without losing recall.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, row_number, size, struct

from vialflow.llm.frames import explode_salts, materialise, salt_for
from vialflow.runtime import get_shuffle_partitions

_CODE_LIMIT = 127
_TILE_ROWS = 512
_RERANK_BATCH_SIZE = 4096
# Allows for floating-point error when a squared distance is computed as a difference of squares.
_ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    query_block: int = 2048,
    corpus_block: int = 16384,
) -> DataFrame:
    """Find the ``k`` nearest rows of ``corpus`` for each query, by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. Returns ``query_id,
    rank, vec_id, score``, where the score is the double-precision distance between the original
    vectors. Ties go to the smaller ``vec_id``. A query with under ``k`` candidates gets them all.

    A query's candidates are the rows with a different id and the same dimensionality. Rows are
    dropped if the id or vector is null, or the vector is empty, zero or has a null or non-finite
    component. Both inputs are deduplicated, and a query id with several vectors gets the ``k``
    smallest distances across all of them.

    Each task holds about ``query_block`` queries and ``corpus_block`` candidates.
    """
    if k < 1:
        raise ValueError("at least one neighbour is wanted")
    # Among identical vectors, only the first k ids other than the query's own can be neighbours.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    corpus = (
        _select_valid_vectors(corpus)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    queries, corpus = materialise(_select_valid_vectors(queries)), materialise(
        corpus.drop("copy")
    )
    row_blocks, col_blocks = (
        lit(max(1, math.ceil(df.count() / block_size)))
        for df, block_size in ((queries, query_block), (corpus, corpus_block))
    )

    salt_key = struct("id", "vector")
    queries = queries.withColumns(
        {"row": salt_for(salt_key, row_blocks), "column": explode_salts(col_blocks)}
    )
    corpus = corpus.withColumns(
        {"row": explode_salts(row_blocks), "column": salt_for(salt_key, col_blocks)}
    )
    # An explicit partition count stops Spark from coalescing blocks, which are small but CPU-heavy.
    num_partitions = get_shuffle_partitions(corpus.sparkSession)
    block_keys = "dimensions", "row", "column"
    left, right = (
        df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for df in (queries, corpus)
    )

    def search(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_block(query_batch, candidates, k)

    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        left.cogroup(right)
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = exists(vector, lambda value: value != 0)
    return (
        df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .select(col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        .distinct()
        .withColumn("dimensions", size("vector"))
    )


@dataclass(frozen=True)
class _Quantised:
    """Vectors with their int8 ``codes``, ``scales`` and quantisation error bounds (``errors``)."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Quantised":
        values = table["vector"].combine_chunks().flatten().to_numpy()
        vectors = values.astype(np.float64).reshape(len(table), -1)
        scales = np.abs(vectors).max(axis=1) / _CODE_LIMIT
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        sq_norms = np.square(dequantised).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norms)
        return cls(table["id"].to_numpy(), vectors, codes, scales, sq_norms, errors)

    def distance_bounds(self, other: "_Quantised") -> tuple[np.ndarray, np.ndarray]:
        # BLAS has no integer matrix multiplication, but floats represent these integers exactly.
        dtype = (
            np.float32 if self.codes.shape[1] * _CODE_LIMIT**2 < 2**24 else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        sq_distances = self.squares[:, None] + other.squares
        sq_distances -= 2 * self.scales[:, None] * other.scales * dot_products
        distances = np.sqrt(sq_distances.clip(0))
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def _search_block(query_batch: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Scan the candidates tile by tile, keeping each query's ``k`` nearest in a max-heap."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(query_batch))]
    if heaps:
        queries = _Quantised.of(query_batch)
        for start in range(0, len(candidates), _TILE_ROWS):
            _merge_tile(
                queries, _Quantised.of(candidates.slice(start, _TILE_ROWS)), heaps, k
            )
    neighbours = [entry for heap in heaps for entry in heap]
    return pa.table(
        {
            "query_id": np.repeat(
                query_batch["id"].to_numpy(), [len(heap) for heap in heaps]
            ),
            "vec_id": pa.array(
                [-negated_id for _, negated_id in neighbours], pa.int64()
            ),
            "score": pa.array(
                [-negated_score for negated_score, _ in neighbours], pa.float64()
            ),
        }
    )


def _merge_tile(
    queries: _Quantised, tile: _Quantised, heaps: list[list], k: int
) -> None:
    lower, upper = queries.distance_bounds(tile)
    is_self_match = queries.ids[:, None] == tile.ids
    thresholds = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
    if len(tile.ids) >= k and np.isinf(thresholds).any():
        upper[is_self_match] = np.inf
        thresholds = np.minimum(
            thresholds, np.partition(upper, k - 1, axis=1)[:, k - 1]
        )

    candidate_pairs = np.argwhere(~(is_self_match | (lower > thresholds[:, None])))
    for start in range(0, len(candidate_pairs), _RERANK_BATCH_SIZE):
        rows, columns = candidate_pairs[start : start + _RERANK_BATCH_SIZE].T
        scores = np.sqrt(
            np.square(queries.vectors[rows] - tile.vectors[columns]).sum(axis=1)
        )
        for row, score, vec_id in zip(
            rows.tolist(), scores.tolist(), tile.ids[columns].tolist()
        ):
            push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
            push(heaps[row], (-score, -vec_id))
