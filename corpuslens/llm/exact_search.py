"""Exact top-k inner product search, pruned with multi-resolution segment statistics.

For two vectors split into segments of length ``n``, the squared distance is bounded below by the
sum over segments of ``n * (difference of means ** 2 + difference of standard deviations ** 2)``
(Hwang, Han and Ahn, 2012). Since ``2 * score = |query| ** 2 + |row| ** 2 - distance ** 2``, the
current k-th best score gives the maximum distance for a candidate row. The bound is checked from
coarse to fine resolution, and exact scores are computed only for pairs that pass every level.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from corpuslens.llm import vector_blocks as blocks
from corpuslens.llm.vector_blocks import (
    BLOCK_VALUES,
    ROUNDING_TOLERANCE,
    Block,
    TopKBuffer,
)
from corpuslens.operators.ordering import top_rows

_QUERIES_PER_TILE = 128
_FIRST_TILE_ROWS = 64
_ROWS_PER_TILE = 1024
_MAX_SCORE = np.iinfo(np.int64).max


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, 1-based ``rank``, ``key`` and ``score``.

    Ties are broken by the smaller key, and rows with the query's own key are excluded. Integer
    vectors produce exact long scores, clamped to the long range; other types produce doubles.
    Rows with a null key, a null vector, or a null or non-finite component are ignored. Short
    vectors are zero-padded. Duplicate rows match separately, but queries are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = blocks.select_valid_vectors(rows, key, vector_col)
    queries = blocks.select_valid_vectors(queries, key, vector_col)
    (n_rows, row_width), (n_queries, query_width) = map(
        blocks.count_and_width, (rows, queries)
    )
    width = max(row_width, query_width)
    block_rows = max(1, block_values // width)
    n_shards = max(
        1, math.ceil(n_rows / blocks.get_rows_per_shard(rows, n_rows, block_rows))
    )
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (rows, queries)
    )

    all_shards = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    candidates_df = blocks.search_blocks(
        blocks.deduplicate_queries(queries).withColumn("shard", all_shards),
        rows.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(n_shards))),
        math.ceil(n_queries / block_rows),
        n_shards,
        partial(_search_block, k, width),
        f"query_id long, id long, score {'long' if is_integral else 'double'}",
    )
    top_k_df = top_rows(candidates_df, [F.desc("score"), "id"], k, by=["query_id"])
    return top_k_df.select("query_id", "rank", F.col("id").alias(key), "score")


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute per-segment means and standard deviations at each resolution, coarse to fine.

    Values are scaled so that the distance between two summaries equals the lower bound.
    """
    n, width = vectors.shape
    summaries = []
    for length in sorted(
        {max(2, math.ceil(width / parts)) for parts in (4, 16, width)}
    )[::-1]:
        padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, -width % length)))
        segments = padded.reshape(n, math.ceil(width / length), length)
        summaries.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * length**0.5
        )
    return summaries


def find_candidate_pairs(
    queries: list[np.ndarray], rows: list[np.ndarray], min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of pairs whose score upper bound reaches ``min_scores``."""
    sq_norm_sums = blocks.squared_lengths(queries[0])[:, None] + blocks.squared_lengths(
        rows[0]
    )
    limits = sq_norm_sums * (1 + ROUNDING_TOLERANCE) - 2 * min_scores[:, None]
    query_idx = np.arange(len(min_scores))
    row_idx = np.arange(len(rows[0]))
    mask = np.ones(limits.shape, bool)
    for query_level, row_level in zip(queries, rows):
        mask &= (
            blocks.squared_distances(query_level[query_idx], row_level[row_idx])
            <= limits
        )
        has_row = mask.any(axis=1)
        has_query = mask.any(axis=0)
        if not (has_row.all() and has_query.all()):
            query_idx = query_idx[has_row]
            row_idx = row_idx[has_query]
            mask = mask[has_row][:, has_query]
            limits = limits[has_row][:, has_query]
    query_pos, row_pos = np.nonzero(mask)
    return query_idx[query_pos], row_idx[row_pos]


def _search_block(
    k: int, width: int, query_table: pa.Table, row_table: pa.Table
) -> pa.Table:
    queries = Block.of(query_table, width)
    rows = Block.of(row_table, width)
    rows = rows.take(blocks.prune_duplicate_vectors(rows, k))
    query_levels = segment_statistics(queries.vectors)
    top_k = TopKBuffer(queries, k)
    for tile in map(rows.take, _iter_growing_tiles(len(rows.ids))):
        row_levels = segment_statistics(tile.vectors)
        for query_slice in blocks.iter_slices(len(queries.ids), _QUERIES_PER_TILE):
            slice_levels = [level[query_slice] for level in query_levels]
            left, right = find_candidate_pairs(
                slice_levels, row_levels, -top_k.limit[query_slice]
            )
            for query_idx, row_idx in blocks.iter_pair_chunks(
                left + query_slice.start, right, width
            ):
                cost = -_inner_products(
                    queries.vectors[query_idx], tile.vectors[row_idx]
                )
                in_limit = cost <= top_k.limit[query_idx]
                top_k.offer(
                    query_idx[in_limit], tile.ids[row_idx[in_limit]], cost[in_limit]
                )
    query_ids, ids, cost = top_k.entries()
    return pa.table({"query_id": query_ids, "id": ids, "score": -cost})


def _iter_growing_tiles(n_rows: int) -> Iterator[slice]:
    """Yield small tiles first, since nothing can be pruned until the top-k buffers are full."""
    start = 0
    while start < n_rows:
        end = start + min(max(start, _FIRST_TILE_ROWS), _ROWS_PER_TILE)
        yield slice(start, end)
        start = end


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, clamping integer results to the long range.

    Integer sums wrap on overflow, so any result that fits in a long is exact.
    """
    products = np.einsum("ij,ij->i", left, right)
    max_abs = max(
        -float(left.min()), float(left.max()), -float(right.min()), float(right.max())
    )
    if products.dtype.kind == "i" and max_abs**2 * left.shape[1] >= _MAX_SCORE:
        exact_products = (left.astype(object) * right.astype(object)).sum(axis=1)
        return np.clip(exact_products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    return products
