"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and serialized with the tasks. Every row is assigned to a
leaf. A query visits leaves in best-bin-first order and is routed only to the shards that hold them.
The number of leaves to visit is calibrated by running a brute-force search on a sample of the
queries, then increasing the visit count until it reaches the target recall.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import nested_literal
from corpuslens.llm import vector_blocks as blocks
from corpuslens.llm.columns import sliced_udf
from corpuslens.llm.kmeans_tree import KMeansTree
from corpuslens.llm.sampling import bounded_sample
from corpuslens.llm.vector_blocks import (
    BLOCK_VALUES,
    ROUNDING_TOLERANCE,
    Block,
    TopKBuffer,
)
from corpuslens.operators.ordering import top_rows
from corpuslens.reporting import log_metrics

_RESULT_SCHEMA = "query_id long, id long, score double"
_VISITS_SCHEMA = "array<struct<shard: long, leaves: array<int>>>"
_ARROW_VISITS = pa.list_(
    pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
)
_TILE_SIZE = 512


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.95,
    branching: int = 16,
    leaf_size: int = 32,
    max_fit_rows: int = 20_000,
    max_calibration_queries: int = 256,
    block_values: int = BLOCK_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each query.

    Returns ``query_id``, a 1-based ``rank``, ``key`` and ``score``, the exact distance in double
    precision. Ties go to the smaller key, and a query never matches a row with its own key. Rows
    with a null key, a null or zero vector, or a null or non-finite component are excluded. Short
    vectors are zero-padded. Queries are deduplicated, but duplicate rows each count as a match.

    The tree is fitted on at most ``max_fit_rows`` rows, with ``leaf_size`` of them per leaf. The
    ``recall`` is measured on at most ``max_calibration_queries`` queries against all rows, and
    logged. Both samples are hash-based, so the result does not depend on storage order.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("need k >= 1 and 0 < recall <= 1")
    is_nonzero = F.exists("vector", lambda x: x != 0)
    rows = blocks.select_valid_vectors(rows, key, vector).filter(is_nonzero)
    queries = blocks.select_valid_vectors(queries, key, vector).filter(is_nonzero)
    queries = materialize(blocks.deduplicate_queries(queries))
    (n_rows, row_width), (n_queries, query_width) = map(
        blocks.count_and_width, (rows, queries)
    )
    width = max(row_width, query_width)

    training_sample = _to_block(
        bounded_sample(rows, n_rows, max_fit_rows).toArrow(), width
    )
    tree = KMeansTree(training_sample.vectors, branching, leaf_size, seed)
    leaf_udf = sliced_udf(
        lambda v: pa.array(tree.leaves_of(_to_float_matrix(v, width))), "int"
    )
    indexed_df = materialize(rows.withColumn("leaf", leaf_udf("vector")))
    leaf_counts = np.zeros(len(tree.centres), np.int64)
    for leaf, count in indexed_df.groupBy("leaf").count().collect():
        leaf_counts[leaf] = count

    query_sample = _to_block(
        bounded_sample(queries, n_queries, max_calibration_queries).toArrow(), width
    )
    n_visits = _calibrate_visit_count(tree, indexed_df, query_sample, k, recall)

    # Give leaves consecutive offset ranges and shard by offset, so a skewed leaf spans many shards.
    rows_per_block = max(1, block_values // width)
    rows_per_shard = blocks.get_rows_per_shard(rows, n_rows, rows_per_block)
    leaf_start = nested_literal(
        (np.cumsum(leaf_counts) - leaf_counts).tolist(), "array<long>"
    )[F.col("leaf")]
    leaf_row_count = nested_literal(leaf_counts.tolist(), "array<long>")[F.col("leaf")]
    row_offset = leaf_start + F.pmod(F.xxhash64("id", "vector"), leaf_row_count)
    route_udf = sliced_udf(
        partial(_route_queries, tree, leaf_counts, rows_per_shard, n_visits, k),
        _VISITS_SCHEMA,
    )
    candidates = blocks.search_blocks(
        queries.select("id", "vector", F.inline(route_udf("vector"))),
        indexed_df.withColumn("shard", F.floor(row_offset / rows_per_shard)),
        math.ceil(n_queries / rows_per_block),
        math.ceil(n_rows / rows_per_shard),
        partial(_search_block, k, width),
        _RESULT_SCHEMA,
    )
    top_k_df = top_rows(candidates, ["score", "id"], k, by=["query_id"])
    return top_k_df.select("query_id", "rank", F.col("id").alias(key), "score")


def _to_float_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return blocks.as_matrix(vectors, width).astype(np.float64, copy=False)


def _to_block(table: pa.Table | pa.RecordBatch, width: int) -> Block:
    return Block(table["id"].to_numpy(), _to_float_matrix(table["vector"], width))


def _calibrate_visit_count(
    tree: KMeansTree, indexed_df: DataFrame, queries: Block, k: int, recall: float
) -> int:
    """Increase the leaf visit count by 10% at a time until the queries reach the target recall."""
    candidates = indexed_df.mapInArrow(
        partial(_brute_force_search, queries, k), f"{_RESULT_SCHEMA}, leaf int"
    )
    neighbour_leaves = defaultdict(list)
    for row in top_rows(
        candidates, ["score", "id", "leaf"], k, by=["query_id"]
    ).collect():
        neighbour_leaves[row.query_id].append(row.leaf)

    visit_ranks = []
    for query_id, query in zip(queries.ids.tolist(), queries.vectors):
        rank_by_leaf = {leaf: i for i, leaf in enumerate(tree.best_bins(query))}
        visit_ranks += [rank_by_leaf[leaf] for leaf in neighbour_leaves[query_id]]
    visit_ranks = np.array(visit_ranks or [0])

    n_visits = 1
    while (measured_recall := np.mean(visit_ranks < n_visits)) < recall:
        n_visits = math.ceil(1.1 * n_visits)
    log_metrics(
        "nearest neighbours",
        {"leaf_visits": n_visits, "recall": round(float(measured_recall), 4)},
    )
    return n_visits


def _brute_force_search(
    queries: Block, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("id")
        rows = _to_block(batch, queries.vectors.shape[1])
        top_k = TopKBuffer(queries, k)
        query_indices = np.arange(len(queries.ids))
        _update_top_k(
            top_k,
            queries,
            query_indices,
            rows.take(blocks.prune_duplicate_vectors(rows, k)),
            k,
        )
        query_ids, ids, scores = top_k.entries()
        leaves = batch["leaf"].take(np.searchsorted(rows.ids, ids))
        yield pa.record_batch(
            {"query_id": query_ids, "id": ids, "score": scores, "leaf": leaves}
        )


def _route_queries(
    tree: KMeansTree,
    leaf_counts: np.ndarray,
    rows_per_shard: int,
    n_visits: int,
    k: int,
    queries: pa.Array,
) -> pa.Array:
    """Return the leaves each query visits, grouped by shard.

    A query continues past ``n_visits`` leaves until they contain more than ``k`` rows in total.
    """
    ends = np.cumsum(leaf_counts).tolist()
    sizes = leaf_counts.tolist()
    shards_by_leaf = [
        (
            range((end - size) // rows_per_shard, (end - 1) // rows_per_shard + 1)
            if size
            else ()
        )
        for end, size in zip(ends, sizes)
    ]

    def route_query(query: np.ndarray) -> pa.Array:
        leaves_by_shard = defaultdict(list)
        n_candidates = 0
        for rank, leaf in enumerate(tree.best_bins(query)):
            if rank >= n_visits and n_candidates > k:
                break
            n_candidates += sizes[leaf]
            for shard in shards_by_leaf[leaf]:
                leaves_by_shard[shard].append(leaf)
        return pa.array([list(leaves_by_shard.items())], _ARROW_VISITS)

    return pa.concat_arrays(
        [
            route_query(query)
            for query in _to_float_matrix(queries, tree.centres.shape[1])
        ]
    )


def _search_block(
    k: int, width: int, query_table: pa.Table, row_table: pa.Table
) -> pa.Table:
    queries = _to_block(query_table, width)
    rows = _to_block(row_table, width)
    row_indices = blocks.prune_duplicate_vectors(rows, k)
    rows_by_leaf = _group_by_key(row_indices, row_table["leaf"].to_numpy()[row_indices])
    routes = query_table["leaves"].combine_chunks()
    queries_by_leaf = _group_by_key(
        pc.list_parent_indices(routes).to_numpy(), routes.flatten().to_numpy()
    )
    top_k = TopKBuffer(queries, k)
    for leaf in rows_by_leaf.keys() & queries_by_leaf.keys():
        _update_top_k(
            top_k, queries, queries_by_leaf[leaf], rows.take(rows_by_leaf[leaf]), k
        )
    return pa.table(list(top_k.entries()), ["query_id", "id", "score"])


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys)
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], group_starts[1:])))


def _update_top_k(
    top_k: TopKBuffer, queries: Block, query_indices: np.ndarray, rows: Block, k: int
) -> None:
    """Prefilter rows with a matrix product, then compute exact distances for top-k candidates."""
    for row_tile in map(rows.take, blocks.iter_slices(len(rows.ids), _TILE_SIZE)):
        for tile_indices in (
            query_indices[s] for s in blocks.iter_slices(len(query_indices), _TILE_SIZE)
        ):
            query_tile = queries.take(tile_indices)
            approx_sq_dist = blocks.squared_distances(
                query_tile.vectors, row_tile.vectors
            )
            approx_sq_dist[query_tile.ids[:, None] == row_tile.ids] = np.inf
            sq_norms = map(
                blocks.squared_lengths, (query_tile.vectors, row_tile.vectors)
            )
            tolerance = ROUNDING_TOLERANCE * np.add.outer(*sq_norms)
            threshold = top_k.limit[tile_indices] ** 2
            if len(row_tile.ids) > k and np.isinf(threshold).any():
                threshold = np.minimum(
                    threshold,
                    np.partition(approx_sq_dist + tolerance, k - 1, axis=1)[:, k - 1],
                )
            left, right = np.nonzero(approx_sq_dist - tolerance <= threshold[:, None])
            for query_idx, row_idx in blocks.iter_pair_chunks(
                tile_indices[left], right, row_tile.vectors.shape[1]
            ):
                diffs = queries.vectors[query_idx] - row_tile.vectors[row_idx]
                top_k.offer(
                    query_idx,
                    row_tile.ids[row_idx],
                    np.sqrt((diffs * diffs).sum(axis=1)),
                )
