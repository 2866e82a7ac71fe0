"""Shared vector search utilities: bounded blocks of queries and rows, and top-k buffers.

Rows are partitioned into shards and queries into blocks, each with a bounded number of values.
A task searches one block against one shard and keeps the top ``k`` rows per query, then Spark
merges the partial results. Neither side is broadcast or collected, so both can scale.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.columns import named

BLOCK_VALUES = 1 << 21
# Error bound for squared distances computed by matrix products, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-10
_VALUES_PER_CHUNK = 1 << 18
_MAX_TASKS = 100_000


class Block(NamedTuple):
    """A matrix with one vector per row, and the corresponding ids."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int) -> "Block":
        return cls(table["id"].to_numpy(), as_matrix(table["vector"], width))

    def take(self, indices: np.ndarray | slice) -> "Block":
        return Block(self.ids[indices], self.vectors[indices])


class TopKBuffer:
    """Track the ``k`` lowest-cost rows for each query, breaking ties by the smaller id."""

    def __init__(self, queries: Block, k: int):
        self._query_ids, self._k = queries.ids, k
        self._offers = [
            (np.empty(0, int), np.empty(0, int), np.empty(0, queries.vectors.dtype))
        ]
        self._unsorted = 0
        # Per-query pruning threshold: a row with a higher cost cannot enter the top k.
        self.limit = np.full(len(queries.ids), np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, costs: np.ndarray
    ) -> None:
        """Add candidate rows for the given queries, excluding rows with the query's own id."""
        not_self = self._query_ids[query_indices] != ids
        self._offers.append((query_indices[not_self], ids[not_self], costs[not_self]))
        self._unsorted += len(query_indices)
        if self._unsorted > len(self.limit) * self._k // 4:
            self._trim()

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and costs of all top-k entries."""
        self._trim()
        query_indices, ids, costs = self._offers[0]
        return self._query_ids[query_indices], ids, costs

    def _trim(self) -> None:
        query_indices, ids, costs = map(np.concatenate, zip(*self._offers))
        order = np.lexsort((ids, costs, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        self.limit[query_indices[kth_idx]] = costs[kth_idx]
        self._offers, self._unsorted = [
            (query_indices[top_k_idx], ids[top_k_idx], costs[top_k_idx])
        ], 0


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite vector."""
    vectors_df = df.select(
        named(key).cast("long").alias("id"), named(vector).alias("vector")
    )
    return vectors_df.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension, which is at least 1."""
    return tuple(
        vectors.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    )


def get_rows_per_shard(df: DataFrame, n_rows: int, rows_per_block: int) -> int:
    """Return a shard size that spreads the rows across all cores, capped at one block."""
    rows_per_core = math.ceil(n_rows / df.sparkSession.sparkContext.defaultParallelism)
    return max(1, min(rows_per_block, rows_per_core))


def search_blocks(
    queries: DataFrame,
    rows: DataFrame,
    n_blocks: int,
    n_shards: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of query block and row shard.

    Both inputs have ``id``, ``vector`` and ``shard``. A query has one row per shard it searches.
    """

    def search_group(group: pa.Table) -> pa.Table:
        return search_fn(
            group.filter(group["is_query"]), group.filter(pc.invert(group["is_query"]))
        )

    n_blocks = max(n_blocks, 1)
    n_tasks = min(max(n_blocks * n_shards, 1), _MAX_TASKS)
    query_blocks = queries.withColumn("block", F.pmod(F.hash("id"), F.lit(n_blocks)))
    replicated_rows = rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    group_id = F.col("shard").cast("long") * n_blocks + F.col("block")
    return (
        query_blocks.withColumn("is_query", F.lit(True))
        .unionByName(
            replicated_rows.withColumn("is_query", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumn("task", (group_id % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "block")
        .applyInArrow(search_group, schema)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of an int64 or float64 matrix, zero-padding short ones."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), width), np.float64 if values.dtype.kind == "f" else np.int64
    )
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def prune_duplicate_vectors(rows: Block, k: int) -> np.ndarray:
    """Return the indices of the rows with the ``k + 1`` smallest ids for each distinct vector.

    Any other row loses the tie-break to at least ``k`` rows for every query, so it can be skipped.
    """
    vector_bytes = rows.vectors.view(
        f"V{rows.vectors.shape[1] * rows.vectors.itemsize}"
    ).ravel()
    _, group_ids = np.unique(vector_bytes, return_inverse=True)
    order = np.lexsort((rows.ids, group_ids))
    id_ranks = np.cumsum(rows.ids[order] != np.roll(rows.ids[order], 1))
    ranks_in_group = (
        id_ranks - id_ranks[np.searchsorted(group_ids[order], group_ids[order])]
    )
    return np.sort(order[ranks_in_group <= k])


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows, accurate to ``ROUNDING_TOLERANCE``."""
    return (
        squared_lengths(left)[:, None] + squared_lengths(right) - 2 * (left @ right.T)
    )


def iter_slices(n: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n, size))


def iter_pair_chunks(
    left: np.ndarray, right: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs in chunks, to bound the memory needed to copy their vectors."""
    for chunk in iter_slices(len(left), max(1, _VALUES_PER_CHUNK // width)):
        yield left[chunk], right[chunk]
