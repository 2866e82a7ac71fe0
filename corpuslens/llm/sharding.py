"""Build size-balanced shards that keep groups together, without running Python on the executors.

Groups are sorted in pseudo-random order, with very large ones first. A binary search finds the
minimum capacity at which a greedy pass fits them into the shards, which sets the next split point.
The search is repeated on the remainder, so one huge group does not unbalance the other shards.

A greedy pass only needs the group boundaries adjacent to its split points, so the boundaries stay
in Spark, divided into pages. The driver collects the minimum and maximum boundary of each page and
loads only the pages that contain a candidate split point.
"""

import math
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import nested_literal
from corpuslens.llm.columns import unique_column_name, named
from corpuslens.llm.copies import row_key
from corpuslens.llm.skew import salted_join
from corpuslens.operators.ordering import running_sums

_MIN_PAGE_ROWS = 64


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    key: str = "doc_id",
    **extra_cols: Column,
) -> DataFrame:
    """Return ``key``, ``row``, ``size``, ``shard``, ``slot`` and any ``extra_cols`` for each row.

    Rows with the same ``group`` value, including null, get consecutive slots in one shard. Slots
    are zero-based, contiguous and ordered by key within a group; duplicate rows get separate
    slots. Sizes that are null or below 1 count as 1. If there are fewer groups than shards, the
    trailing shards are empty. The result is independent of data layout.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialize(
        docs.select(
            row_key(docs, key).alias("row"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            # A hash collision is harmless: both groups just end up in the same shard.
            F.xxhash64(group).alias("group"),
            F.monotonically_increasing_id().alias("repeat"),
            *(value.alias(f"kept_{name}") for name, value in extra_cols.items()),
        )
    )
    n_rows, total_size = rows.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()

    # Safe to broadcast: fewer than 4 * n_shards groups can exceed a quarter of a shard.
    large_groups = (
        rows.groupBy("group")
        .agg(F.sum("size").alias("bulk"))
        .filter(F.col("bulk") > total_size / (4 * n_shards))
    )
    cumulative = materialize(
        running_sums(
            rows.join(F.broadcast(large_groups), "group", "left"),
            {"end": "size", "position": F.lit(1)},
            [F.desc("bulk"), "group", "row", "repeat"],
        )
    )
    boundaries = cumulative.groupBy("group").agg(
        F.max("end").alias("end"), F.max("position").alias("position")
    )
    page_rows = max(_MIN_PAGE_ROWS, math.isqrt(n_rows // n_shards))
    starts = nested_literal(
        _find_shard_starts(boundaries, total_size, n_shards, page_rows), "array<long>"
    )
    row_index = F.col("position") - 1
    return cumulative.withColumn(
        "shard", _binary_search_floor(starts, n_shards, row_index)
    ).select(
        F.col("row.id").alias(key),
        "row",
        "size",
        "shard",
        (row_index - starts[F.col("shard")]).alias("slot"),
        *(F.col(f"kept_{name}").alias(name) for name in extra_cols),
    )


def write_shards(
    docs: DataFrame, shards: DataFrame, path: str, key: str = "doc_id"
) -> None:
    """Write ``docs`` as Parquet under ``path/shard=<n>``, using the output of ``assign_shards``.

    A shard can be written by multiple tasks. Reading its files in filename order gives the rows in
    ``slot`` order. Heavily duplicated rows are also spread across tasks.
    """
    join_key = unique_column_name(docs, "_row")
    assignments = shards.select(F.col("row").alias(join_key), "shard", "slot")
    deduped = (
        docs.withColumn(join_key, row_key(docs, key))
        .drop("shard", "slot")
        .dropDuplicates([join_key])
    )
    columns = [named(column) for column in deduped.drop(join_key).columns]
    sharded = salted_join(materialize(assignments), deduped, join_key).select(
        *columns, "shard", "slot"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    floor_boundary: Callable[[int], int], total_size: int, n_shards: int
) -> list[int]:
    """Return each shard's start offset. ``floor_boundary(x)`` gives the last boundary <= ``x``."""

    def fits(start: int, remaining_shards: int, capacity: int) -> bool:
        for _ in range(remaining_shards):
            start = floor_boundary(start + capacity)
        return start >= total_size

    splits, capacity = [0], total_size
    for remaining_shards in range(n_shards, 1, -1):
        start = splits[-1]
        lower_bound = (
            0
            if capacity and fits(start, remaining_shards, capacity - 1)
            else capacity - 1
        )
        while capacity - lower_bound > 1:
            mid = (lower_bound + capacity) // 2
            if fits(start, remaining_shards, mid):
                capacity = mid
            else:
                lower_bound = mid
        splits.append(floor_boundary(start + capacity))
    return splits


def _find_shard_starts(
    boundaries: DataFrame, total_size: int, n_shards: int, page_rows: int
) -> list[int]:
    """Return the zero-based row offset of each shard.

    A page that is not yet loaded is assumed to allow a split anywhere, which can only underestimate
    the required capacity. Once every split falls on a real boundary, the result matches a search
    over all boundaries.
    """
    paged = materialize(
        boundaries.withColumn("page", F.expr(f"position div {page_rows}"))
    )
    pages = sorted(
        paged.groupBy("page")
        .agg(F.min("end").alias("low"), F.max("end").alias("high"))
        .collect()
    )
    page_mins = [page.low for page in pages]
    loaded_pages: dict[int, list[int]] = {}
    row_offsets = {0: 0}

    def floor_boundary(limit: int) -> int:
        if (i := bisect_right(page_mins, limit) - 1) < 0:
            return 0
        ends = loaded_pages.get(pages[i].page)
        return (
            ends[bisect_right(ends, limit) - 1] if ends else min(limit, pages[i].high)
        )

    while True:
        splits = find_minimax_boundaries(floor_boundary, total_size, n_shards)
        pages_to_load = {
            pages[bisect_right(page_mins, split) - 1].page
            for split in splits
            if split not in row_offsets
        }
        if not pages_to_load:
            return [row_offsets[split] for split in splits]
        page_entries = paged.filter(F.col("page").isin(pages_to_load)).select(
            "page", "end", "position"
        )
        for page, end, position in sorted(page_entries.collect()):
            loaded_pages.setdefault(page, []).append(end)
            row_offsets[end] = position


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element <= ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
