"""Tests that sharding balances load, co-locates identical texts and minimizes the largest shard."""

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslens.llm import jobs
from corpuslens.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm import corpus


def expected_shard_sizes(sizes: list[int], n_shards: int) -> list[int]:
    """Return the shard sizes from a minimax search with all candidate boundaries in memory."""
    offsets = [0, *accumulate(sizes)]
    boundaries = find_minimax_boundaries(
        lambda x: offsets[bisect_right(offsets, x) - 1], offsets[-1], n_shards
    )
    return [b - a for a, b in pairwise([*boundaries, offsets[-1]])]


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(1, 4))
def test_boundaries_minimize_max_shard_size(sizes, n_shards):
    offsets = [0, *accumulate(sizes)]
    optimal_capacity = min(
        max(b - a for a, b in pairwise([0, *boundaries, offsets[-1]]))
        for boundaries in combinations_with_replacement(offsets, n_shards - 1)
    )
    assert max(expected_shard_sizes(sizes, n_shards)) == optimal_capacity


def test_remaining_shards_are_balanced():
    assert expected_shard_sizes([1] * 9, 8) == [2] + [1] * 7
    assert expected_shard_sizes([90] + [1] * 30, 4) == [90, 10, 10, 10]


def test_assigns_unique_slots_and_colocates_duplicates(spark, folder):
    docs = corpus.read(folder, "documents", "doc_id", "text")
    result = jobs.byte_shards(spark, folder).collect()
    encoded = [(i, (text or "").encode()) for i, text in docs]
    assert Counter((*row[:4], row.grown_shard) for row in result) == Counter(
        (i, len(data) + 1, zlib.crc32(data), "bytes", None) for i, data in encoded
    )

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    group_sizes = Counter()
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        group_sizes[row.text_crc32] += row.size
    assert set(slots_by_shard) == set(range(8) if docs else ())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(r.text_crc32, r.shard) for r in result if r.size > 1}) == len(
        group_sizes.keys() - {0}
    )
    assert all(
        size <= shard_sizes.total() / 8 + max(group_sizes.values())
        for size in shard_sizes.values()
    )


@pytest.mark.parametrize("n_shards", [1, 7, 40])
def test_paged_boundary_search_matches_in_memory_search(
    spark, many_partitions, n_shards
):
    group_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 7000)
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), group_key.alias("text")
    )
    size = F.pmod(F.hash("text"), F.lit(40)) ** 2
    rows = assign_shards(
        docs, n_shards, size, F.col("text"), text=F.col("text")
    ).collect()

    group_sizes, shard_sizes = Counter(), Counter()
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        group_sizes[row.text] += row.size
        shard_sizes[row.shard] += row.size
    assert [shard_sizes[i] for i in range(n_shards)] == expected_shard_sizes(
        list(group_sizes.values()), n_shards
    )


def test_shards_are_independent_of_partitioning_and_written_in_order(
    spark, many_partitions, odd_corpus, tmp_path
):
    docs = jobs.read_table(spark, odd_corpus, "documents")
    shards, repartitioned_shards = (
        assign_shards(df, 3, F.length("text"), F.col("text"))
        for df in (docs, docs.repartition(5))
    )
    assert Counter(shards.collect()) == Counter(repartitioned_shards.collect())

    write_shards(docs, shards, str(tmp_path / "shards"))
    written_rows = [
        (int(file.parent.name.removeprefix("shard=")), row["slot"], row["doc_id"])
        for file in sorted(tmp_path.glob("shards/*/*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert written_rows == sorted(shards.select("shard", "slot", "doc_id").collect())


def test_writes_every_slot_for_heavily_duplicated_row(spark, many_partitions, tmp_path):
    doc_id = F.greatest("id", F.lit(0))
    docs = spark.range(-25_000, 50).select(
        doc_id.alias("doc_id"), F.hex(doc_id).alias("a.text")
    )
    shards = assign_shards(docs, 2, F.lit(1), F.col("doc_id"))
    write_shards(docs, shards, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert output_df.columns == ["doc_id", "a.text", "slot", "shard"]
    expected_df = shards.select("doc_id", F.hex("doc_id"), "slot", "shard")
    assert Counter(output_df.collect()) == Counter(expected_df.collect())
