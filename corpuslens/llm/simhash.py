"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Each 64-bit fingerprint is split into blocks. Fingerprints that differ in at most ``d`` bits differ
in at most ``d`` blocks, so they match on all the others. Distinct fingerprints are joined on every
such combination of blocks, and the Hamming distance is verified within each bucket.

Exact duplicates share a fingerprint and are processed once. An oversized bucket is recursively
split the same way, on the bits that still vary within it, until it fits in a task; no edges are
lost. Buckets emit a spanning forest of their edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.llm.columns import named, sliced_udf
from corpuslens.llm.components import (
    connected_components,
    union_components,
    with_group_min,
)
from corpuslens.llm.copies import row_key, replicate_rows
from corpuslens.operators.joins import broadcast_if_small

FINGERPRINT_BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 4096
_SHINGLES_PER_CHUNK = 1 << 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if more than half of
    the shingles, including duplicates, have it set in their XXH64 hash. Text with too few words
    forms a single shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value, shingle_words) for value in texts.to_pylist()], pa.int64()
        )

    return sliced_udf(hash_batch, "long")(F.coalesce(text, F.lit("")).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints at most ``max_distance`` bits apart are connected, and each connected component's
    ID is its smallest key. Duplicate rows are preserved. Rows with a null key are grouped
    normally, but are ignored when choosing the component ID.
    """
    rows = _with_component_roots(docs, named(key), text, shingle_words, max_distance)
    return with_group_min(rows, "root", F.col("row"), "component_id").select(
        F.col("row").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest key, nulls last.

    Ties on the key are broken by a hash of the row's values. Null and blank texts form a single
    group.
    """
    rows = _with_component_roots(
        docs, row_key(docs, key), text, shingle_words, max_distance
    )
    plan = with_group_min(rows, "root", F.struct(F.isnull("row.id"), "row"), "first")
    return replicate_rows(
        docs, key, plan, F.max(F.col("row") == F.col("first.row")).cast("long")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_blocks: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build ``(node, other)`` edges with the same connectivity as all near-duplicate pairs.

    Each join key consists of ``key_blocks`` blocks. The defaults give 20 keys of about 32 bits per
    fingerprint, so unrelated fingerprints rarely collide, even among billions. No task processes
    more than ``max_bucket`` fingerprints from one bucket.
    """
    if max_distance < 0 or key_blocks < 1 or max_bucket < 2**max_distance:
        raise ValueError(
            "need max_distance >= 0, key_blocks >= 1, max_bucket >= 2 ** max_distance"
        )
    bucket_cols = ["mask", "bits"]
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _build_key_masks(max_distance, key_blocks)
        )
    )
    # AQE would size these partitions by the fingerprints, not the exploded keys. Partition by a
    # hash, since Spark drops a repartition on the fingerprint as redundant after ``distinct``.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = fingerprints.select("fingerprint").distinct()
    members = _assign_buckets(
        distinct.repartition(n_partitions, F.xxhash64("fingerprint")), masks
    )
    completed_levels = []
    while not (oversized := _find_oversized_buckets(members, max_bucket)).isEmpty():
        oversized = broadcast_if_small(
            oversized.select(*bucket_cols, _refine_masks(max_distance))
        )
        completed_levels.append(members.join(oversized, bucket_cols, "left_anti"))
        members = materialize(
            _assign_buckets(
                members.join(oversized, bucket_cols), F.col("finer")
            ).distinct()
        )
    edges = (
        _find_verified_edges(level, max_distance)
        for level in (*completed_levels, members)
    )
    return reduce(DataFrame.unionByName, edges)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _with_component_roots(
    docs: DataFrame, row_id: Column, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ID, fingerprint and ``root``, the smallest fingerprint in its component."""
    rows = materialize(
        docs.select(
            row_id.alias("row"),
            fingerprint(named(text), shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(build_fingerprint_edges(rows, max_distance))

    # Look up roots with a salted group minimum, since fingerprints can be heavily skewed.
    combined = rows.withColumn("is_row", F.lit(True)).unionByName(
        roots.toDF("fingerprint", "linked_to"), allowMissingColumns=True
    )
    return (
        with_group_min(
            combined, "fingerprint", F.coalesce("linked_to", "fingerprint"), "root"
        )
        .filter("is_row")
        .select("row", "fingerprint", "root")
    )


def _build_key_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return the bitmask for every combination of ``key_blocks`` blocks, as signed longs."""
    n_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    return fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_oversized_buckets(members: DataFrame, max_bucket: int) -> DataFrame:
    """Return buckets larger than ``max_bucket``, with the bits that vary among their members."""
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    return materialize(
        members.groupBy("mask", "bits")
        .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
        .filter(F.col("size") > max_bucket)
    )


def _refine_masks(max_distance: int) -> Column:
    """Split the varying bits into ``max_distance + 1`` blocks and OR each with the fixed bits."""
    all_bits = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), i -> shiftleft(1L, i))"
    )
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, i: i % (max_distance + 1) == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not("varying"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_mask).alias(
        "finer"
    )


def _find_verified_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Find edges by sorting on bucket. Nearly all are singletons, so aggregating would not help."""
    bucket_cols = F.col("fingerprint").bitwiseAND(F.col("mask")), F.col("mask")
    return (
        members.select("fingerprint", "mask")
        .repartition(*bucket_cols)
        .sortWithinPartitions(*bucket_cols)
        .mapInArrow(
            partial(_iter_spanning_forests, max_distance), "node long, other long"
        )
    )


def _iter_spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, sizes in _iter_complete_buckets(batches):
        if (has_pairs := sizes > 1).any():
            yield _build_spanning_forest(
                members[np.repeat(has_pairs, sizes)], sizes[has_pairs], max_distance
            )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted members and bucket sizes, carrying each batch's last bucket over to the next."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, [batch["fingerprint"].to_numpy(), batch["mask"].to_numpy()]]
        )
        members, masks = rows
        bits = members & masks
        starts = np.flatnonzero(
            np.r_[True, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])]
        )
        carryover = rows[:, starts[-1] :]
        yield members[: starts[-1]], np.diff(starts)
    yield carryover[0], np.array([carryover.shape[1]])


def _build_spanning_forest(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing all pairs in each bucket, vectorized across buckets."""
    distinct, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = members.view(np.uint64)
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    active = np.arange(len(members))
    for step in range(1, sizes.max()):
        active = active[active + step < bucket_end[active]]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + step]) <= max_distance
        ]
        union_components(roots, node_ids[matches], node_ids[matches + step])
    has_parent = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"node": distinct[has_parent], "other": distinct[roots[has_parent]]}
    )
