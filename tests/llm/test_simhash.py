"""Tests comparing SimHash near-duplicate groups with brute-force pairwise matching."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from corpuslens.llm import jobs
from corpuslens.llm.components import connected_components
from corpuslens.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.llm import corpus


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(fingerprints, max_distance: int = 3) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    unvisited, roots = set(fingerprints), {}
    while unvisited:
        component = [min(unvisited)]
        for node in component:
            unvisited.discard(node)
            neighbours = {
                f for f in unvisited if ((f ^ node) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        roots |= dict.fromkeys(component, component[0])
    return roots


def test_groups_equal_brute_force(spark, folder):
    docs = [
        (i, simhash(text))
        for i, text in corpus.read(folder, "documents", "doc_id", "text")
    ]
    roots = expected_components(f for _, f in docs)
    group_ids = {
        roots[f]: i
        for i, f in sorted((d for d in docs if d[0] is not None), reverse=True)
    }
    expected = Counter((i, f"{f:016x}", group_ids.get(roots[f])) for i, f in docs)
    assert Counter(jobs.near_duplicates(spark, folder).collect()) == expected


def test_deduplication_keeps_one_row_per_group(spark, many_partitions, odd_corpus):
    docs = jobs.read_table(spark, odd_corpus, "documents")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns

    rows = [(row[0], simhash(row[1])) for row in corpus.make_edge_case_documents()]
    roots = expected_components(f for _, f in rows)
    min_id_by_root = {
        roots[f]: i
        for i, f in sorted(rows, key=lambda r: (r[0] is None, r[0]), reverse=True)
    }
    actual = [
        (roots[simhash(row.text)], row.doc_id) for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(min_id_by_root.items())


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 4096), (3, 24), (1, 16)])
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(5)
    centre = -rng.getrandbits(62)
    fingerprints = {centre ^ rng.getrandbits(22) for _ in range(900)}
    fingerprints |= {centre ^ (1 << bit) for bit in range(63)} | {centre + 2**63}
    df = spark.createDataFrame([(f,) for f in fingerprints], "fingerprint long")
    edges = build_fingerprint_edges(df, max_distance, max_bucket=max_bucket)
    expected = {
        f: root
        for f, root in expected_components(fingerprints, max_distance).items()
        if f != root
    }
    assert dict(connected_components(edges).collect()) == expected


def test_bucket_spanning_arrow_batches_preserves_edges(spark):
    rng = random.Random(6)
    centres = [rng.getrandbits(62) for _ in range(40)]
    # The three flipped bits fall in different blocks, so each pair shares exactly one bucket.
    pairs = {max(f, f ^ 0b111): min(f, f ^ 0b111) for f in centres}
    df = spark.createDataFrame(
        [(f,) for pair in pairs.items() for f in pair], "fingerprint long"
    )
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 3)
    try:
        assert dict(build_fingerprint_edges(df).collect()) == pairs
    finally:
        spark.conf.unset(config_key)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(10_000), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    assert sorted(roots) == [(node, min(nodes)) for node in sorted(nodes)[1:]]
