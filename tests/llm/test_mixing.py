"""Tests that source mixing meets its token targets and is independent of partitioning."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from corpuslens.llm import copies, jobs
from corpuslens.llm.mixing import mix_sources, plan_mix
from tests.llm import corpus


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_targets(sizes: dict) -> dict:
    """Allocate the token budget by weight, redistributing excess until no source exceeds its cap."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {s: w for s, w in weights.items() if s not in capped}
        shares = {
            s: remaining_budget * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        newly_capped = {s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, folder):
    docs = corpus.read(folder, "documents", "doc_id", "source", "text")
    sizes = defaultdict(list)
    for _, source, text in docs:
        sizes[source].append(count_tokens(text))
    targets = expected_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )

    result = jobs.source_mix(spark, folder).collect()
    assert Counter((*row[:3], round(row.target, 4)) for row in result) == Counter(
        (i, count_tokens(text), sum(sizes[s]), round(targets[s], 4))
        for i, s, text in docs
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    for source, doc_sizes in sizes.items():
        sampled_tokens = sum(
            row.taken for row in result if row.source_size == sum(doc_sizes)
        )
        assert abs(sampled_tokens - targets[source]) <= max(doc_sizes)


def test_explicit_weights_with_skewed_source_across_partitions(spark, many_partitions):
    source = F.when(F.col("id") < 6000, "hot").when(F.col("id") < 6100, "small")
    source = source.when(F.col("id") < 7000, "unnamed")
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), source.alias("source"))

    def collect_plan(df, seed=0):
        weights = {"hot": 1, "small": 9, None: 1, "absent": 3}
        plan = plan_mix(df, weights, F.lit(10), total=0.5, max_epochs=3, seed=seed)
        return sorted(plan.select("doc_id", "source", "copies").collect())

    baseline = collect_plan(docs)
    sampled_counts = Counter(row.source for row in baseline for _ in range(row.copies))
    assert sampled_counts == {"small": 300, "hot": 1850, None: 1850}
    assert collect_plan(docs.repartition(5)) == baseline
    assert collect_plan(docs, seed=1) != baseline


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_mix_matches_planned_copy_counts(
    spark, many_partitions, monkeypatch, odd_corpus, max_broadcast
):
    monkeypatch.setattr(copies, "MAX_BROADCAST_DECISIONS", max_broadcast)
    docs = jobs.read_table(spark, odd_corpus, "documents")
    docs = docs.union(copies.repeat_rows(docs.filter("doc_id = 7"), F.lit(20_003)))
    plan = jobs.plan_training_mix(docs)
    mixed_df = mix_sources(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (r.doc_id, r.size) for r in plan.collect() for _ in range(r.copies)
    )
    assert (
        Counter((row.doc_id, count_tokens(row.text)) for row in mixed_df.collect())
        == expected
    )
