"""Tests for pipeline stage outputs, resuming failed runs and recovery from executor loss."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpuslens.llm import jobs
from corpuslens.sources.snapshots import Snapshots
from tests import faults
from tests.llm.test_mixing import count_tokens, expected_targets
from tests.llm.test_secret_scan import base_spans
from tests.llm.test_simhash import expected_components, simhash
from tests.llm.test_tokens import reference_token_ids


def test_each_stage_transforms_previous_output(spark, folder, tmp_path):
    result = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    docs = jobs.read_table(spark, folder, "documents")
    stage_dfs = [
        Snapshots(spark, tmp_path / name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    raw, filtered, deduplicated, redacted, mixed = (
        df.collect() for df in (docs, *stage_dfs)
    )

    assert Counter(filtered) <= Counter(raw) and len(filtered) >= 0.8 * len(raw)
    assert not any("idiot" in (row.text or "") for row in filtered)

    groups = expected_components(simhash(row.text) for row in filtered)
    assert Counter(deduplicated) <= Counter(filtered)
    assert sorted(groups[simhash(row.text)] for row in deduplicated) == sorted(
        set(groups.values())
    )

    unchanged = Counter(row for row in deduplicated if not base_spans(row.text or ""))
    assert len(redacted) == len(deduplicated) and unchanged <= Counter(redacted)
    changed = Counter(redacted) - unchanged
    assert all(
        not base_spans(row.text) and row.n_chars == len(row.text) for row in changed
    )

    source_tokens = Counter()
    sampled_tokens = Counter()
    for rows, totals in ((redacted, source_tokens), (mixed, sampled_tokens)):
        for row in rows:
            totals[row.source] += count_tokens(row.text)
    assert set(mixed) <= set(redacted)
    for source, target in expected_targets(source_tokens).items():
        max_doc_tokens = max(
            count_tokens(row.text) for row in redacted if row.source == source
        )
        assert abs(sampled_tokens[source] - target) <= max_doc_tokens

    assert Counter((row.doc_id, row.n_tokens) for row in result) == Counter(
        (row.doc_id, len(reference_token_ids(jobs.ENCODING_TOKENIZER, row.text)))
        for row in mixed
    )


def test_failed_run_resumes_without_using_stale_results(
    spark, odd_corpus, tmp_path, monkeypatch
):
    executed_stages = []

    def run_pipeline(start_id: int, increment_expr: str, resume: bool = False) -> list:
        def start(spark, docs, data_dir):
            executed_stages.append("start")
            return spark.range(start_id, start_id + 1)

        def add(spark, docs, data_dir):
            executed_stages.append("add")
            return docs.withColumn("id", F.expr(f"id + {increment_expr}"))

        monkeypatch.setattr(corpus_pipeline, "STAGES", [("start", start), ("add", add)])
        executed_stages.clear()
        return corpus_pipeline.run(spark, odd_corpus, str(tmp_path), resume).collect()

    assert run_pipeline(10, "1", resume=True) == [(11,)]
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(20, "raise_error('stopped')")
    assert (run_pipeline(30, "1", resume=True), executed_stages) == ([(21,)], ["add"])
    assert (run_pipeline(30, "1", resume=True), executed_stages) == ([(21,)], [])
    assert (run_pipeline(30, "1"), executed_stages) == ([(31,)], ["start", "add"])


@pytest.mark.parametrize(
    "job", [jobs.token_counts, jobs.near_duplicates, jobs.source_mix]
)
def test_results_are_unchanged_after_executor_loss(spark, odd_corpus, job):
    result = job(spark, odd_corpus)
    before = Counter(result.collect())
    faults.simulate_executor_loss(spark)
    assert Counter(result.collect()) == before
