"""Tests for query plan properties that affect scalability, including pre-checkpoint plans."""

import re

import pytest

from corpuslens.llm import jobs
from corpuslens.llm.mixing import mix_sources
from corpuslens.llm.secret_scan import redact_secrets
from corpuslens.llm.simhash import drop_near_duplicates
from corpuslens.llm.toxicity import drop_toxic
from corpuslens.llm.toxicity_grammar import Grammar
from tests.test_plans import get_executed_plan


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Return a function that concatenates the plans of all checkpoints and the final result."""
    dataframe_cls = type(spark.range(0))
    checkpoint_plans = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    return lambda result: "\n".join([*checkpoint_plans, get_executed_plan(result)])


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.byte_shards])
def test_mixing_and_sharding_avoid_python_udfs_and_cross_joins(
    spark, small, all_plans, job
):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", all_plans(job(spark, small))
    )


@pytest.mark.parametrize(
    "step",
    [
        lambda docs: drop_toxic(docs, Grammar()),
        drop_near_duplicates,
        redact_secrets,
        lambda docs: mix_sources(docs, jobs.plan_training_mix(docs)),
        jobs.tokenized,
    ],
)
def test_step_has_no_text_shuffle_and_at_most_one_python_eval(spark, small, step):
    plan = get_executed_plan(step(jobs.read_table(spark, small, "documents")))
    assert " Exchange " not in plan and plan.count("EvalPython") <= 1


def test_url_verdicts_prunes_html_column(spark, small, all_plans):
    assert "html" not in all_plans(jobs.url_verdicts(spark, small))
