"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from corpuslens.catalog import JOBS
from corpuslens.plans.corpus import labelled_posts
from corpuslens.sources.tables import Tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corpus_labelling_uses_no_shuffle_join_or_python_udf(spark, small):
    tables = Tables(spark, small)
    plan = get_executed_plan(labelled_posts(tables.read("tweets"), tables))
    assert not re.search("Exchange|Join|Python", plan)
    # Language, sentiment and terms each tokenize once; filters must not repeat the tokenization.
    assert plan.count("regexp_extract_all") == 3


def test_exports_are_split_into_records_and_fields_once(spark, small):
    assert (
        get_executed_plan(JOBS["csv_quarantine"](spark, small)).count(
            "regexp_extract_all"
        )
        == 2
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_executed_plan(JOBS["sentiment_labels"](spark, small))
    assert (
        "ReadSchema: struct<tweet_id:bigint,tweet:string,collected_at:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(tweet)]" in plan


@pytest.mark.parametrize(
    "name", ["document_keywords", "language_profiles", "labelled_upsert"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small, name):
    plan = get_executed_plan(JOBS[name](spark, small))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name", ["roc_curve", "vocabulary", "running_max", "sentiment_by_author"]
)
def test_no_unpartitioned_window_over_full_table(spark, small, name):
    plan = get_executed_plan(JOBS[name](spark, small))
    # Each window is either partitioned by range or runs over the totals (one row per range).
    for window in re.findall(r"\bWindow .*", plan):
        assert re.search(r"windowspecdefinition\(_range|AS _earlier", window)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
