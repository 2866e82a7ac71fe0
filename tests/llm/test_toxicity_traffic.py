"""Test that grammar fitting has low shuffle volume and exact counts. All texts are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpuslens.llm import toxicity
from tests.llm import corpus
from tests.llm.test_toxicity import insulting, make_rare_words
from tests.test_keywords import count_shuffled_rows
from tests.test_plans import get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

ROWS = [(i, insulting(i), 1) for i in range(80)]
ROWS += [(i, corpus.make_prose(i, 60), 0) for i in range(100, 1000)]
INSULTS = {"zork*", "plizz", "quonk"}
WORDS_SCHEMA = "word string, toxic long, uses long"


def learn_toxic_words(spark, rows: list[tuple]) -> set[str]:
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return set(toxicity.fit_grammar(labelled_df, labelled_df).words)


def test_fit_does_not_shuffle_texts_or_per_document_terms(spark, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []

    def capture_plan(action):
        return lambda df, **kwargs: plans.append(get_executed_plan(df)) or action(
            df, **kwargs
        )

    for name in ("checkpoint", "toLocalIterator", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, capture_plan(getattr(dataframe_cls, name))
        )
    assert learn_toxic_words(spark, ROWS) == INSULTS
    assert not re.search(r"hashpartitioning\(.*text#|SortMergeJoin", "\n".join(plans))


def test_candidates_are_joined_if_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_CANDIDATES", 0)
    assert learn_toxic_words(spark, ROWS) == INSULTS


def test_fit_deduplicates_labelled_texts_regardless_of_id(spark):
    rows = ROWS * 2 + [(2000, None, 1), (2001, "", 0), (2002, "unlabelled", None)]
    rows += [(2003, f"vex {i}", 1) for i in range(10)]
    rows += [(None, f"nul {i}", 1) for i in range(10)]
    rows += [(3000 + i, "cop", 1) for i in range(10)]
    rows += [
        (4000 + 10 * toxic + i, f"duo {i}", toxic)
        for toxic in (1, 0)
        for i in range(10)
    ]
    assert learn_toxic_words(spark, rows) == INSULTS | {"vex"}


def test_fit_learns_no_words_from_null_or_empty_texts(spark):
    assert learn_toxic_words(spark, [(1, None, 1), (2, "", 0)]) == set()


def test_term_counts_are_exact_and_only_skewed_prefixes_are_reshuffled(spark, capsys):
    words = [
        word[:n] + suffix
        for word in make_rare_words(300)
        for n in (3, 4, 7, 12)
        for suffix in ("", "é")
    ]
    words += ["same" + word for word in make_rare_words(180)]
    rows = [(word, i % 3, 2 + i % 5) for i, word in enumerate(sorted(set(words)))]
    toxic_counts, total_counts = Counter(), Counter()
    for word, n_toxic, n_uses in rows:
        for term in (word, *toxicity._get_covering_stems(word)):
            toxic_counts[term] += n_toxic
            total_counts[term] += n_uses
    counts_df = toxicity._aggregate_term_counts(
        spark.createDataFrame(rows, WORDS_SCHEMA)
    )
    assert sorted(counts_df.collect()) == sorted(
        (term, toxic_counts[term], total_counts[term]) for term in total_counts
    )
    assert 0 < count_shuffled_rows(counts_df, capsys) < 1.5 * len(rows)


def test_skewed_prefix_terms_are_spread_across_partitions(spark):
    rows = [("same" + word, 1, 1) for word in make_rare_words(500)]
    counts_df = toxicity._aggregate_term_counts(
        spark.createDataFrame(rows, WORDS_SCHEMA)
    )
    partition_sizes = Counter(counts_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize("first_length, tasks", [(100, 4), (1000, 40)])
def test_partitions_are_coalesced_only_if_all_are_small(
    spark, monkeypatch, first_length, tasks
):
    monkeypatch.setattr(toxicity, "_TEXT_BYTES_PER_TASK", 1000)
    text = F.repeat(F.lit("x"), F.when(F.col("id") == 0, first_length).otherwise(100))
    examples_df = spark.range(40, numPartitions=40).select(text.alias("text"))
    assert toxicity._estimate_partition_count(examples_df) == tasks
