"""Tests that keywords stay exact when most terms are pruned before the shuffle. All terms are synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import log

import pytest

from corpuslens.operators import terms
from tests import plain

SCHEMA = "doc_id long, terms array<string>"


def make_documents(n_docs: int, max_length: int) -> list[tuple]:
    rng = random.Random(n_docs)
    words, weights = zip(*((f"t{rank}", 1 / rank) for rank in range(1, 5001)))
    return [
        (i, rng.choices(words, weights, k=rng.randint(1, max_length)))
        for i in range(n_docs)
    ]


def brute_force_keywords(rows: list[tuple], top_n: int) -> list[dict]:
    doc_freqs = Counter(term for _, words in rows for term in set(words or ()))
    scores_by_doc = defaultdict(list)
    for doc_id, words in rows:
        for term, tf in Counter(words).items():
            weight = tf * log((len(rows) + 1) / (doc_freqs[term] + 1))
            scores_by_doc[doc_id].append(
                {"term": term, "tf": tf, "df": doc_freqs[term], "weight": weight}
            )
    for term_scores in scores_by_doc.values():
        term_scores.sort(key=lambda entry: (-entry["weight"], entry["term"] or ""))
    return [
        {"doc_id": doc_id, "rank": rank} | entry
        for doc_id, term_scores in scores_by_doc.items()
        for rank, entry in enumerate(term_scores[:top_n], 1)
    ]


def count_shuffled_rows(executed_df, capsys) -> float:
    executed_df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    return sum(map(float, counts))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_bytes, n", [(0, 10), (200, 1), (8000, 10), (1 << 20, 10)])
def test_keywords_are_exact_for_any_frequent_term_size_limit(
    spark, monkeypatch, n_bytes, n
):
    monkeypatch.setattr(terms, "MAX_LISTED_BYTES", n_bytes)
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", 4 * n_bytes)
    rows = [(i, [*words, *[None] * (i % 4)]) for i, words in make_documents(120, 200)]
    rows += [(None, words) for _, words in make_documents(3, 50)]
    rows += [*make_documents(4, 50), *rows[10:13]]
    rows += [
        (200, None),
        (201, []),
        (202, ["t1"]),
        (203, [f"tied{i}" for i in range(30)]),
    ]
    keywords_df = terms.extract_keywords(
        spark.createDataFrame(rows, SCHEMA), "doc_id", n=n
    )
    plain.assert_same_rows(plain.rows(keywords_df), brute_force_keywords(rows, n))


def test_terms_in_every_document_have_zero_weight_and_rank_alphabetically(spark):
    rows = [(i, list("zyxwvutsrqponm")) for i in range(3)]
    keywords_df = terms.extract_keywords(spark.createDataFrame(rows, SCHEMA), "doc_id")
    plain.assert_same_rows(
        plain.rows(keywords_df), brute_force_keywords(rows, terms.KEYWORDS_PER_DOCUMENT)
    )


@pytest.mark.usefixtures("many_partitions")
def test_non_candidate_terms_are_pruned_before_shuffle(spark, capsys):
    keywords_df = terms.extract_keywords(
        spark.createDataFrame(make_documents(300, 2000), SCHEMA), "doc_id"
    )
    n_keywords = len(keywords_df.collect())
    assert 0 < count_shuffled_rows(keywords_df, capsys) < 2 * n_keywords


@pytest.mark.usefixtures("many_partitions")
def test_low_weight_terms_are_pruned_before_shuffle_without_broadcast(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", 0)
    rows = make_documents(300, 2000)
    keywords_df = terms.extract_keywords(spark.createDataFrame(rows, SCHEMA), "doc_id")
    keywords_df.collect()
    assert (
        0
        < count_shuffled_rows(keywords_df, capsys)
        < sum(len(set(words)) for _, words in rows) * 0.6
    )


def test_frequent_terms_fit_byte_limit_regardless_of_term_length(spark):
    rows = [("a", 900), ("b" * 500, 300), ("c" * 500, 100), ("d", 10), (None, 1000)]
    frequencies_df = spark.createDataFrame(rows, "term string, df long")
    frequent_terms_df = frequencies_df.filter(
        terms._is_frequent_term(frequencies_df, 1000)
    )
    assert {row.df for row in frequent_terms_df.collect()} == {900, 300}
