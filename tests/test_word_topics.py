"""Tests for topic coherence and topic count selection."""

import random
from statistics import mean

import numpy as np
import pytest
from corpuslens.operators import coherence
from corpuslens.operators.topics import topic_distribution
from tests import plain


def compute_coherences(spark, documents, topic_words, window):
    df = spark.createDataFrame(
        [(tokens,) for tokens in documents], "tokens array<string>"
    )
    topics_df = spark.createDataFrame(
        list(enumerate(topic_words)), "topic int, words array<string>"
    )
    scores_df = coherence.topic_coherence(df, "tokens", topics_df, window)
    return [row.coherence for row in sorted(scores_df.collect())]


def test_coherence_matches_worked_example(spark):
    scores = compute_coherences(
        spark, [list("abc"), list("ab"), list("c")], [list("ab")], window=2
    )
    assert scores == pytest.approx([0.924148], abs=1e-6)


@pytest.mark.parametrize("window", [1, 4, 110])
def test_coherence_matches_brute_force_sliding_window_reference(
    spark, monkeypatch, window
):
    monkeypatch.setattr(coherence, "_CELLS_PER_BLOCK", 100)
    monkeypatch.setattr(coherence, "_TOKENS_PER_SLICE", 150)
    rng = random.Random(window)
    vocabulary = "abcdefghijklmnop"
    lengths = [0, 1, 3, 4, 5, 109, 110, 111, 400] * 4
    documents = [
        rng.choices(vocabulary, [2**-n for n in range(16)], k=n) for n in lengths
    ] + [None]
    topic_words = [
        list("abc"),
        list("aegi"),
        list("h"),
        ["b", "absent"],
        ["absent"],
        [],
    ]

    expected = [plain.coherence(documents, words, window) for words in topic_words]
    assert compute_coherences(spark, documents, topic_words, window) == pytest.approx(
        expected
    )


def test_words_in_every_window_are_associated_only_with_each_other(spark):
    documents = [list("abc"), list("ab"), list("abd"), list("abcd")]
    # The context vectors are (1, 1, 0) for "a" and "b" and (0, 0, 1) for "c", summing to (2, 2, 1).
    expected = (2 * 4 / (2**0.5 * 3) + 1 / 3) / 3
    assert compute_coherences(
        spark, documents, [list("abc")], window=110
    ) == pytest.approx([expected])


def test_best_topic_count_breaks_ties_by_smallest_k(spark):
    rows = [(4, 0.1), (4, 0.2), (4, 0.3), (3, 0.2), (2, 0.1)]
    flagged_df = coherence.flag_best_topic_count(
        spark.createDataFrame(rows, "k int, coherence double")
    )
    assert [row.k for row in flagged_df.collect() if row.is_best] == [3]
