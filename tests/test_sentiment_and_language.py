"""Tests for polarity, sentiment codes, language detection and the underlying word-list lookups."""

import pytest
from pyspark.sql import functions as F

from corpuslens.catalog import JOBS
from corpuslens.operators import language, lookup
from corpuslens.operators.sentiment import sentiment_polarity
from corpuslens.plans.corpus import with_language, with_sentiment
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists, build_default_lexicon
from corpuslens.statements import load_statements
from corpuslens.streaming.runner import post_stream
from tests import plain


def posts(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "tweet string")


def test_with_sentiment_adds_polarity_and_label_encodings(spark, odd):
    cases = {
        "good": (0.7, 1, 1, 0.0),
        "VERY... good": (0.91, 1, 1, 0.0),
        "very superb": (1.0, 1, 1, 0.0),
        "not good": (-0.35, 2, 2, 1.0),
        "don’t very good": (-0.455, 2, 2, 1.0),
        "not not good": (0.175, 1, 1, 0.0),
        "not a good": (0.7, 1, 1, 0.0),
        "pretty good": (0.58, 1, 1, 0.0),
        "good bad": (0.0, 0, 2, 1.0),
        "table": (0.0, 0, 2, 1.0),
        "superb " * 1000: (1.0, 1, 1, 0.0),
        None: (None, None, None, 0.0),
    }
    scored = with_sentiment(posts(spark, cases), Tables(spark, odd)).collect()
    assert {
        r.tweet: (r.polarity, r.sentiment, r.merged, r.label) for r in scored
    } == cases


def test_scores_summing_to_zero_are_exactly_neutral(spark):
    lexicon_df = spark.createDataFrame(
        [("a", 100), ("b", 200), ("c", -300)], "term string, milli int"
    )
    assert (
        sentiment_polarity(posts(spark, ["a b c"]), "tweet", lexicon_df)
        .first()
        .polarity
        == 0.0
    )


def test_detection_deduplicates_stop_words_and_breaks_ties_by_language_code(spark):
    rows = [("will", "en"), ("will", "en"), ("will", "de"), ("the", "en")]
    stop_words_df = spark.createDataFrame(rows, "word string, lang string")
    cases = {"Will": ("de", 1), "the will": ("en", 2), "42": (None, 0), None: (None, 0)}
    detected = language.detect_by_stop_words(
        posts(spark, cases), "tweet", stop_words_df
    ).collect()
    assert {row.tweet: (row.lang, row.votes) for row in detected} == cases


def test_default_word_lists_classify_typical_sentences(spark):
    cases = {
        "What a wonderful speech that was": ("en", 1),
        "This is not a very honest answer and it was awful": ("en", 2),
        "der Hund und die Katze": ("de", 0),
    }
    word_lists = WordLists(spark)
    rows = with_sentiment(
        with_language(posts(spark, cases), word_lists), word_lists
    ).collect()
    assert {row.tweet: (row.lang, row.sentiment) for row in rows} == cases


def test_language_profiles_meet_holdout_accuracy_threshold(spark, medium):
    recalls = JOBS["language_holdout"](spark, medium).collect()
    assert sum(row.n_correct for row in recalls) >= 0.85 * sum(
        row.n_test for row in recalls
    )


def test_profile_scores_are_independent_of_batch_slice_size(spark, odd, monkeypatch):
    tables = Tables(spark, odd)
    tweets_df = tables.read("tweets").coalesce(1)
    profiles_df = JOBS["language_profiles"](spark, odd)
    expected = plain.rows(language.detect_by_profiles(tweets_df, "tweet", profiles_df))
    monkeypatch.setattr(language, "_CHARACTERS_PER_SLICE", 25)
    plain.assert_same_rows(
        plain.rows(language.detect_by_profiles(tweets_df, "tweet", profiles_df)),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["labelled_corpus", "lexicon_usage", "detect_language_ngrams"]
)
def test_oversized_lookups_fall_back_to_join_with_same_results(
    spark, odd, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 2)
    monkeypatch.setattr(language, "MAX_BROADCAST_WEIGHTS", 2)
    expected = plain.run_sql(load_statements()[name], odd).to_pylist()
    plain.assert_same_rows(plain.rows(JOBS[name](spark, odd)), expected)


def test_streaming_rejects_lookup_that_requires_join(spark, odd, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 10)
    tables = Tables(spark, odd)
    with pytest.raises(ValueError, match="too large"):
        with_language(post_stream(spark, tables.path("tweets")), tables)


def test_lookup_keys_support_special_characters(spark):
    words = ['"', "\\", "{", "𝐧", "\n", ""]
    lookup_df = spark.createDataFrame(
        [(w, n) for n, w in enumerate(words)], "word string, n int"
    )
    df = spark.createDataFrame([([*words, "other"],)], "tokens array<string>")
    result_df = lookup.with_lookup(
        df, "found", F.col("tokens"), [lookup_df], F.transform
    )
    assert result_df.first().found == [[0], [1], [2], [3], [4], [5], None]


def test_default_lexicon_includes_regular_word_forms():
    lexicon = build_default_lexicon()
    forms = {
        "love": "loves loved loving",
        "agree": "agrees agreed agreeing",
        "worry": "worries worried worrying",
        "enjoy": "enjoys enjoyed enjoying",
        "happy": "happily",
        "horrible": "horribly",
        "pathetic": "pathetically",
        "success": "successes",
        "tragedy": "tragedies",
    }
    for word, derived in forms.items():
        assert {lexicon[form] for form in derived.split()} == {lexicon[word]}
    assert not {"awfully", "fairly", "terribly"} & lexicon.keys()
