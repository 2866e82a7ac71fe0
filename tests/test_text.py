"""Tests for text cleaning, tokenization and term statistics."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from corpuslens.functions import text
from corpuslens.operators import terms
from corpuslens.sources.word_lists import WordLists
from tests import plain
from tests.builders import EDGE_CASE_TEXTS


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def test_clean_text_removes_non_letters_and_collapses_whitespace_without_trimming(
    spark,
):
    cases = {
        "Great DAY!!  #Sun2024": "great day sun",
        " 42 cats ": " cats ",
        "I don't agree": "i dont agree",
        "well-made café": "wellmade caf",
        "a\u00a0b\x0b\x0c\r\nc": "ab c",
        "\u212aelvin İstanbul": "elvin stanbul",
        "12345": "",
        "!! ??": " ",
        None: None,
    }
    assert apply_column_function(spark, text.clean_text, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from("aZ \t\n\x0b'’é1𝐧\u00a0\u2028")), min_size=20))
def test_clean_text_is_idempotent_and_tokenizers_match_reference(spark, texts):
    def build_text_variants(column):
        cleaned = text.clean_text(column)
        token_columns = (
            text.tokenize(cleaned),
            text.clean_tokens(column),
            text.raw_tokens(column),
        )
        return F.struct(cleaned, text.clean_text(cleaned), *token_columns)

    for original, (cleaned, recleaned, tokens, clean_tokens, raw_tokens) in zip(
        texts, apply_column_function(spark, build_text_variants, texts)
    ):
        assert cleaned == recleaned
        assert tokens == clean_tokens == plain.clean_tokens(original)
        assert raw_tokens == plain.raw_tokens(original)


def test_tokenize_with_keep_empty_matches_mllib(spark):
    texts = ["", " ", "  ", " Cats ", "a  b\tc  ", *EDGE_CASE_TEXTS[1:]]
    df = spark.createDataFrame([(value,) for value in texts], "value string")
    mllib_df = Tokenizer(inputCol="value", outputCol="theirs").transform(df)
    for row in mllib_df.withColumn(
        "ours", text.tokenize("value", keep_empty=True)
    ).collect():
        assert row.ours == row.theirs


def test_word_tokens_drops_words_outside_length_limits(spark):
    texts = ["a ab " + "x" * 15 + " " + "y" * 16, None]
    assert apply_column_function(spark, text.word_tokens, texts) == [
        ["ab", "x" * 15],
        [],
    ]


def test_character_ngrams_use_unicode_code_points(spark):
    ngrams = apply_column_function(spark, text.character_grams, ["a", "𝐧é"])
    assert sorted(ngrams[0]) == sorted(["a", " a", "a ", " a "])
    assert sorted(ngrams[1]) == sorted(["𝐧", "é", " 𝐧", "𝐧é", "é ", " 𝐧é", "𝐧é "])


def test_count_terms_returns_term_frequencies_per_row(spark):
    arrays = [[], ["a"], ["b", "a", "b", "c", "b"], ["z"] * 5000]
    term_counts = apply_column_function(
        spark, text.count_terms, arrays, "array<string>"
    )
    assert [dict(counts) for counts in term_counts] == [
        Counter(array) for array in arrays
    ]


def test_stop_word_removal_matches_mllib(spark):
    df = spark.createDataFrame([(value,) for value in EDGE_CASE_TEXTS], "value string")
    tokenized_df = df.withColumn("tokens", text.clean_tokens("value"))
    filtered_df = terms.remove_stopwords(
        tokenized_df, "tokens", WordLists(spark).stop_words
    )
    for row in (
        StopWordsRemover(inputCol="tokens", outputCol="theirs")
        .transform(filtered_df)
        .collect()
    ):
        assert row.terms == row.theirs


def test_stop_word_list_is_case_insensitive(spark):
    df = spark.createDataFrame(
        [(["the", "die", "cat", "cat"],)], "tokens array<string>"
    )
    stop_words_df = spark.createDataFrame(
        [("THE", "en"), ("die", "de")], "word string, lang string"
    )
    assert terms.remove_stopwords(df, "tokens", stop_words_df).first().terms == [
        "die",
        "cat",
        "cat",
    ]


@pytest.mark.usefixtures("many_partitions")
def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_alphabetically(spark):
    rng = random.Random(1)
    documents = [[f"t{rng.randrange(400)}" for _ in range(8)] for _ in range(100)]
    term_counts = Counter(term for document in documents for term in document)
    doc_freqs = Counter(term for document in documents for term in set(document))
    ranked_terms = sorted(
        (t for t in term_counts if doc_freqs[t] >= 2),
        key=lambda t: (-term_counts[t], t),
    )

    df = spark.createDataFrame(
        [(document,) for document in documents], "terms array<string>"
    )
    vocabulary = sorted(map(tuple, terms.vocabulary(df, size=150, min_df=2).collect()))
    assert vocabulary == [
        (i, t, term_counts[t], doc_freqs[t]) for i, t in enumerate(ranked_terms[:150])
    ]


def test_collocations_are_associated_bigrams_that_do_not_span_stop_words(spark):
    rng = random.Random(2)
    noise_documents = [[rng.choice("abcdefgh") for _ in range(6)] for _ in range(200)]
    documents = (
        noise_documents + [["new", "york"]] * 20 + [["salt", "and", "pepper"]] * 20
    )
    df = spark.createDataFrame(
        [(document,) for document in documents], "tokens array<string>"
    )
    stop_words_df = spark.createDataFrame([("and", "en")], "word string, lang string")
    collocations_df = terms.find_collocations(
        terms.extract_bigrams(df, "tokens", stop_words_df), "pairs"
    )
    assert [(row.phrase, row.n) for row in collocations_df.collect()] == [
        ("new york", 20)
    ]
