"""Tests for feature vectorization."""

import math

import pytest
from pyspark.ml.linalg import Vectors

from corpuslens.functions.vectors import class_score, vector_entries
from corpuslens.operators import features


def make_documents(spark, *term_lists):
    return spark.createDataFrame(
        [(terms,) for terms in term_lists], "terms array<string>"
    )


def test_hashed_tf_uses_standard_murmur3_buckets(spark):
    tf_vector = (
        features.hashed_tf(make_documents(spark, ["good", "bad", "election", "good"]))
        .first()
        .tf
    )
    assert tf_vector == Vectors.sparse(40_000, {6168: 2, 17956: 1, 20132: 1})


def test_hash_collisions_sum_counts_and_label_bucket_with_most_frequent_term(spark):
    df = make_documents(spark, ["b", "a", "c", "b", "a"])
    assert features.hashed_tf(df, buckets=1).first().tf == Vectors.dense(5)
    assert features.get_top_bucket_terms(df, buckets=1).collect() == [(0, "a")]


def test_idf_table_matches_fitted_idf_model(spark):
    vocabulary_df = spark.createDataFrame(
        list(enumerate("abcd")), "term_id int, term string"
    )
    df = make_documents(spark, list("ab"), list("aaz"), list("abccc"))
    tf_df = features.count_vectors(df, vocabulary_df)
    expected = [0, math.log(4 / 3), math.log(2), math.log(4)]

    idf_rows = sorted(features.with_idf(features.document_frequencies(tf_df)).collect())
    assert [row.idf for row in idf_rows] == pytest.approx(expected)
    assert list(features.fit_idf(tf_df).idf) == pytest.approx(expected)


def test_count_vectors_rejects_oversized_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_DICTIONARY_TERMS", 3)
    vocabulary_df = spark.createDataFrame(
        list(enumerate("abcd")), "term_id int, term string"
    )
    with pytest.raises(ValueError, match="hashed_tf"):
        features.count_vectors(make_documents(spark, ["a"]), vocabulary_df)


def test_assembles_and_reads_dense_and_sparse_vectors(spark):
    df = spark.createDataFrame(
        [(Vectors.sparse(9, {1: 2.0}), Vectors.dense(0.3, 0.7))], ["a", "b"]
    )
    assembled_df = features.assemble_features(df, ["a", "b"])
    assert features.vector_width(assembled_df, "assembled") == 11

    entries_df = assembled_df.select(
        vector_entries("assembled"), vector_entries("b"), class_score("b")
    )
    assert entries_df.first() == (
        [(1, 2.0), (9, 0.3), (10, 0.7)],
        [(0, 0.3), (1, 0.7)],
        0.7,
    )
