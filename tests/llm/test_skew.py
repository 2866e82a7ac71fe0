"""Test that a salted join matches a regular join and spreads skewed keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpuslens.llm.skew import salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_preserves_result(spark, many_partitions, how):
    keys = ["hot"] * 2000 + [None] * 100 + [f"cold {i}" for i in range(200)]
    skewed_df = spark.createDataFrame(
        [*enumerate(keys), (0, "hot")], "_salt int, key string"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("cold 7", 3), ("unused", 4), (None, 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, _digest int")

    joined_df = salted_join(skewed_df, lookup_df, "key", how, min_rows_per_salt=20)
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_salted_join_handles_empty_input(spark):
    assert salted_join(spark.range(0), spark.range(3), "id").isEmpty()
