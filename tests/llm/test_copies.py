"""Tests that row replication avoids partition skew on heavily duplicated rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpuslens.llm import copies


@pytest.mark.parametrize("wanted", [0, 1, 2000, 4001])
def test_hot_key_stays_distributed_with_shuffle_join(
    spark, many_partitions, monkeypatch, wanted
):
    monkeypatch.setattr(copies, "MAX_BROADCAST_DECISIONS", 0)
    monkeypatch.setattr(copies, "MAX_SHUFFLED_REPEATS", 100)
    docs = spark.range(-1999, 301, numPartitions=8).select(
        F.greatest("id", F.lit(0)).alias("id")
    )
    plan = docs.select(copies.row_key(docs, "id").alias("row"))
    n_copies = F.max(
        F.when(F.col("row.id") == 0, wanted).otherwise(F.col("row.id") % 3)
    )

    replicated_df = copies.replicate_rows(docs, "id", plan, n_copies).withColumn(
        "task", F.spark_partition_id()
    )
    actual = replicated_df.collect()
    expected = Counter({i: i % 3 for i in range(1, 301)} | {0: wanted})
    assert Counter(row.id for row in actual) == expected
    hot_rows_per_partition = Counter(row.task for row in actual if row.id == 0)
    assert max(hot_rows_per_partition.values(), default=0) <= 1 + wanted / 4
