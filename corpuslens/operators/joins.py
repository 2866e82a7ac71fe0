"""Join helpers for size-checked broadcasts and skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of numeric keys if it is within the row limit."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    frequency: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join ``rows`` to a ``table`` with one row per key, using null-safe equality.

    ``table[frequency]`` is the row count for each key. A key is hot if it accounts for more than
    ``1 / max_hot_keys`` of all rows, so there are always fewer than ``max_hot_keys`` hot keys.
    Hot keys use a broadcast join; only the remaining rows are shuffled. Both inputs are read more
    than once, so pass scans or materialized DataFrames.
    """
    total_rows = table.agg(F.sum(frequency)).scalar()
    lookup_df = table.withColumnRenamed(key, "_key")
    hot_keys_df = F.broadcast(
        lookup_df.filter(F.col(frequency) > total_rows / max_hot_keys)
    )
    join_condition = F.col(key).eqNullSafe(F.col("_key"))
    non_skewed_df = rows.join(hot_keys_df, join_condition, "left_anti").join(
        lookup_df, join_condition
    )
    return (
        rows.join(hot_keys_df, join_condition).unionByName(non_skewed_df).drop("_key")
    )
