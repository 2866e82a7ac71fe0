"""Salted join for two large tables with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.llm.columns import unique_column_name, named
from corpuslens.llm.copies import row_key
from corpuslens.operators.joins import MAX_HOT_KEYS

MIN_ROWS_PER_SALT = 10_000


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    min_rows_per_salt: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left join on ``key``, salting hot keys to spread their rows across tasks.

    A key's salt count is proportional to its row count, and its ``lookup_df`` rows are replicated
    once per salt. Only the hot key hashes are broadcast, and there are fewer than ``MAX_HOT_KEYS``.
    Salts are derived from row values, so task retries are deterministic and identical rows get the
    same salt. ``skewed_df`` is read twice.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how}")
    joined = skewed_df.join(lookup_df, key)
    hash_col, n_salts_col, salt_col = (
        unique_column_name(joined, name) for name in ("_digest", "_salts", "_salt")
    )
    key_hash = F.xxhash64(named(key))
    key_counts = materialize(skewed_df.groupBy(key_hash.alias(hash_col)).count())
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    required_salts = F.ceil(
        F.col("count") / max(min_rows_per_salt, n_rows / MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        key_counts.filter(required_salts > 1).select(
            hash_col, required_salts.alias(n_salts_col)
        )
    )

    left, right = (
        df.withColumn(hash_col, key_hash).join(hot_keys, hash_col, "left")
        for df in (skewed_df, lookup_df)
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    left = left.withColumn(salt_col, F.pmod(row_key(skewed_df, key)["digest"], n_salts))
    right = right.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        left.drop(hash_col, n_salts_col)
        .join(right.drop(hash_col, n_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )
