"""Deterministic, size-bounded sampling for model fitting, independent of data layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``n_rows`` in ``df``, selected and ordered by row hash.

    Rows are prefiltered by a hash threshold, so only about twice the sample size is sorted.
    """
    row_hash = F.xxhash64(*df.columns)
    is_candidate = F.pmod(row_hash, F.lit(max(n_rows, 1))) < 2 * max_rows + 100
    return df.filter(is_candidate).orderBy(row_hash).limit(max_rows)
