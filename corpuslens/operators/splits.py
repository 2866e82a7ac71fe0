"""Deterministic train/test splits and validation folds, based only on a key and a seed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default split: seed 42, 70% for training, ten validation folds.
SEED = 42
TRAIN_FRACTION = 0.7
NUM_FOLDS = 10

TRAIN = "train"
TEST = "test"


def _uniform_hash(salt: str, seed: int, key: str) -> Column:
    """Hash ``key`` to a uniform 32-bit integer, using MD5 so other tools can reproduce it."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{salt}:{seed}"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_test_split(
    df: DataFrame,
    key: str,
    train_fraction: float = TRAIN_FRACTION,
    n_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side`` (train or test) and ``fold``, which is null for test rows.

    Rows with the same key share a split, so duplicate posts cannot leak into the test set, and
    adding or reordering rows never changes an assignment. ``randomSplit`` guarantees neither.
    """
    is_train = _uniform_hash("split", seed, key) < train_fraction * 2**32
    return df.withColumns(
        {
            "side": F.when(is_train, TRAIN).otherwise(TEST),
            "fold": F.when(
                is_train, (_uniform_hash("fold", seed, key) % n_folds).cast("int")
            ),
        }
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows that ``train_test_split`` assigned to the given split."""
    return df.filter(F.col("side") == split)
