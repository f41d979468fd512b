"""Deterministic train/test splits and cross-validation folds.

Both are derived from a hash of the job key. All rows of a job therefore get the same assignment,
regardless of other rows, row order or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.operators.events import JOB_KEY

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 70
SEED = 42


def with_split(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add the split (``side``) and the 32-bit hash (``draw``) that determines it and :func:`fold`.

    The hash is the MD5 prefix of ``seed|jobid|clientid``, with null IDs as empty strings. A table
    without the job key is hashed on all its columns, which keeps duplicates in the same split.
    """
    keys = JOB_KEY if set(JOB_KEY) <= set(df.columns) else df.columns
    key_parts = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in keys)
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *key_parts))
    hashed_df = df.withColumn(
        "draw", F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    )
    return hashed_df.withColumn(
        "side", _split_name(F.col("draw") % 100 < train_percent)
    )


def fold(num_folds: int) -> Column:
    """Return the 0-based fold index, using the digits of ``draw`` that ``side`` does not use."""
    return (F.floor(F.col("draw") / 100) % num_folds).cast("int")


def random_split_column(train_percent: int = TRAIN_PERCENT, seed: int = SEED) -> Column:
    """Assign each row an independent random split, even duplicates. Materialize before reuse."""
    return _split_name(F.rand(seed) < train_percent / 100)


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("side") == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("side") == TEST)


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)
