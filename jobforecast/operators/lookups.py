"""Skew-aware joins of a lookup table (few rows per key) onto a large fact table.

A lookup whose estimated size is small is broadcast, so skew has no effect. A larger one uses a
shuffle join in which the hot keys are salted across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobforecast.functions.numbers import sum_or_zero
from jobforecast.sources.folders import materialize

BROADCAST_BYTES = 64 << 20

# A key with at least this fraction of the rows is hot, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001
SALTS = 1000

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
_PROBE_FRACTION = 0.01
_BYTES_PER_FIELD = 16


def estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of string and fixed-width columns."""
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols)
    return sum_or_zero(sum(lengths, F.lit(_BYTES_PER_FIELD * len(table.columns))))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one or a few rows per join key, and its size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup by materializing ``rows`` and estimating their size."""
        table = materialize(rows)
        return cls(table, keys, table.agg(estimate_table_bytes(table)).first()[0])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES


def find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return the keys accounting for at least ``min_share`` of the rows, with ``row_count``."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    total_rows = counts_df.agg(F.sum("row_count")).scalar()
    return counts_df.filter(F.col("row_count") / total_rows >= min_share)


def join_lookups(fact_df: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup onto ``fact_df`` using a left or inner join."""
    joined_df = fact_df
    for lookup in lookups:
        if lookup.is_small:
            joined_df = joined_df.join(
                F.broadcast(lookup.table), list(lookup.keys), how
            )
        else:
            joined_df = _salted_join(
                joined_df, lookup, _is_hot_key(fact_df, lookup.keys), how
            )
    return joined_df


def _is_hot_key(fact_df: DataFrame, keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*keys)
    sample_df = fact_df.sample(_PROBE_FRACTION, seed=0).select(key_hash.alias("digest"))
    hot_keys = find_frequent_keys(sample_df, ["digest"], HOT_SHARE).collect()
    return key_hash.isin([row.digest for row in hot_keys])


def _salted_join(
    fact_df: DataFrame, lookup: Lookup, is_hot: Column, how: str
) -> DataFrame:
    # Salt by input partition ID: it spreads duplicate rows and is stable across task retries.
    salt = F.when(is_hot, F.spark_partition_id() % SALTS).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0)))
    lookup_df = lookup.table.withColumn("_salt", all_salts)
    # If each lookup partition fits in memory, a shuffle hash join avoids sorting the fact table.
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if lookup.size <= BROADCAST_BYTES * num_partitions:
        lookup_df = lookup_df.hint("shuffle_hash")
    return (
        fact_df.withColumn("_salt", salt)
        .join(lookup_df, [*lookup.keys, "_salt"], how)
        .drop("_salt")
    )
