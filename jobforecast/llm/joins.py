"""Shuffle joins for keys that hold much of a table, and for rows that carry whole texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.sources.tables import create_local_dataframe

# A key is hot if it has more than MIN_SHARE_ROWS rows and more than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 128


def hint_shuffle_hash(narrow: DataFrame) -> DataFrame:
    """Mark a narrow table that grows with the corpus and is about to be joined onto texts.

    Each task hashes its share of it. The texts then need no sorting, and the table is not broadcast
    on the strength of its compressed size, so the join has one plan at every size.
    """
    return narrow.hint("shuffle_hash")


def count_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Each ``key`` with its number of rows, ``size``."""
    return rows.groupBy(key).agg(F.count("*").alias("size"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``table``, which has one row per ``key``, onto ``rows`` by an inner or a left join.

    Each hot key is salted in proportion to its size, and its row of ``table`` is copied to each
    salt. ``sizes`` holds ``key`` and ``size`` where they have been counted already; they steer
    where rows are joined, never the result. Only hashes of the hot keys are broadcast.
    """
    sizes = count_by_key(rows, key) if sizes is None else sizes
    total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    share = max((total or 0) / MAX_HOT_KEYS, MIN_ROWS_PER_SALT)
    if (largest or 0) <= share:
        return rows.join(table, key, how)

    size = F.col("size")
    hot_keys = dict(
        sizes.filter(size > share)
        .select(F.xxhash64(key), F.ceil(size / share))
        .collect()
    )

    def with_salts(side: DataFrame) -> DataFrame:
        hot = create_local_dataframe(
            side.sparkSession, hot_keys.items(), "_hot long, _salts long"
        )
        return side.join(F.broadcast(hot), F.xxhash64(key) == F.col("_hot"), "left")

    salts = F.coalesce("_salts", F.lit(1))
    own_salt = F.pmod(F.xxhash64(*rows.columns), salts).alias("_salt")
    every_salt = F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
    salted = with_salts(rows).select(*rows.columns, own_salt)
    copies = with_salts(table).select(*table.columns, every_salt)
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
