"""Partitioning and caching of narrow training DataFrames for iterative models."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROWS_PER_TASK = 2_000_000
COPIES_PER_CHUNK = 1000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def choose_num_partitions(spark: SparkSession, row_count: int, min_rows: int) -> int:
    """Return enough partitions to use all cores, unless each would have fewer than ``min_rows``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // max(min_rows, 1)
    )
    return max(parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK), 1)


def repartition_deterministically(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on row values.

    This makes seeded sampling reproducible across input file layouts and executor failures.
    Duplicate rows are shuffled as counts, split into chunks to avoid skew.
    """
    columns = rows.columns
    row_count = F.col("_copies")
    chunk_offset = F.col("_first")
    chunks = (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), row_count - 1, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(num_partitions, *columns, chunk_offset)
        .sortWithinPartitions(*columns, chunk_offset)
    )
    chunk_size = F.least(row_count - chunk_offset, F.lit(COPIES_PER_CHUNK)).cast("int")
    return chunks.select(
        *columns, F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).select(*columns)
