"""Sparse suffix arrays stored as sorted, bucketed tables.

Suffixes are sampled with minimizers: each sliding window of ``min_length`` bytes selects the suffix
whose leading bytes have the smallest hash. Selection depends only on the window's content, so
identical windows select the same suffix and no duplicate is missed. Adjacent windows usually share
a minimizer, so only about one suffix in forty is kept (Grabowski and Raniszewski, 2015). A run of
consecutive windows that share a minimizer is called a stretch.

An array stores the sampled suffixes in a fixed number of buckets, sorted by a byte prefix a quarter
of ``min_length`` long. Two arrays can therefore be intersected or merged without a shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.llm.arrays import Batches, flatten_bytes, matrix_to_binary_array
from jobforecast.llm.words import GOLDEN_RATIO_64, sliding_uint64
from jobforecast.llm.workspace import SHUFFLE_CLEANUP_CONF, PARQUET_OPTIONS
from jobforecast.session import settings

# A stretch covers ``windows`` windows from byte ``start``. Its suffix begins at ``start + lead``.
STRETCH_COLUMNS = ["doc_id", "start", "windows", "lead"]
STRETCH_SCHEMA = "doc_id long, start int, windows int, lead int"

# Lets a sort-merge join skip the sort when each bucket is a single sorted file.
TRUST_ORDER = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

_WINDOWS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SuffixSampling:
    """Minimizer-based suffix sampling that detects every duplicate of ``min_length`` bytes."""

    min_length: int = 100

    def __post_init__(self):
        if self.min_length < 8:
            raise ValueError("min_length must be at least 8 bytes")

    @property
    def depth(self) -> int:
        """The length in bytes of the prefix used as the sort key."""
        return max(self.min_length // 4, 8)

    def suffixes(self, docs: DataFrame) -> DataFrame:
        """Return the ``prefix`` and stretch columns of each sampled suffix."""
        return docs.mapInArrow(self._sample, f"prefix binary, {STRETCH_SCHEMA}")

    def _sample(self, batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            chunk_starts = range(0, len(data) - self.min_length + 1, _WINDOWS_PER_STEP)
            if chunks := [
                self._sample_step(batch, data, offsets, start) for start in chunk_starts
            ]:
                yield pa.concat_batches(chunks)

    def _sample_step(
        self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, first: int
    ) -> pa.RecordBatch:
        """Sample the chunk of windows starting at ``first``, clipping each stretch to its text."""
        minimizers = first + self._choose(
            data[first : first + _WINDOWS_PER_STEP + self.min_length - 1]
        )
        stop = first + len(minimizers)
        text_starts = offsets[slice(*np.searchsorted(offsets, [first, stop]))]
        starts = np.union1d(
            first + np.flatnonzero(np.diff(minimizers, prepend=-1)), text_starts
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], stop), offsets[row_indices + 1] - self.min_length + 1
        )
        starts, ends, row_indices = (
            values[ends > starts] for values in (starts, ends, row_indices)
        )
        suffix_starts = minimizers[starts - first]
        return pa.record_batch(
            {
                "prefix": matrix_to_binary_array(
                    sliding_window_view(data, self.depth)[suffix_starts]
                ),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "lead": (suffix_starts - starts).astype(np.int32),
            }
        )

    def _choose(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the leftmost position whose next 8 bytes hash lowest."""
        hashes = (
            (sliding_uint64(data)[: len(data) - self.depth + 1] * GOLDEN_RATIO_64)
            >> 32
            << 32
        )
        keys = hashes | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.min_length - self.depth + 1 - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return (keys & 0xFFFFFFFF).view(np.int64)


def aggregate_by_prefix(suffixes: DataFrame) -> DataFrame:
    """Count suffixes per prefix as ``size``. Stretch columns are null unless ``size`` is 1."""
    size = F.count("*")
    stretch_cols = (
        F.when(size == 1, F.min(name)).alias(name) for name in STRETCH_COLUMNS
    )
    return suffixes.groupBy("prefix").agg(size.alias("size"), *stretch_cols)


def intersect_suffix_arrays(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Inner join two arrays on ``prefix`` and return the non-null stretches from both sides."""
    stretch_pair = F.array(
        *(
            F.struct(*(side[name] for name in STRETCH_COLUMNS))
            for side in (new, existing)
        )
    )
    return (
        new.join(existing.hint("merge"), "prefix")
        .select(F.inline(stretch_pair))
        .dropna()
    )


def merge(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge two arrays with a full outer join on ``prefix``, summing their counts."""
    size = F.zeroifnull(new["size"]) + F.zeroifnull(existing["size"])
    stretch_cols = (
        F.when(size == 1, F.coalesce(new[name], existing[name])).alias(name)
        for name in STRETCH_COLUMNS
    )
    joined = new.join(existing.hint("merge"), "prefix", "full")
    return joined.select("prefix", size.alias("size"), *stretch_cols)


def write_suffix_array(entries: DataFrame, path: str, buckets: int) -> None:
    """Write one sorted file per bucket. ``entries`` must already be partitioned by ``prefix``."""
    spark = entries.sparkSession
    writer = entries.write.format("parquet").options(path=path, **PARQUET_OPTIONS)
    with _temporary_table_name(spark) as table_name, settings(
        spark, SHUFFLE_CLEANUP_CONF | TRUST_ORDER
    ):
        writer.bucketBy(buckets, "prefix").sortBy("prefix").saveAsTable(table_name)


def read_suffix_array(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """Read a stored array, exposing its bucketing and sort order to the query planner."""
    with _temporary_table_name(spark) as table_name:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} (prefix binary, size long, {STRETCH_SCHEMA}) USING parquet "
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. Dropping an external table keeps its files.
    """
    table_name = f"suffix_array_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
