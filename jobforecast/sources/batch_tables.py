"""Merge-on-read Parquet tables that are updated in numbered batches.

Each batch writes only its changed rows to its own directory, so write cost scales with the batch
rather than the table. Reads merge these directories. The merged table is periodically compacted
into a snapshot, which bounds the number of directories that a read has to merge.

A table can be clustered by a hash of its key columns. Reads that filter on a few keys then skip
the files, row groups and pages that cannot contain them.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobforecast.sources.folders import list_names, publishing

BATCH_COLUMN = "_batch"
DELETED = "_deleted"
SHARD_COLUMN = "_shard"

NUM_SHARDS = 1 << 16

# Reads only skip shard gaps wider than this, which caps the filter at 256 ranges.
_SKIPPED_SHARDS = NUM_SHARDS // 256

Merge = Callable[[DataFrame], DataFrame]


def keep_latest(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the latest row per key.

    A key is dropped if its latest row is a tombstone (``DELETED`` is true).
    """

    def merge(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
        ranked_df = df.withColumn("_version", F.row_number().over(window))
        latest_df = ranked_df.filter(F.col("_version") == 1).drop("_version")
        return latest_df.filter(~F.col(DELETED)) if DELETED in df.columns else latest_df

    return merge


def _shard_range_filter(shards: Sequence[int]) -> Column:
    """Build a predicate that covers the sorted shard IDs with a bounded number of ranges."""
    breaks = [
        i for i in range(1, len(shards)) if shards[i] - shards[i - 1] > _SKIPPED_SHARDS
    ]
    runs = (
        shards[start:end]
        for start, end in zip([0, *breaks], [*breaks, None], strict=True)
    )
    return reduce(
        or_,
        (F.col(SHARD_COLUMN).between(run[0], run[-1]) for run in runs if run),
        F.lit(False),
    )


class BatchTable:
    """A single-writer table whose batches are committed in ascending order.

    ``merge`` reduces rows from multiple batches, tagged with ``BATCH_COLUMN``, to the current
    state. It must preserve the schema, because snapshots are merged again. ``layout`` lists the
    key columns that are hashed to cluster the rows, and must not change for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge,
        snapshot_every: int = 16,
        layout: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.merge = merge
        self.snapshot_every = snapshot_every
        self.layout = layout
        self._schema = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._numbers("batch")

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Commit a batch atomically. Return False without writing if it is already committed."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(f"batch {batch_id} is out of order for {self.path}")
        self._write(
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), "batch", batch_id
        )
        if len(self._folders(batch_id)) > self.snapshot_every:
            self._write(self.merge(self._unmerged(batch_id)), "snapshot", batch_id)
        return True

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._scan([self._folder("batch", batch_id)]).drop(
            BATCH_COLUMN, SHARD_COLUMN
        )

    def read(
        self, as_of: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``as_of``, which defaults to the latest batch.

        ``keys_df`` contains key columns and limits both the processing and the result to those keys.
        """
        df = self._unmerged(max(self.batches(), default=0) if as_of is None else as_of)
        if keys_df is not None:
            if SHARD_COLUMN in df.columns:
                shards = (
                    keys_df.select(self._shard())
                    .distinct()
                    .toArrow()
                    .column(0)
                    .to_pylist()
                )
                df = df.filter(_shard_range_filter(sorted(shards)))
            df = df.join(keys_df, keys_df.columns, "left_semi")
        return self.merge(df).drop(BATCH_COLUMN, DELETED, SHARD_COLUMN)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64(*self.layout), F.lit(NUM_SHARDS)).cast("int")

    def _unmerged(self, as_of: int) -> DataFrame:
        paths = self._folders(as_of)
        if not paths:
            raise FileNotFoundError(f"no batch has been committed to {self.path}")
        return self._scan(paths)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _folders(self, as_of: int) -> list[str]:
        snapshot_id = max(
            (n for n in self._numbers("snapshot") if n <= as_of), default=-1
        )
        snapshot_paths = (
            [self._folder("snapshot", snapshot_id)] if snapshot_id >= 0 else []
        )
        return snapshot_paths + [
            self._folder("batch", n) for n in self.batches() if snapshot_id < n <= as_of
        ]

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        if self.layout:
            df = df.withColumn(SHARD_COLUMN, self._shard())
            df = df.repartitionByRange(SHARD_COLUMN).sortWithinPartitions(SHARD_COLUMN)
        with publishing(self.spark, self._folder(kind, batch_id)) as staging_path:
            df.write.parquet(staging_path)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}-{batch_id:08d}"

    def _numbers(self, kind: str) -> list[int]:
        name_parts = (name.partition("-") for name in list_names(self.spark, self.path))
        return sorted(
            int(batch_id) for prefix, _, batch_id in name_parts if prefix == kind
        )
