"""Intermediate tables on shared storage that survive executor loss.

An operator materializes every step that is read more than once. A step's shuffle files are cleaned
up as soon as its table is written, and the tables are deleted when the operator finishes, so disk
usage scales with the largest step rather than the sum of all steps.
"""

import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from jobforecast.session import settings
from jobforecast.sources.folders import OwnedFolder, materialize, new_folder_path

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A row can be megabytes in size, so check buffer sizes often and keep row groups small.
PARQUET_OPTIONS: Mapping[str, str] = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """Manages the intermediate tables of a single operator run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = OwnedFolder(spark, new_folder_path(spark, "workspace"))
        self._numbers = count()
        self._tables: list[tuple[DataFrame, OwnedFolder]] = []

    def subfolder(self) -> OwnedFolder:
        """Return an unused subfolder that is deleted with the workspace."""
        return OwnedFolder(
            self.spark, posixpath.join(self.folder.path, str(next(self._numbers)))
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        folder = self.subfolder()
        with settings(self.spark, SHUFFLE_CLEANUP_CONF):
            df.write.options(**PARQUET_OPTIONS).parquet(folder.path)
        stored_df = self.spark.read.schema(df.schema).parquet(folder.path)
        self._tables.append((stored_df, folder))
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the given stored tables. Later steps must not read them."""
        for stored_df, folder in self._tables:
            if any(stored_df is table for table in tables):
                folder.remove()

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` outside the workspace, where it is kept until the application ends."""
        with settings(self.spark, SHUFFLE_CLEANUP_CONF):
            return materialize(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace and delete its tables on exit."""
    ws = Workspace(spark)
    try:
        yield ws
    finally:
        ws.folder.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
