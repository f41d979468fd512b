"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980)."""

import posixpath
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.llm import suffix_arrays
from jobforecast.llm.joins import salted_join
from jobforecast.llm.suffix_arrays import (
    STRETCH_COLUMNS,
    STRETCH_SCHEMA,
    TRUST_ORDER,
    SuffixSampling,
)
from jobforecast.llm.workspace import (
    SHUFFLE_CLEANUP_CONF,
    get_shuffle_partitions,
    workspace,
)
from jobforecast.session import settings
from jobforecast.sources.folders import (
    OwnedFolder,
    list_names,
    publishing,
    qualify_path,
    read_json,
    write_json,
)
from jobforecast.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class _IndexState:
    """Persisted index settings, plus the folder names of each level and each batch's matches."""

    min_length: int
    buckets: int
    levels: list[str | None] = field(default_factory=list)
    batches: dict[str, str] = field(default_factory=dict)


class SuffixIndex:
    """A persistent, multi-level suffix index that supports appending batches of documents.

    Level k is either empty or holds the suffixes of 2**k batches, like a bit in a binary counter.
    A new batch is joined against O(log n) arrays, and each suffix is rewritten O(log n) times.

    The index is stored under ``path``. Opening an existing index resumes it with its original
    settings. ``buckets`` limits the number of tasks that scan a level, and defaults to the
    session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 100,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._own_folders: dict[str, OwnedFolder] = {}
        state_files = [
            name for name in list_names(spark, path) if name.startswith("state-")
        ]
        if state_files:
            self._state = _IndexState(
                **read_json(spark, posixpath.join(path, state_files[-1]))
            )
        else:
            self._state = _IndexState(
                min_length, buckets or get_shuffle_partitions(spark)
            )
        self.sampling = SuffixSampling(self._state.min_length)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each non-empty level."""
        return [1 << level for level, name in enumerate(self._state.levels) if name]

    def add(self, batch_name: str, docs: DataFrame) -> None:
        """Index a batch of documents with new, unique ``doc_id`` values and non-null ``text``.

        Builds a suffix array for the batch, joins it against every level, then compacts levels of
        equal size. Changes are only committed when the new state file is published at the end, and
        a previously added ``batch_name`` is skipped, so an interrupted call is safe to retry.
        """
        if batch_name in self._state.batches:
            return
        with workspace(self.spark) as work:
            suffixes = work.store(self.sampling.suffixes(docs.select("doc_id", "text")))
            entries = suffix_arrays.aggregate_by_prefix(suffixes).repartition(
                self._state.buckets, "prefix"
            )
            array_name = self._write(entries)
            matches_name = self._record_matches(suffixes, array_name)

        levels = [*self._state.levels, None]
        level = 0
        obsolete_names = []
        while existing_name := levels[level]:
            merged_name = self._write(
                suffix_arrays.merge(self._read(array_name), self._read(existing_name))
            )
            self._remove(array_name)
            obsolete_names.append(existing_name)
            array_name, levels[level], level = merged_name, None, level + 1
        levels[level] = array_name

        batches = self._state.batches | {batch_name: matches_name}
        new_state = replace(
            self._state, levels=levels[: len(batches).bit_length()], batches=batches
        )
        with publishing(
            self.spark, self._inside(f"state-{len(batches):09}.json")
        ) as staging_path:
            write_json(self.spark, staging_path, asdict(new_state))
        self._state = new_state
        self._remove(*obsolete_names)

    def matched_stretches(self) -> DataFrame:
        """Return the stretches whose sampled suffix shares its prefix with another suffix.

        These candidates contain every duplicate window.
        """
        if not self._state.batches:
            return create_local_dataframe(self.spark, [], STRETCH_SCHEMA)
        match_paths = map(self._inside, self._state.batches.values())
        return self.spark.read.schema(STRETCH_SCHEMA).parquet(*match_paths)

    def _record_matches(self, suffixes: DataFrame, array_name: str) -> str:
        """Write the stretches that match within the new array or against an existing level."""
        duplicate_prefixes = (
            self._read(array_name).filter(F.col("size") > 1).select("prefix", "size")
        )
        batch_matches = salted_join(
            suffixes, duplicate_prefixes, "prefix", sizes=duplicate_prefixes
        ).select(*STRETCH_COLUMNS)
        levels = map(self._read, filter(None, self._state.levels))
        level_matches = (
            suffix_arrays.intersect_suffix_arrays(self._read(array_name), level)
            for level in levels
        )
        name = self._claim("matches")
        with settings(self.spark, SHUFFLE_CLEANUP_CONF | TRUST_ORDER):
            reduce(DataFrame.union, level_matches, batch_matches).write.parquet(
                self._inside(name)
            )
        return name

    def _write(self, entries: DataFrame) -> str:
        name = self._claim("array")
        suffix_arrays.write_suffix_array(
            entries, self._inside(name), self._state.buckets
        )
        return name

    def _read(self, name: str) -> DataFrame:
        return suffix_arrays.read_suffix_array(
            self.spark, self._inside(name), self._state.buckets
        )

    def _inside(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def _claim(self, name_prefix: str) -> str:
        name = f"{name_prefix}-{uuid.uuid4().hex}"
        self._own_folders[name] = OwnedFolder(self.spark, self._inside(name))
        return name

    def _remove(self, *names: str) -> None:
        """Delete compacted arrays written by this instance. Arrays from earlier runs are kept."""
        for name in self._own_folders.keys() & names:
            self._own_folders.pop(name).remove()
