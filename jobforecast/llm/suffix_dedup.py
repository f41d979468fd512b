"""Exact substring deduplication: keep only the first occurrence of each long byte string."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    align_batches_to_groups,
)
from jobforecast.llm.cuts import remove_ranges, merge_ranges
from jobforecast.llm.inputs import estimate_size_bytes, deduplicate_by_id, select_texts
from jobforecast.llm.joins import hint_shuffle_hash, count_by_key, salted_join
from jobforecast.llm.suffix_arrays import SuffixSampling
from jobforecast.llm.suffix_index import SuffixIndex
from jobforecast.llm.workspace import Workspace, get_shuffle_partitions, workspace

# Maximum number of distinct stretches per prefix to compare in a single task.
MAX_GROUP_STRETCHES = 2048

_MIN_BUCKET_BYTES = 64 << 10
_STRETCHES_PER_BATCH = 4096


def remove_repeated_strings(
    docs: DataFrame, min_length: int = 100, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Texts are compared as UTF-8 bytes.
    Matches may overlap, never cross a document boundary, and are found in the original input.
    Documents are added to a new :class:`SuffixIndex` in ``batches`` id ranges; the batch count does
    not affect the result. For a growing corpus, maintain an index and call
    :func:`remove_indexed_duplicates`.

    Returns one row per document: ``doc_id``, the ``remaining`` bytes (a removal may split a
    multi-byte character), the ``removed`` byte ranges, ``n_bytes`` and ``n_removed``. Null text is
    treated as empty, texts are never truncated, and empty input yields no rows. Rows with a null id
    are dropped, and for duplicate ids the row with the lexicographically greatest text is kept.
    """
    max_buckets = 1 + estimate_size_bytes(docs) // _MIN_BUCKET_BYTES
    n_buckets = min(get_shuffle_partitions(docs.sparkSession), max_buckets)
    docs = select_texts(deduplicate_by_id(docs))
    with workspace(docs.sparkSession) as work:
        index_folder = work.subfolder()
        index = SuffixIndex(work.spark, index_folder.path, min_length, n_buckets)
        for batch_id, batch_filter in enumerate(_build_id_range_filters(docs, batches)):
            index.add(str(batch_id), docs.filter(batch_filter))
        matches = work.store(_group_matches_by_document(index))
        index_folder.remove()
        return remove_ranges(
            docs, _find_duplicate_ranges(work, docs, matches, index.sampling)
        )


def remove_indexed_duplicates(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like :func:`remove_repeated_strings`, but for all documents already added to ``index``."""
    docs = select_texts(deduplicate_by_id(docs))
    with workspace(docs.sparkSession) as work:
        return remove_ranges(
            docs,
            _find_duplicate_ranges(
                work, docs, _group_matches_by_document(index), index.sampling
            ),
        )


def _build_id_range_filters(docs: DataFrame, n_ranges: int) -> list[Column]:
    """Return filters that split the documents into up to ``n_ranges`` similarly sized id ranges."""
    if n_ranges < 1:
        raise ValueError("there must be at least one batch")
    quantiles = docs.agg(
        F.percentile_approx("doc_id", [i / n_ranges for i in range(n_ranges + 1)])
    ).first()
    doc_id = F.col("doc_id")
    split_points = sorted(set((quantiles[0] or [])[1:-1]))
    bound_filters = [
        F.lit(False),
        *(doc_id <= split_point for split_point in split_points),
        F.lit(True),
    ]
    return [~lower & upper for lower, upper in pairwise(bound_filters)]


def _group_matches_by_document(index: SuffixIndex) -> DataFrame:
    stretches = F.collect_set(F.struct("start", "windows", "lead")).alias("stretches")
    return (
        index.matched_stretches().repartition("doc_id").groupBy("doc_id").agg(stretches)
    )


def _find_duplicate_ranges(
    work: Workspace, docs: DataFrame, matches: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Compare candidate stretches byte for byte and return the merged ranges of duplicate windows.

    Identical stretches are deduplicated with an aggregation. Distinct stretches that share a prefix
    are compared in a single task. For skewed prefixes with too many stretches, the stretches are
    exploded into individual windows and aggregated instead.
    """
    length, data = sampling.min_length, F.col("data")
    schema = "doc_id long, start int, end int, lead int, data binary"
    matched_docs = docs.join(hint_shuffle_hash(matches), "doc_id")
    stretches = work.store(
        matched_docs.mapInArrow(partial(_extract_span_bytes, length), schema)
    )
    distinct_stretches = work.store(_get_first_occurrences(stretches, "lead"))
    stretch_duplicates = work.store(
        _get_later_occurrences(stretches, distinct_stretches)
    )
    work.release(stretches)

    prefix_hash = F.xxhash64(F.substring(data, F.col("lead") + 1, sampling.depth))
    with_prefix = distinct_stretches.withColumn("prefix", prefix_hash)
    skewed_keys = work.store(
        count_by_key(with_prefix, "prefix").filter(F.col("size") > MAX_GROUP_STRETCHES)
    )
    with_skew_counts = work.store(
        salted_join(with_prefix, skewed_keys, "prefix", "left", sizes=skewed_keys)
    )
    work.release(distinct_stretches)

    small_groups = (
        with_skew_counts.filter(F.col("size").isNull())
        .drop("size")
        .repartition("prefix")
    )
    sorted_groups = small_groups.sortWithinPartitions("prefix", "doc_id", "start")
    window_duplicates = work.store(
        sorted_groups.mapInArrow(
            partial(_find_duplicate_windows, length), stretch_duplicates.schema
        )
    )

    shift = F.explode(F.sequence(F.lit(0), F.length(data) - length))
    windows = with_skew_counts.dropna(subset="size").withColumn("shift", shift)
    start = F.col("start") + F.col("shift")
    window_bytes = F.substring(data, F.col("shift") + 1, length)
    windows = windows.withColumns(
        {"start": start, "end": start + length, "data": window_bytes}
    )
    skewed_duplicates = _get_later_occurrences(windows, _get_first_occurrences(windows))
    return work.result(
        merge_ranges(
            stretch_duplicates.union(window_duplicates).union(skewed_duplicates)
        )
    )


def _extract_span_bytes(length: int, batches: Batches) -> Batches:
    """Yield one row per stretch with its bytes.

    Stretches overlap, so they are extracted in small batches to limit memory use.
    """
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        parent_indices = batch["stretches"].value_parent_indices().to_numpy()
        columns = [
            parent_indices,
            *(field.to_numpy() for field in batch["stretches"].flatten().flatten()),
        ]
        for chunk_start in range(0, len(parent_indices), _STRETCHES_PER_BATCH):
            row_indices, starts, window_counts, suffix_offsets = (
                column[chunk_start:][:_STRETCHES_PER_BATCH] for column in columns
            )
            byte_lengths = window_counts + (length - 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "end": starts + byte_lengths,
                    "lead": suffix_offsets,
                    "data": to_binary_array(
                        data[
                            concat_ranges(offsets[row_indices] + starts, byte_lengths)
                        ],
                        lengths_to_offsets(byte_lengths),
                    ),
                }
            )


def _get_first_occurrences(byte_ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the earliest ``(doc_id, start)`` for each distinct ``data`` and ``extra_keys``."""
    keys = ["data", *extra_keys]
    first_position = F.min(F.struct("doc_id", "start")).alias("first")
    return byte_ranges.groupBy(*keys).agg(first_position).select("first.*", *keys)


def _get_later_occurrences(
    byte_ranges: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    duplicates = byte_ranges.join(first_occurrences, ["doc_id", "start"], "left_anti")
    return duplicates.select("doc_id", "start", "end")


def _find_duplicate_windows(length: int, batches: Batches) -> Batches:
    """Yield the ranges of windows that also occur in an earlier stretch with the same prefix.

    Identical windows have their sampled suffix at the same offset, so windows are grouped by that
    offset and each group is sorted separately.
    """
    for batch, group_offsets in align_batches_to_groups(batches, "prefix"):
        group_sizes = np.diff(group_offsets)
        batch = batch.filter(np.repeat(group_sizes > 1, group_sizes))
        data, offsets = flatten_bytes(batch["data"])
        window_counts = np.diff(offsets) - (length - 1)
        window_starts = concat_ranges(offsets[:-1], window_counts)
        suffix_offsets = -concat_ranges(-batch["lead"].to_numpy(), window_counts)
        order = np.argsort(suffix_offsets, kind="stable")
        is_duplicate = np.zeros(len(data), bool)
        for low, high in pairwise(lengths_to_offsets(np.bincount(suffix_offsets))):
            candidates = window_starts[order[low:high]]
            window_bytes = (
                sliding_window_view(data, length)[candidates].view(f"S{length}").ravel()
            )
            is_duplicate[
                np.delete(candidates, np.unique(window_bytes, return_index=True)[1])
            ] = True

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        shifts = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": (starts + shifts).astype(np.int32),
                "end": (ends + shifts + length - 1).astype(np.int32),
            }
        )
