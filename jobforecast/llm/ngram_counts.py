"""Compute the training counts of the n-grams ending at each token of a corpus.

Documents are packed into blocks. Each block sends its distinct n-grams and their local counts to
the partitions that own their hashes. Each partition sums the counts and returns the totals in
request order. A frequent n-gram is therefore shuffled only once per block, and token positions
and document ids stay out of the shuffle.
"""

import math
from collections.abc import Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    flat_values,
    iter_text_blocks,
)
from jobforecast.llm.words import GOLDEN_RATIO_64, hash_words, mix64, split_words
from jobforecast.llm.workspace import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
NGRAMS_PER_PARTITION = 1_500_000

_START, _END = mix64(np.array([1, 2], np.uint64))


class DocumentRole(IntEnum):
    """Data split: training (KEPT), training but held out to fit weights (DELETED), or UNSEEN."""

    KEPT = 0
    DELETED = 1
    UNSEEN = 2


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``role`` into blocks with a single role each.

    Block ids are nondeterministic, so materialize the result before reusing it.
    """
    schema = """role int, n_tokens long, doc_ids array<long>, lengths array<long>,
        words binary, codes binary"""
    return docs.mapInArrow(_pack_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _pack_batches(batches: Batches) -> Batches:
    by_role = (
        batch.filter(pc.equal(batch["role"], int(role)))
        for batch in batches
        for role in DocumentRole
    )
    for block in iter_text_blocks(by_role, BLOCK_BYTES):
        words = split_words(block["text"])
        tokens = pa.array(
            np.insert(hash_words(words), words.bounds[1:], _END)
        ).dictionary_encode()
        # Byte-shuffle the indices: grouping bytes by significance improves compression.
        byte_planes = (
            tokens.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
        )
        block_offsets = np.array([0, len(block)])
        yield pa.record_batch(
            {
                "role": block["role"][:1],
                "n_tokens": [len(tokens)],
                "doc_ids": to_list_array(block["doc_id"], block_offsets),
                "lengths": to_list_array(np.diff(words.bounds) + 1, block_offsets),
                "words": [tokens.dictionary.to_numpy().tobytes()],
                "codes": [zstandard.compress(byte_planes, 1)],
            }
        )


def _iter_ngram_hashes(
    block: pa.RecordBatch | pa.Table, order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token of a block, for n from 1 to ``order``."""
    byte_planes = np.frombuffer(
        zstandard.decompress(block["codes"][0].as_py()), np.uint8
    )
    codes = byte_planes.reshape(4, -1).T.copy().view(np.int32).ravel()
    tokens = hashes = np.frombuffer(block["words"][0].as_py(), np.uint64)[codes]
    yield hashes
    for _ in range(1, order):
        hashes = mix64(
            lag_within_document(block, hashes, _START) * GOLDEN_RATIO_64 + tokens
        )
        yield hashes


def document_start_offsets(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the offset of the first token of each document in a block."""
    return lengths_to_offsets(flat_values(block["lengths"])[0])[:-1]


def lag_within_document(
    block: pa.RecordBatch | pa.Table, values: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag a block's per-token values by one, using ``fill_value`` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[document_start_offsets(block)] = fill_value
    return shifted


def count_ngrams(blocks: DataFrame, n: int, n_tokens: int) -> DataFrame:
    """Count n-grams of length ``n`` and return the per-block responses for :func:`token_counts`.

    Summing ``types`` over all rows gives the number of distinct n-grams in the training documents.
    """
    min_partitions = get_shuffle_partitions(blocks.sparkSession)
    owners = max(min_partitions, math.ceil(n_tokens / NGRAMS_PER_PARTITION))
    schema = "block long, role int, owner int, hashes array<long>, counts array<int>"
    requests = blocks.mapInArrow(
        partial(_build_count_requests, n, owners), schema
    ).repartitionById(owners, "owner")
    # Stream the requests twice (aggregate, then look up) so that a partition holds only its
    # distinct n-grams in memory.
    two_pass_requests = requests.withColumn(
        "answering", F.explode(F.lit([False, True]))
    )
    schema = (
        "block long, owner int, counts array<long>, deleted array<long>, types long"
    )
    responses = two_pass_requests.sortWithinPartitions("answering").mapInArrow(
        _build_count_responses, schema
    )
    return responses.withColumn("n", F.lit(n))


def _build_count_requests(n: int, owners: int, batches: Batches) -> Batches:
    for batch in batches:
        for block in (batch.slice(row, 1) for row in range(len(batch))):
            *_, ngrams = _iter_ngram_hashes(block, n)
            hashes, counts = np.unique(ngrams, return_counts=True)
            partition_ids = (((hashes >> 32) * owners) >> 32).astype(np.int32)
            offsets = np.flatnonzero(np.diff(partition_ids, prepend=-1, append=-1))
            block_metadata = block.select(["block", "role"]).take(
                np.zeros(len(offsets) - 1, np.int64)
            )
            list_columns = to_list_array(hashes.view(np.int64), offsets), to_list_array(
                counts.astype("i4"), offsets
            )
            columns = [
                *block_metadata.columns,
                partition_ids[offsets[:-1]],
                *list_columns,
            ]
            yield pa.record_batch(
                columns, ["block", "role", "owner", "hashes", "counts"]
            )


def _sum_counts_by_hash(
    partial_counts: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Merge partial counts and return the sorted distinct hashes with their totals."""
    hashes, *counts = map(np.concatenate, zip(*partial_counts, strict=True))
    sort_order = np.argsort(hashes)
    hashes = hashes[sort_order]
    group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[group_starts], *(
        np.add.reduceat(c[sort_order], group_starts, dtype=np.int64) for c in counts
    )


def _build_count_responses(batches: Batches) -> Batches:
    partial_counts, count_table = [], None
    for batch in batches:
        count_rows = batch.slice(0, batch["answering"].false_count)
        if len(count_rows):
            (hashes, offsets), (counts, _) = map(
                flat_values, (count_rows["hashes"], count_rows["counts"])
            )
            roles = np.repeat(count_rows["role"].to_numpy(), np.diff(offsets))
            partial_counts.append(
                (
                    hashes,
                    counts * (roles != DocumentRole.UNSEEN),
                    counts * (roles == DocumentRole.DELETED),
                )
            )
            if sum(len(part[0]) for part in partial_counts[1:]) > NGRAMS_PER_PARTITION:
                partial_counts = [_sum_counts_by_hash(partial_counts)]
        if len(lookup_rows := batch.slice(len(count_rows))):
            distinct_counts = np.zeros(len(lookup_rows), np.int64)
            if count_table is None:
                count_table, partial_counts = _sum_counts_by_hash(partial_counts), []
                distinct_counts[0] = np.count_nonzero(count_table[1])
            yield _look_up_counts(lookup_rows, *count_table).append_column(
                "types", pa.array(distinct_counts)
            )


def _look_up_counts(
    requests: pa.RecordBatch,
    sorted_hashes: np.ndarray,
    totals: np.ndarray,
    held_out_totals: np.ndarray,
) -> pa.RecordBatch:
    """Look up the training totals for every block, plus the held-out counts for held-out blocks."""
    hashes, offsets = flat_values(requests["hashes"])
    indices = np.searchsorted(sorted_hashes, hashes)
    lengths = np.diff(offsets)
    is_held_out = requests["role"].to_numpy() == DocumentRole.DELETED
    held_out_counts = held_out_totals[indices[np.repeat(is_held_out, lengths)]]
    return pa.record_batch(
        {
            "block": requests["block"],
            "owner": requests["owner"],
            "counts": to_list_array(totals[indices], offsets),
            "deleted": to_list_array(
                held_out_counts, lengths_to_offsets(lengths * is_held_out)
            ),
        }
    )


def token_counts(
    block: pa.Table, responses: pa.Table, order: int, without_deleted: bool
) -> list[np.ndarray]:
    """For each n, return the count of the n-gram ending at each token of a block. Runs in a task."""
    counts_by_order = []
    for n, ngrams in enumerate(_iter_ngram_hashes(block, order), 1):
        ngram_responses = responses.filter(pc.equal(responses["n"], n)).sort_by("owner")
        counts = flat_values(ngram_responses["counts"])[0]
        if without_deleted:
            counts = counts - flat_values(ngram_responses["deleted"])[0]
        counts_by_order.append(counts[np.unique(ngrams, return_inverse=True)[1]])
    return counts_by_order
