"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobforecast.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    iter_text_blocks,
)
from jobforecast.llm.inputs import deduplicate_by_id, select_utf8_texts
from jobforecast.llm.packing_plan import plan_packing
from jobforecast.llm.tokenizer import Encoder, broadcast_tokenizer
from jobforecast.llm.workspace import get_shuffle_partitions
from jobforecast.sources.folders import materialize
from jobforecast.sources.tables import create_local_dataframe

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# Rank chunks in enough slices per shuffle partition for hashing to distribute them evenly.
_SLICES_PER_PARTITION = 16

_SLOTS_SCHEMA = """_length long, _first_rank long, _end_rank long, _first_sequence long,
    _per_sequence long, _offset long, _fixed boolean"""


def chunk_documents(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` as little-endian uint32 values. Only a document's first chunk can be
    shorter than ``capacity``.

    A null or empty text yields one chunk containing only ``end_id``. Texts are never truncated, and
    an empty input returns no rows. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the maximum text.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    chunk_fn = partial(_chunk_batches, definition, capacity, end_id)
    return select_utf8_texts(deduplicate_by_id(docs)).mapInArrow(chunk_fn, schema)


def _chunk_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = Encoder(definition.value)
    for block in iter_text_blocks(batches):
        ids, offsets = encoder.encode_texts(block["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        rows = parent_row_indices(chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        ends = doc_lengths[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a zero-based ``sequence_id`` and ``offset``.

    Sets of chunks that provably belong to an optimal packing are assigned first and marked
    ``fixed``; the rest use best-fit decreasing. The plan is built from the corpus-wide histogram of
    chunk lengths, and each chunk is joined to its slot on its rank among chunks of the same length.
    Ties are broken by ``doc_id``, ``piece`` and their hash, so the result is independent of input
    order. Other columns are passed through; drop ``ids`` first if only the layout is needed.
    """
    spark, chunks = chunks.sparkSession, materialize(chunks)
    length_counts = dict(chunks.groupBy("length").count().collect())
    slots = create_local_dataframe(
        spark, plan_packing(length_counts, capacity), _SLOTS_SCHEMA
    )

    relative_rank = F.col("_rank") - F.col("_first_rank")
    per_sequence = F.col("_per_sequence")
    in_range = (relative_rank >= 0) & (F.col("_rank") < F.col("_end_rank"))
    join_condition = (F.col("length") == F.col("_length")) & in_range
    placement_cols = {
        "sequence_id": F.col("_first_sequence")
        + F.call_function("div", relative_rank, per_sequence),
        "offset": F.col("_offset") + relative_rank % per_sequence * F.col("length"),
        "fixed": F.col("_fixed"),
    }
    passthrough_cols = [name for name in chunks.columns if name not in placement_cols]
    chunks_with_slots = _rank_within_length(chunks, length_counts).join(
        F.broadcast(slots), join_condition
    )
    return chunks_with_slots.withColumns(placement_cols).select(
        *passthrough_cols, *placement_cols
    )


def _rank_within_length(chunks: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add ``_rank`` within each length, salting frequent lengths into slices to avoid skew."""
    spark = chunks.sparkSession
    rows_per_slice = 1 + sum(length_counts.values()) // (
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    slice_counts = [
        (length, 1 + count // rows_per_slice) for length, count in length_counts.items()
    ]
    salted = chunks.join(
        F.broadcast(
            create_local_dataframe(spark, slice_counts, "length long, _n long")
        ),
        "length",
    )
    salted = salted.withColumn(
        "_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_n"))
    )

    keys = ["length", "_slice"]
    slice_size = F.col("count")
    preceding_rows = (
        F.sum(slice_size).over(Window.partitionBy("length").orderBy("_slice"))
        - slice_size
    )
    offsets = (
        salted.groupBy(*keys).count().select(*keys, preceding_rows.alias("_before"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "piece")) - 1
    )
    return salted.join(offsets, keys).withColumn(
        "_rank", F.col("_before") + rank_in_slice
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a CRC32 checksum."""
    return pack_chunks(
        chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build training sequences: ``sequence_id``, ``length``, ``ids`` and ``pieces`` (chunk metadata)."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("p.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("p", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
