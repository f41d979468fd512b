"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flat_values,
    concat_ranges,
    take_rows,
    iter_text_blocks,
    align_batches_to_groups,
)
from jobforecast.llm.inputs import deduplicate_by_id, select_utf8_texts
from jobforecast.llm.joins import salted_join
from jobforecast.llm.tokenizer import (
    Encoder,
    pretokenize,
    token_bytes_by_id,
    broadcast_tokenizer,
)
from jobforecast.llm.workspace import workspace
from jobforecast.sources.folders import materialize
from jobforecast.sources.tables import create_local_dataframe

# Limits on the number of broadcast words and on the byte length of each.
MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 32

_TEXT_BLOCK_BYTES = 4 << 20
_CODE_BLOCK_BYTES = 1 << 19

# Decode several token ids per row, since per-row overhead far exceeds the cost of a lookup.
_IDS_PER_ROW = 8


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids``. No special tokens are added.

    Each distinct word in the corpus is encoded once. The most common words use a broadcast lookup,
    which keeps hot keys out of the shuffle; the rest use a shuffle join. For the join with its rare
    words, each document is shuffled as a compact sequence of varints, one per word position.

    Null or empty text produces no token ids. Texts are never truncated, and empty input produces
    empty output. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the row whose text sorts last.
    """
    spark = docs.sparkSession
    docs = select_utf8_texts(deduplicate_by_id(docs))
    with workspace(spark) as ws:
        words_df = ws.store(
            build_word_table(docs, broadcast_tokenizer(spark, tokenizer_path))
        )
        common, rare_words_df = _split_by_frequency(words_df)
        positions_df = docs.mapInArrow(
            partial(_find_rare_word_positions, common),
            "doc_id long, position int, word binary",
        )
        matched_df = ws.store(
            salted_join(positions_df, rare_words_df, "word", sizes=rare_words_df).drop(
                "word", "size"
            )
        )
        ws.release(words_df)
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
        rare_ids_df = ws.result(
            matched_df.repartition("doc_id")
            .groupBy("doc_id")
            .agg(ordered_ids.alias("rare"))
        )

    codes_df = docs.mapInArrow(
        partial(_encode_word_indices, common), "doc_id long, codes binary"
    )
    joined_df = codes_df.join(rare_ids_df, "doc_id", "left")
    return joined_df.mapInArrow(
        partial(_expand_to_token_ids, common), "doc_id long, ids array<int>"
    )


def build_word_table(docs: DataFrame, tokenizer_spec: Broadcast) -> DataFrame:
    """Return each distinct ``word`` in non-null texts with its count (``size``) and ``ids``."""

    def count_words(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
            words, _ = pretokenize(block["text"])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "size"])

    def encode_words(batches: Batches) -> Batches:
        encoder = None
        for block in iter_text_blocks(batches, column="word"):
            encoder = encoder or Encoder(tokenizer_spec.value)
            words = block["word"].cast(pa.string()).to_pylist()
            yield block.append_column(
                "ids", to_list_array(*encoder.encode_words(words))
            )

    partial_counts_df = docs.select("text").mapInArrow(
        count_words, "word binary, size long"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(F.sum("size").alias("size"))
    return word_counts_df.mapInArrow(
        encode_words, "word binary, size long, ids array<int>"
    )


def _split_by_frequency(words_df: DataFrame) -> tuple[Broadcast, DataFrame]:
    """Split the word table into a broadcast of common words and a DataFrame of the rest.

    The broadcast holds up to ``MAX_COMMON_WORDS`` short words in descending frequency order. The
    cutoff comes from a log-scale histogram with eight buckets per doubling, so at most 512 buckets.
    """
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    frequency_bucket = F.floor(8 * F.log2("size"))
    common_buckets = []
    remaining_capacity = MAX_COMMON_WORDS
    histogram = words_df.filter(is_short).groupBy(frequency_bucket).count().collect()
    for bucket, count in sorted(histogram, reverse=True):
        remaining_capacity -= count
        if remaining_capacity >= 0:
            common_buckets.append(bucket)
    is_common = is_short & frequency_bucket.isin(common_buckets)
    common_table = (
        words_df.filter(is_common).toArrow().sort_by([("size", "descending")])
    )
    common = words_df.sparkSession.sparkContext.broadcast(
        common_table.drop_columns("size").combine_chunks()
    )
    return common, words_df.filter(~is_common)


def _index_words(
    common: Broadcast, batches: Batches
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each block's doc ids, flat words, offsets and 1-based word indices (0 if rare)."""
    for block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
        words, offsets = pretokenize(block["text"])
        word_indices = (
            pc.index_in(words, value_set=common.value["word"]).fill_null(-1).to_numpy()
            + 1
        )
        yield block["doc_id"], words, offsets, word_indices


def _find_rare_word_positions(common: Broadcast, batches: Batches) -> Batches:
    for doc_ids, words, offsets, word_indices in _index_words(common, batches):
        rare_positions = np.flatnonzero(word_indices == 0)
        row_indices = np.searchsorted(offsets, rare_positions, "right") - 1
        columns = [
            doc_ids.take(row_indices),
            (rare_positions - offsets[row_indices]).astype(np.int32),
            words.take(rare_positions),
        ]
        yield pa.record_batch(columns, ["doc_id", "position", "word"])


def _encode_word_indices(common: Broadcast, batches: Batches) -> Batches:
    """Encode word indices as little-endian varints: 7 data bits and a continuation bit per byte."""
    for doc_ids, _, offsets, word_indices in _index_words(common, batches):
        byte_widths = 1 + sum(word_indices >= 1 << bits for bits in (7, 14, 21, 28))
        shifted = np.repeat(word_indices, byte_widths) >> 7 * concat_ranges(
            0, byte_widths
        )
        data = (shifted & 0x7F | (shifted > 0x7F) << 7).astype(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "codes": to_binary_array(
                    data, lengths_to_offsets(byte_widths)[offsets]
                ),
            }
        )


def _expand_to_token_ids(common: Broadcast, batches: Batches) -> Batches:
    """Expand each varint to its common word's token ids, or to the next rare word's if it is 0."""
    common_ids, common_offsets = flat_values(common.value["ids"])
    for block in iter_text_blocks(batches, _CODE_BLOCK_BYTES, "codes"):
        data, doc_offsets = flatten_bytes(block["codes"])
        code_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
        payloads = (data & 0x7F).astype(np.int64) << 7 * concat_ranges(
            0, np.diff(code_offsets)
        )
        word_indices = np.add.reduceat(payloads, code_offsets[:-1]) - 1

        rare_ids, rare_offsets = flat_values(block["rare"].flatten())
        word_indices[word_indices < 0] = (
            len(common_offsets) - 1 + np.arange(len(rare_offsets) - 1)
        )
        all_offsets = np.append(common_offsets, common_offsets[-1] + rare_offsets[1:])
        token_ids, offsets = take_rows(
            np.append(common_ids, rare_ids), all_offsets, word_indices
        )
        ids_per_doc = to_list_array(
            token_ids, offsets[np.searchsorted(code_offsets, doc_offsets)]
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids_per_doc})


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Token ids are joined to the broadcast vocabulary, so there is no shuffle. Invalid UTF-8 is
    replaced with U+FFFD. Unknown ids, null ids and null arrays decode to an empty string. Every
    input row produces an output row, including duplicates and rows with a null ``doc_id``.
    """
    spark = encoded_df.sparkSession
    vocabulary = token_bytes_by_id(broadcast_tokenizer(spark, tokenizer_path).value)
    vocab_df = materialize(
        create_local_dataframe(
            spark, vocabulary.items(), "id int, piece binary"
        ).coalesce(1)
    )

    df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(_IDS_PER_ROW)
    )
    df = df.withColumn("row", F.monotonically_increasing_id())
    df = df.withColumn("at", F.explode(starts))
    for n in range(_IDS_PER_ROW):
        lookup_df = F.broadcast(vocab_df.toDF(f"id_{n}", f"piece_{n}"))
        df = df.join(
            lookup_df, F.get("ids", F.col("at") + n) == F.col(f"id_{n}"), "left"
        )
    decoded_bytes = F.concat(
        *(F.coalesce(f"piece_{n}", F.lit(b"")) for n in range(_IDS_PER_ROW))
    )
    ids_on_first_part = F.when(F.col("at") == 0, F.col("ids")).alias("ids")
    parts_df = df.select(
        "row", "doc_id", ids_on_first_part, decoded_bytes.alias("part")
    )
    return parts_df.mapInArrow(
        _concat_document_parts, "doc_id long, ids array<int>, text string"
    )


def _concat_document_parts(batches: Batches) -> Batches:
    """Concatenate each document's parts, which broadcast joins keep contiguous and in order."""
    for batch, offsets in align_batches_to_groups(batches, "row"):
        decoded_bytes = pc.binary_join(
            to_list_array(batch["part"], offsets), b""
        ).to_pylist()
        texts = pa.array(
            [data.decode(errors="replace") for data in decoded_bytes], pa.string()
        )
        yield batch.select(["doc_id", "ids"]).take(offsets[:-1]).append_column(
            "text", texts
        )
