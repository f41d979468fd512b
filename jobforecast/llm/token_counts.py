"""Token counts for each field or section of a document.

Counts from separately encoded sections do not sum to the document total, because tokens can cross
section boundaries. Instead, each document is encoded once and its tokens are allocated by offset.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flat_values,
    concat_ranges,
    parent_row_indices,
    iter_text_blocks,
)
from jobforecast.llm.inputs import select_utf8_texts
from jobforecast.llm.tokenizer import Encoder, broadcast_tokenizer

ALLOCATION_RULES = ("most", "first", "last")

_SECTION_COLUMNS = ("section", "start", "end", "n_tokens", "n_crossing")
_SCHEMA = """doc_id long, doc_tokens long, section array<string>, start array<long>,
    end array<long>, n_tokens array<long>, n_crossing array<long>"""


def section(name: str, start: Column, end: Column) -> Column:
    """Build a struct for the named, zero-based character range ``[start, end)``."""
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def article_sections(text: Column) -> Column:
    """Return the ``title`` (first line), ``lead`` (next sentence) and ``body`` sections.

    Whitespace belongs to the preceding section, so the three sections cover the whole text.
    """
    text = F.coalesce(text, F.lit(""))
    title_pattern = r"\A\s*+[^\n]*+\s*+"
    title_end = F.length(F.regexp_extract(text, title_pattern, 0))
    lead_end = F.length(
        F.regexp_extract(text, title_pattern + r"[^\n]*?(?:[.!?]\s+|\n\s*|\z)", 0)
    )
    return F.array(
        section("title", F.lit(0), title_end),
        section("lead", title_end, lead_end),
        section("body", lead_end, F.length(text)),
    )


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the fields concatenated as ``text``, and their ranges as ``sections``.

    Null fields are treated as empty strings.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    text = F.concat_ws(separator, *values)
    return records.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "most",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count the tokens in each document's ``sections``, an array of :func:`section` structs.

    Section boundaries split the text into disjoint segments. A token that crosses a boundary is
    assigned to one segment according to ``rule``: the one containing ``most`` of its characters
    (the earliest on a tie), its ``first`` character or its ``last`` character. A section's count is
    the sum over its segments, so sections that partition the text sum to the document total, and
    nested sections each count the tokens they share.

    Returns one row per section: ``doc_id``, ``section``, ``start``, ``end``, ``n_tokens``,
    ``n_crossing`` (how many of those tokens cross a boundary) and ``doc_tokens``. Ranges are clipped
    to the text, a null boundary is treated as 0, and a document without sections yields one row
    with a null section. Every input row is processed, including duplicates and rows with a null id.
    Null text is treated as empty, texts are never truncated, and empty input yields no rows. No
    shuffle is required.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    with_sections = select_utf8_texts(docs, sections.alias("parts"))

    def extract_boundaries(field_name: str) -> Column:
        return F.transform(
            "parts", lambda part: F.coalesce(part[field_name], F.lit(0))
        ).alias(field_name)

    section_names = F.col("parts.name").alias("section")
    section_arrays = with_sections.select(
        "doc_id",
        "text",
        section_names,
        extract_boundaries("start"),
        extract_boundaries("end"),
    )
    token_counts = section_arrays.mapInArrow(
        partial(_count_batch_tokens, definition, rule), _SCHEMA
    )
    return token_counts.select(
        "doc_id", F.inline_outer(F.arrays_zip(*_SECTION_COLUMNS)), "doc_tokens"
    )


def _count_batch_tokens(definition: Broadcast, rule: str, batches: Batches) -> Batches:
    encoder = Encoder(definition.value)
    for block in iter_text_blocks(batches):
        token_ids, token_offsets = encoder.encode_texts(block["text"])
        data, byte_offsets = flatten_bytes(block["text"])
        # Character offsets are relative to the block. A token containing part of a multi-byte
        # character is treated as covering the whole character.
        byte_to_char = lengths_to_offsets((data & 0xC0) != 0x80)
        token_byte_offsets = lengths_to_offsets(encoder.piece_lengths[token_ids])
        token_starts = byte_to_char[token_byte_offsets[:-1] + 1] - 1
        token_ends = byte_to_char[token_byte_offsets[1:]]
        text_offsets = byte_to_char[byte_offsets]

        (starts, section_offsets), (ends, _) = flat_values(block["start"]), flat_values(
            block["end"]
        )
        row_indices = parent_row_indices(np.diff(section_offsets))
        text_starts = text_offsets[row_indices]
        text_lengths = np.diff(text_offsets)[row_indices]
        starts = np.clip(starts, 0, text_lengths)
        ends = np.clip(ends, starts, text_lengths)
        spans = np.stack([text_starts + starts, text_starts + ends])
        boundaries = np.union1d(text_offsets, spans)
        low, high = np.searchsorted(boundaries, spans)

        segment_ids, crossing_indices = _allocate_tokens(
            token_starts, token_ends, boundaries, rule
        )
        cumulative_tokens = lengths_to_offsets(
            np.bincount(segment_ids, minlength=len(boundaries))
        )
        cumulative_crossing = lengths_to_offsets(
            np.bincount(segment_ids[crossing_indices], minlength=len(boundaries))
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "doc_tokens": np.diff(token_offsets),
                "section": to_list_array(block["section"].flatten(), section_offsets),
                "start": to_list_array(starts, section_offsets),
                "end": to_list_array(ends, section_offsets),
                "n_tokens": to_list_array(
                    cumulative_tokens[high] - cumulative_tokens[low], section_offsets
                ),
                "n_crossing": to_list_array(
                    cumulative_crossing[high] - cumulative_crossing[low],
                    section_offsets,
                ),
            }
        )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned segment and the indices of tokens that cross a boundary."""
    segment_ids = np.searchsorted(boundaries, starts, "right") - 1
    crossing_indices = np.flatnonzero(ends > boundaries[segment_ids + 1])
    first_segments = segment_ids[crossing_indices]
    last_segments = np.searchsorted(boundaries, ends[crossing_indices]) - 1
    if rule == "last":
        segment_ids[crossing_indices] = last_segments
    elif rule == "most":
        n_segments = last_segments - first_segments + 1
        token_indices = np.repeat(crossing_indices, n_segments)
        candidates = concat_ranges(first_segments, n_segments)
        overlap_ends = np.minimum(ends[token_indices], boundaries[candidates + 1])
        overlaps = overlap_ends - np.maximum(
            starts[token_indices], boundaries[candidates]
        )
        segment_ids[crossing_indices] = candidates[
            np.lexsort((-overlaps, token_indices))
        ][lengths_to_offsets(n_segments)[:-1]]
    return segment_ids, crossing_indices
