"""Helpers for processing Arrow batches in bounded-size blocks within a task.

Variable-length rows are stored as a flat array plus ``offsets``: row i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 2 << 20


def iter_text_blocks(
    batches: Batches, limit: int = BLOCK_BYTES, column: str = "text"
) -> Batches:
    """Yield slices with about ``limit`` bytes in a non-null column, without splitting rows."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        block_starts = np.flatnonzero(np.diff(byte_offsets // limit, prepend=-1))
        for start, size in zip(
            block_starts, np.diff(block_starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, size)


def align_batches_to_groups(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches and group offsets, keeping consecutive rows with the same ``key`` together."""

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        keys = batch[key].to_numpy()
        return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))

    def concat_with_offsets(
        slices: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.concat_batches(slices)
        return batch, np.append(find_group_starts(batch), len(batch))

    pending = []
    for batch in filter(len, batches):
        if last_group_start := find_group_starts(batch)[-1]:
            yield concat_with_offsets([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield concat_with_offsets(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of the selected rows."""
    starts = offsets[row_indices]
    lengths = offsets[row_indices + 1] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings, along with their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array containing the raw bytes of each row of a flat array."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Build a binary array containing the raw bytes of each matrix row."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
