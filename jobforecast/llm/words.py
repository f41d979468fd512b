"""Vectorized word splitting and hashing for text batches, with no Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobforecast.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(values: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each non-empty row of a flattened array."""
    positions = concat_ranges(1 + (seed << 32), lengths).view(np.uint64)
    sums = np.add.reduceat(
        mix64(values + positions * GOLDEN_RATIO_64), lengths_to_offsets(lengths)[:-1]
    )
    return mix64(sums)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class WordSpans(NamedTuple):
    """Word offsets: word i is ``data[starts[i]:ends[i]]``; ``bounds`` groups the words by text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters, append a newline to each text and split on ASCII whitespace."""
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "\n", "")
    )
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(
        data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    lengths = words.ends - words.starts
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = np.repeat(words.starts, chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    chunk_lengths = np.minimum(np.repeat(words.ends, chunk_counts) - chunk_offsets, 8)
    values = sliding_uint64(words.data)[chunk_offsets] & _LOW_BYTE_MASKS[chunk_lengths]
    return hash_rows(values, chunk_counts) + lengths.view(np.uint64)
