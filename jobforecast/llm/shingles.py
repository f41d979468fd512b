"""Sets of word shingles and their exact overlaps, computed inside tasks."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from jobforecast.llm.arrays import lengths_to_offsets, concat_ranges, parent_row_indices
from jobforecast.llm.words import GOLDEN_RATIO_64, hash_words, mix64, split_words

_SHINGLES_PER_PRODUCT = 8192


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are alike if ``percent`` or more of their shingles of ``words`` words are in both."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def holds(self, common, size, other_size):
        """Whether sets of these sizes with ``common`` shingles in both are alike."""
        return 100 * common >= self.percent * (size + other_size - common)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted 64-bit hashes of each text's distinct shingles, flat, and their bounds.

        A text with too few words is one shingle, and a text without words has none.
        """
        words = split_words(texts)
        word_hashes = hash_words(words)
        n_words = np.diff(words.bounds)
        counts = np.maximum(n_words - (self.words - 1), np.minimum(n_words, 1))
        firsts = concat_ranges(words.bounds[:-1], counts)
        available = np.repeat(n_words, counts)
        hashes = np.zeros(len(firsts), np.uint64)
        for n in range(self.words):
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes.take(
                firsts + n, mode="clip"
            ) * (n < available)
        hashes = mix64(hashes)
        bounds = lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[bounds[:-1][counts > 0]] = True
        return hashes[is_new], lengths_to_offsets(is_new)[bounds]


def pairwise_intersection_sizes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For a few hundred sets, the size of each pair's intersection, above the diagonal."""
    sets = parent_row_indices(np.diff(bounds))
    _, numbers, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = counts[numbers] > 1
    sets = sets[shared]
    columns = (np.cumsum(counts > 1) - 1)[numbers[shared]]
    common = np.zeros((len(bounds) - 1,) * 2, np.int64)
    n_columns = np.sum(counts > 1)
    for first in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, n_columns - first)
        chosen = (columns >= first) & (columns < first + width)
        holds = np.zeros((len(common), width), np.float32)
        holds[sets[chosen], columns[chosen] - first] = 1
        common += (holds @ holds.T).astype(np.int64)
    return np.triu(common, 1)
