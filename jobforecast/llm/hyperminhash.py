"""HyperMinHash sketches (Yu and Weber, 2017) of sets of 64-bit hashes.

The leading bits of a hash select a bucket. Each bucket stores its minimum hash in a 16-bit
register: six bits for the position of the leading one and ten for the mantissa that follows it.
The register of an empty bucket is zero.
"""

import numpy as np

from jobforecast.llm.arrays import parent_row_indices
from jobforecast.llm.words import hash_rows, mix64

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Maximum probability that a pair at the similarity threshold shares no LSH band. Limits band size.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_PRECISION = 53


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per sorted set in ``hashes``, as delimited by ``offsets``."""
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    register_idx = parent_row_indices(np.diff(offsets)) * BUCKETS + buckets
    min_hash_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    remaining_bits = (hashes[min_hash_idx] << BUCKET_BITS) >> (64 - _PRECISION) | 1
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    sketches = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    sketches.flat[register_idx[min_hash_idx]] = (
        _PRECISION + 1 - exponent
    ) << MANTISSA_BITS | mantissa
    return sketches


def rows_per_band(threshold: float) -> int:
    """Return the largest band size that stays within ``MAX_FALSE_NEGATIVE_RATE``."""
    valid_sizes = (
        n
        for n in range(1, BUCKETS + 1)
        if (1 - threshold**n) ** (BUCKETS // n) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Compute an LSH key per band of ``band_size`` registers for each sketch of a non-empty set.

    Short texts leave empty buckets, so sketches are densified first: each empty bucket copies the
    first non-empty bucket in its own probe sequence. This keeps the collision probability equal to
    the Jaccard similarity.
    """
    probe_order = (
        mix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, -1)
        .argsort(axis=0)
    )
    source_buckets = np.tile(np.arange(BUCKETS), (len(sketches), 1))
    sketch_idx, bucket_idx = np.nonzero(sketches == 0)
    for probe in probe_order:
        source_buckets[sketch_idx, bucket_idx] = probe[bucket_idx]
        is_empty = sketches[sketch_idx, probe[bucket_idx]] == 0
        sketch_idx = sketch_idx[is_empty]
        bucket_idx = bucket_idx[is_empty]
    values = (
        np.take_along_axis(sketches, source_buckets, 1)
        | source_buckets << 16
        | np.arange(BUCKETS) << 32
    )
    n_bands = BUCKETS // band_size
    band_values = values[:, : n_bands * band_size].ravel().view(np.uint64)
    return (
        hash_rows(band_values, np.full(len(sketches) * n_bands, band_size))
        .view(np.int64)
        .reshape(-1, n_bands)
    )


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets due to rounding.

    A bucket's minimum is approximately exponentially distributed, with a rate equal to the set size
    per bucket. The sum runs over the positions of the leading one; for a given position, all
    register values cover intervals of equal width.
    """
    rate = sizes / BUCKETS
    other_rate = other_sizes / BUCKETS
    total_rate = (rate + other_rate)[:, None]
    lower_bounds = 0.5 ** np.arange(1, _PRECISION + 1)
    interval_probs = np.exp(-total_rate * lower_bounds) - np.exp(
        -2 * total_rate * lower_bounds
    )
    widths = lower_bounds / (1 << MANTISSA_BITS)
    return BUCKETS * rate * other_rate / (rate + other_rate) * (interval_probs @ widths)


def estimate_jaccard(
    sketches: np.ndarray,
    other_sketches: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity, correcting for expected register collisions."""
    n_matching = ((sketches == other_sketches) & (sketches != 0)).sum(axis=1)
    n_occupied = ((sketches | other_sketches) != 0).sum(axis=1)
    return (
        np.maximum(n_matching - expected_collisions(sizes, other_sizes), 0) / n_occupied
    )
