"""Build a bin-packing plan from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so the plan operates on runs of sequences with the same
layout. Its size and cost depend only on the capacity, regardless of the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Slots for the chunks of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    The chunks fill consecutive sequences from ``first_sequence``, with ``per_sequence`` chunks in
    each, starting at token ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int
    fixed: bool


def reduce_instance(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Apply the Martello-Toth reduction; return the fixed sets with counts and the remaining chunks.

    A set that dominates every other set containing a given chunk is part of some optimal packing.
    Removing chunks preserves dominance, so the set is fixed as many times as the counts allow.
    """
    remaining, fixed_sets = +Counter(length_counts), []
    while True:
        prev_n_fixed = len(fixed_sets)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                dominant_set := _find_dominant_set(length, remaining, capacity)
            ):
                required = Counter(dominant_set)
                n_sequences = min(
                    remaining[member] // count for member, count in required.items()
                )
                remaining -= {
                    member: count * n_sequences for member, count in required.items()
                }
                fixed_sets.append((dominant_set, n_sequences))
        if len(fixed_sets) == prev_n_fixed:
            return fixed_sets, remaining


def _find_dominant_set(
    length: int, remaining: Counter, capacity: int
) -> tuple[int, ...] | None:
    """Return a set of up to three chunks that dominates all sets containing ``length``, or None."""
    free_space = capacity - length
    lengths = sorted(remaining)

    def iter_candidates(
        low: int, high: int, *reserved: int, step: int = 1
    ) -> Iterator[int]:
        """Yield the lengths of other available chunks in ``(low, high]``, ascending by default."""
        for candidate in lengths[
            bisect_right(lengths, low) : bisect_right(lengths, high)
        ][::step]:
            yield from repeat(
                candidate,
                min(
                    remaining[candidate] - (length, *reserved).count(candidate),
                    free_space // candidate,
                ),
            )

    def can_fit(count: int, chunk_lengths: Iterator[int]) -> bool:
        shortest = list(islice(chunk_lengths, count))
        return len(shortest) == count and sum(shortest) <= free_space

    largest = next(iter_candidates(0, free_space, step=-1), None)
    if largest is None:
        return (length,)
    if largest == free_space or not _has_subset_sum_in_range(
        iter_candidates(0, free_space), largest, free_space
    ):
        return length, largest

    # If at most two more chunks fit, a pair is dominant unless two chunks that are both longer
    # than its shorter member also fit.
    second = next(iter_candidates(0, free_space - largest, largest, step=-1), None)
    if second is None or can_fit(3, iter_candidates(0, free_space)):
        return None
    return (
        None
        if can_fit(2, iter_candidates(second, free_space))
        else (length, largest, second)
    )


def _has_subset_sum_in_range(chunk_lengths: Iterator[int], low: int, high: int) -> bool:
    """Return whether any subset of ``chunk_lengths`` has a sum in ``(low, high]``."""
    reachable_sums, capacity_mask = 1, (2 << high) - 1
    for length in chunk_lengths:
        reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> (low + 1):
            return True
    return False


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Allocate slots for all chunks: dominant sets first, then the rest by best-fit decreasing."""
    if any(not 1 <= length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    slots, allocated = [], Counter()

    def allocate(
        length: int,
        first_sequence: int,
        n_sequences: int,
        per_sequence: int,
        offset: int,
        fixed: bool,
    ) -> None:
        first_rank = allocated[length]
        allocated[length] += n_sequences * per_sequence
        slots.append(
            SlotRange(
                length,
                first_rank,
                allocated[length],
                first_sequence,
                per_sequence,
                offset,
                fixed,
            )
        )

    fixed_sets, remaining = reduce_instance(length_counts, capacity)
    next_sequence = 0
    for lengths, n_sequences in fixed_sets:
        for i, length in enumerate(lengths):
            allocate(
                length, next_sequence, n_sequences, 1, sum(lengths[:i]), fixed=True
            )
        next_sequence += n_sequences

    # Each run is (free space, first sequence, sequence count); empty sequences sort last.
    runs = [(capacity, next_sequence, remaining.total())]
    for length, n_pending in sorted(remaining.items(), reverse=True):
        while n_pending:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, n_pending)
            n_used = min(n_sequences, n_pending // per_sequence)
            allocate(
                length,
                first_sequence,
                n_used,
                per_sequence,
                capacity - free_space,
                fixed=False,
            )
            n_pending -= n_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    runs, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return slots
