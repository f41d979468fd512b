"""Test that sequence packing is lossless, and compare plans with optimal and best-fit packings."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from jobforecast.llm import queries
from jobforecast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    build_packing_manifest,
)
from jobforecast.llm.packing_plan import plan_packing, reduce_instance
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    reference_token_ids,
    generate_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import collect_multiset, sample_dir, collect_tuples


def min_sequence_count(lengths, capacity: int) -> int:
    @cache
    def search(pending: tuple, free_space: tuple) -> int:
        if not pending:
            return len(free_space)
        length, rest = pending[0], pending[1:]
        options = [(*free_space, capacity - length)]
        options += [
            (*free_space[:i], free - length, *free_space[i + 1 :])
            for i, free in enumerate(free_space)
            if free >= length
        ]
        return min(search(rest, tuple(sorted(option))) for option in options)

    return search(tuple(sorted(lengths, reverse=True)), ())


def best_fit_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        loads.append(
            length if best_load is None else loads.pop(loads.index(best_load)) + length
        )
    return loads


def test_reduction_matches_hand_computed_examples():
    fixed, remaining = reduce_instance(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]), 100
    )
    assert fixed == [((99,), 1), ((94, 6), 1)]
    assert remaining.total() == 11
    assert reduce_instance({5: 10**12, 3: 10**12, 2: 10**12}, 10)[0][0] == (
        (5, 5),
        5 * 10**11,
    )
    assert reduce_instance({40: 1, 31: 1, 29: 1, 28: 1}, 100)[0][0] == ((40, 31, 29), 1)


def test_reduction_preserves_optimal_sequence_count():
    rng, pattern_sizes = random.Random(10), set()
    for _ in range(1500):
        capacity = rng.randint(6, 40)
        min_length = rng.randint(1, capacity // 3)
        max_length = rng.randint(capacity // 2, capacity)
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(1, 9))
        ]
        fixed, remaining = reduce_instance(Counter(lengths), capacity)
        pattern_sizes.update(len(pattern) for pattern, _ in fixed)
        total = sum(count for _, count in fixed) + min_sequence_count(
            remaining.elements(), capacity
        )
        assert total == min_sequence_count(lengths, capacity)
    assert pattern_sizes == {1, 2, 3}


def test_plan_matches_reference_best_fit_decreasing():
    rng = random.Random(11)
    for _ in range(100):
        counts = Counter(rng.choices(rng.sample(range(1, 65), 9), k=200))
        loads = Counter()
        for slots in plan_packing(counts, 64):
            for rank in range(slots.end_rank - slots.first_rank):
                loads[slots.first_sequence + rank // slots.per_sequence] += slots.length
        fixed, remaining = reduce_instance(counts, 64)
        expected = [sum(pattern) for pattern, count in fixed for _ in range(count)]
        assert sorted(loads.values()) == sorted(
            expected + best_fit_loads(remaining.elements(), 64)
        )


def test_packing_round_trips_all_documents(spark, as_if_large):
    rng = random.Random(12)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(200)] + [
        "the same length"
    ] * 300
    rows = with_edge_case_rows(texts + [" a" * n for n in (62, 63, 64, 127)])
    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows), capacity=64), capacity=64
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        token_ids, offset = struct.unpack(f"<{sequence.length}I", sequence.ids), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            chunks_by_doc[chunk.doc_id][chunk.piece] = token_ids[
                offset : (offset := offset + chunk.length)
            ]
        assert offset <= 64
    actual = {
        doc_id: [id_ for k in range(len(chunks)) for id_ in chunks[k]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert actual == {
        doc_id: [*reference_token_ids(text), 2]
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert all(
        len(token_ids) == 64
        for chunks in chunks_by_doc.values()
        for k, token_ids in chunks.items()
        if k
    )


def test_sample_corpus_packing_is_near_optimal_and_deterministic(spark):
    rows = load_sample_rows("sf0.01")
    manifest_df = queries.best_fit_packing(spark, sample_dir("sf0.01"))
    token_ids = {doc_id: [*reference_token_ids(text), 2] for doc_id, text in rows}
    chunks_df = manifest_df.select("doc_id", "start", "length", "ids_crc32")
    for doc_id, start, length, crc in collect_tuples(chunks_df):
        assert crc == zlib.crc32(
            struct.pack(f"<{length}I", *token_ids[doc_id][start : start + length])
        )
    lower_bound = math.ceil(sum(map(len, token_ids.values())) / 1024)
    assert (
        lower_bound
        <= manifest_df.select("sequence_id").distinct().count()
        <= 1.01 * lower_bound
    )
    assert collect_multiset(
        build_packing_manifest(documents(spark, rows[::-1]))
    ) == collect_multiset(manifest_df)


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert build_packing_manifest(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_packing({9: 1}, 8)
