"""Test near-duplicate groups and HyperMinHash estimates against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobforecast.llm import hyperminhash, near_dedup, prefix_filter
from jobforecast.llm.arrays import lengths_to_offsets
from jobforecast.llm.near_dedup import find_near_duplicates
from jobforecast.llm.shingles import JaccardSimilarity
from jobforecast.llm.workspace import workspace
from jobforecast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    replace_random_words,
    ascii_lower,
    generate_text,
    load_sample_rows,
    reference_connected_components,
    with_edge_case_rows,
    words_of,
)
from tests.support import collect_tuples


def reference_duplicate_groups(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        shingle_sets[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (node, len(shingle_sets[node]), roots[node], roots[node] == node)
        for node in shingle_sets
    ]


def generate_edge_cases() -> list[str]:
    """Generate variants around the threshold, an edit chain, exact duplicates and shared passages."""
    rng = random.Random(4)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    chain = [generate_text(rng, 120)]
    for _ in range(10):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [replace_random_words(rng, original, rng.randint(2, 7)) for _ in range(200)]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 60))}" for _ in range(150)]
    texts += [
        *chain,
        *[generate_text(rng, 40)] * 200,
        "a b c d e f g",
        "A b c d e f g h",
        "a b c d e f x",
    ]
    rng.shuffle(texts)
    return texts


def test_near_duplicates_match_reference_on_edge_cases(spark):
    rows = with_edge_case_rows(generate_edge_cases())
    actual_df = find_near_duplicates(documents(spark, rows))
    assert sorted(collect_tuples(actual_df)) == reference_duplicate_groups(
        deduplicate_by_id(rows)
    )


def test_sketches_group_sample_corpus_without_prefix_filter(spark, monkeypatch):
    empty_edges_df = create_local_dataframe(spark, [], "one long, other long")
    monkeypatch.setattr(
        near_dedup, "links_between_components", lambda *_: empty_edges_df
    )
    rows = load_sample_rows("sf0.001")
    actual = sorted(collect_tuples(find_near_duplicates(documents(spark, rows))))
    assert actual == reference_duplicate_groups(deduplicate_by_id(rows))
    assert sum(kept for *_, kept in actual) < len({text for _, text in rows})


def test_prefix_filter_alone_finds_all_duplicates_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "TILE_DOCUMENTS", 30)
    texts = dict(enumerate(dict.fromkeys(generate_edge_cases())))
    docs_df = documents(spark, list(texts.items()))
    docs_df = docs_df.select("doc_id", "text", F.col("doc_id").alias("component"))
    with workspace(spark) as scratch:
        edges = collect_tuples(
            prefix_filter.links_between_components(
                scratch, docs_df, JaccardSimilarity()
            )
        )
    assert reference_connected_components(texts, edges) == {
        doc_id: root for doc_id, _, root, _ in reference_duplicate_groups(texts)
    }


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def build_pair_sketches(
    n_shared: int, n_exclusive: int, n_pairs: int
) -> list[np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    offsets = lengths_to_offsets(np.full(n_pairs, n_shared + n_exclusive))
    sides = hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:]
    return [
        hyperminhash.compute_registers(np.sort(side).ravel(), offsets) for side in sides
    ]


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 5 << 57 | 0b0001_1000000011 << 43
    (sketch,) = hyperminhash.compute_registers(
        np.array([min_hash, 5 << 57 | 1 << 56], np.uint64), [0, 2]
    )
    assert sketch[5] == 4 << 10 | 0b1000000011
    assert np.count_nonzero(sketch) == 1


@pytest.mark.parametrize(("common", "own"), [(30, 5), (3000, 500), (200, 400)])
def test_jaccard_estimates_are_unbiased(common, own):
    sizes = np.full(300, common + own)
    estimates = hyperminhash.estimate_jaccard(
        *build_pair_sketches(common, own, 300), sizes, sizes
    )
    errors = estimates - common / (common + 2 * own)
    assert abs(errors.mean()) < 0.01
    assert np.abs(errors).max() < near_dedup.ESTIMATE_MARGIN / 2


def test_disjoint_sets_collide_at_expected_rate():
    left, right = build_pair_sketches(0, 400, 8000)
    (expected,) = hyperminhash.expected_collisions(np.array([400]), np.array([400]))
    assert ((left == right) & (left != 0)).sum() / 8000 == pytest.approx(
        expected, rel=0.15
    )


@pytest.mark.parametrize("own", [1, 10, 100])
def test_pairs_at_threshold_share_lsh_band(own):
    band_size = hyperminhash.rows_per_band(0.75)
    left, right = (
        hyperminhash.band_keys(side, band_size)
        for side in build_pair_sketches(6 * own, own, 2000)
    )
    assert (left == right).any(axis=1).all()
