"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobforecast.llm import embedding_dedup
from jobforecast.llm.embedding_dedup import find_embedding_duplicates
from jobforecast.llm.quantizer import Quantizer
from tests.llm.corpora import reference_connected_components
from tests.support import collect_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    extra_cols = {
        name: F.lit(name)
        for name in ("size", "first", "point", "cell", "kept", "n_links")
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def generate_clustered_vectors(
    dimensions: int, count: int, rng: np.random.Generator
) -> list[list[float]]:
    """Generate vectors with intra-cluster cosine similarity near 0.98, a third in the first cluster."""
    centroids = rng.normal(size=(count // 4, dimensions))
    cluster_ids = rng.integers(len(centroids), size=count) * (np.arange(count) % 3 > 0)
    vectors = centroids[cluster_ids] + rng.normal(size=(count, dimensions)) * 0.15
    return (vectors * rng.uniform(0.01, 100, (count, 1))).astype(np.float32).tolist()


def reference_duplicate_groups(rows) -> list[tuple]:
    blocks, edges = {}, []
    for vec_id, vector, label in rows:
        if label is not None and vector and None not in vector:
            if np.isfinite(vector).all() and any(vector):
                blocks.setdefault((label, len(vector)), {})[vec_id] = (
                    vector / np.linalg.norm(vector)
                )
    for block in blocks.values():
        ids, unit_vectors = list(block), np.array(list(block.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.98)
            if a != b
        ]
    roots = reference_connected_components([row[0] for row in rows], edges)
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows))
    return [
        (node, degrees[node], root, root == node)
        for node, root in sorted(roots.items())
    ]


@pytest.mark.parametrize(("tile", "sample_values"), [(1024, 1 << 21), (60, 2000)])
def test_finds_all_duplicate_pairs_regardless_of_index_settings(
    spark, monkeypatch, tile, sample_values
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", tile)
    rng = np.random.default_rng(8)
    vectors = (
        generate_clustered_vectors(30, 1500, rng)
        + generate_clustered_vectors(7, 60, rng)
        + generate_clustered_vectors(50, 60, rng)
    )
    first = vectors[0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 30,
        *([value, *first[1:]] for value in (None, math.nan, -math.inf)),
    ]
    labelled = [(vector, i % 2) for i, vector in enumerate(vectors)] + [
        (first, 0)
    ] * 300
    labelled += [(vector, 0) for vector in invalid_vectors * 2] + [(first, None)] * 2
    labelled += [
        ([3e38, 3e38, 0.0], 0),
        ([1e-40, 1e-40, -0.0], 0),
        ([1e-40, 1e-40, 0.0], 0),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    embeddings_df = embeddings(spark, [*rows, rows[5], (None, first, 0)])
    actual = sorted(
        collect_tuples(
            find_embedding_duplicates(embeddings_df, sample_values=sample_values)
        )
    )
    assert actual == reference_duplicate_groups(rows)
    assert 0 < sum(n_links == 0 for _, n_links, *_ in actual[:1500]) < 1000


def test_quantizer_prunes_most_candidates_for_random_vectors():
    vectors = np.random.default_rng(9).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer.fit(vectors, 32)
    cell_ids, probe_mask = quantizer.assign(vectors, 0.2)
    codes, errors = quantizer.encode(vectors[cell_ids == 0], cell_ids[cell_ids == 0])
    assert probe_mask.mean() < 0.3
    assert (
        quantizer.shortlist(vectors[probe_mask[:, 0]], 0, codes, errors, 0.2).mean()
        < 0.02
    )


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [2.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert collect_tuples(find_embedding_duplicates(embeddings(spark, rows))) == [
        (0, 0, 0, True)
    ] * len(rows)
