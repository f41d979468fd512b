"""Near-duplicate detection for embeddings using an IVF-PQ (product-quantised) index."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flat_values,
    matrix_to_binary_array,
    parent_row_indices,
)
from jobforecast.llm.components import (
    connected_components,
    spanning_forest_edges,
    with_component,
)
from jobforecast.llm.inputs import deduplicate_by_id
from jobforecast.llm.joins import salted_join
from jobforecast.llm.quantizer import (
    SUBSPACE_DIMENSIONS,
    Quantizer,
    rescale_vectors,
    normalize_and_resize,
)
from jobforecast.llm.workspace import Workspace, workspace
from jobforecast.sources.tables import create_local_dataframe

# Maximum training sample size (vectors x dimensions), since the index is fitted on the driver.
SAMPLE_VALUES = 1 << 21

# Approximate number of vectors on each side of a tile (queries and inverted list members).
TILE_VECTORS = 1024

_SAMPLE_PER_LIST = 8
_FOUND = "vec_id long, n_links long, linked_to long"


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Cluster near-duplicate vectors within each ``label`` and mark one per cluster to keep.

    Two vectors match if their cosine similarity is at least ``min_cosine``. Returns one row per
    vector: ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (smallest id in its
    connected component) and ``kept``. Every vector is both indexed and queried. The probed lists
    and candidate sets are guaranteed to contain all neighbours, and candidates are verified on the
    full vectors in double precision. ``sample_values`` only limits the index training sample;
    increase it for large tables to get more, shorter inverted lists.

    Vectors that are null, empty, zero or unlabelled, or that contain a null or non-finite value,
    never match. Neither do vectors of different dimensions. Identical vectors are queried once.
    Empty input returns no rows. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the row with the greatest ``embedding``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    deduped_df = deduplicate_by_id(
        embeddings_df.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    deduped_df = deduped_df.withColumn("vec_id", F.col("vec_id").cast("long"))
    valid_df = deduped_df.filter(_is_valid_embedding()).select(
        "vec_id", F.struct("label", "embedding").alias("point")
    )
    with workspace(deduped_df.sparkSession) as ws:
        min_id = F.min("vec_id").alias("first")
        group_size = F.count("*").alias("size")
        distinct_df = ws.store(valid_df.groupBy("point").agg(min_id, group_size))
        vectors_df = distinct_df.select(
            F.col("first").alias("vec_id"), "size", "point.*"
        )
        matches_df = ws.store(
            _find_similar_vectors(ws, vectors_df, min_cosine, sample_values)
        )

        members_df = ws.store(
            salted_join(valid_df, distinct_df, "point", sizes=distinct_df).drop("point")
        )
        edges_df = matches_df.select("vec_id", "linked_to").union(
            members_df.select("vec_id", "first")
        )
        components_df = connected_components(ws, edges_df)
        match_counts_df = matches_df.groupBy(F.col("vec_id").alias("first")).agg(
            F.sum("n_links").alias("beyond")
        )
        member_counts_df = salted_join(
            members_df, match_counts_df, "first", "left", sizes=distinct_df
        )

        clustered_df = with_component(
            deduped_df.select("vec_id"), "vec_id", components_df, "component_id"
        )
        n_links = F.zeroifnull(F.col("size") - 1) + F.zeroifnull("beyond")
        is_canonical = (F.col("vec_id") == F.col("component_id")).alias("kept")
        joined_df = clustered_df.join(member_counts_df, "vec_id", "left")
        return ws.result(
            joined_df.select(
                "vec_id", n_links.alias("n_links"), "component_id", is_canonical
            )
        )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _find_similar_vectors(
    ws: Workspace, vectors_df: DataFrame, min_cosine: float, sample_values: int
) -> DataFrame:
    """Return per-tile match counts for each vector, plus spanning edges for its component."""
    quantizer = _fit_quantizer(vectors_df, sample_values)
    if quantizer is None:
        return create_local_dataframe(ws.spark, [], _FOUND)
    radius = math.sqrt(2 - 2 * min_cosine)
    schema = f"{vectors_df.schema.toDDL()}, home long, probes array<long>, codes binary, error double"
    index = ws.store(vectors_df.mapInArrow(partial(_index, quantizer, radius), schema))

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(
            quantizer, radius, min_cosine, tile.combine_chunks().to_batches()[0]
        )

    tiles = _assign_tiles(ws, index).groupBy("cell", "member_tile", "query_tile")
    return tiles.applyInArrow(search_tile, _FOUND)


def _fit_quantizer(vectors_df: DataFrame, sample_values: int) -> Quantizer | None:
    """Fit the quantizer on vectors of the most common dimension, sampled by id hash."""
    dim_counts_df = vectors_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts_df.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    dim, n_vectors = most_common
    sample_size = max(sample_values // dim, 1)
    id_hash = F.xxhash64("vec_id")
    # Pre-filter by hash, with some headroom, so that each task does not send a full top-N.
    prefilter = F.pmod(id_hash, F.lit(n_vectors)) < 1.1 * sample_size + 100
    prefiltered_df = vectors_df.filter((F.size("embedding") == dim) & prefilter)
    sample = (
        prefiltered_df.orderBy(id_hash)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    n_lists = min(math.isqrt(n_vectors) // 2, len(sample) // _SAMPLE_PER_LIST)
    return Quantizer.fit(
        normalize_and_resize(sample, dim + -dim % SUBSPACE_DIMENSIONS), max(n_lists, 1)
    )


def _index(quantizer: Quantizer, radius: float, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            block = batch.slice(start, 1024)
            vectors = normalize_and_resize(
                block["embedding"], quantizer.centres.shape[1]
            )
            list_ids, probe_mask = quantizer.assign(vectors, radius)
            codes, errors = quantizer.encode(vectors, list_ids)
            probes = to_list_array(
                np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
            )
            columns = [
                *block.columns,
                list_ids,
                probes,
                matrix_to_binary_array(codes),
                errors,
            ]
            yield pa.record_batch(
                columns, [*block.schema.names, "home", "probes", "codes", "error"]
            )


def _assign_tiles(ws: Workspace, index: DataFrame) -> DataFrame:
    """Assign each vector to tiles, as a member of its own list and a query of each list it probes.

    A cell is the subset of an inverted list with the same label and dimension. Each combination of
    member tile and query tile is a separate group, which spreads a skewed cell across many tasks.
    """
    members_df = index.withColumns({"list": F.col("home"), "is_member": F.lit(True)})
    queries_df = index.select(
        "*", F.explode("probes").alias("list"), F.lit(False).alias("is_member")
    )
    cell_key = F.struct("label", F.size("embedding").alias("length"), "list")
    entries_df = members_df.unionByName(
        queries_df.drop("probes", "codes", "error"), allowMissingColumns=True
    )
    entries_df = entries_df.withColumn("cell", cell_key).drop("label")

    is_member = F.col("is_member")
    side_filters = {"member": is_member, "query": ~is_member}
    tile_counts = (
        F.ceil(F.count_if(condition) / TILE_VECTORS).alias(f"{side}_tiles")
        for side, condition in side_filters.items()
    )
    cells_df = entries_df.groupBy("cell").agg(*tile_counts, F.count("*").alias("size"))
    cells_df = ws.store(cells_df.filter(F.col("member_tiles") > 0))
    entries_df = salted_join(entries_df, cells_df.drop("size"), "cell", sizes=cells_df)
    for side, condition in side_filters.items():
        n_tiles = F.col(f"{side}_tiles")
        hashed_tile = F.array(F.pmod(F.xxhash64("vec_id"), n_tiles))
        all_tiles = F.sequence(F.lit(0), n_tiles - 1)
        tile_id = F.explode(F.when(condition, hashed_tile).otherwise(all_tiles))
        entries_df = entries_df.withColumn(f"{side}_tile", tile_id).drop(n_tiles)
    return entries_df


def _find_edges_in_tile(
    quantizer: Quantizer, radius: float, min_cosine: float, tile: pa.RecordBatch
) -> pa.Table:
    members = tile.filter(tile["is_member"])
    queries = tile.filter(pc.invert(tile["is_member"]))
    member_idx = query_idx = np.zeros(0, np.int64)
    if len(members) and len(queries):
        query_vectors = normalize_and_resize(
            queries["embedding"], quantizer.centres.shape[1]
        )
        codes = flatten_bytes(members["codes"])[0].reshape(len(members), -1)
        list_id = tile["list"][0].as_py()
        errors = members["error"].to_numpy()
        candidate_mask = quantizer.shortlist(
            query_vectors, list_id, codes, errors, radius
        )
        candidate_mask &= _canonical_pair_mask(members, queries, len(quantizer.centres))
        member_idx, query_idx = _rerank(
            members["embedding"], queries["embedding"], candidate_mask, min_cosine
        )

    endpoints = (
        members["vec_id"].to_numpy()[member_idx],
        queries["vec_id"].to_numpy()[query_idx],
    )
    edge_weights = np.append(
        queries["size"].to_numpy()[query_idx], members["size"].to_numpy()[member_idx]
    )
    vec_ids, inverse_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
    nodes, roots = spanning_forest_edges(*endpoints)
    linked_to = vec_ids.copy()
    linked_to[np.searchsorted(vec_ids, nodes)] = roots
    n_links = np.bincount(inverse_idx, edge_weights).astype(np.int64)
    return pa.table({"vec_id": vec_ids, "n_links": n_links, "linked_to": linked_to})


def _canonical_pair_mask(
    members: pa.RecordBatch, queries: pa.RecordBatch, n_lists: int
) -> np.ndarray:
    """Deduplicate pairs: if two vectors probe each other's list, the smaller id is the query."""
    probes, offsets = flat_values(members["probes"])
    probe_mask = np.zeros((len(members), n_lists), bool)
    probe_mask[parent_row_indices(np.diff(offsets)), probes] = True
    query_id_is_smaller = (
        members["vec_id"].to_numpy()[:, None] > queries["vec_id"].to_numpy()
    )
    return query_id_is_smaller | ~probe_mask[:, queries["home"].to_numpy()]


def _rerank(
    members: pa.Array, queries: pa.Array, candidate_mask: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return member and query indices of candidates with exact cosine >= ``min_cosine``."""
    member_idx = np.flatnonzero(candidate_mask.any(axis=1))
    query_idx = np.flatnonzero(candidate_mask.any(axis=0))
    member_vectors = rescale_vectors(*flat_values(members)).reshape(len(members), -1)[
        member_idx
    ]
    query_vectors = rescale_vectors(*flat_values(queries)).reshape(len(queries), -1)[
        query_idx
    ]
    cosines = (
        member_vectors
        @ query_vectors.T
        / np.outer(
            np.linalg.norm(member_vectors, axis=1),
            np.linalg.norm(query_vectors, axis=1),
        )
    )
    matches = np.nonzero(
        candidate_mask[np.ix_(member_idx, query_idx)] & (cosines >= min_cosine)
    )
    return member_idx[matches[0]], query_idx[matches[1]]
