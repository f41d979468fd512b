"""Find the missing edges between partially clustered documents with exact prefix filtering.

With shingles ordered from rare to frequent, two similar sets must share a prefix shingle (Xiao et
al., 2008). A document that shares only a passage with others has a prefix of unique shingles and
is pruned. The remaining candidates are grouped into neighbourhoods and compared in tiles of bounded
size. Each task returns only the edges needed to merge components, never all similar pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobforecast.llm.arrays import Batches, parent_row_indices, iter_text_blocks
from jobforecast.llm.components import (
    connected_components,
    spanning_forest_edges,
    with_component,
)
from jobforecast.llm.joins import count_by_key, salted_join
from jobforecast.llm.shingles import JaccardSimilarity, pairwise_intersection_sizes
from jobforecast.llm.workspace import Workspace

TILE_DOCUMENTS = 256
TILE_BYTES = 4 << 20


def links_between_components(
    workspace: Workspace, docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges between components that together connect all similar documents.

    ``docs`` must have the columns ``doc_id``, ``text`` and ``component``.
    """
    candidates = workspace.store(
        _find_cross_component_candidates(
            workspace, _select_prefix_shingles(workspace, docs, similarity)
        )
    )
    roots = connected_components(workspace, candidates.select("component", "other"))
    candidate_docs = workspace.store(docs.join(candidates, "doc_id", "left_semi"))
    members = workspace.store(
        with_component(candidate_docs, "component", roots, "neighbourhood")
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        hashes, offsets = similarity.sets(tile_pair["text"].combine_chunks())
        sizes = np.diff(offsets)
        components = tile_pair["component"].to_numpy()
        left, right = np.nonzero(
            similarity.holds(
                pairwise_intersection_sizes(hashes, offsets), sizes[:, None], sizes
            )
        )
        return pa.table(
            spanning_forest_edges(components[left], components[right]),
            names=["one", "other"],
        )

    tile_pairs = _assign_tile_pairs(workspace, members).groupBy(
        "neighbourhood", "low_tile", "high_tile"
    )
    return tile_pairs.applyInArrow(compare_tile_pair, "one long, other long")


def _select_prefix_shingles(
    workspace: Workspace, docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Select the shingles that could be the rarest one a document shares with a similar document.

    ``reach`` is the maximum number of shingles that the similar document can have.
    """
    schema = "doc_id long, component long, n_shingles long, shingle long"
    shingles = workspace.store(
        docs.mapInArrow(partial(_explode_shingles, similarity), schema)
    )
    shared_shingles = workspace.store(
        count_by_key(shingles, "shingle").filter(F.col("size") > 1)
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(F.desc("size"), "shingle")
    ranked = salted_join(
        shingles, shared_shingles, "shingle", sizes=shared_shingles
    ).withColumn("remaining", F.row_number().over(by_frequency_desc).cast("long"))
    remaining = F.col("remaining")
    n_shingles = F.col("n_shingles")
    threshold_percent = similarity.percent
    max_match_size = (
        F.floor(remaining * (100 + threshold_percent) / threshold_percent) - n_shingles
    ).alias("reach")
    prefix_rows = ranked.filter(100 * remaining >= threshold_percent * n_shingles)
    prefixes = workspace.store(prefix_rows.select(*shingles.columns, max_match_size))
    workspace.release(shingles, shared_shingles)
    return prefixes


def _explode_shingles(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        hashes, offsets = similarity.sets(block["text"])
        sizes = np.diff(offsets)
        doc_metadata = block.select(["doc_id", "component"]).append_column(
            "n_shingles", pa.array(sizes)
        )
        yield doc_metadata.take(parent_row_indices(sizes)).append_column(
            "shingle", pa.array(hashes.view("i8"))
        )


def _find_cross_component_candidates(
    workspace: Workspace, prefixes: DataFrame
) -> DataFrame:
    """Find documents that share a prefix shingle across components and pass the size filter.

    ``other`` is the smallest id among the components that share the shingle.
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("component").alias("other"),
        F.max("component").alias("last"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("widest"),
        F.count("*").alias("size"),
    )
    cross_component = workspace.store(
        shingle_stats.filter(F.col("other") != F.col("last"))
    )
    size_filter = (F.col("reach") >= F.col("smallest")) & (
        F.col("n_shingles") <= F.col("widest")
    )
    candidates = salted_join(
        prefixes, cross_component, "shingle", sizes=cross_component
    ).filter(size_filter)
    return candidates.select("doc_id", "component", "other").distinct()


def _assign_tile_pairs(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Replicate each document once for every tile pair that it belongs to.

    A neighbourhood's largest component (the core) gets dedicated tiles. Its documents are already
    connected, so core tiles are not compared with each other.
    """
    load = F.sum(1 + F.floor(F.octet_length("text") / (TILE_BYTES / TILE_DOCUMENTS)))
    component_loads = members.groupBy("neighbourhood", "component").agg(
        load.alias("load")
    )
    tile_plans = component_loads.groupBy("neighbourhood").agg(
        F.max_by("component", F.struct("load", "component")).alias("core"),
        F.ceil(F.max("load") / TILE_DOCUMENTS).alias("core_tiles"),
        F.ceil((F.sum("load") - F.max("load")) / TILE_DOCUMENTS).alias("outer_tiles"),
        F.sum("load").alias("size"),
    )
    tile_plans = workspace.store(tile_plans.filter(F.col("outer_tiles") > 0))

    in_core = F.col("component") == F.col("core")
    core_tiles = "core_tiles"
    outer_tiles = F.col("outer_tiles")
    doc_hash = F.xxhash64("doc_id")
    tile = F.when(in_core, outer_tiles + F.pmod(doc_hash, core_tiles)).otherwise(
        F.pmod(doc_hash, outer_tiles)
    )
    n_tile_pairs = F.when(in_core, outer_tiles).otherwise(
        outer_tiles + F.col(core_tiles)
    )
    replicated = salted_join(
        members, tile_plans, "neighbourhood", sizes=tile_plans
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), n_tile_pairs - 1)))
    low_tile = F.least(tile, "partner")
    high_tile = F.greatest(tile, "partner")
    return replicated.select(
        "neighbourhood",
        low_tile.alias("low_tile"),
        high_tile.alias("high_tile"),
        "component",
        "text",
    )
