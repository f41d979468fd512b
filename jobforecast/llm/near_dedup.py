"""Near-duplicate document detection using LSH banding over HyperMinHash sketches.

1. Sketch every text, keeping one representative for each distinct shingle set.
2. Bucket the sketches by band and pair each member with its bucket's pivot. The number of pairs is
   therefore linear in the bucket size.
3. Drop pairs whose collision-corrected Jaccard estimate is far below the threshold. Verify the rest
   on their full shingle sets and compute connected components from the resulting edges.
4. If a bucket still spans several components, two members may match each other without matching
   the pivot. Resolve those documents exactly with ``prefix_filter``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobforecast.llm import hyperminhash
from jobforecast.llm.arrays import (
    Batches,
    flatten_bytes,
    matrix_to_binary_array,
    iter_text_blocks,
)
from jobforecast.llm.components import connected_components, with_component
from jobforecast.llm.inputs import deduplicate_by_id, select_texts
from jobforecast.llm.joins import hint_shuffle_hash, count_by_key, salted_join
from jobforecast.llm.prefix_filter import links_between_components
from jobforecast.llm.shingles import JaccardSimilarity
from jobforecast.llm.words import mix64
from jobforecast.llm.workspace import Workspace, workspace

# About seven standard errors of a Jaccard estimate from 128 registers.
ESTIMATE_MARGIN = 0.3


def find_near_duplicates(
    docs_df: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Cluster documents by word shingle similarity and mark one per cluster to keep.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its
    connected component) and ``kept``. Every match is verified on the full shingle sets. A pair is
    missed only if it shares no band, which has probability 5e-6 at 75% similarity and less above.

    Null, empty or blank text has no shingles and never matches. Texts are never truncated. Empty
    input returns no rows. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the row with the greatest text.
    """
    docs_df = select_texts(deduplicate_by_id(docs_df))
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    with workspace(docs_df.sparkSession) as ws:
        sketches_df = ws.store(
            docs_df.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        non_empty_df = sketches_df.filter(F.col("n_shingles") > 0)
        exact_duplicates_df = _copies(ws, non_empty_df)
        members_df = _get_bucket_members(
            ws,
            non_empty_df.join(exact_duplicates_df, "doc_id", "left_anti"),
            similarity,
        )
        candidate_docs_df = ws.store(
            docs_df.join(hint_shuffle_hash(members_df), "doc_id", "left_semi")
        )

        candidate_pairs_df = _find_candidate_pairs(
            ws, members_df, sketches_df, similarity
        )
        verify = partial(_verify_pairs, similarity)
        edges_df = _join_member_and_pivot(
            candidate_pairs_df, candidate_docs_df
        ).mapInArrow(verify, "doc_id long, pivot long")
        components_df = connected_components(ws, edges_df)

        member_components_df = ws.store(
            with_component(members_df, "doc_id", components_df, "component")
        )
        unresolved_df = ws.store(
            candidate_docs_df.join(
                _find_docs_in_mixed_buckets(ws, member_components_df), "doc_id"
            )
        )
        extra_edges_df = links_between_components(ws, unresolved_df, similarity)
        components_df = connected_components(
            ws, components_df.union(extra_edges_df).union(exact_duplicates_df)
        )

        clustered_df = with_component(
            sketches_df, "doc_id", components_df, "component_id"
        )
        is_canonical = (F.col("doc_id") == F.col("component_id")).alias("kept")
        return ws.result(
            clustered_df.select("doc_id", "n_shingles", "component_id", is_canonical)
        )


def _copies(ws: Workspace, sketches_df: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to ``first``, the smallest id with the same shingle set."""
    digests_df = sketches_df.select("doc_id", "digest")
    groups_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    duplicate_groups_df = ws.store(groups_df.filter(F.col("size") > 1))
    joined_df = salted_join(
        digests_df, duplicate_groups_df, "digest", sizes=duplicate_groups_df
    )
    return ws.store(
        joined_df.filter(F.col("doc_id") != F.col("first")).select("doc_id", "first")
    )


def _get_bucket_members(
    ws: Workspace, sketches_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, along with the bucket ``size``.

    ``company`` is the total size of a document's buckets. It is highest for the original that the
    other documents were copied from, which makes that document the best pivot.
    """
    explode_bands = partial(
        _explode_bands, hyperminhash.rows_per_band(similarity.percent / 100)
    )
    bands_df = sketches_df.select("doc_id", "sketch").mapInArrow(
        explode_bands, "doc_id long, bucket long"
    )
    bands_df = ws.store(bands_df)
    shared_buckets_df = ws.store(
        count_by_key(bands_df, "bucket").filter(F.col("size") > 1)
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    joined_df = salted_join(
        bands_df, shared_buckets_df, "bucket", sizes=shared_buckets_df
    )
    members_df = ws.store(joined_df.withColumn("company", total_bucket_size))
    ws.release(bands_df, shared_buckets_df)
    return members_df


def _find_candidate_pairs(
    ws: Workspace,
    members_df: DataFrame,
    sketches_df: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Pair each member with its bucket's pivot and prune pairs by estimated Jaccard similarity."""
    pivot = F.max_by("doc_id", F.struct("company", "doc_id")).alias("pivot")
    pivots_df = ws.store(
        members_df.groupBy("bucket").agg(pivot, F.count("*").alias("size"))
    )
    joined_df = salted_join(
        members_df.select("bucket", "doc_id"), pivots_df, "bucket", sizes=pivots_df
    )
    pairs_df = (
        joined_df.filter(F.col("doc_id") != F.col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    pair_sketches_df = _join_member_and_pivot(
        ws.store(pairs_df), sketches_df.drop("digest")
    )
    estimates_df = pair_sketches_df.mapInArrow(
        _estimate_pair_similarity, "doc_id long, pivot long, jaccard double"
    )
    candidate_pairs_df = estimates_df.filter(
        F.col("jaccard") >= similarity.percent / 100 - ESTIMATE_MARGIN
    )
    return ws.store(candidate_pairs_df.drop("jaccard"))


def _join_member_and_pivot(pairs_df: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``table`` to both sides of each pair, prefixing the pivot's columns with ``pivot_``."""
    pivot_df = table.toDF("pivot", *(f"pivot_{name}" for name in table.columns[1:]))
    return salted_join(pairs_df, pivot_df, "pivot").join(table, "doc_id")


def _find_docs_in_mixed_buckets(ws: Workspace, members_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` for buckets with unchecked cross-component pairs."""
    large_buckets_df = members_df.filter(F.col("size") > 2)
    is_mixed = (F.min("component") != F.max("component")).alias("mixed")
    mixed_buckets_df = ws.store(
        large_buckets_df.groupBy("bucket", "size").agg(is_mixed).filter("mixed")
    )
    joined_df = salted_join(
        large_buckets_df.drop("size"),
        mixed_buckets_df,
        "bucket",
        sizes=mixed_buckets_df,
    )
    return joined_df.select("doc_id", "component").distinct()


def _compute_sketches(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        hashes, offsets = similarity.sets(block["text"])
        prefix_sums = (
            np.append(np.uint64(0), np.cumsum(terms))
            for terms in (hashes, mix64(hashes))
        )
        digests = np.column_stack(
            [np.diff(prefix_sum[offsets]) for prefix_sum in prefix_sums]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": matrix_to_binary_array(digests),
                "sketch": matrix_to_binary_array(
                    hyperminhash.compute_registers(hashes, offsets)
                ),
            }
        )


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, hyperminhash.BUCKETS)


def _explode_bands(rows: int, batches: Batches) -> Batches:
    for batch in batches:
        keys = hyperminhash.band_keys(_decode_registers(batch["sketch"]), rows)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"doc_id": doc_ids, "bucket": keys.ravel()})


def _estimate_pair_similarity(batches: Batches) -> Batches:
    for batch in batches:
        sketches = _decode_registers(batch["sketch"]), _decode_registers(
            batch["pivot_sketch"]
        )
        sizes = batch["n_shingles"].to_numpy(), batch["pivot_n_shingles"].to_numpy()
        jaccard = pa.array(hyperminhash.estimate_jaccard(*sketches, *sizes))
        yield batch.select(["doc_id", "pivot"]).append_column("jaccard", jaccard)


def _verify_pairs(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    def get_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = similarity.sets(texts)
        return np.split(hashes, offsets[1:-1])

    for block in iter_text_blocks(iter_text_blocks(batches), column="pivot_text"):
        is_match = [
            similarity.holds(
                np.intersect1d(doc_set, pivot_set, assume_unique=True).size,
                doc_set.size,
                pivot_set.size,
            )
            for doc_set, pivot_set in zip(
                get_shingle_sets(block["text"]),
                get_shingle_sets(block["pivot_text"]),
                strict=True,
            )
        ]
        yield block.select(["doc_id", "pivot"]).filter(pa.array(is_match))
