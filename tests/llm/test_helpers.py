"""Test the shared helpers for joins, connected components, tables and batches."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from jobforecast.llm.arrays import iter_text_blocks, align_batches_to_groups
from jobforecast.llm.components import connected_components, spanning_forest_edges
from jobforecast.llm.inputs import deduplicate_by_id
from jobforecast.llm.joins import salted_join
from jobforecast.llm.words import hash_words, split_words
from jobforecast.llm.workspace import workspace
from jobforecast.sources.folders import exists
from jobforecast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    reference_connected_components,
    words_of,
)
from tests.support import collect_multiset, collect_tuples


def test_salted_join_distributes_skewed_key_and_matches_plain_join(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id, 1)) as key"
    )
    lookup_df = spark.range(20_000).selectExpr("id as key", "-id as value")
    for how in ("inner", "left"):
        expected = collect_multiset(skewed_df.join(lookup_df, "key", how))
        assert (
            collect_multiset(salted_join(skewed_df, lookup_df, "key", how)) == expected
        )
    partition_sizes_df = (
        salted_join(skewed_df, lookup_df, "key", "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in collect_tuples(partition_sizes_df)) < 6000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(900, n) for n in range(100, 600)]
        + [(5, 5), (1, 0)]
    )
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(250)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {node: root for node, root in roots.items() if node != root}
    with workspace(spark) as scratch:
        actual_df = connected_components(
            scratch, create_local_dataframe(spark, edges, "a long, b long")
        )
        assert sorted(collect_tuples(actual_df)) == sorted(expected.items())
    assert (
        dict(zip(*spanning_forest_edges(*np.array(edges).T), strict=True)) == expected
    )


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with workspace(spark) as scratch:
        result_df = scratch.result(scratch.store(spark.range(5)))
        assert scratch.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not exists(spark, scratch.folder.path)
    assert result_df.count() == 5


def test_deduplicate_by_id_keeps_max_text(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduped_df = deduplicate_by_id(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduped_df.select("doc_id", "text"))) == [
        (1, "b"),
        (2, None),
    ]


def test_word_hashes_match_only_for_equal_words():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a a\x00 a\x00\x00 abcdefgh abcdefghi ABCDEFGHI"
    ]
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words_of(ascii_lower(text))]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    hashes = hash_words(words).tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_rebatching_preserves_all_rows():
    batch = pa.record_batch(
        {"key": [1, 1, 1, 1, 2, 3, 3], "text": ["abc", "", "x" * 9, *"wxyz"]}
    )
    blocks = list(iter_text_blocks([batch, batch.slice(0, 0)], limit=4))
    assert [len(block) for block in blocks] == [3, 4]
    aligned_batches = list(
        align_batches_to_groups((batch.slice(i, 2) for i in range(0, 8, 2)), "key")
    )
    assert [size for _, offsets in aligned_batches for size in np.diff(offsets)] == [
        4,
        1,
        2,
    ]
