"""Test substring deduplication against a brute-force reference, and the suffix index lifecycle."""

import random

import pyarrow.parquet as pq
import pytest

from jobforecast.llm import suffix_arrays, suffix_dedup
from jobforecast.llm.suffix_dedup import (
    remove_indexed_duplicates,
    remove_repeated_strings,
)
from jobforecast.llm.suffix_index import SuffixIndex
from jobforecast.session import settings
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    replace_random_words,
    generate_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import get_executed_plan, collect_tuples


def reference_suffix_dedup(texts: dict[int, str], min_length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts.items():
        data, spans = text.encode(), []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_length,
                    )
                )
            seen.add(window)
        removed_offsets = {offset for span in spans for offset in range(*span)}
        remaining = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        results.append((doc_id, remaining, spans, len(data), len(removed_offsets)))
    return results


def test_matches_reference_with_edge_cases_duplicates_and_skewed_prefix(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_GROUP_STRETCHES", 40)
    rng = random.Random(20)
    passage = generate_text(rng, 40)
    line = generate_text(rng, 12)
    digits = "".join(rng.choices("0123456789", k=300))
    texts = [
        f"{generate_text(rng, 20)} {rng.choice([passage, line])} {generate_text(rng, 20)}"
        for _ in range(300)
    ]
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"<{digits[100:200]}>",
        digits[200:] + digits[:100],
    ]
    texts += [
        digits[:50],
        digits[50:110],
        "é" * 60 + "a",
        "è" + "é" * 55,
        *[passage] * 200,
    ]
    texts += [replace_random_words(rng, texts[0], 2) for _ in range(20)]
    rows = with_edge_case_rows(
        texts + [text for _, text in load_sample_rows("sf0.001")]
    )
    actual_df = remove_repeated_strings(documents(spark, rows))
    assert sorted(collect_tuples(actual_df)) == reference_suffix_dedup(
        deduplicate_by_id(rows), 100
    )


def test_incremental_index_merges_equal_sized_levels(spark, tmp_path, monkeypatch):
    rng = random.Random(21)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(200)]
    level_sizes = []
    for batch_id in range(5):
        index = SuffixIndex(spark, str(tmp_path), min_length=17, buckets=3)
        batch_df = documents(spark, rows[batch_id::5])
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(suffix_arrays, "merge", lambda *_: 1 / 0)
                index.add("batch 1", batch_df)
        index.add(f"batch {batch_id}", batch_df)
        index.add("batch 0", batch_df)
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    actual_df = remove_indexed_duplicates(documents(spark, rows), index)
    assert sorted(collect_tuples(actual_df)) == reference_suffix_dedup(dict(rows), 17)


def test_arrays_are_sorted_and_scanned_without_shuffle_or_sort(spark, tmp_path):
    rows = load_sample_rows("sf0.001")
    for index_id in range(2):
        SuffixIndex(spark, f"{tmp_path}/{index_id}", buckets=3).add(
            "all", documents(spark, rows)
        )
    prefixes_by_file = [
        pq.read_table(file)["prefix"].to_pylist()
        for file in tmp_path.glob("0/array-*/*.parquet")
    ]
    assert len(prefixes_by_file) == 3 and all(
        prefixes == sorted(prefixes) for prefixes in prefixes_by_file
    )
    assert sum(map(len, prefixes_by_file)) < sum(len(text) for _, text in rows) / 30
    arrays = [
        suffix_arrays.read_suffix_array(spark, str(path), 3)
        for path in tmp_path.glob("*/array-*")
    ]
    with settings(spark, suffix_arrays.TRUST_ORDER):
        plan = get_executed_plan(suffix_arrays.intersect_suffix_arrays(*arrays))
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0
