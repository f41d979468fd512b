"""Test token attribution against the offsets reported by the tokenizers library."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobforecast.llm.token_counts import (
    ALLOCATION_RULES,
    article_sections,
    count_section_tokens,
    concat_fields,
    section,
)
from jobforecast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_multiset, collect_tuples

RANGES = {
    "a": (-3, 2),
    "b": (2, 3),
    "c": (3, 9),
    "inner": (5, 7),
    "d": (14, 10**6),
    "none": (9, 4),
}


def reference_token_counts(doc_id, text, rule) -> list[tuple]:
    text = text or ""
    offsets = library_tokenizer().encode(text, add_special_tokens=False).offsets
    starts = {
        name: min(max(start, 0), len(text)) for name, (start, _) in RANGES.items()
    }
    ends = {
        name: min(max(end, starts[name]), len(text))
        for name, (_, end) in RANGES.items()
    }
    boundaries = {0, *starts.values(), *ends.values()}
    assignments = []
    for start, end in offsets:
        segment_starts = [
            max(boundary for boundary in boundaries if boundary <= n)
            for n in range(start, end)
        ]
        segment_by_rule = {
            "most": max(segment_starts, key=segment_starts.count),
            "first": segment_starts[0],
            "last": segment_starts[-1],
        }
        assignments.append(
            (segment_by_rule[rule], segment_starts[0] != segment_starts[-1])
        )
    crossing_flags = {
        n: [crosses for pos, crosses in assignments if starts[n] <= pos < ends[n]]
        for n in RANGES
    }
    return [
        (doc_id, n, starts[n], ends[n], len(flags), sum(flags), len(offsets))
        for n, flags in crossing_flags.items()
    ]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_matches_reference_with_edge_cases_gaps_and_nested_sections(spark, rule):
    rng = random.Random(19)
    rows = with_edge_case_rows(
        [generate_text(rng, 8) for _ in range(200)] + ["international understanding"]
    )
    sections = F.array(
        *(
            section(name, F.lit(start), F.lit(end))
            for name, (start, end) in RANGES.items()
        )
    )
    counts_df = count_section_tokens(documents(spark, rows), sections, rule)
    assert collect_multiset(counts_df) == Counter(
        row for doc in rows for row in reference_token_counts(*doc, rule)
    )


def test_article_sections_cover_every_token(spark):
    rows = with_edge_case_rows(["A title\n\nThe lead, v1.0 here. The body.\nMore."])[
        :-6
    ]
    counts_df = count_section_tokens(
        documents(spark, rows), article_sections(F.col("text"))
    )
    assert collect_tuples(
        counts_df.filter("doc_id = 0").select("section", "start", "end", "n_crossing")
    ) == [
        ("title", 0, 9, 0),
        ("lead", 9, 30, 0),
        ("body", 30, 45, 1),
    ]
    totals = dict(collect_tuples(counts_df.groupBy("doc_id").sum("n_tokens")))
    assert totals == {doc_id: len(reference_token_ids(text)) for doc_id, text in rows}


@pytest.mark.parametrize(
    ("rule", "counts"), [("most", [1, 0, 2]), ("first", [2, 0, 1])]
)
def test_token_spanning_two_fields_follows_allocation_rule(spark, rule, counts):
    schema = "doc_id long, a string, b string, c string"
    df = create_local_dataframe(spark, [(1, "Hello w", None, "orld!")], schema)
    counts_df = count_section_tokens(
        concat_fields(df, ["a", "b", "c"], ""), F.col("sections"), rule
    )
    assert [row.n_tokens for row in counts_df.collect()] == counts


def test_handles_null_sections_and_empty_input(spark):
    sections = F.when(
        F.col("doc_id") == 1,
        F.array(section("open", F.lit(None).cast("int"), F.lit(2))),
    )
    counts_df = count_section_tokens(
        documents(spark, [(1, "an ox"), (2, "an ox")]), sections
    )
    assert sorted(collect_tuples(counts_df)) == [
        (1, "open", 0, 2, 1, 0, 2),
        (2, *[None] * 5, 2),
    ]
    assert count_section_tokens(documents(spark, []), sections).count() == 0
