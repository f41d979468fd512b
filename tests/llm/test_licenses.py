"""Test license detection against hand-computed cases, word counts and brute-force edit distance."""

import random
import re
from collections import Counter

import pytest

from jobforecast.llm import queries
from jobforecast.llm.licenses import NOTICES, Notice, fold, scan_licenses
from tests.llm.corpora import (
    documents,
    ascii_lower,
    generate_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import collect_multiset

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_license_matches(doc_id, text) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(starts), first, last, labels


def min_edit_distance(notice: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for notice_char in notice:
        prev_row, row = row, [row[0] + 1]
        for i, char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (char != notice_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_base_phrases_match_reference_on_edge_cases_and_sample_corpus(spark, tmp_path):
    texts = [
        "CC-BY",
        "cc by cc by_cc\nby",
        "acc by, cc bye, cc byé, cc cc by",
        "All rights reserved",
    ]
    texts += [
        "é GENERAL...public\x00License; all rights reserved",
        "all rights reserved " * 2000,
    ]
    rows = with_edge_case_rows(texts + [text for _, text in load_sample_rows("sf0.01")])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scanned_df = queries.license_scan(spark, str(tmp_path))
    expected = Counter(reference_license_matches(*row) for row in rows)
    assert collect_multiset(scanned_df.select(scanned_df.columns[:6])) == expected
    for row in scanned_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_match_offsets_refer_to_original_text(spark):
    # The misspellings are deliberate, synthetic test data.
    text = "Ünï 😀 --  under the  Apche\nLicence. Then: ALL RIGHTS RESERVD!"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [(m.label, m.word, text[m.start : m.end], m.edits) for m in row.matches] == [
        ("apache", 2, "under the  Apche\nLicence", 2),
        ("reserved", 7, "ALL RIGHTS RESERVD", 1),
    ]
    assert row.score == pytest.approx(1 - 1 / 19)


def test_seed_filter_keeps_all_matches_within_max_edits(spark):
    rng, texts = random.Random(18), []
    notices = [notice for notice in NOTICES if notice.max_edits]
    for notice in notices * 15:
        mutated = list(notice.text)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            index = rng.randrange(len(mutated))
            mutated[index : index + rng.randint(0, 1)] = rng.choice(["", "x", "e", " "])
        texts.append(
            rng.choice(["", generate_text(rng, 3)])
            + "".join(mutated)
            + rng.choice(["", " so"])
        )
    for row in scan_licenses(
        documents(spark, list(enumerate(texts))), notices
    ).collect():
        distances = [
            min_edit_distance(notice.text, fold(texts[row.doc_id]))
            for notice in notices
        ]
        expected = {
            (i, edits)
            for i, edits in enumerate(distances)
            if edits <= notices[i].max_edits
        }
        assert {(match.notice, match.edits) for match in row.matches} == expected


def test_handles_empty_input_and_rejects_unnormalized_notice(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="folded"):
        Notice("mit", "MIT License")
