"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one exact
seed. A single Aho-Corasick automaton finds the seeds of all notices, and a fuzzy regex with bounded
edit distance verifies the text around each hit.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobforecast.llm.arrays import Batches, iter_text_blocks
from jobforecast.llm.inputs import select_utf8_texts

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SCHEMA = """doc_id long, n_words long,
    matches array<struct<label: string, notice: int, word: long, start: long, end: long,
    edits: int>>"""


def fold(text: str) -> str:
    """Normalise text by lowercasing ASCII letters and joining its words with single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class Notice:
    """A license phrase normalised by :func:`fold`. Must match whole words if ``max_edits`` is 0."""

    label: str
    text: str
    max_edits: int = 0

    def __post_init__(self):
        if self.text != fold(self.text) or not 0 <= 2 * self.max_edits < len(self.text):
            raise ValueError(
                f"{self.text!r} must be folded, and over twice as long as its edits"
            )

    def seeds(self) -> list[tuple[int, str]]:
        """Split the notice into ``max_edits + 1`` seeds, returned as (offset, seed) pairs."""
        n_seeds = self.max_edits + 1
        offsets = [len(self.text) * n // n_seeds for n in range(n_seeds + 1)]
        return [(start, self.text[start:end]) for start, end in pairwise(offsets)]

    def pattern(self) -> regex.Pattern:
        """Compile a regex that finds the best match within ``max_edits`` edits."""
        escaped_text = regex.escape(self.text)
        if not self.max_edits:
            return regex.compile(f"(?<![^ ]){escaped_text}(?![^ ])")
        return regex.compile(
            f"(?:{escaped_text}){{e<={self.max_edits}}}", regex.BESTMATCH
        )


BASE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Each max_edits is below the notice's edit distance to the name of any other common license.
NOTICES = (
    *BASE_NOTICES,
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by", "licensed under cc by", 1),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
    Notice("reserved", "alle rechte vorbehalten", 2),
    Notice("reserved", "todos los derechos reservados", 3),
    Notice("reserved", "tous droits réservés", 2),
)


def scan_licenses(docs_df: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find license notices in each text, ignoring case, spacing and punctuation.

    Returns ``doc_id``, ``n_words``, ``matches``, their distinct sorted ``labels`` and a ``score``:
    the maximum of ``1 - edits / notice length``, or 0 if nothing matches. Each match has a
    ``label``, the index of its ``notice``, the zero-based index of its first ``word``, ``start``
    and ``end`` character offsets in the original text, and the number of ``edits``.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    has no matches. Texts are never truncated. Empty input returns no rows.
    """
    schema = StructType.fromDDL(_SCHEMA)
    scanned_df = select_utf8_texts(docs_df).mapInArrow(
        partial(_scan, notices, to_arrow_schema(schema)), schema
    )
    notice_lengths = F.lit([len(notice.text) for notice in notices])
    match_scores = F.transform(
        "matches", lambda match: 1 - match["edits"] / notice_lengths[match["notice"]]
    )
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max(match_scores), F.lit(0.0)),
        }
    )


class _LicenseScanner:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.patterns = [notice.pattern() for notice in notices]
        postings_by_seed = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                postings_by_seed[seed].append((notice_idx, offset + len(seed)))
        self.automaton = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self.automaton.add_word(seed, postings)
        self.automaton.make_automaton()

    def verified(self, normalized_text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, notice index, edits) for each match in ``normalized_text``."""
        last_match_end = defaultdict(int)
        for last_char_idx, postings in self.automaton.iter(normalized_text):
            for notice_idx, seed_end in postings:
                if last_char_idx < last_match_end[notice_idx]:
                    continue
                notice = self.notices[notice_idx]
                start = last_char_idx + 1 - seed_end
                window_start = max(start - notice.max_edits, last_match_end[notice_idx])
                window_end = start + len(notice.text) + notice.max_edits + 1
                if match := self.patterns[notice_idx].search(
                    normalized_text, window_start, window_end
                ):
                    last_match_end[notice_idx] = match.end()
                    yield *match.span(), notice_idx, sum(match.fuzzy_counts)

    def matches(self, text: str, normalized_text: str) -> list[tuple]:
        """Return matches sorted by position, with offsets mapped back to the original text."""
        verified_matches = sorted(self.verified(normalized_text))
        if not verified_matches:
            return []
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        normalized_starts = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=0)
        )

        def to_original_position(offset: int) -> tuple[int, int]:
            word_idx = bisect_right(normalized_starts, offset) - 1
            return (
                word_idx,
                word_spans[word_idx][0] + offset - normalized_starts[word_idx],
            )

        matches = []
        for start, end, notice_idx, edits in verified_matches:
            word_idx, first_char_idx = to_original_position(
                start + (normalized_text[start] == " ")
            )
            _, last_char_idx = to_original_position(
                end - 1 - (normalized_text[end - 1] == " ")
            )
            matches.append(
                (
                    self.notices[notice_idx].label,
                    notice_idx,
                    word_idx,
                    first_char_idx,
                    last_char_idx + 1,
                    edits,
                )
            )
        return matches


def _scan(notices: Sequence[Notice], schema: pa.Schema, batches: Batches) -> Batches:
    scanner = _LicenseScanner(notices)
    for block in iter_text_blocks(batches):
        n_words, matches = [], []
        for text in block["text"].to_pylist():
            normalized_text = fold(text)
            n_words.append(normalized_text.count(" ") + bool(normalized_text))
            matches.append(scanner.matches(text, normalized_text))
        yield pa.record_batch([block["doc_id"], n_words, matches], schema=schema)
