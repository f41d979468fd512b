"""Sentence-level deduplication of repeated passages in a corpus."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.arrays import (
    Batches,
    matrix_to_binary_array,
    concat_ranges,
    parent_row_indices,
    iter_text_blocks,
)
from jobforecast.llm.cuts import remove_ranges, merge_ranges, rewrite_texts
from jobforecast.llm.inputs import deduplicate_by_id, select_texts
from jobforecast.llm.joins import salted_join
from jobforecast.llm.words import WordSpans, hash_rows, hash_words, mix64, split_words
from jobforecast.llm.workspace import workspace

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_HASH_SEEDS = (1, 2)


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum sizes for a span of text to be considered for deduplication.

    A span is at least ``sentences`` consecutive sentences totalling at least ``min_words`` words.
    The word minimum avoids false positives from very short sentences, which recur by chance.
    Fewer sentences also qualify once they total ``enough_words`` words, so that passages of one
    or two long sentences are detected.

    A passage that starts and ends mid-sentence, or has no punctuation, may contain no span. If
    ``passage_words`` consecutive words contain none, a fragment of ``enough_words`` words is used
    as a fallback. With ``passage_words=None``, only whole sentences are removed.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int | None = 50

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )
        if self.passage_words is not None and self.passage_words < self.enough_words:
            raise ValueError("passage_words must be at least enough_words")

    def spans(self, sentence_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end sentence indices of the spans to hash.

        ``sentence_offsets`` holds the word offset of each sentence. Only the shortest spans that
        start or end at each sentence are needed, since they cover every longer span.
        """
        indices = np.arange(len(sentence_offsets))
        thresholds = (self.min_words, self.enough_words)
        end_limits = [
            np.searchsorted(sentence_offsets, sentence_offsets + n_words)
            for n_words in thresholds
        ]
        start_limits = [
            np.searchsorted(sentence_offsets, sentence_offsets - n_words, "right") - 1
            for n_words in thresholds[::-1]
        ]
        ends = np.clip(indices + self.sentences, *end_limits)
        starts = np.clip(indices - self.sentences, *start_limits)
        forward_mask = ends < len(sentence_offsets)
        backward_mask = (starts >= 0) & (ends[starts] != indices)
        span_starts = np.append(indices[forward_mask], starts[backward_mask])
        return span_starts, np.append(ends[forward_mask], indices[backward_mask])

    def fragments(
        self, words: WordSpans, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        """Return the start word index of each fragment, given the spans' half-open word ranges.

        A fragment is anchored at the longest word from which it still fits in its passage, with
        ties going to the earliest. Spans that touch a passage boundary are ignored, since their
        sentences may continue in a duplicate. The anchor therefore depends only on the passage's
        content and is the same in every duplicate.
        """
        if self.passage_words is None:
            return np.zeros(0, np.int64)
        text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        end_limits = np.append(0, text_ends)
        np.minimum.at(end_limits, span_starts, span_ends)
        end_limits = np.minimum.accumulate(end_limits[::-1])[::-1][1:]
        passage_starts = np.flatnonzero(
            np.arange(len(end_limits)) + self.passage_words <= end_limits
        )

        word_lengths = words.ends - words.starts
        anchors = passage_starts
        for offset in range(1, self.passage_words - self.enough_words + 1):
            candidates = passage_starts + offset
            anchors = np.where(
                word_lengths[candidates] > word_lengths[anchors], candidates, anchors
            )
        return np.unique(anchors)


def remove_repeated_spans(
    docs: DataFrame, rule: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove duplicate sentence spans from the corpus, keeping the first occurrence of each.

    Occurrences are ordered by ``doc_id``, then by position in the text. A sentence ends at a line
    break, or at a word ending in ``.``, ``!`` or ``?`` optionally followed by one closing quote or
    bracket. Spans are compared by a 128-bit hash of their words, ignoring whitespace and ASCII
    case, and are matched against the original input. A line break after a removed range is kept.
    Any 50-word passage that occurs earlier with the same line breaks is at least partly removed.

    Returns one row per document: ``doc_id``, the remaining ``text``, the ``removed`` byte ranges,
    ``n_bytes`` of the input and ``n_removed``. Texts are never truncated. Null text is returned as
    an empty string, and empty input yields no rows. Rows with a null id are dropped, and for
    duplicate ids the row with the lexicographically greatest text is kept.
    """
    docs = select_texts(deduplicate_by_id(docs))
    deduplicated = remove_ranges(docs, _find_duplicate_ranges(docs, rule))
    text = F.col("remaining").cast("string").alias("text")
    return deduplicated.select("doc_id", text, "removed", "n_bytes", "n_removed")


def deduplicate_text_spans(
    docs: DataFrame, rule: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Like :func:`remove_repeated_spans`, but preserve the input columns and null texts."""
    docs = deduplicate_by_id(docs)
    return rewrite_texts(docs, _find_duplicate_ranges(select_texts(docs), rule))


def _find_duplicate_ranges(docs: DataFrame, rule: SpanThresholds) -> DataFrame:
    """Join each span to the first occurrence of its hash and merge the ranges of later ones."""
    schema = "digest binary, doc_id long, start int, end int"
    position = F.struct("doc_id", "start")
    with workspace(docs.sparkSession) as work:
        spans = work.store(docs.mapInArrow(partial(_hash_spans, rule), schema))
        digest_stats = spans.groupBy("digest").agg(
            F.min(position).alias("first"), F.count("*").alias("size")
        )
        duplicate_digests = work.store(digest_stats.filter(F.col("size") > 1))
        duplicate_spans = salted_join(
            spans, duplicate_digests, "digest", sizes=duplicate_digests
        ).filter(position > F.col("first"))
        return work.result(merge_ranges(duplicate_spans))


def _find_sentence_boundaries(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentences' word offsets and, per word, the end byte of a removal ending there."""
    ends_line = np.zeros(len(words.starts) + 1, bool)
    ends_line[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    ends_line = ends_line[1:]
    has_closing_punct = np.isin(words.data[words.ends - 1], _CLOSING_PUNCTUATION)
    last_word_indices = np.flatnonzero(
        ends_line
        | np.isin(words.data[words.ends - 1 - has_closing_punct], _SENTENCE_TERMINATORS)
    )
    return np.append(0, last_word_indices + 1), np.where(
        ends_line, words.ends, np.roll(words.starts, -1)
    )


def _hash_spans(rule: SpanThresholds, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        word_hashes = hash_words(words)
        word_rows = parent_row_indices(np.diff(words.bounds))
        sentence_offsets, removal_ends = _find_sentence_boundaries(words)
        span_starts, span_ends = rule.spans(sentence_offsets)
        in_same_doc = (
            word_rows[sentence_offsets[span_starts]]
            == word_rows[sentence_offsets[span_ends] - 1]
        )
        span_starts, span_lengths = (
            span_starts[in_same_doc],
            (span_ends - span_starts)[in_same_doc],
        )
        sentence_hashes = hash_rows(word_hashes, np.diff(sentence_offsets))[
            concat_ranges(span_starts, span_lengths)
        ]
        digests = np.column_stack(
            [hash_rows(sentence_hashes, span_lengths, seed) for seed in _HASH_SEEDS]
        )

        starts = sentence_offsets[span_starts]
        ends = sentence_offsets[span_starts + span_lengths]
        fragment_starts = rule.fragments(words, starts, ends)
        digests = np.vstack(
            [digests, _hash_fragments(word_hashes, fragment_starts, rule.enough_words)]
        )
        starts = np.append(starts, fragment_starts)
        ends = np.append(ends, fragment_starts + rule.enough_words)
        row_indices = word_rows[starts]
        text_starts = words.text_starts[row_indices]
        yield pa.record_batch(
            {
                "digest": matrix_to_binary_array(digests),
                "doc_id": block["doc_id"].take(row_indices),
                "start": (words.starts[starts] - text_starts).astype(np.int32),
                "end": (removal_ends[ends - 1] - text_starts).astype(np.int32),
            }
        )


def _hash_fragments(
    word_hashes: np.ndarray, starts: np.ndarray, n_words: int
) -> np.ndarray:
    """Hash fragments one word at a time to limit memory use.

    In the worst case, a text that repeats a single word has a fragment at every position.
    """
    digests = np.tile(np.array(_HASH_SEEDS, np.uint64), (len(starts), 1))
    for offset in range(n_words):
        digests = mix64(digests + word_hashes[starts + offset, None])
    return digests
