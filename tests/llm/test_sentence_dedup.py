"""Test sentence deduplication against hand-computed cases and a reference implementation."""

import random
import re
from itertools import accumulate

import pytest

from jobforecast.llm.sentence_dedup import (
    SpanThresholds,
    remove_repeated_spans,
    deduplicate_text_spans,
)
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    ascii_lower,
    generate_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import collect_tuples


def split_into_sentences(text: str) -> list[tuple[int, int, tuple[str, ...]]]:
    sentences, current_words = [], []
    for word in re.finditer(r"([^ \t-\r]+)([ \t-\r]*)", ascii_lower(text) + "\n"):
        current_words.append(word)
        if "\n" in word[2] or re.search(r"""[.!?]["')\]]?\Z""", word[1]):
            end = word.end(1) if "\n" in word[2] else word.end()
            sentences.append(
                (current_words[0].start(), end, tuple(w[1] for w in current_words))
            )
            current_words = []
    return sentences


def is_span(sentences: tuple) -> bool:
    n_words = sum(map(len, sentences))
    return n_words >= 30 or (len(sentences) >= 3 and n_words >= 20)


def is_shortest_span(sentences: tuple) -> bool:
    return is_span(sentences) and not (
        is_span(sentences[1:]) and is_span(sentences[:-1])
    )


def extract_fragments(
    text: str, spans: list[tuple[int, int]]
) -> list[tuple[int, int, tuple]]:
    words = list(re.finditer(r"([^ \t-\r]+)([ \t-\r]*)", ascii_lower(text) + "\n"))
    fragment_starts = set()
    windows_with_span = {pos for start, end in spans for pos in range(end - 49, start)}
    for pos in set(range(len(words) - 49)) - windows_with_span:
        fragment_starts.add(
            max(range(pos, pos + 21), key=lambda n: len(words[n][1].encode()))
        )
    fragments = [words[first : first + 30] for first in sorted(fragment_starts)]
    return [
        (
            fragment[0].start(),
            fragment[-1].end(1 if "\n" in fragment[-1][2] else 0),
            tuple(w[1] for w in fragment),
        )
        for fragment in fragments
    ]


def reference_sentence_dedup(
    texts: dict[int, str], span_predicate=is_shortest_span, with_fragments: bool = True
) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, text in texts.items():
        sentences, removed_offsets, spans = split_into_sentences(text), set(), []
        word_offsets = list(
            accumulate((len(words) for *_, words in sentences), initial=0)
        )
        for first in range(len(sentences)):
            for last in range(first, min(first + 20, len(sentences))):
                span = tuple(words for *_, words in sentences[first : last + 1])
                if span_predicate(span):
                    if span in seen:
                        removed_offsets.update(
                            range(sentences[first][0], sentences[last][1])
                        )
                    seen.add(span)
                    spans.append((word_offsets[first], word_offsets[last + 1]))
        for start, end, words in (
            extract_fragments(text, spans) if with_fragments else ()
        ):
            if words in seen:
                removed_offsets.update(range(start, end))
            seen.add(words)
        cleaned[doc_id] = "".join(
            char for n, char in enumerate(text) if n not in removed_offsets
        )
    return cleaned


def test_removes_repeated_spans(spark):
    rows = [
        (3, "Neü. ONE two!  Three four? Five.\nEnd."),
        (1, "One two! Three four? Five. Six."),
        (2, "Three four? Other. One two!"),
        (4, "A b. C d. X. A b. C d. Y."),
    ]
    cleaned_df = remove_repeated_spans(documents(spark, rows), SpanThresholds(2, 3, 10))
    assert sorted(collect_tuples(cleaned_df.select("doc_id", "text", "n_removed"))) == [
        (1, "One two! Three four? Five. Six.", 0),
        (2, "Three four? Other. One two!", 0),
        (3, "Neü. \nEnd.", 27),
        (4, "A b. C d. X. Y.", 10),
    ]


def test_matches_reference_with_edge_cases_and_skewed_passage(spark, as_if_large):
    rng = random.Random(2)
    passage = generate_text(rng, 80)
    texts = [
        f"{generate_text(rng, 30)} {passage if n % 3 == 0 else ''} {generate_text(rng, 30)}"
        for n in range(600)
    ]
    rows = with_edge_case_rows([*texts, texts[1], f"{passage}\n" * 3])
    actual = dict(
        collect_tuples(
            remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
        )
    )
    assert actual == reference_sentence_dedup(deduplicate_by_id(rows))
    assert [n for n, text in enumerate(texts) if actual[n] != text] == list(
        range(3, 600, 3)
    )


def test_matches_reference_on_sample_corpus(spark):
    rows = load_sample_rows("sf0.01")
    cleaned_df = remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
    actual = dict(collect_tuples(cleaned_df))
    assert actual == reference_sentence_dedup(deduplicate_by_id(rows))
    # Including longer spans removes no extra words, only the newlines between two removed spans.
    for doc_id, text in reference_sentence_dedup(
        deduplicate_by_id(rows), is_span
    ).items():
        assert actual[doc_id].split() == text.split()


def test_matches_reference_with_fragments_disabled(spark):
    rows = with_edge_case_rows([text for _, text in load_sample_rows("sf0.01")])
    cleaned_df = remove_repeated_spans(
        documents(spark, rows), SpanThresholds(passage_words=None)
    )
    actual = dict(collect_tuples(cleaned_df.select("doc_id", "text")))
    assert actual == reference_sentence_dedup(
        deduplicate_by_id(rows), with_fragments=False
    )


def test_detects_fifty_word_duplicates_regardless_of_punctuation(spark):
    rng = random.Random(4)

    def generate_words(n_words: int, period_probability: float) -> list[str]:
        stems = (
            f"{'w' * rng.randrange(9)}{rng.getrandbits(48):x}" for _ in range(n_words)
        )
        return [stem + "." * (rng.random() < period_probability) for stem in stems]

    texts, passages = [], []
    for probability in [0, 0.02, 0.05, 0.1, 0.5] * 40:
        passages.append(generate_words(50, probability))
        for _ in range(2):
            prefix, suffix = (
                generate_words(rng.randrange(60), probability) for _ in range(2)
            )
            texts.append(" ".join(prefix + passages[-1] + suffix))
    cleaned_df = remove_repeated_spans(documents(spark, list(enumerate(texts))))
    actual = dict(collect_tuples(cleaned_df.select("doc_id", "text")))
    for n, passage in enumerate(passages):
        removed_words = set(texts[2 * n + 1].split()) - set(actual[2 * n + 1].split())
        assert actual[2 * n] == texts[2 * n]
        assert len(removed_words) >= 20 and removed_words <= set(passage)


def test_other_columns_and_null_texts_pass_through(spark):
    text = generate_text(random.Random(3), 50)
    docs_df = documents(spark, [(1, text), (2, f"Own words. {text}"), (3, None)])
    cleaned_df = deduplicate_text_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert sorted(collect_tuples(cleaned_df.drop("text"))) == sorted(
        collect_tuples(docs_df.drop("text"))
    )
    assert dict(collect_tuples(cleaned_df.select("doc_id", "text"))) == {
        1: text,
        2: "Own words. ",
        3: None,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_removes_nothing_from_empty_or_blank_input(spark, rows):
    assert remove_repeated_spans(documents(spark, rows)).filter(
        "n_removed = 0"
    ).count() == len(rows)
