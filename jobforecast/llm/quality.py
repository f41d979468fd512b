"""Score document quality by weak supervision, weighting rule votes by their learned accuracies.

All per-document logic runs as Spark SQL expressions. Only the vote pattern counts are collected to
the driver, and there are at most ``3 ** n_rules`` patterns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.inputs import let, select_texts
from jobforecast.sources.folders import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_INITIAL_PRIOR = 0.7
_INITIAL_ACCURACY = 0.8
_MAX_ACCURACY = 0.99
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class QualityRule:
    """A labeling function of two SQL predicates on the signals. It abstains if neither holds."""

    name: str
    against: str = "false"
    in_favour: str = "false"

    def vote(self) -> Column:
        """Return -1 for low quality, 1 for high quality and 0 to abstain."""
        return (
            F.when(F.expr(self.against), -1)
            .when(F.expr(self.in_favour), 1)
            .otherwise(0)
        )


QUALITY_RULES = (
    QualityRule("symbols", against="n_symbols > 0.1 * n_words"),
    QualityRule("letters", against="n_letters < 0.75 * word_chars"),
    QualityRule("bare_marks", against="n_bare_marks > 0.2 * n_words"),
    QualityRule("capitals", against="n_capitals > 0.5 * n_letters"),
    QualityRule("mark_runs", against="n_mark_runs > 0.1 * n_words"),
    QualityRule(
        "word_length", against="word_chars not between 3 * n_words and 10 * n_words"
    ),
    QualityRule("repeated_lines", against="n_dup_lines > 0.4 * n_lines"),
    QualityRule("echoes", against="n_echoes > 0.2 * n_words"),
    QualityRule("vocabulary", against="n_distinct_words < pow(n_words, 0.75)"),
    QualityRule(
        "function_words",
        against="n_short_words = 0",
        in_favour="n_short_words >= log2(n_words) - 1",
    ),
    QualityRule(
        "sentences",
        against="n_sentence_ends = 0",
        in_favour="n_sentence_ends >= greatest(2, 0.02 * n_words)",
    ),
    QualityRule(
        "varied_prose",
        in_favour="n_letters >= 0.9 * word_chars and n_distinct_words > pow(n_words, 0.85)"
        " and n_symbols < 0.02 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of high quality and each rule's negative and positive vote accuracies.

    Accuracy is the probability that a vote is correct, assuming balanced classes.
    """

    prior: float
    against: tuple[float, ...]
    in_favour: tuple[float, ...]

    def weights(self) -> list[tuple[float, float, float]]:
        """Return each rule's contribution to the log odds of high quality for votes -1, 0 and 1."""
        accuracies = zip(self.against, self.in_favour, strict=True)
        return [
            (-_logit(against), 0.0, _logit(in_favour))
            for against, in_favour in accuracies
        ]

    def chance_of_good(self, votes: Column) -> Column:
        """Return the posterior probability of high quality given an array of votes."""
        terms = (
            F.lit(list(rule_weights))[votes[i] + 1]
            for i, rule_weights in enumerate(self.weights())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(_logit(self.prior)))))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximization on the document count per vote pattern.

    Votes are assumed conditionally independent given the latent quality, and abstentions carry no
    evidence. Each iteration soft-assigns documents to the classes by their posterior, then
    re-estimates the accuracies from the per-class vote rates.
    """
    initial_accuracies = (_INITIAL_ACCURACY,) * n_rules
    model = LabelModel(_INITIAL_PRIOR, initial_accuracies, initial_accuracies)
    for _ in range(_MAX_ITERATIONS):
        positive_counts, negative_counts, weights = {}, {}, model.weights()
        for votes, count in sorted(pattern_counts.items()):
            evidence = sum(
                rule_weights[vote + 1]
                for rule_weights, vote in zip(weights, votes, strict=True)
            )
            positive_counts[votes] = count / (
                1 + math.exp(-_logit(model.prior) - evidence)
            )
            negative_counts[votes] = count - positive_counts[votes]
        prev_model, model = model, LabelModel(
            prior=(sum(positive_counts.values()) + _INITIAL_PRIOR)
            / (sum(pattern_counts.values()) + 1),
            against=tuple(
                _estimate_accuracy(i, -1, negative_counts, positive_counts)
                for i in range(n_rules)
            ),
            in_favour=tuple(
                _estimate_accuracy(i, 1, positive_counts, negative_counts)
                for i in range(n_rules)
            ),
        )
        if (
            math.dist(
                *((m.prior, *m.against, *m.in_favour) for m in (prev_model, model))
            )
            < 1e-9
        ):
            break
    return model


def _estimate_accuracy(
    rule_index: int, vote: int, target_counts: Mapping, other_counts: Mapping
) -> float:
    """Estimate the accuracy of a rule's vote from the counts of the target class and the other class.

    The result is clamped to at least 0.5 to keep the classes identifiable, and below 1 so that no
    single rule can override all others.
    """

    def smoothed_vote_rate(class_counts: Mapping, pseudo_count: float) -> float:
        vote_count = sum(
            count for votes, count in class_counts.items() if votes[rule_index] == vote
        )
        return (vote_count + pseudo_count) / (sum(class_counts.values()) + 1)

    tpr = smoothed_vote_rate(target_counts, _INITIAL_ACCURACY / 2)
    fpr = smoothed_vote_rate(other_counts, (1 - _INITIAL_ACCURACY) / 2)
    return min(max(tpr / (tpr + fpr), 0.5), _MAX_ACCURACY)


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> tuple[DataFrame, LabelModel]:
    """Return each document's probability of high quality and the model fitted on all documents.

    The output has the columns of :func:`compute_quality_signals`, the rules' ``votes``, ``p_good``,
    ``base_failed`` (under 20 words, or over 30% of words in repeated windows) and ``kept`` (not
    ``base_failed`` and ``p_good >= 0.5``).

    Every input row is scored, including duplicates and rows with a null id. A null or empty text
    has no words and fails. Texts are never truncated, and an empty input returns no rows.
    """
    votes = F.array(*(rule.vote() for rule in rules))
    signals_with_votes = materialize(compute_quality_signals(docs)).withColumn(
        "votes", votes
    )
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in signals_with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    p_good = model.chance_of_good(F.col("votes"))
    score_cols = {
        "p_good": p_good,
        "base_failed": base_failed,
        "kept": ~base_failed & (p_good >= 0.5),
    }
    return signals_with_votes.withColumns(score_cols), model


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the quality rules, computed without a shuffle.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words).
    - ``n_letters``, ``n_capitals`` and ``n_symbols`` (characters in ``#*$%&|<>``).
    - ``n_bare_marks`` (punctuation-only words) and ``n_mark_runs`` (such as ``!!`` or ``$$$``).
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (duplicates of an earlier line).
    - ``n_repeat_words`` (words in repeated 8-word windows) and ``n_echoes`` (words equal to the
      previous word).
    - ``n_short_words`` (up to three lowercase letters) and ``n_sentence_ends``. Both count distinct
      words, so repeating a good line does not inflate them.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    distinct_words = F.col("distinct_words")
    vocabulary = F.concat(F.lit(" "), F.array_join(distinct_words, " "), F.lit(" "))

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    repeat_flags = F.zip_with(
        words, F.array_prepend(words, ""), lambda word, prev_word: word == prev_word
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(distinct_words),
        "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_bare_marks": F.regexp_count(
            text, F.lit(r"\p{Punct}(?<!\S.)\p{Punct}*+(?!\S)")
        ),
        "n_mark_runs": F.regexp_count(text, F.lit(r"[!?#*$%&|<>]{2,}")),
        "n_echoes": F.size(F.filter(repeat_flags, lambda is_repeat: is_repeat)),
        "n_short_words": F.regexp_count(
            vocabulary, F.lit(r" [\p{Ll}\p{Lo}\p{M}]{1,3}+(?= )")
        ),
        "n_sentence_ends": F.regexp_count(
            vocabulary, F.lit(r"[.!?。।](?<=[\p{L}\p{M}].) ")
        ),
    }
    tokenized = select_texts(docs).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    signal_cols = (signal.cast("long").alias(name) for name, signal in signals.items())
    return tokenized.withColumn("distinct_words", F.array_distinct(words)).select(
        "doc_id", *signal_cols
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting is skipped unless two windows share a fingerprint, a hash of four of their words.
    """
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_windows)

    def get_window_text(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_text = F.get(sorted_windows, i - 1)["text"]
            next_text = F.get(sorted_windows, i + 1)["text"]
            return (window["text"] == prev_text) | (window["text"] == next_text)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        window_size = F.lit(WINDOW_WORDS)
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), window_size
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    def fingerprint_window(word: Column, i: Column) -> Column:
        return F.xxhash64(
            word, *(F.get(words, i + offset) for offset in (2, 5, WINDOW_WORDS - 1))
        )

    fingerprints = F.transform(F.slice(words, 1, n_windows), fingerprint_window)
    windows = F.transform(
        starts,
        lambda start: F.struct(
            get_window_text(start).alias("text"), start.alias("start")
        ),
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(fingerprints)) == n_windows, 0)
        .otherwise(
            let(let(F.sort_array(windows), find_repeated_starts), count_covered_words)
        )
    )
