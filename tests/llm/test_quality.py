"""Test quality signals against reference counts, and the label model against unseen true labels."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobforecast.llm import queries
from jobforecast.llm.quality import (
    fit_label_model,
    score_quality,
    compute_quality_signals,
)
from tests.llm.corpora import documents, generate_text, with_edge_case_rows, words_of
from tests.support import (
    collect_multiset,
    get_executed_plan,
    sample_dir,
    collect_tuples,
)


def reference_quality_stats(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_quality_stats_match_reference_on_edge_cases(spark):
    rng = random.Random(5)
    repeated_text = generate_text(rng, 15)
    long_text = generate_text(rng, 20_000)
    texts = [
        f"{repeated_text} {generate_text(rng, n)} {repeated_text}" for n in (69, 70, 71)
    ]
    texts += [
        f"{long_text}\n{long_text[:500]}",
        "x " * 8,
        "x " * 9,
        generate_text(rng, 19),
        generate_text(rng, 20),
        "#*$%&|<>@",
    ]
    rows = with_edge_case_rows(texts)
    scored_df, _ = score_quality(documents(spark, rows))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    actual = collect_multiset(scored_df.select("doc_id", *count_cols, "base_failed"))
    assert actual == Counter(reference_quality_stats(*row) for row in rows)
    assert scored_df.where("kept is null or kept and base_failed").isEmpty()


def test_predictions_match_ground_truth_labels(spark):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    scored_df = queries.quality_rules(spark, sample_dir("sf0.01")).join(
        labels_df, "doc_id"
    )
    keep_rates_df = (
        scored_df.where("not base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    keep_rates = dict(collect_tuples(keep_rates_df))
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_single_failed_rule_does_not_reject_high_quality_text(spark):
    rng = random.Random(6)
    # The low-quality text is synthetic.
    low_quality_texts = [
        generate_text(rng, 80).upper().replace(" ", "$$$ ") for _ in range(20)
    ]
    dup_lines_text = "".join(
        f"{generate_text(rng, 40).replace(chr(10), ' ')}\nLa la.\nLa la.\n"
        for _ in range(4)
    )
    texts = [
        dup_lines_text,
        *low_quality_texts,
        *(generate_text(rng, 80) for _ in range(100)),
    ]
    scored_df, _ = score_quality(documents(spark, list(enumerate(texts))))
    assert -1 in scored_df.where("doc_id = 0").first().votes
    assert sorted(row.doc_id for row in scored_df.where("not kept").collect()) == list(
        range(1, 21)
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(7)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.6)
    vote_counts = Counter(
        tuple(
            (rng.random() < 0.7) * (true_label if rng.random() < a else -true_label)
            for a in accuracies
        )
        for true_label in rng.choices([1, -1], [0.8, 0.2], k=50_000)
    )
    model = fit_label_model(vote_counts, len(accuracies))
    assert model.prior == pytest.approx(0.8, abs=0.02)
    assert model.against == pytest.approx(accuracies, abs=0.02)
    assert model.in_favour == pytest.approx(accuracies, abs=0.02)


def test_quality_signals_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        compute_quality_signals(
            spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
        )
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_handles_empty_input(spark):
    assert score_quality(documents(spark, []))[0].count() == 0
