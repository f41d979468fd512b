"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
every order. Weights are bucketed by the length of the longest context seen in training and by that
context's count on a log2 scale. They are fitted by expectation-maximisation on a held-out
("deleted") split of the training documents, whose counts are excluded during fitting. The final
estimates use all training documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.inputs import select_texts
from jobforecast.llm.ngram_counts import (
    DocumentRole,
    count_ngrams,
    document_start_offsets,
    pack_blocks,
    lag_within_document,
    token_counts,
)
from jobforecast.llm.workspace import workspace
from jobforecast.sources.tables import create_local_dataframe

_COUNT_LEVELS = 64
_MAX_ITERATIONS = 30

# Stop fitting when an iteration improves log-likelihood by fewer nats than this per held-out token.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CorpusStats:
    """Document count, token count and vocabulary size of the corpus used for n-gram counts."""

    documents: int
    tokens: int
    types: int


def score_documents(
    docs_df: DataFrame, is_training: Column, order: int = 3, holdout_modulus: int = 8
) -> tuple[DataFrame, np.ndarray]:
    """Train on the documents where ``is_training`` is true, then score every document.

    Text is split on whitespace, ASCII letters are lowercased and an end token is appended. N-grams
    are identified by 64-bit hashes and are not pruned. Returns the scores and the mixture weights,
    indexed by context length, count level and order (0 is uniform). Each score row has ``doc_id``,
    ``held_out`` (not trained on), ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram baseline), ``score`` (log10 probability) and ``perplexity``.
    Training documents score higher because their own n-grams are included in the counts.

    Every input row is counted and scored, including duplicates and rows with a null id. Null or
    empty text is a single end token, and a null ``is_training`` is treated as false. With no
    training documents, all scores are 0. Texts are never truncated. Empty input returns no rows.
    """
    if order < 1 or holdout_modulus < 2:
        raise ValueError("order must be at least 1 and delete_one_in at least 2")
    # Split by text hash so that exact duplicates cannot leak between the kept and deleted splits.
    in_deleted_split = F.pmod(F.xxhash64("text"), F.lit(holdout_modulus)) == 0
    role = (
        F.when(is_training, in_deleted_split.cast("int"))
        .otherwise(int(DocumentRole.UNSEEN))
        .alias("role")
    )
    with workspace(docs_df.sparkSession) as ws:
        blocks_df = ws.store(pack_blocks(select_texts(docs_df, role)))
        role_totals = np.zeros((len(DocumentRole), 2), np.int64)
        totals_df = blocks_df.groupBy("role").agg(
            F.sum(F.size("lengths")), F.sum("n_tokens")
        )
        for role_id, *totals in totals_df.collect():
            role_totals[role_id] = totals

        counts_df = unigrams_df = ws.store(
            count_ngrams(blocks_df, 1, role_totals[:, 1].sum())
        )
        for n in range(order, 1, -1):
            counts_df = counts_df.union(
                ws.store(count_ngrams(blocks_df, n, role_totals[:, 1].sum()))
            )
        vocab_size = unigrams_df.agg(F.sum("types")).first()[0] or 0
        kept_stats = CorpusStats(*role_totals[DocumentRole.KEPT].tolist(), vocab_size)
        training_stats = CorpusStats(
            *(
                role_totals[DocumentRole.KEPT] + role_totals[DocumentRole.DELETED]
            ).tolist(),
            vocab_size,
        )

        events_df = ws.store(_held_out_counts(blocks_df, counts_df, order, kept_stats))
        weights = fit_mixture_weights(events_df, order)
        ws.release(events_df)
        scores_df = ws.result(
            _score_blocks(blocks_df, counts_df, training_stats, weights)
        )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return scores_df.withColumn("perplexity", perplexity), weights


def _estimate_token_probabilities(
    block: pa.Table, counts: list[np.ndarray], stats: CorpusStats
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each token's bucket (context length and count level) and its probability per order.

    A context's count is the count of the (n-1)-gram that ends at the previous token.
    """
    context_counts = [np.full(len(counts[0]), stats.tokens)]
    context_counts += [
        lag_within_document(block, prefix_counts, stats.documents)
        for prefix_counts in counts[:-1]
    ]
    context_lengths = np.zeros(len(counts[0]), np.int32)
    longest_context_count = context_counts[0]
    for context_count in context_counts[1:]:
        context_lengths += context_count > 0
        longest_context_count = np.where(
            context_count > 0, context_count, longest_context_count
        )
    mle_probs = [
        count / np.maximum(total, 1)
        for count, total in zip(counts, context_counts, strict=True)
    ]
    return (
        context_lengths,
        np.frexp(longest_context_count)[1],
        [np.full(len(longest_context_count), 1 / (stats.types + 1)), *mle_probs],
    )


def _apply_per_block(
    blocks_df: DataFrame, counts_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return (
        blocks_df.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


def _held_out_counts(
    blocks_df: DataFrame, counts_df: DataFrame, order: int, kept_stats: CorpusStats
) -> DataFrame:
    """Count deleted-split tokens by bucket and by kept-split probabilities ``p0``, ``p1``, etc."""
    prob_cols = [f"p{n}" for n in range(order + 1)]

    def build_events(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        counts = token_counts(block, block_counts, order, without_deleted=True)
        context_lengths, levels, probs = _estimate_token_probabilities(
            block, counts, kept_stats
        )
        return pa.table(
            [context_lengths, levels, *probs], names=["length", "level", *prob_cols]
        )

    schema = ", ".join(
        ["length int", "level int", *(f"{name} double" for name in prob_cols)]
    )
    deleted_split_df = blocks_df.filter(F.col("role") == int(DocumentRole.DELETED))
    events_df = _apply_per_block(
        deleted_split_df, counts_df.filter(F.size("deleted") > 0), build_events, schema
    )
    return events_df.groupBy(*events_df.columns).count()


def fit_mixture_weights(events_df: DataFrame, order: int) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, aggregating by bucket once per iteration.

    Orders with an unseen context get zero weight. A pseudocount of one, split evenly, keeps the
    other weights positive. Buckets with no held-out tokens use the nearest count level's weights.
    """
    valid_orders = np.arange(order + 1) <= np.arange(order)[:, None, None] + 1
    prior = np.repeat(
        valid_orders / valid_orders.sum(axis=2, keepdims=True), _COUNT_LEVELS, axis=1
    )
    weights, log_likelihood = prior, -np.inf
    terms = [F.col("weights")[n] * F.col(f"p{n}") for n in range(order + 1)]
    mixture, count = sum(terms), F.col("count")
    agg_exprs = [
        F.sum(count * F.log(mixture)),
        *(F.sum(count * term / mixture) for term in terms),
    ]
    for _ in range(_MAX_ITERATIONS):
        rows = [
            (*bucket, weights[bucket].tolist())
            for bucket in np.ndindex(order, _COUNT_LEVELS)
        ]
        weights_df = create_local_dataframe(
            events_df.sparkSession, rows, "length int, level int, weights array<double>"
        )
        weighted_df = events_df.join(F.broadcast(weights_df), ["length", "level"])
        expected_counts = np.zeros_like(prior)
        prev_log_likelihood = log_likelihood
        log_likelihood = 0.0
        bucket_stats_df = weighted_df.groupBy("length", "level").agg(*agg_exprs)
        for (
            length,
            level,
            bucket_log_likelihood,
            *bucket_counts,
        ) in bucket_stats_df.collect():
            expected_counts[length, level] = bucket_counts
            log_likelihood += bucket_log_likelihood
        weights = (expected_counts + prior) / (expected_counts + prior).sum(
            axis=2, keepdims=True
        )
        if (
            log_likelihood - prev_log_likelihood
            <= _CONVERGENCE_TOLERANCE * expected_counts.sum()
        ):
            break

    for length in range(order):
        if len(observed_levels := np.flatnonzero(expected_counts[length].any(axis=1))):
            nearest = np.abs(
                np.arange(_COUNT_LEVELS)[:, None] - observed_levels
            ).argmin(axis=1)
            weights[length] = weights[length, observed_levels[nearest]]
    # An empty context at level 0 means there are no training tokens, so fall back to uniform.
    weights[0, 0] = np.arange(order + 1) == 0
    return weights


def _score_blocks(
    blocks_df: DataFrame, counts_df: DataFrame, stats: CorpusStats, weights: np.ndarray
) -> DataFrame:
    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        counts = token_counts(block, block_counts, len(weights), without_deleted=False)
        context_lengths, levels, probs = _estimate_token_probabilities(
            block, counts, stats
        )
        mixture = sum(
            weights[context_lengths, levels, n] * p for n, p in enumerate(probs)
        )
        add_one_probs = (counts[0] + 1) / (stats.tokens + stats.types + 1)
        doc_offsets = document_start_offsets(block)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "held_out": np.full(
                    len(doc_offsets), block["role"][0].as_py() == DocumentRole.UNSEEN
                ),
                "n_tokens": block["lengths"][0].values,
                "n_known": np.add.reduceat(counts[0] > 0, doc_offsets, dtype=np.int64),
                "train_tokens": np.full(len(doc_offsets), stats.tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), doc_offsets),
                "score": np.add.reduceat(np.log10(mixture), doc_offsets),
            }
        )

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double"""
    return _apply_per_block(blocks_df, counts_df, score_block, schema)
