"""Cross-validated grid search over feature sets and hyperparameters for linear and forest models.

For linear models, per-fold moments are computed in a single pass. Every candidate is then fitted
and scored from those moments, so a larger grid needs no additional passes over the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.models import presets
from jobforecast.models.forest import (
    CountForest,
    ForestCandidate,
    ForestSettings,
    training_set,
)
from jobforecast.models.linear import LinearModel
from jobforecast.models.metrics import TUNING_METRICS, select_best, with_group_metrics
from jobforecast.models.moments import Moments, compute_moments_by_group, merge_moments
from jobforecast.operators.features import FeatureSets, get_distinct_features
from jobforecast.operators.splits import fold
from jobforecast.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class LinearCandidate:
    """A feature set and penalty, with mean validation scores and the model refit on all rows."""

    feature_set: int
    penalty: float
    scores: Mapping[str, float]
    model: LinearModel


def _fold_moments(
    df: DataFrame, columns: Sequence[str], num_folds: int
) -> list[tuple[Moments, Moments]]:
    """Return the (training, validation) moments for each fold."""
    by_fold = compute_moments_by_group(df, fold(num_folds), columns)
    return [
        (
            merge_moments((by_fold[j] for j in range(num_folds) if j != i), columns),
            by_fold[i],
        )
        for i in range(num_folds)
    ]


@dataclass(frozen=True)
class LinearGrid:
    """Search grid of feature sets and ridge penalties, ranked by ``rmse``, ``mae`` or ``r2``."""

    feature_sets: FeatureSets = field(default_factory=presets.LINEAR_FEATURE_SETS.copy)
    penalties: Sequence[float] = (0.0,)
    folds: int = presets.LINEAR_FOLDS
    metric: str = "rmse"

    def search(self, df: DataFrame, label: str) -> list[LinearCandidate]:
        """Cross-validate each candidate and return them sorted by feature set and penalty.

        Scores use unrounded predictions. MAE requires a second pass, so it is only computed when
        it is the selected ``metric``.
        """
        columns = [*get_distinct_features(self.feature_sets), label]
        train_moments, val_moments = zip(
            *_fold_moments(df, columns, self.folds), strict=True
        )
        param_grid = sorted(product(self.feature_sets, self.penalties))

        def fit_model(moments: Moments, set_id: int, penalty: float) -> LinearModel:
            return LinearModel.solve(moments, label, self.feature_sets[set_id], penalty)

        fold_models = [
            [fit_model(m, *params) for m in train_moments] for params in param_grid
        ]
        scorers = {"rmse": LinearModel.rmse, "r2": LinearModel.r2}
        scores = [
            {
                name: fmean(map(scorer, models, val_moments))
                for name, scorer in scorers.items()
            }
            for models in fold_models
        ]
        if self.metric == "mae":
            errors = _mean_absolute_errors(df, label, fold_models, self.folds)
            scores = [
                score | {"mae": error}
                for score, error in zip(scores, errors, strict=True)
            ]
        return [
            LinearCandidate(
                *params, score, fit_model(merge_moments(val_moments, columns), *params)
            )
            for params, score in zip(param_grid, scores, strict=True)
        ]

    def best(self, candidates: Sequence[LinearCandidate]) -> LinearCandidate:
        """Return the best candidate, breaking ties by lowest feature set ID, then penalty."""
        return candidates[
            select_best(self.metric, {i: c.scores for i, c in enumerate(candidates)})
        ]

    def table(
        self, spark: SparkSession, candidates: Sequence[LinearCandidate]
    ) -> DataFrame:
        """Return the search results as a DataFrame. See :func:`build_score_table`."""
        scores = {(c.feature_set, c.penalty): c.scores for c in candidates}
        return build_score_table(
            spark, scores, "feature_set int, penalty double", self.metric
        )


SPEND_GRID = LinearGrid(
    presets.SPEND_FEATURE_SETS, presets.SPEND_PENALTIES, presets.SPEND_FOLDS
)


def _mean_absolute_errors(
    df: DataFrame,
    label: str,
    fold_models: Sequence[Sequence[LinearModel]],
    num_folds: int,
) -> list[float]:
    """Return each candidate's validation MAE averaged across folds, given one model per fold."""
    fold_col = F.col("fold")
    predictions = (
        F.coalesce(
            *(F.when(fold_col == i, model.value()) for i, model in enumerate(models))
        )
        for models in fold_models
    )
    errors = F.array(
        *(F.avg(F.abs(prediction - F.col(label))) for prediction in predictions)
    )
    mae_by_fold = dict(
        df.withColumn("fold", fold(num_folds)).groupBy("fold").agg(errors).collect()
    )
    mae_matrix = [
        mae_by_fold.get(i, [None] * len(fold_models)) for i in range(num_folds)
    ]
    return np.array(mae_matrix, float).mean(axis=0).tolist()


@dataclass(frozen=True)
class ForestSearchResult:
    """Scores keyed by (feature set, bins, trees), the best parameters and the refit forest."""

    scores: Mapping[tuple[int, int, int], Mapping[str, float]]
    best: tuple[int, int, int]
    forest: CountForest


@dataclass(frozen=True)
class ForestGrid:
    """Search grid of feature sets, bin counts and tree counts, ranked by ``metric``."""

    feature_sets: FeatureSets = field(default_factory=presets.FOREST_FEATURE_SETS.copy)
    bin_counts: Sequence[int] = presets.FOREST_BIN_COUNTS
    sizes: Sequence[int] = (ForestSettings.num_trees,)
    folds: int = presets.FOREST_FOLDS
    metric: str = "rmse"

    def search(
        self, df: DataFrame, label: str, settings: ForestSettings | None = None
    ) -> ForestSearchResult:
        """Cross-validate each candidate and refit the best, reusing one cached training set.

        ``settings`` supplies the hyperparameters not covered by the grid. Ties are broken by
        lowest feature set ID, then fewest bins, then fewest trees.
        """
        grid = {
            (set_id, max_bins, num_trees): ForestCandidate(
                tuple(self.feature_sets[set_id]),
                replace(
                    settings or ForestSettings(), num_trees=num_trees, max_bins=max_bins
                ),
            )
            for set_id, max_bins, num_trees in sorted(
                product(self.feature_sets, self.bin_counts, self.sizes)
            )
        }
        candidates = list(grid.values())
        with training_set(df, label, candidates, self.folds) as training:
            scores = dict(
                zip(grid, training.cross_validate(candidates, self.folds), strict=True)
            )
            best_params = select_best(self.metric, scores)
            return ForestSearchResult(
                scores, best_params, training.train(grid[best_params])
            )

    def table(self, spark: SparkSession, result: ForestSearchResult) -> DataFrame:
        """Return the search results as a DataFrame. See :func:`build_score_table`."""
        param_schema = "feature_set int, max_bins int, num_trees int"
        return build_score_table(spark, result.scores, param_schema, self.metric)


def build_score_table(
    spark: SparkSession,
    scores: Mapping[tuple, Mapping[str, float]],
    param_schema: str,
    metric: str,
) -> DataFrame:
    """Return one row per candidate with its parameters, mean scores and an ``is_best`` flag."""
    best = select_best(metric, scores)
    rows = [
        (*key, *map(score.get, TUNING_METRICS), key == best)
        for key, score in scores.items()
    ]
    metric_schema = ", ".join(f"mean_{name} double" for name in TUNING_METRICS)
    return create_local_dataframe(
        spark, rows, f"{param_schema}, {metric_schema}, is_best boolean"
    )


def cross_validate(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    num_folds: int,
    penalty: float = 0.0,
) -> DataFrame:
    """Return per-fold validation metrics for one linear model. MAE requires a second pass."""
    splits = _fold_moments(df, [*features, label], num_folds)
    fold_preds = (
        LinearModel.solve(train, label, features, penalty).value()
        for train, _ in splits
    )
    prediction = F.array(*fold_preds)[F.col("fold")]
    scored = df.withColumn("fold", fold(num_folds)).withColumn("prediction", prediction)
    train_sizes = enumerate(train.count for train, _ in splits)
    all_folds = create_local_dataframe(
        df.sparkSession, train_sizes, "fold int, train_rows long"
    )
    return with_group_metrics(all_folds, scored, label).select(
        "fold", "train_rows", F.col("row_count").alias("test_rows"), "rmse", "mae", "r2"
    )
