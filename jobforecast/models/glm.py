"""Fit many generalized linear models in shared passes over the data.

MLlib fits one GLM at a time, with one pass per iteration, and lets Poisson and gamma means go
negative under the identity link. A grid of hundreds of models would take thousands of passes.
Here each pass updates all models that are still converging: tasks accumulate the reweighted normal
equations for their rows, Spark aggregates them, and every model takes its next step. A step is
halved if it worsens the objective or produces an invalid mean.

Initialisation, updates and regularisation otherwise follow MLlib's ``GeneralizedLinearRegression``.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.models.glm_sums import (
    GlmSums,
    supports_label_sign,
    pack_design_blocks,
    sum_over_rows,
)
from jobforecast.models.linear import COLLINEAR_TOLERANCE, LinearModel
from jobforecast.models.metrics import TUNING_METRICS
from jobforecast.models.moments import Moments, compute_moments_by_group, merge_moments
from jobforecast.operators.layout import cached, choose_num_partitions
from jobforecast.operators.splits import fold
from jobforecast.sources.folders import materialize

logger = logging.getLogger(__name__)

# Variance power of each family: variance = mean ** power.
FAMILIES = {"gaussian": 0, "poisson": 1, "gamma": 2}
LINKS = ("identity", "log")

# Convergence tolerance for the next step, relative to the magnitude of the coefficients.
TOLERANCE = 1e-9
_DEVIANCE_NOISE = 1e-11
_ROW_MODELS_PER_TASK = 200_000


@dataclass(frozen=True)
class GlmSpec:
    """Specification of a model to fit on all rows, excluding the ``held_out`` fold if set."""

    features: tuple[str, ...]
    family: str
    link: str
    penalty: float = 0.0
    held_out: int = -1


@dataclass(frozen=True)
class GlmIteration:
    """A model with its training deviance and its metrics on the entire held-out fold."""

    model: LinearModel
    deviance: float
    held_out: Mapping[str, float]


@dataclass
class GlmFit:
    """Training history on ``row_count`` rows: the best model initially and after each iteration.

    ``left_out`` counts the training rows excluded because the family does not support their label.
    """

    spec: GlmSpec
    row_count: int
    left_out: int
    iterates: list[GlmIteration] = field(default_factory=list)
    converged: bool = False

    def after(self, iterations: int) -> GlmIteration:
        """Return the best result within ``iterations`` iterations; NaN if none was valid yet."""
        return self.iterates[: iterations + 1][-1]

    @property
    def final(self) -> GlmIteration:
        """The final result, which is also the best."""
        return self.iterates[-1]


class _GlmOptimizer:
    """Iterative optimizer for a single GLM. Coefficients apply to standardised features."""

    def __init__(
        self,
        spec: GlmSpec,
        label: str,
        group_moments: Mapping,
        feature_moments: Moments,
    ):
        def merge_groups(predicate: Callable[[bool, float], bool]) -> Moments:
            matching_moments = (
                m
                for (fold_id, sign), m in group_moments.items()
                if predicate(fold_id != spec.held_out, sign)
            )
            return merge_moments(
                matching_moments, [*feature_moments.columns, label, "_log_label"]
            )

        train_moments = merge_groups(
            lambda is_train, sign: is_train
            and supports_label_sign(FAMILIES[spec.family], sign)
        )
        held_out_moments = merge_groups(lambda is_train, _: not is_train)
        self.fit = GlmFit(
            spec,
            train_moments.count,
            feature_moments.count - held_out_moments.count - train_moments.count,
        )
        self._held_out_spread = (
            float(held_out_moments.select([label]).spread[0]) or math.nan
        )
        self._label = label
        self._centre = feature_moments.mean
        self._scale = _feature_scales(feature_moments)
        self._places = {
            name: feature_moments.columns.index(name) for name in spec.features
        }
        has_variance = train_moments.select(feature_moments.columns).spread > 0
        self._free = [
            0,
            *(1 + index for index in self._places.values() if has_variance[index]),
        ]

        transformed_label = label
        if spec.link == "log":
            transformed_label = "_log_label"
            train_moments = merge_groups(lambda is_train, sign: is_train and sign > 0)
        initial_model = LinearModel.solve(
            train_moments, transformed_label, spec.features, spec.penalty
        )
        self.trial = self._standardise(initial_model)
        # The intercept-only model has positive means, so step halving toward it always reaches a
        # valid model.
        self._best = self._standardise(
            LinearModel.solve(train_moments, transformed_label, ())
        )
        nan_metrics = dict.fromkeys(TUNING_METRICS, math.nan)
        self._result = GlmIteration(
            self._model(self.trial * math.nan), math.nan, nan_metrics
        )
        self._objective = math.inf
        self._ridge = np.zeros(len(self.trial))

    def advance(self, sums: GlmSums, newton: bool) -> None:
        """Use ``sums`` to accept or halve the trial step, and set the next trial coefficients."""
        objective = sums.deviance + self._ridge @ self.trial**2
        if math.isfinite(objective) and objective <= self._objective * (
            1 + _DEVIANCE_NOISE
        ):
            self._accept(sums, newton)
        else:
            self.trial = (self.trial + self._best) / 2
        self.fit.iterates.append(self._result)
        step_size = np.abs(self.trial - self._best).max()
        is_valid = math.isfinite(self._objective)
        self.fit.converged = is_valid and bool(
            step_size <= TOLERANCE * (1 + np.abs(self._best).max())
        )

    def _accept(self, sums: GlmSums, newton: bool) -> None:
        spec = self.fit.spec
        self._best = self.trial.copy()
        relative_rmse = sums.held_out_rmse / self._held_out_spread
        metrics = {
            "rmse": sums.held_out_rmse,
            "mae": sums.held_out_mae,
            "r2": 1 - relative_rmse * relative_rmse,
        }
        self._result = GlmIteration(self._model(self._best), sums.deviance, metrics)
        # MLlib penalises coefficients on the original feature scale, per unit of working weight.
        self._ridge[1:] = spec.penalty * sums.expected[0, 0] / self._scale**2
        self._objective = sums.deviance + self._ridge @ self._best**2
        if (spec.family, spec.link) == ("gaussian", "identity"):
            return
        free_idx = np.ix_(self._free, self._free)
        use_observed = newton and np.linalg.eigvalsh(sums.observed[free_idx])[0] > 0
        hessian = (sums.observed if use_observed else sums.expected) + np.diag(
            self._ridge
        )
        gradient = (sums.score - self._ridge * self._best)[self._free]
        self.trial[self._free] += np.linalg.lstsq(
            hessian[free_idx], gradient, COLLINEAR_TOLERANCE
        )[0]

    def _standardise(self, model: LinearModel) -> np.ndarray:
        slopes = np.zeros(len(self._scale))
        for name, slope in model.coefficients.items():
            slopes[self._places[name]] = slope
        return np.array(
            [model.intercept + slopes @ self._centre, *(slopes * self._scale)]
        )

    def _model(self, coefficients: np.ndarray) -> LinearModel:
        slopes = coefficients[1:] / self._scale
        slopes_by_feature = {
            name: float(slopes[index]) for name, index in self._places.items()
        }
        intercept = float(coefficients[0] - slopes @ self._centre)
        return LinearModel(
            self._label, intercept, slopes_by_feature, link=self.fit.spec.link
        )


def _feature_scales(moments: Moments) -> np.ndarray:
    return np.where(moments.spread > 0, moments.spread, 1.0)


def fit_glms(
    rows: DataFrame,
    label: str,
    specs: Sequence[GlmSpec],
    folds: int | None = None,
    max_iterations: int = 100,
    newton: bool = True,
) -> list[GlmFit]:
    """Fit all ``specs`` to numeric rows and return the fits in the same order.

    Each family trains only on the labels it supports, but is evaluated on every held-out row.
    Pass ``folds`` if any spec holds out a fold; the rows must then already be split. With
    ``newton``, steps use the observed information matrix where possible, which reaches the same
    optimum in about half the passes. Otherwise they use Fisher scoring, as in MLlib.
    """
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    fold_col = fold(folds) if folds else F.lit(0)
    input_df = materialize(rows.select(fold_col.alias("_fold"), label, *features))
    columns = [*features, label, "_log_label"]
    log_label_df = input_df.withColumn("_log_label", F.zeroifnull(F.log(label)))
    group_moments = compute_moments_by_group(
        log_label_df, F.struct("_fold", F.signum(label).cast("int")), columns
    )
    feature_moments = merge_moments(group_moments.values(), columns).select(features)

    optimizers = [
        _GlmOptimizer(spec, label, group_moments, feature_moments) for spec in specs
    ]
    standardised_cols = (
        ((F.col(name) - mean) / scale).alias(name)
        for name, mean, scale in zip(
            features,
            feature_moments.mean,
            _feature_scales(feature_moments),
            strict=True,
        )
    )
    design_df = input_df.select(
        "_fold", label, F.lit(1.0).alias("_one"), *standardised_cols
    )
    num_partitions = choose_num_partitions(
        rows.sparkSession, feature_moments.count, _ROW_MODELS_PER_TASK // len(specs)
    )
    with cached(pack_design_blocks(design_df.repartition(num_partitions))) as design_df:
        active = optimizers
        for _ in range(max_iterations + 1):
            for optimizer, sums in zip(
                active, _compute_glm_sums(design_df, active, newton), strict=True
            ):
                optimizer.advance(sums, newton)
            active = [
                opt
                for opt in active
                if not opt.fit.converged and np.isfinite(opt.trial).all()
            ]
            if not active:
                break
    return [opt.fit for opt in optimizers]


def cross_validate_glms(
    rows: DataFrame, label: str, specs: Sequence[GlmSpec], folds: int, **options
) -> dict[GlmSpec, list[GlmFit]]:
    """Return one fit per held-out fold for each spec. Passes ``options`` to :func:`fit_glms`."""
    fold_specs = [
        replace(spec, held_out=fold_id) for spec in specs for fold_id in range(folds)
    ]
    fits = fit_glms(rows, label, fold_specs, folds, **options)
    return {spec: fits[i * folds : (i + 1) * folds] for i, spec in enumerate(specs)}


def _compute_glm_sums(
    design_df: DataFrame, optimizers: Sequence[_GlmOptimizer], newton: bool
) -> list[GlmSums]:
    specs = [opt.fit.spec for opt in optimizers]
    kinds = [
        (FAMILIES[spec.family], spec.link == "log", spec.held_out) for spec in specs
    ]
    return sum_over_rows(
        design_df, kinds, np.array([opt.trial for opt in optimizers]), newton
    )


def warn_if_unconverged(fits: Sequence[GlmFit]) -> None:
    """Log a warning for each fit that did not converge."""
    for fit in fits:
        if not fit.converged:
            logger.warning(
                "%s did not converge in %d iterations", fit.spec, len(fit.iterates) - 1
            )
