"""Least-squares and ridge regression models.

Fits match MLlib's Gaussian ``GeneralizedLinearRegression`` with the same ``regParam``. They are
solved from :class:`Moments`, so many fits can share one pass over the data. Scoring is a plain
column expression, so it works in both batch and streaming queries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.functions.numbers import round_to_count, has_multiple_values
from jobforecast.models.moments import Moments, compute_moments
from jobforecast.operators.cleaning import MISSING_SENTINEL
from jobforecast.sources.folders import read_json, write_json
from jobforecast.sources.tables import require_columns

# Features are collinear if a linear combination retains less than this fraction of their variance.
COLLINEAR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one unstandardised coefficient per feature.

    With the ``log`` link, the linear predictor is the log of the prediction. ``unique`` is false if
    other coefficients would fit equally well. A model fitted on empty input, or on values whose
    squares overflow, has all-NaN parameters and predicts null, which fails every quality gate.
    ``fill`` replaces missing numeric features when a saved model scores raw rows.
    """

    label: str
    intercept: float
    coefficients: Mapping[str, float]
    unique: bool = True
    link: str = "identity"
    fill: float = MISSING_SENTINEL

    @classmethod
    def solve(
        cls, moments: Moments, label: str, features: Sequence[str], penalty: float = 0.0
    ) -> "LinearModel":
        """Minimise ``MSE + penalty / sd(label) * sum((coefficient * sd(feature))**2)``.

        Constant features get a zero coefficient, and collinear features share their effect.
        """
        stats = moments.select([*features, label])
        if not stats.count or not np.isfinite(stats.covariance).all():
            return cls(label, math.nan, dict.fromkeys(features, math.nan), unique=False)
        stddev = stats.spread[:-1]
        label_stddev = stats.spread[-1]
        active = np.flatnonzero(stddev)
        correlation = stats.covariance[np.ix_(active, active)] / np.outer(
            stddev[active], stddev[active]
        )
        target = stats.covariance[active, -1] / stddev[active]
        ridge = penalty / label_stddev if label_stddev else 0.0
        standardised, _, rank, _ = np.linalg.lstsq(
            correlation + ridge * np.eye(len(active)), target, rcond=COLLINEAR_TOLERANCE
        )
        slopes = np.zeros(len(features))
        slopes[active] = standardised / stddev[active]
        intercept = float(stats.mean[-1] - stats.mean[:-1] @ slopes)
        coefficients = dict(zip(features, slopes.tolist(), strict=True))
        return cls(label, intercept, coefficients, unique=int(rank) == len(features))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(spark, path, asdict(self))

    @property
    def features(self) -> list[str]:
        """The feature names, in input order."""
        return list(self.coefficients)

    def value(self) -> Column:
        """Return the unrounded prediction, which is null if any feature is null."""
        if math.isnan(self.intercept):
            return F.lit(None).cast("double")
        terms = (F.col(name) * slope for name, slope in self.coefficients.items())
        linear_predictor = sum(terms, F.lit(self.intercept))
        return F.exp(linear_predictor) if self.link == "log" else linear_predictor

    def score(self, df: DataFrame, rounded: bool = True) -> DataFrame:
        """Add a ``prediction`` column, rounded to a count by default."""
        require_columns(df, self.coefficients)
        prediction = self.value()
        return df.withColumn(
            "prediction", round_to_count(prediction) if rounded else prediction
        )

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error of the unrounded predictions from a dataset's moments."""
        if self.link != "identity":
            raise ValueError(
                "moments give the error of a model only under the identity link"
            )
        if not moments.count:
            return math.nan
        stats = moments.select([*self.coefficients, self.label])
        weights = np.array([*self.coefficients.values(), -1.0])
        bias = self.intercept + stats.mean @ weights
        return float(np.maximum(weights @ stats.covariance @ weights, 0.0) + bias**2)

    def rmse(self, moments: Moments) -> float:
        """Return the square root of :meth:`mse`."""
        return math.sqrt(self.mse(moments))

    def r2(self, moments: Moments) -> float:
        """One minus :meth:`mse` over the label's variance; NaN for a constant label."""
        label_stddev = float(moments.select([self.label]).spread[0])
        return 1 - self.mse(moments) / label_stddev**2 if label_stddev else math.nan


def fit_least_squares(
    df: DataFrame, label: str, features: Sequence[str], penalty: float = 0.0
) -> LinearModel:
    """Fit a model with an intercept in one pass. Input columns must be numeric and non-null."""
    return LinearModel.solve(
        compute_moments(df, [*features, label]), label, features, penalty
    )


def fit_per_group(
    df: DataFrame, group_col: str, label: str, features: tuple[str, str], min_rows: int
) -> DataFrame:
    """Fit a two-feature least-squares model per group, for any number of groups.

    The normal equations are solved as column expressions over each group's moments, so a group's
    rows never have to be shuffled to a single task. The model is null if it has no unique solution.
    """
    a, b = features
    var_a = F.var_pop(a)
    cov_ab = F.covar_pop(a, b)
    var_b = F.var_pop(b)
    cov_ay = F.covar_pop(a, label)
    cov_by = F.covar_pop(b, label)
    determinant = var_a * var_b - cov_ab * cov_ab
    is_unique = (
        has_multiple_values(a)
        & has_multiple_values(b)
        & (determinant > COLLINEAR_TOLERANCE * var_a * var_b)
    )
    slope_a = F.when(
        is_unique, F.try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    )
    slope_b = F.when(
        is_unique, F.try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    )
    mse = F.var_pop(label) - slope_a * cov_ay - slope_b * cov_by
    return (
        df.groupBy(group_col)
        .agg(
            F.count("*").alias("row_count"),
            (F.avg(label) - slope_a * F.avg(a) - slope_b * F.avg(b)).alias("intercept"),
            slope_a.alias(f"coef_{a}"),
            slope_b.alias(f"coef_{b}"),
            F.when(mse < 0, 0.0).otherwise(F.sqrt(mse)).alias("rmse"),
        )
        .filter(F.col("row_count") >= min_rows)
    )
