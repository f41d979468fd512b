"""Regression metrics as aggregate expressions, computed in a single pass for any grouping."""

import math
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.numbers import sum_or_zero, has_multiple_values

TUNING_METRICS = ("rmse", "mae", "r2")


def regression_metrics(
    scored_df: DataFrame, label: str, *group_cols: str, copies: str | None = None
) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``mse``, ``mae``, ``r2`` and ``bias`` per group.

    R-squared is ``1 - MSE / label variance``. It may be negative, and is null for a constant label.
    Bias is the mean of ``prediction - label``. ``copies`` names an optional frequency weight
    column: the number of identical rows that each row represents.
    """
    row_count = sum_or_zero(F.col(copies)) if copies else F.count("*")

    def mean(value: Column) -> Column:
        return (
            F.try_divide(F.sum(value * F.col(copies)), row_count)
            if copies
            else F.avg(value)
        )

    variance = F.var_pop(label)
    if copies:
        # Use covariances because a difference of mean squares loses precision for large labels.
        value = F.col(label).cast("double")
        weight = F.col(copies)
        scaled_variance = F.covar_pop(weight * value, value) - mean(
            value
        ) * F.covar_pop(weight, value)
        variance = F.try_divide(scaled_variance, F.avg(weight))
    error = F.col("prediction") - F.col(label)
    mse = mean(error * error)
    return scored_df.groupBy(*group_cols).agg(
        row_count.alias("row_count"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        mean(F.abs(error)).alias("mae"),
        F.when(has_multiple_values(label), 1 - F.try_divide(mse, variance)).alias("r2"),
        mean(error).alias("bias"),
    )


def with_group_metrics(
    groups_df: DataFrame, scored_df: DataFrame, label: str
) -> DataFrame:
    """Left join regression metrics onto ``groups_df``, keeping groups with no scored rows."""
    join_keys = [name for name in groups_df.columns if name in scored_df.columns]
    metrics_df = regression_metrics(scored_df, label, *join_keys)
    return groups_df.join(metrics_df, join_keys, "left").fillna(0, "row_count")


def select_best(
    metric: str, scores: Mapping[Hashable, Mapping[str, float]]
) -> Hashable:
    """Return the first key with the highest R-squared or lowest error. NaN scores rank last."""

    def loss(key: Hashable) -> float:
        value = scores[key][metric]
        return math.inf if math.isnan(value) else -value if metric == "r2" else value

    return min(scores, key=loss)


def meets_threshold(metric: str, threshold: float) -> Column:
    """Check for ``r2 > threshold``, or ``< threshold`` for error metrics. Null and NaN fail."""
    value = F.col(metric)
    passes_threshold = value > threshold if metric == "r2" else value < threshold
    return value.isNotNull() & ~F.isnan(value) & passes_threshold


def evaluate_quality_gate(
    scored_df: DataFrame, label: str, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return one pass/fail row per metric in ``thresholds``. Failed checks do not raise."""
    checks = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("metric_value"),
            F.lit(float(threshold)).alias("bound"),
            meets_threshold(metric, threshold).alias("passed"),
        )
        for metric, threshold in thresholds.items()
    )
    return regression_metrics(scored_df, label).select(F.inline(F.array(*checks)))
