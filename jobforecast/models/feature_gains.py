"""Experiments that check whether extra features improve the linear forecast on the test set."""

import math
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.text import tokenize
from jobforecast.models.linear import LinearModel
from jobforecast.models.metrics import regression_metrics
from jobforecast.models.moments import compute_moments_by_group, compute_moments
from jobforecast.operators.features import assemble_features
from jobforecast.operators.splits import (
    TEST,
    TRAIN,
    filter_test_rows,
    filter_train_rows,
)
from jobforecast.operators.tokens import Vocabulary
from jobforecast.sources.folders import materialize
from jobforecast.sources.tables import create_local_dataframe

# The number of standard errors a mean must exceed to be statistically significant.
CRITICAL_Z_SCORE = 1.96


def paired_gain(
    df: DataFrame, label: str, features: Sequence[str], added: Sequence[str]
) -> DataFrame:
    """Compute the mean reduction in squared test error from the ``added`` features.

    Returns one row, including the standard error. Both models are evaluated on the same rows, so
    their shared noise cancels out.
    """
    train_moments = compute_moments(filter_train_rows(df), [*features, *added, label])
    base_sq_error, extended_sq_error = (
        (LinearModel.solve(train_moments, label, feature_cols).value() - F.col(label))
        ** 2
        for feature_cols in (features, [*features, *added])
    )
    mean_gain = F.avg("gain")
    std_error = F.try_divide(F.stddev_samp("gain"), F.sqrt(F.count("*")))
    return (
        filter_test_rows(df)
        .select((base_sq_error - extended_sq_error).alias("gain"))
        .agg(
            F.count("*").alias("test_rows"),
            mean_gain.alias("mean_gain"),
            std_error.alias("std_error"),
            F.coalesce(mean_gain > CRITICAL_Z_SCORE * std_error, F.lit(False)).alias(
                "significant"
            ),
        )
    )


def source_token_gain(
    df: DataFrame, label: str, features: Sequence[str], penalty: float
) -> DataFrame:
    """Compare ridge test RMSE with and without a count feature per source seen in training.

    The extended model is fitted with MLlib, which handles sparse vectors of any length.
    """
    tokens = F.array_remove(tokenize(F.col("source"), "list"), "").alias("tokens")
    tokenized_df = materialize(df.select("side", label, *features, tokens))
    split_moments = compute_moments_by_group(tokenized_df, "side", [*features, label])
    base_rmse = LinearModel.solve(split_moments[TRAIN], label, features, penalty).rmse(
        split_moments[TEST]
    )

    vocabulary = Vocabulary.fit(filter_train_rows(tokenized_df), "tokens")
    extended_rmse = base_rmse
    if vocabulary.size and not math.isnan(base_rmse):
        token_counts_df = vocabulary.vectorize(tokenized_df, "tokens", "token_counts")
        assembled_df = assemble_features(
            token_counts_df, [*features, "token_counts"], "features"
        )
        ridge = LinearRegression(
            labelCol=label, regParam=penalty, tol=1e-12, maxIter=500
        )
        scored_df = ridge.fit(filter_train_rows(assembled_df)).transform(
            filter_test_rows(assembled_df)
        )
        extended_rmse = regression_metrics(scored_df, label).first().rmse
    return create_local_dataframe(
        df.sparkSession,
        [
            ("base", len(features), base_rmse),
            ("with_sources", len(features) + vocabulary.size, extended_rmse),
        ],
        "model string, feature_count int, test_rmse double",
    )
