"""Evaluation and error analysis queries for the linear forecast."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.functions import numbers
from jobforecast.models import diagnostics, metrics
from jobforecast.models.linear import fit_least_squares
from jobforecast.models.presets import LINEAR_MIN_R2, MAX_RMSE, PRICE_AND_TRAFFIC
from jobforecast.operators.cleaning import PAID_LABEL, drop_incomplete_rows
from jobforecast.operators.events import JOB_KEY
from jobforecast.operators.features import prepare_model_input
from jobforecast.operators.ordering import top_n_rows
from jobforecast.operators.splits import (
    TEST,
    TRAIN,
    filter_test_rows,
    filter_train_rows,
)
from jobforecast.sources.tables import load_table, create_local_dataframe

LABEL = PAID_LABEL.name


def _score_ads(spark: SparkSession, data_dir: str, rounded: bool) -> DataFrame:
    """Fit the model on the training split of the history and score both splits."""
    ads_df = prepare_model_input(
        load_table(spark, data_dir, "paid_history"), PAID_LABEL, PRICE_AND_TRAFFIC
    )
    return fit_least_squares(filter_train_rows(ads_df), LABEL, PRICE_AND_TRAFFIC).score(
        ads_df, rounded
    )


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_test_rows(_score_ads(spark, data_dir, rounded=True))


def _test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(_test_predictions(spark, data_dir), LABEL)


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled ad with its split and the linear model's unrounded prediction."""
    return _score_ads(spark, data_dir, rounded=False).select(
        *JOB_KEY, "side", LABEL, "prediction"
    )


def round_to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled ad's prediction, both ``raw`` and ``rounded`` to a count."""
    scored_df = score(spark, data_dir).withColumnRenamed("prediction", "raw")
    return scored_df.withColumn("rounded", numbers.round_to_count(F.col("raw")))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test RMSE, MSE, MAE and R-squared, before and after rounding."""
    prediction_forms = ["raw", "rounded"]
    scored_df = round_to_count(spark, data_dir).unpivot(
        ["side", LABEL], prediction_forms, "prediction_form", "prediction"
    )
    group_keys = product((TRAIN, TEST), prediction_forms)
    groups_df = create_local_dataframe(
        spark, group_keys, "side string, prediction_form string"
    )
    return metrics.with_group_metrics(groups_df, scored_df, LABEL).drop("bias")


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root mean squared error of the rounded test predictions."""
    return _test_metrics(spark, data_dir).select("rmse")


def metric_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean squared error of the rounded test predictions."""
    return _test_metrics(spark, data_dir).select("mse")


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute error of the rounded test predictions."""
    return _test_metrics(spark, data_dir).select("mae")


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the R-squared of the rounded test predictions."""
    return _test_metrics(spark, data_dir).select("r2")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the linear forecast's test R-squared and RMSE against the release thresholds."""
    thresholds = {"r2": LINEAR_MIN_R2, "rmse": MAX_RMSE}
    return metrics.evaluate_quality_gate(
        _test_predictions(spark, data_dir), LABEL, thresholds
    )


def preview_predictions(
    spark: SparkSession, data_dir: str, limit: int = 5000
) -> DataFrame:
    """Return the first ``limit`` test predictions with their labels, in a deterministic order."""
    order_by = [*JOB_KEY, LABEL, *PRICE_AND_TRAFFIC]
    return top_n_rows(_test_predictions(spark, data_dir), order_by, limit, "prediction")


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias and error for each client, state and occupation code."""
    segment_cols = ["clientid", "state", "onetcode"]
    return diagnostics.error_by_segment(
        _test_predictions(spark, data_dir), LABEL, segment_cols
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of actual applications per predicted count in the test split."""
    return diagnostics.calibration(_test_predictions(spark, data_dir), LABEL)


def bootstrap_r2_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% interval for test R-squared, to show if the quality gate passed by chance."""
    return diagnostics.bootstrap_r2(_test_predictions(spark, data_dir), LABEL)


def underperforming_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's ten ads furthest below the applications predicted by CPA and traffic."""
    ads_df = drop_incomplete_rows(
        load_table(spark, data_dir, "paid_history"), [LABEL, *PRICE_AND_TRAFFIC]
    )
    scored_df = fit_least_squares(ads_df, LABEL, PRICE_AND_TRAFFIC).score(ads_df)
    return diagnostics.underperforming_ads(scored_df, LABEL)
