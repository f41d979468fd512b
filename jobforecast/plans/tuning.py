"""Queries that select feature sets and ridge penalties by cross-validation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.models import presets, tuning
from jobforecast.models.metrics import TUNING_METRICS
from jobforecast.models.moments import compute_moments
from jobforecast.models.tuning import SPEND_GRID, LinearGrid
from jobforecast.operators.categories import INDEX_NAMES
from jobforecast.operators.cleaning import PAID_LABEL, SPEND_LABEL
from jobforecast.operators.events import JOB_KEY
from jobforecast.operators.features import get_distinct_features, prepare_model_input
from jobforecast.operators.splits import filter_test_rows, filter_train_rows
from jobforecast.sources.folders import new_folder_path
from jobforecast.sources.tables import load_table, create_local_dataframe
from jobforecast.workflows import forecasts, searches


def compare_feature_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare four feature sets by cross-validated RMSE; refit the best on all rows and save it."""
    history_df = load_table(spark, data_dir, "paid_history")
    output_dir = output or new_folder_path(spark, "compare_feature_sets")
    scores_df = searches.search_linear(history_df, output_dir, PAID_LABEL)
    return scores_df.select("feature_set", "mean_rmse", "is_best")


def select_best_model(
    spark: SparkSession, data_dir: str, output: str | None = None, metric: str = "r2"
) -> DataFrame:
    """Select the best feature set and penalty by cross-validated ``metric``, then refit and save."""
    history_df = load_table(spark, data_dir, "paid_history")
    output_dir = output or new_folder_path(spark, "select_best_model")
    grid = LinearGrid(penalties=presets.LINEAR_PENALTIES, metric=metric)
    scores_df = searches.search_linear(history_df, output_dir, PAID_LABEL, grid)
    return scores_df.filter("is_best").select("feature_set", "penalty", "mean_r2")


def _prepare_spend_model_input(
    spark: SparkSession, data_dir: str, rank_on_training: bool = False
) -> DataFrame:
    history_df = load_table(spark, data_dir, "spend_history")
    features = get_distinct_features(presets.SPEND_FEATURE_SETS)
    return prepare_model_input(history_df, SPEND_LABEL, features, rank_on_training)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default spend model's validation error per fold, to assess its stability."""
    input_df = _prepare_spend_model_input(spark, data_dir)
    features = presets.DEFAULT_SPEND_FEATURES
    return tuning.cross_validate(
        input_df, SPEND_LABEL.name, features, presets.SPEND_FOLDS
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated RMSE for each combination of spend feature set and ridge penalty."""
    candidates = SPEND_GRID.search(
        _prepare_spend_model_input(spark, data_dir), SPEND_LABEL.name
    )
    scores = [(c.feature_set, c.penalty, c.scores["rmse"]) for c in candidates]
    return create_local_dataframe(
        spark, scores, "feature_set int, penalty double, mean_rmse double"
    )


def tuned_linear_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rounded test predictions from the best spend model, refit on all rows."""
    history_df = load_table(spark, data_dir, "spend_history")
    output_dir = output or new_folder_path(spark, "tuned_linear_forecast")
    return forecasts.tuned_linear_forecast(history_df, output_dir).predictions


def explain_spend_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the tuned spend model's test predictions with per-feature contributions.

    Contributions are relative to a baseline equal to the mean label.
    """
    forecast = forecasts.tuned_linear_forecast(
        load_table(spark, data_dir, "spend_history"),
        output or new_folder_path(spark, "explain_spend_predictions"),
        max_rmse=presets.MAX_RMSE,
        explain=True,
    )
    renamed_df = forecast.predictions.withColumnsRenamed(
        INDEX_NAMES | {"from_state": "from_location"}
    )
    features = ["spend", "visitsorganic", "indexed_location", "indexed_city"]
    contributions = [
        "baseline",
        "from_spend",
        "from_visitsorganic",
        "from_location",
        "from_city",
    ]
    return renamed_df.select(
        *JOB_KEY, SPEND_LABEL.name, *features, *contributions, "prediction"
    )


def tuned_paid_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    metrics: Sequence[str] = TUNING_METRICS,
) -> DataFrame:
    """Return test predictions for each metric's best feature set, selected on the training split."""
    history_df = load_table(spark, data_dir, "paid_history")
    output_dir = output or new_folder_path(spark, "tuned_paid_forecast")
    forecasts_by_metric = forecasts.run_linear_forecast_per_metric(
        history_df, output_dir, metrics
    )
    prediction_dfs = (
        forecast.predictions.withColumn("metric", F.lit(metric)).withColumnsRenamed(
            INDEX_NAMES
        )
        for metric, forecast in forecasts_by_metric.items()
    )
    features = ["cpa", "visits", "age", "indexed_location", "indexed_city"]
    return reduce(DataFrame.union, prediction_dfs).select(
        "metric",
        "feature_set",
        "cv_score",
        *JOB_KEY,
        PAID_LABEL.name,
        *features,
        "prediction"
    )


def tuned_linear_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best spend model and report its holdout error.

    To avoid leakage, test rows are excluded from category ranking, model selection and fitting.
    """
    input_df = _prepare_spend_model_input(spark, data_dir, rank_on_training=True)
    best = SPEND_GRID.best(
        SPEND_GRID.search(filter_train_rows(input_df), SPEND_LABEL.name)
    )
    test_moments = compute_moments(
        filter_test_rows(input_df), [*best.model.coefficients, SPEND_LABEL.name]
    )
    return create_local_dataframe(
        spark,
        [
            (
                best.feature_set,
                best.penalty,
                best.scores["rmse"],
                best.model.rmse(test_moments),
            )
        ],
        "feature_set int, penalty double, cv_rmse double, test_rmse double",
    )
