"""Queries that train, tune and compare random forests for forecasting paid applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.functions.numbers import round_to_count
from jobforecast.models.forest import ForestSettings, fit_forest
from jobforecast.models.linear import LinearModel
from jobforecast.models.metrics import with_group_metrics
from jobforecast.models.moments import compute_moments
from jobforecast.models.presets import (
    FOREST_FEATURE_SETS,
    FOREST_SIZES,
    MAX_RMSE,
    PRICE_AND_TRAFFIC,
)
from jobforecast.models.tuning import ForestGrid
from jobforecast.operators.cleaning import PAID_COUNT_LABEL
from jobforecast.operators.events import JOB_KEY
from jobforecast.operators.features import ParsedHistory, get_distinct_features
from jobforecast.operators.ordering import top_n_rows
from jobforecast.operators.splits import filter_test_rows, filter_train_rows
from jobforecast.sources.folders import new_folder_path, publishing
from jobforecast.sources.tables import load_table, create_local_dataframe
from jobforecast.workflows import forecasts, searches

LABEL = PAID_COUNT_LABEL.name


def _load_ads_with_count_label(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PRICE_AND_TRAFFIC
) -> DataFrame:
    history = load_table(spark, data_dir, "paid_history")
    return ParsedHistory.of(history, PAID_COUNT_LABEL, features).rows


def forest_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each test ad's most probable count and save it with the quality check result."""
    history = load_table(spark, data_dir, "paid_history")
    output_dir = output or new_folder_path(spark, "forest_forecast")
    return forecasts.forest_forecast(history, output_dir).predictions


def preview_forest_predictions(
    spark: SparkSession, data_dir: str, limit: int = 800
) -> DataFrame:
    """Return the first ``limit`` test predictions with their labels, in deterministic order."""
    ads = _load_ads_with_count_label(spark, data_dir)
    forest = fit_forest(filter_train_rows(ads), LABEL, PRICE_AND_TRAFFIC)
    return forest.score(
        top_n_rows(filter_test_rows(ads), [*JOB_KEY, LABEL, *PRICE_AND_TRAFFIC], limit)
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the default forest, save it for scoring and return each tree's depth and node count."""
    with publishing(spark, output or new_folder_path(spark, "forest")) as staging_dir:
        forest = fit_forest(
            filter_train_rows(_load_ads_with_count_label(spark, data_dir)),
            LABEL,
            PRICE_AND_TRAFFIC,
        )
        forest.save(spark, f"{staging_dir}/model")
    tree_stats = [
        (i, tree.depth, tree.numNodes) for i, tree in enumerate(forest.model.trees)
    ]
    return create_local_dataframe(
        spark, tree_stats, "tree_no int, depth int, node_count int"
    )


def forest_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each test ad's expected count and 80% prediction interval from class probabilities."""
    ads = _load_ads_with_count_label(spark, data_dir)
    forest = fit_forest(filter_train_rows(ads), LABEL, PRICE_AND_TRAFFIC)
    return forest.score_ranges(filter_test_rows(ads)).select(
        *JOB_KEY, LABEL, "expected", "low", "high"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a forest trained on all candidate features."""
    features = get_distinct_features(FOREST_FEATURE_SETS)
    forest = fit_forest(
        _load_ads_with_count_label(spark, data_dir, features), LABEL, features
    )
    return create_local_dataframe(
        spark, forest.importances().items(), "feature string, importance double"
    )


def forest_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cross-validated RMSE by feature set and bin count; refit and save the best model."""
    history = load_table(spark, data_dir, "paid_history")
    scores = searches.search_forests(
        history, output or new_folder_path(spark, "forest_grid_search")
    )
    return scores.select("feature_set", "max_bins", "mean_rmse", "is_best")


def forest_size_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cross-validated RMSE for 18, 19 and 20 trees; refit and save the best model."""
    history = load_table(spark, data_dir, "paid_history")
    grid = ForestGrid({1: PRICE_AND_TRAFFIC}, [ForestSettings.max_bins], FOREST_SIZES)
    scores = searches.search_forests(
        history, output or new_folder_path(spark, "forest_size"), grid=grid
    )
    return scores.select("num_trees", "mean_rmse", "is_best")


def tuned_forest_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, metric: str = "mae"
) -> DataFrame:
    """Tune a forest on the training set, save the best model and return its test predictions."""
    forecast = forecasts.forest_forecast(
        load_table(spark, data_dir, "paid_history"),
        output or new_folder_path(spark, "tuned_forest_forecast"),
        max_rmse=MAX_RMSE,
        tune=ForestGrid(metric=metric),
    )
    cv_score = F.col("cv_score").alias(f"cv_{metric}")
    return forecast.predictions.select(
        *JOB_KEY, LABEL, "feature_set", "max_bins", cv_score, "prediction"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a mean baseline, the linear model and the random forest on the same test set."""
    ads = _load_ads_with_count_label(spark, data_dir)
    forest = fit_forest(filter_train_rows(ads), LABEL, PRICE_AND_TRAFFIC)
    train_moments = compute_moments(filter_train_rows(ads), [*PRICE_AND_TRAFFIC, LABEL])
    prediction_exprs = {
        "mean": LinearModel.solve(train_moments, LABEL, ()).value(),
        "linear": round_to_count(
            LinearModel.solve(train_moments, LABEL, PRICE_AND_TRAFFIC).value()
        ),
        "forest": F.col("prediction"),
    }
    scored_df = forest.score(filter_test_rows(ads)).withColumns(prediction_exprs)
    unpivoted_df = scored_df.unpivot(
        [LABEL], list(prediction_exprs), "model", "prediction"
    )
    models_df = create_local_dataframe(spark, zip(prediction_exprs), "model string")
    return with_group_metrics(models_df, unpivoted_df, LABEL).select(
        "model", F.col("row_count").alias("test_rows"), "rmse", "r2"
    )
