"""Queries that fit linear models and use them to forecast paid applications."""

from pyspark.sql import DataFrame, SparkSession

from jobforecast.models import feature_gains, over_time, presets
from jobforecast.models.linear import LinearModel, fit_least_squares, fit_per_group
from jobforecast.models.moments import compute_moments_by_group, compute_moments
from jobforecast.models.presets import PRICE_AND_TRAFFIC
from jobforecast.operators.categories import CategoryIndex
from jobforecast.operators.cleaning import PAID_LABEL, SPEND_LABEL, drop_incomplete_rows
from jobforecast.operators.features import get_distinct_features, prepare_model_input
from jobforecast.operators.splits import TEST, TRAIN, filter_train_rows, with_split
from jobforecast.sources.folders import new_folder_path, publishing
from jobforecast.sources.tables import (
    load_events_and_records,
    load_table,
    create_local_dataframe,
)
from jobforecast.workflows import current_jobs, forecasts

LABEL = PAID_LABEL.name


def _load_complete_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(
        load_table(spark, data_dir, "paid_history"), [LABEL, *PRICE_AND_TRAFFIC]
    )


def linear_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rounded least-squares test predictions and save them with the quality check result."""
    history = load_table(spark, data_dir, "paid_history")
    output_dir = output or new_folder_path(spark, "linear_forecast")
    return forecasts.linear_forecast(history, output_dir).predictions


def spend_linear_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rounded test predictions from the untuned spend model.

    The features are spend, organic visits, state and city.
    """
    history = load_table(spark, data_dir, "spend_history")
    output_dir = output or new_folder_path(spark, "spend_linear_forecast")
    features = presets.DEFAULT_SPEND_FEATURES
    return forecasts.linear_forecast(
        history, output_dir, SPEND_LABEL, features
    ).predictions


def fit_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a model per feature set, save models and category indexes, and return coefficients."""
    history = load_table(spark, data_dir, "paid_history")
    features = get_distinct_features(presets.LINEAR_FEATURE_SETS)
    coef_rows = []
    with publishing(
        spark, output or new_folder_path(spark, "linear_models")
    ) as staging_dir:
        ads = prepare_model_input(
            history, PAID_LABEL, features, dictionaries=f"{staging_dir}/categories"
        )
        train_moments = compute_moments(filter_train_rows(ads), [*features, LABEL])
        for set_id, feature_set in presets.LINEAR_FEATURE_SETS.items():
            model = LinearModel.solve(train_moments, LABEL, feature_set)
            model.save(spark, f"{staging_dir}/feature_set_{set_id}.json")
            coef_rows.append((set_id, "intercept", model.intercept))
            coef_rows.extend(
                (set_id, name, coef) for name, coef in model.coefficients.items()
            )
    return create_local_dataframe(
        spark, coef_rows, "feature_set int, term string, coefficient double"
    )


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge regularization path: coefficients and test RMSE for each penalty."""
    ads = prepare_model_input(
        load_table(spark, data_dir, "paid_history"), PAID_LABEL, PRICE_AND_TRAFFIC
    )
    moments_by_split = compute_moments_by_group(
        ads, "side", [*PRICE_AND_TRAFFIC, LABEL]
    )
    ridge_path = []
    for penalty in presets.LINEAR_PENALTIES:
        model = LinearModel.solve(
            moments_by_split[TRAIN], LABEL, PRICE_AND_TRAFFIC, penalty
        )
        test_rmse = model.rmse(moments_by_split[TEST])
        ridge_path.append(
            (penalty, model.intercept, *model.coefficients.values(), test_rmse)
        )
    return create_local_dataframe(
        spark,
        ridge_path,
        "penalty double, intercept double, coef_cpa double, coef_visits double, test_rmse double",
    )


def per_client_linear_models(
    spark: SparkSession, data_dir: str, min_rows: int = 10
) -> DataFrame:
    """Fit a separate regression of applications on CPA and visits for each client."""
    ads = _load_complete_ads(spark, data_dir).dropna(subset="clientid")
    return fit_per_group(ads, "clientid", LABEL, PRICE_AND_TRAFFIC, min_rows)


def location_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether adding the state feature significantly reduces the linear model's test error."""
    ads = with_split(_load_complete_ads(spark, data_dir))
    encoded_df = CategoryIndex.fit(ads, ["state"]).encode(ads)
    return feature_gains.paired_gain(
        encoded_df, LABEL, PRICE_AND_TRAFFIC, added=["state"]
    )


def source_token_model(
    spark: SparkSession, data_dir: str, penalty: float = 0.3
) -> DataFrame:
    """Evaluate whether ad source token features reduce a ridge model's test error."""
    ads = with_split(_load_complete_ads(spark, data_dir))
    return feature_gains.source_token_gain(ads, LABEL, PRICE_AND_TRAFFIC, penalty)


def events_to_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw events to rounded predictions for the test jobs."""
    output_dir = output or new_folder_path(spark, "events_to_forecast")
    return current_jobs.events_to_forecast(
        *load_events_and_records(spark, data_dir), output_dir
    ).predictions


def score_current_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on all historical ads, then predict applications for current jobs."""
    output_dir = output or new_folder_path(spark, "score_current_jobs")
    ads = PAID_LABEL.usable(
        load_table(spark, data_dir, "paid_history"), PRICE_AND_TRAFFIC
    )
    fit_least_squares(ads, LABEL, PRICE_AND_TRAFFIC).save(
        spark, f"{output_dir}/model.json"
    )
    events = load_table(spark, data_dir, "ad_events")
    return current_jobs.score_jobs(
        events, f"{output_dir}/model.json", f"{output_dir}/scored_jobs"
    )


def first_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test job's applications over four weeks using only its first week of data."""
    return over_time.first_week_forecast(load_table(spark, data_dir, "ad_events"))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast by month, training only on jobs that ended in earlier months."""
    return over_time.monthly_backtest(load_table(spark, data_dir, "ad_events"))
