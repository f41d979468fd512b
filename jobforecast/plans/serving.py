"""Queries that score current and new ads and monitor feature drift to inform retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.models.presets import LINEAR_FEATURE_SETS, PRICE_AND_TRAFFIC
from jobforecast.models.prices import PriceModel
from jobforecast.operators import drift
from jobforecast.operators.categories import CATEGORIES
from jobforecast.operators.cleaning import PAID_MEASURES, drop_incomplete_rows
from jobforecast.operators.extraction import JOB_CODE_KEY, paid_training_table
from jobforecast.operators.splits import filter_test_rows, filter_train_rows, with_split
from jobforecast.plans import families, linear
from jobforecast.sources.folders import new_folder_path
from jobforecast.sources.tables import load_events_and_records, load_table
from jobforecast.workflows.current_jobs import score_rows
from jobforecast.workflows.forecasts import forest_forecast

# With the log link, a sentinel-filled feature pushes the predicted mean far beyond any real count.
MAX_POISSON_MEAN = 1e9


def score_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload four linear models, a Poisson GLM and a forest, then score current jobs."""
    output_dir = output or new_folder_path(spark, "score_stored_models")
    linear.fit_linear(spark, data_dir, f"{output_dir}/linear")
    families.fit_glm_family(spark, data_dir, f"{output_dir}/families")
    history = load_table(spark, data_dir, "paid_history")
    forest_forecast(
        history, f"{output_dir}/forest", features=(*PRICE_AND_TRAFFIC, "state")
    )

    model_paths = {
        f"linear_{n}": f"{output_dir}/linear/feature_set_{n}.json"
        for n in LINEAR_FEATURE_SETS
    }
    model_paths["poisson_mean"] = f"{output_dir}/families/poisson_log.json"
    model_paths["forest_class"] = f"{output_dir}/forest"
    jobs = paid_training_table(*load_events_and_records(spark, data_dir))
    scored_df = score_rows(jobs, model_paths, f"{output_dir}/scored_jobs")
    valid_poisson_mean = F.when(
        F.col("poisson_mean") <= MAX_POISSON_MEAN, F.col("poisson_mean")
    )
    result_df = scored_df.select(*JOB_CODE_KEY, "applications", *model_paths)
    return result_df.withColumn("poisson_mean", valid_poisson_mean)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training history and the current jobs."""
    history = load_table(spark, data_dir, "paid_history")
    jobs = paid_training_table(*load_events_and_records(spark, data_dir))
    return drift.feature_drift(history, jobs, PAID_MEASURES, CATEGORIES)


def new_ad_cpa_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test ad's actual CPA and an estimate based on its occupation and location."""
    history = load_table(spark, data_dir, "paid_history")
    ads = with_split(drop_incomplete_rows(history, ["cpa"]).filter(F.col("cpa") > 0))
    test_ads = filter_test_rows(ads).select(*JOB_CODE_KEY, "state", "city", "cpa")
    return PriceModel.fit(filter_train_rows(ads)).score(test_ads)
