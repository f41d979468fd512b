"""Forecast applications for active jobs directly from raw events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from jobforecast.models.linear import LinearModel, fit_least_squares
from jobforecast.models.presets import LINEAR_MIN_R2, PRICE_AND_TRAFFIC
from jobforecast.models.stored import StoredModel
from jobforecast.operators.events import JOB_KEY, priced_jobs
from jobforecast.operators.splits import filter_test_rows, filter_train_rows, with_split
from jobforecast.sources.folders import materialize, publishing
from jobforecast.workflows.forecasts import Forecast, write_predictions

_JOB_COLUMNS = [*JOB_KEY, "visits", "applications", "cpa"]


def events_to_forecast(
    events: DataFrame, records: DataFrame, output: str, min_r2: float = LINEAR_MIN_R2
) -> Forecast:
    """Aggregate events per job in ``records``, fit on the training set and score the test set."""
    spark = events.sparkSession
    matched_jobs = priced_jobs(events).join(
        records.select(*JOB_KEY).distinct(), JOB_KEY
    )
    with publishing(spark, output) as staging_dir:
        jobs = with_split(materialize(matched_jobs.select(*_JOB_COLUMNS)))
        model = fit_least_squares(
            filter_train_rows(jobs), "applications", PRICE_AND_TRAFFIC
        )
        model.save(spark, f"{staging_dir}/model.json")
        scored = model.score(filter_test_rows(jobs).select(*_JOB_COLUMNS))
        write_predictions(staging_dir, scored, "applications", min_r2)
    return Forecast(spark, output)


def score_jobs(events: DataFrame, model_path: str, output: str) -> DataFrame:
    """Predict applications for each priced job with a saved model and write a new table."""
    spark = events.sparkSession
    scored = LinearModel.load(spark, model_path).score(
        priced_jobs(events).select(*_JOB_COLUMNS)
    )
    return _publish(scored, output)


def score_rows(df: DataFrame, model_paths: Mapping[str, str], output: str) -> DataFrame:
    """Score ``df`` with each saved model and write the result as a new table.

    ``model_paths`` maps each prediction column name to the path of its model.
    """
    for column, path in model_paths.items():
        df = StoredModel.load(df.sparkSession, path).score(df, column)
    return _publish(df, output)


def _publish(scored: DataFrame, output: str) -> DataFrame:
    with publishing(scored.sparkSession, output) as staging_dir:
        scored.write.parquet(staging_dir)
    return scored.sparkSession.read.schema(scored.schema).parquet(output)
