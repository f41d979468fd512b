"""Point-in-time forecasts that use only the data available at prediction time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.numbers import sum_or_zero
from jobforecast.functions.times import month_start
from jobforecast.models.linear import LinearModel, fit_least_squares
from jobforecast.models.metrics import regression_metrics
from jobforecast.models.moments import Moments, compute_moments_by_group
from jobforecast.models.presets import PRICE_AND_TRAFFIC
from jobforecast.operators.events import JOB_KEY, job_events, priced_jobs
from jobforecast.operators.lookups import Lookup, join_lookups
from jobforecast.operators.splits import filter_test_rows, filter_train_rows, with_split
from jobforecast.sources.folders import materialize
from jobforecast.sources.tables import create_local_dataframe


def monthly_backtest(events_df: DataFrame, min_training_jobs: int = 10) -> DataFrame:
    """Run an expanding-window backtest and return error metrics per month.

    Jobs that ended in each month are scored by a model trained on all jobs that ended earlier.
    The metrics are null if that fit has no unique solution.
    """
    columns = [*PRICE_AND_TRAFFIC, "applications"]
    ended_df = priced_jobs(events_df).filter(F.col("last_event").isNotNull())
    end_month = month_start(F.col("last_event")).alias("month_start")
    jobs_df = materialize(ended_df.select(end_month, *columns))

    model_rows = []
    train_moments = Moments.empty(columns)
    for month, month_moments in sorted(
        compute_moments_by_group(jobs_df, "month_start", columns).items()
    ):
        if train_moments.count >= min_training_jobs:
            model = LinearModel.solve(train_moments, "applications", PRICE_AND_TRAFFIC)
            intercept = model.intercept if model.unique else None
            model_rows.append(
                (
                    month,
                    train_moments.count,
                    intercept,
                    list(model.coefficients.values()),
                )
            )
        train_moments += month_moments
    # One row per calendar month, so this table is small enough to broadcast.
    models_df = create_local_dataframe(
        events_df.sparkSession,
        model_rows,
        "month_start date, train_jobs long, intercept double, slopes array<double>",
    )
    terms = (
        F.col("slopes")[i] * F.col(name) for i, name in enumerate(PRICE_AND_TRAFFIC)
    )
    scored_df = jobs_df.join(F.broadcast(models_df), "month_start").withColumn(
        "prediction", sum(terms, F.col("intercept"))
    )
    return regression_metrics(
        scored_df, "applications", "month_start", "train_jobs"
    ).select(
        "month_start",
        "train_jobs",
        F.col("row_count").alias("test_jobs"),
        "rmse",
        "mae",
    )


def _day_interval(days: int) -> Column:
    return F.make_dt_interval(days=F.lit(days))


def aggregate_first_weeks(events_df: DataFrame) -> DataFrame:
    """Aggregate each job's activity in its first 7 days and applications in its first 28 days.

    Jobs that started less than 28 days before the latest event are excluded.
    """
    timestamped_df = job_events(events_df).filter(F.col("timestamp").isNotNull())
    time_ranges_df = timestamped_df.groupBy(*JOB_KEY).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end")
    )
    time_range_lookup = Lookup.of(time_ranges_df, JOB_KEY)
    max_timestamp = time_range_lookup.table.agg(F.max("end")).scalar()
    elapsed = F.col("timestamp") - F.col("start")

    def sum_over_days(column: str, first_day: int, last_day: int) -> Column:
        in_window = (elapsed >= _day_interval(first_day - 1)) & (
            elapsed < _day_interval(last_day)
        )
        return sum_or_zero(F.when(in_window, F.col(column)))

    return (
        join_lookups(timestamped_df, time_range_lookup, how="inner")
        .filter(
            (elapsed < _day_interval(28))
            & (F.col("start") <= max_timestamp - _day_interval(28))
        )
        .groupBy(*JOB_KEY)
        .agg(
            F.count_if(elapsed < _day_interval(7)).alias("events_7d"),
            sum_over_days("visitspaid", 1, 7).alias("visits_7d"),
            sum_over_days("visitspaid", 5, 7).alias("visits_days_5_to_7"),
            sum_over_days("applicationspaid", 1, 7).alias("applications_7d"),
            sum_over_days("applicationspaid", 1, 28).alias("applications_28d"),
        )
    )


def first_week_forecast(events_df: DataFrame) -> DataFrame:
    """Predict each test job's 28-day applications using only its first week of activity.

    A job's error grows with its traffic, so this uses weighted least squares: every term is
    divided by the square root of the job's first-week event count. Without weighting, a single
    high-traffic job would dominate the coefficients.
    """
    jobs_df = with_split(materialize(aggregate_first_weeks(events_df))).withColumn(
        "constant", F.lit(1)
    )
    features = [
        "constant",
        "events_7d",
        "visits_7d",
        "visits_days_5_to_7",
        "applications_7d",
    ]
    scale = F.sqrt("events_7d")
    scaled_df = jobs_df.withColumns(
        {
            f"scaled_{name}": F.col(name) / scale
            for name in (*features, "applications_28d")
        }
    )
    model = fit_least_squares(
        filter_train_rows(scaled_df),
        "scaled_applications_28d",
        [f"scaled_{name}" for name in features],
    )
    prediction = F.coalesce(model.value() * scale, F.col("applications_7d"))
    return filter_test_rows(scaled_df).select(
        *JOB_KEY,
        "applications_7d",
        "applications_28d",
        F.greatest(prediction, F.lit(0.0)).alias("prediction"),
    )
