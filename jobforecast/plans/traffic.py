"""Queries that report on the traffic and cost of current ads."""

from pyspark.sql import DataFrame, SparkSession

from jobforecast.operators import estimates, traffic
from jobforecast.operators.events import JOB_KEY, has_job_key
from jobforecast.operators.lookups import find_frequent_keys
from jobforecast.sources.tables import load_events_and_records, load_table


def attribute_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logged cost attributed to paid applications, per client and pricing channel."""
    return traffic.compute_cost_attribution(load_table(spark, data_dir, "ad_events"))


def source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic sources by reach, conversion rate and cost per application."""
    return traffic.compute_source_performance(load_table(spark, data_dir, "ad_events"))


def client_cpa_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cost, applications and trailing seven-day CPA per client."""
    return traffic.compute_client_cpa_trend(load_table(spark, data_dir, "ad_events"))


def job_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of each job's cumulative features."""
    return traffic.build_job_month_end_snapshots(
        load_table(spark, data_dir, "ad_events")
    )


def applications_by_ad_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, applications and CPA by ad age in weeks."""
    return traffic.applications_by_ad_age(*load_events_and_records(spark, data_dir))


def market_cpa_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and median CPA by occupation group and state, with subtotals."""
    return traffic.market_cpa_benchmarks(*load_events_and_records(spark, data_dir))


def approx_jobs_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct job count per source, by month and overall."""
    return estimates.estimate_jobs_per_source(load_table(spark, data_dir, "ad_events"))


def approx_cpa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate CPA quantiles per source."""
    return estimates.estimate_cpa_quantiles(load_table(spark, data_dir, "ad_events"))


def approx_hot_jobs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find hot job keys, whose share of events is large enough to skew totals and model fits.

    Counts are partially aggregated before the shuffle, so exact counting is cheap enough here.
    """
    events_df = load_table(spark, data_dir, "ad_events").filter(has_job_key())
    return find_frequent_keys(events_df, JOB_KEY, min_share).withColumnRenamed(
        "row_count", "event_estimate"
    )
