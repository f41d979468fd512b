"""Queries that profile the training data and guide feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.models.forest import ForestSettings
from jobforecast.operators import estimates, profiling
from jobforecast.operators.categories import CATEGORIES
from jobforecast.operators.cleaning import (
    PAID_LABEL,
    PAID_MEASURES,
    SPEND_LABEL,
    SPEND_MEASURES,
    cast_numeric,
    clean_paid_history,
)
from jobforecast.sources.tables import load_table


def history_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid, null and malformed counts, and raw and imputed means, per numeric column."""

    def audit_table(table_name: str, *columns: str) -> DataFrame:
        audit_df = profiling.audit_columns(
            load_table(spark, data_dir, table_name), columns
        )
        return audit_df.select(F.lit(table_name).alias("table_name"), "*")

    paid_audit_df = audit_table("paid_history", PAID_LABEL.name, *PAID_MEASURES)
    return paid_audit_df.unionByName(
        audit_table("spend_history", SPEND_LABEL.name, *SPEND_MEASURES)
    )


def occupation_code_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detailed, broad and major levels of each occupation code in the job records."""
    return profiling.occupation_code_levels(load_table(spark, data_dir, "job_records"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and paid applications."""
    columns = [PAID_LABEL.name, *PAID_MEASURES]
    ads = cast_numeric(load_table(spark, data_dir, "paid_history"), columns)
    return profiling.compute_correlations(ads, columns)


def category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance in paid applications explained by each of state, city and occupation."""
    ads = clean_paid_history(load_table(spark, data_dir, "paid_history"))
    return profiling.compute_category_effects(ads, PAID_LABEL.name, CATEGORIES)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile bin edges for each numeric feature, using the forest's bin count."""
    ads = cast_numeric(load_table(spark, data_dir, "paid_history"), PAID_MEASURES)
    return estimates.estimate_bin_edges(ads, PAID_MEASURES, ForestSettings().max_bins)
