"""Queries that run a single extraction or preparation step, for tracing how a value is derived."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.functions import occupations, text, times
from jobforecast.models.presets import DEFAULT_SPEND_FEATURES, PRICE_AND_TRAFFIC
from jobforecast.operators import cleaning, events, extraction, features
from jobforecast.operators.categories import CATEGORIES
from jobforecast.operators.events import CPA_MEDIUM, JOB_KEY
from jobforecast.operators.extraction import JOB_CODE_KEY
from jobforecast.operators.splits import filter_train_rows, with_split
from jobforecast.sources.tables import load_events_and_records, load_table


def scan_table(
    spark: SparkSession, data_dir: str, name: str = "job_records"
) -> DataFrame:
    """Load an input table and validate it against its declared schema."""
    return load_table(spark, data_dir, name)


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost-per-application (CPA) events that have a job ID."""
    return events.filter_events(load_table(spark, data_dir, "ad_events"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job record's creation time in Unix epoch seconds."""
    created = times.epoch_seconds(F.col("datecreatedclient")).alias("created")
    return load_table(spark, data_dir, "job_records").select(*JOB_KEY, created)


def mean_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean creation time per job and occupation code, in Unix epoch seconds."""
    summary_df = extraction.summarise_records(
        load_table(spark, data_dir, "job_records")
    )
    return summary_df.select(*JOB_CODE_KEY, extraction.mean_created().alias("created"))


def distinct_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the sorted, distinct states in which each job is advertised."""
    records_df = load_table(spark, data_dir, "job_records")
    return records_df.groupBy(*JOB_KEY).agg(
        text.concat_distinct("state").alias("state")
    )


def _traffic(spark: SparkSession, data_dir: str, medium: str | None) -> DataFrame:
    return extraction.summarise_traffic(
        load_table(spark, data_dir, "ad_events"), medium
    )


def count_sources(
    spark: SparkSession, data_dir: str, medium: str | None = None
) -> DataFrame:
    """Count distinct sources per job, across all pricing channels by default."""
    return _traffic(spark, data_dir, medium).select(*JOB_KEY, "num_sources")


def job_totals(
    spark: SparkSession, data_dir: str, medium: str | None = None
) -> DataFrame:
    """Sum paid visits and applications per job, across all pricing channels by default.

    A total is null if all of its input values are null.
    """
    return _traffic(spark, data_dir, medium).select(*JOB_KEY, "visits", "applications")


def cost_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's cost per application from CPA events; null if it has no applications."""
    cpa = events.cost_per_application().alias("cpa")
    return _traffic(spark, data_dir, CPA_MEDIUM).select(*JOB_KEY, cpa)


def filter_valid_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs whose cost per application is a non-zero number."""
    return cost_per_application(spark, data_dir).filter(extraction.has_valid_cpa())


def _load_matched_jobs(
    spark: SparkSession, data_dir: str, medium: str | None
) -> DataFrame:
    events_df, records_df = load_events_and_records(spark, data_dir)
    traffic_df = extraction.summarise_traffic(events_df, medium)
    return extraction.join_summaries(
        traffic_df, extraction.summarise_records(records_df)
    )


def join_events_jobs(
    spark: SparkSession, data_dir: str, medium: str | None = None
) -> DataFrame:
    """Return the count and totals of matching events for each recorded job and occupation code.

    Includes all pricing channels unless ``medium`` is set. See ``enrich_events`` for
    event-level rows.
    """
    return _load_matched_jobs(spark, data_dir, medium).select(
        *JOB_CODE_KEY, "event_count", "visits", "applications"
    )


def job_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days from mean creation time to the job's latest CPA event, per job and code."""
    return _load_matched_jobs(spark, data_dir, CPA_MEDIUM).select(*JOB_CODE_KEY, "age")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the spend history measures and rename them to match the paid history schema."""
    measures_df = load_table(spark, data_dir, "spend_history").select(
        *JOB_KEY, cleaning.SPEND_LABEL.name, *cleaning.SPEND_MEASURES
    )
    return measures_df.withColumnsRenamed(cleaning.SPEND_TO_PAID_NAMES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the categorical columns from the spend history."""
    return load_table(spark, data_dir, "spend_history").drop(*CATEGORIES)


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the paid history measures to numbers; unparseable values become null."""
    history_df = load_table(spark, data_dir, "paid_history").select(
        *JOB_KEY, *cleaning.PAID_MEASURES
    )
    return cleaning.cast_numeric(history_df, cleaning.PAID_MEASURES)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing paid history measures with the sentinel value."""
    return cleaning.fill_missing(cast_numeric(spark, data_dir), cleaning.PAID_MEASURES)


def _load_job_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "paid_history").select(*JOB_CODE_KEY)


def onet_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the detailed O*NET occupation code for each historical ad."""
    detailed_code = occupations.onet_detailed(F.col("onetcode"))
    return _load_job_codes(spark, data_dir).withColumn("detailed", detailed_code)


def onet_broad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the broad O*NET occupation code for each historical ad."""
    return _load_job_codes(spark, data_dir).withColumn(
        "broad", occupations.onet_broad(F.col("onetcode"))
    )


def onet_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the major O*NET occupation group for each historical ad."""
    return _load_job_codes(spark, data_dir).withColumn(
        "major", occupations.onet_major(F.col("onetcode"))
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of label classes: one per application count from zero to the maximum."""
    label = cleaning.PAID_COUNT_LABEL
    ads_df = label.usable(load_table(spark, data_dir, "paid_history"))
    return features.label_cardinality(ads_df, label.name)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled ad's price and traffic vector and explode it to one row per element."""
    ads_df = cleaning.clean_paid_history(load_table(spark, data_dir, "paid_history"))
    vectors_df = features.assemble_features(ads_df, PRICE_AND_TRAFFIC, "features")
    return vectors_df.select(
        *JOB_KEY, F.posexplode(vector_to_array("features")).alias("place", "value")
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the spend model's features for both splits, fitting on the training split only."""
    history_df = with_split(load_table(spark, data_dir, "spend_history"))
    ads_df = cleaning.SPEND_LABEL.usable(history_df, cleaning.SPEND_MEASURES)
    encoder = features.FeatureEncoder.fit(
        filter_train_rows(ads_df), {1: DEFAULT_SPEND_FEATURES}
    )
    feature_array = vector_to_array("features_1")
    feature_cols = (
        feature_array[i].alias(name) for i, name in enumerate(DEFAULT_SPEND_FEATURES)
    )
    return encoder.transform(ads_df).select(*JOB_KEY, "side", *feature_cols)
