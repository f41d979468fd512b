"""Queries that aggregate raw events and job records to job level and audit the extraction."""

from pyspark.sql import DataFrame, SparkSession

from jobforecast.functions.times import moment
from jobforecast.operators import audits, extraction
from jobforecast.sources.csv_files import write_csv
from jobforecast.sources.folders import materialize, new_folder_path, publishing
from jobforecast.sources.tables import load_events_and_records, load_table
from jobforecast.streaming.arrivals import build_load_filters
from jobforecast.workflows.feature_store import JobFeatureStore

# Ingestion times at which the second and third incremental loads begin.
LOAD_STARTS = ("2024-11-01", "2024-12-01")


def _publish_csv(table: DataFrame, output: str) -> DataFrame:
    with publishing(table.sparkSession, output) as staging_path:
        materialized_df = materialize(table)
        write_csv(materialized_df, staging_path, header=True)
    return materialized_df


def job_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build source, location, traffic, age and CPA features per job and code; also write as CSV."""
    features_df = extraction.job_features(*load_events_and_records(spark, data_dir))
    return _publish_csv(features_df, output or new_folder_path(spark, "job_features"))


def paid_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build job features with keys and city; also write as CSV for the paid-traffic forecasts."""
    training_df = extraction.paid_training_table(
        *load_events_and_records(spark, data_dir)
    )
    return _publish_csv(
        training_df, output or new_folder_path(spark, "paid_training_table")
    )


def spend_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum spend and traffic per job over all channels; also write as CSV for the spend forecast."""
    training_df = extraction.spend_training_table(
        *load_events_and_records(spark, data_dir)
    )
    return _publish_csv(
        training_df, output or new_folder_path(spark, "spend_training_table")
    )


def job_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job and occupation code, with its states and mean creation time."""
    return extraction.job_dimension(load_table(spark, data_dir, "job_records"))


def enrich_events(
    spark: SparkSession, data_dir: str, medium: str | None = None
) -> DataFrame:
    """Join events to their job's code, states and creation time for event-level analysis."""
    enriched_df = extraction.enrich_events(
        *load_events_and_records(spark, data_dir), medium
    )
    return enriched_df.drop("timestamp", "loadedat")


def job_features_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert events and records into the feature store in three batches and return its table."""
    events_df, records_df = load_events_and_records(spark, data_dir)
    store = JobFeatureStore(
        spark, output or new_folder_path(spark, "job_features_upsert")
    )
    for batch_id, load_filter in enumerate(
        build_load_filters(*map(moment, LOAD_STARTS)), start=1
    ):
        store.apply(
            batch_id, events_df.filter(load_filter), records_df.filter(load_filter)
        )
    return store.read()


def extraction_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize retained and dropped events per client and reason; quarantine the dropped ones."""
    with publishing(
        spark, output or new_folder_path(spark, "quarantine")
    ) as staging_path:
        audit = audits.audit_extraction(*load_events_and_records(spark, data_dir))
        audit.lost_events.write.parquet(staging_path)
    return audit.summary


def unmatched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that have traffic but no record, or a record but no traffic."""
    return audits.find_unmatched_jobs(*load_events_and_records(spark, data_dir))


def multi_code_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many applications are overcounted per client when summing the feature table."""
    return audits.multi_code_overcount(*load_events_and_records(spark, data_dir))
