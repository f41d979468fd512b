"""Queries that backfill a streaming job from a stored table and return the job's output.

The table is replayed in several batches, and the job is stopped and restarted between them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobforecast.models.linear import fit_least_squares
from jobforecast.models.presets import LEARNER_FEATURES, LEARNER_LABEL
from jobforecast.operators.cleaning import drop_incomplete_rows
from jobforecast.sources.csv_files import read_csv_positional
from jobforecast.sources.folders import OwnedFolder, new_folder_path
from jobforecast.sources.line_archives import restore_headerless
from jobforecast.sources.schemas import LEARNER_FIELDS
from jobforecast.sources.tables import load_events_and_records, load_table
from jobforecast.streaming.arrivals import (
    StreamingJob,
    split_by_load_time,
    split_by_content,
    read_csv_stream,
    read_parquet_stream,
    replay_deliveries,
)
from jobforecast.streaming.landing import EventLanding
from jobforecast.streaming.models import AdScoring, LinearRefit
from jobforecast.streaming.tables import DailySourceCpa, JobDimension, JobFeatures


def _backfill(job: StreamingJob, batches: Sequence[DataFrame]) -> DataFrame:
    spark = batches[0].sparkSession
    schema = batches[0].schema
    input_dir = OwnedFolder(spark, new_folder_path(spark, "inbox"))
    replay_deliveries(
        batches,
        input_dir.path,
        lambda: job.start(read_parquet_stream(spark, input_dir.path, schema)),
    )
    input_dir.remove()
    return job.read()


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each event by day or quarantine it, exactly once; return totals by outcome and day."""
    events_df = load_table(spark, data_dir, "ad_events")
    job = EventLanding(spark, new_folder_path(spark, "event_landing"))
    return _backfill(job, split_by_load_time(events_df))


def stream_job_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job feature table incrementally from the event stream."""
    events_df, records_df = load_events_and_records(spark, data_dir)
    job = JobFeatures(spark, new_folder_path(spark, "job_features"), records_df)
    return _backfill(job, split_by_load_time(events_df))


def stream_daily_source_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cost per application by source, updating past days as late events arrive."""
    events_df = load_table(spark, data_dir, "ad_events")
    job = DailySourceCpa(spark, new_folder_path(spark, "daily_source_cpa"))
    return _backfill(job, split_by_load_time(events_df))


def stream_job_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job and occupation code dimension incrementally from the job record stream."""
    records_df = load_table(spark, data_dir, "job_records")
    job = JobDimension(spark, new_folder_path(spark, "job_dimension"))
    return _backfill(job, split_by_load_time(records_df))


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the least-squares spend model as completed ads arrive."""
    history_df = load_table(spark, data_dir, "spend_history")
    job = LinearRefit(spark, new_folder_path(spark, "linear_refit"))
    return _backfill(job, split_by_content(history_df))


def stream_score_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the training files, then score the test ads as they arrive."""
    output_dir = new_folder_path(spark, "score_ads")
    staging_dir = OwnedFolder(spark, new_folder_path(spark, "ad_files"))
    train_path = restore_headerless(
        load_table(spark, data_dir, "presplit_train"), f"{staging_dir.path}/train"
    )
    train_df = drop_incomplete_rows(
        read_csv_positional(spark, train_path, LEARNER_FIELDS), LEARNER_FIELDS
    )
    fit_least_squares(train_df, LEARNER_LABEL, LEARNER_FEATURES).save(
        spark, f"{output_dir}/model.json"
    )

    job = AdScoring(spark, f"{output_dir}/scored", f"{output_dir}/model.json")
    lines_df = load_table(spark, data_dir, "presplit_test")
    input_path = f"{staging_dir.path}/inbox"
    batches = [batch_df.select("line") for batch_df in split_by_content(lines_df)]
    replay_deliveries(
        batches,
        input_path,
        lambda: job.start(read_csv_stream(spark, input_path, LEARNER_FIELDS)),
        "text",
    )
    staging_dir.remove()
    return job.read()
