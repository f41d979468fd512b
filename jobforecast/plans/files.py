"""Queries that read CSV directories and export CSV files for external ML tools.

CSV inputs are archived in ``data_dir`` as tables of raw lines and restored to files before reading.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from jobforecast.operators.cleaning import cast_numeric
from jobforecast.sources import csv_files
from jobforecast.sources.folders import new_folder_path, scratch_folder
from jobforecast.sources.line_archives import restore_headerless, restore_with_header
from jobforecast.sources.schemas import LEARNER_FIELDS, SPEND_EXTRACT
from jobforecast.sources.tables import (
    load_events_and_records,
    load_table,
    create_local_dataframe,
)
from jobforecast.workflows import exports, forecasts, release


def _restore_presplit_folders(spark: SparkSession, data_dir: str) -> list[str]:
    with scratch_folder(spark, "presplit") as scratch_dir:
        return [
            restore_headerless(
                load_table(spark, data_dir, name), f"{scratch_dir}/{name}"
            )
            for name in ("presplit_train", "presplit_test")
        ]


def read_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the spend extract as string columns, taking column names from the CSV header."""
    lines = load_table(spark, data_dir, "spend_csv_lines")
    if lines.isEmpty():
        return create_local_dataframe(spark, [], SPEND_EXTRACT.toDDL())
    with scratch_folder(spark, "spend_csv") as scratch_dir:
        return csv_files.read_csv_header(spark, restore_with_header(lines, scratch_dir))


def read_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headerless train/test CSVs by position as numbers; malformed fields become null."""
    raw_df = exports.read_train_test_csv(
        spark, *_restore_presplit_folders(spark, data_dir), LEARNER_FIELDS
    )
    return cast_numeric(raw_df, LEARNER_FIELDS)


def write_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the spend history as headerless CSV and read it back."""
    history = load_table(spark, data_dir, "spend_history")
    output_dir = output or new_folder_path(spark, "spend_history_csv")
    csv_files.write_csv(history, output_dir)
    return csv_files.read_csv_positional(
        spark, output_dir, history.columns, multiline=True
    )


def export_train_test(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export and read back a random 70/30 split of the spend extract, without categoricals."""
    output_dir = output or new_folder_path(spark, "export")
    extract = read_csv_header(spark, data_dir)
    return exports.export_train_test(extract, output_dir, overwrite=overwrite).read()


def export_indexed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export and read back a random 70/30 split with frequency-indexed city and occupation code."""
    output_dir = output or new_folder_path(spark, "export")
    extract = read_csv_header(spark, data_dir)
    indexed_columns = ("city", "onetcode")
    return exports.export_train_test(
        extract, output_dir, indexed_columns, overwrite=overwrite
    ).read()


def events_to_learner_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build numeric, label-first train and test files from raw events and read them back."""
    output_dir = output or new_folder_path(spark, "learner_files")
    events, records = load_events_and_records(spark, data_dir)
    return exports.export_learner_files(events, records, output_dir, overwrite).read()


def presplit_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a least-squares model on the pre-split files and report its test MSE and R-squared."""
    output_dir = output or new_folder_path(spark, "presplit_forecast")
    return forecasts.presplit_forecast(
        spark, *_restore_presplit_folders(spark, data_dir), output_dir
    )


def run_all_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the export, linear forecast and forest forecast in order and return each result."""
    results = release.run_all_jobs(
        read_csv_header(spark, data_dir),
        load_table(spark, data_dir, "paid_history"),
        output or new_folder_path(spark, "run_all_jobs"),
    )
    schema = "stage string, stage_no int, row_count long, r2 double, status string"
    return create_local_dataframe(spark, map(astuple, results), schema)
