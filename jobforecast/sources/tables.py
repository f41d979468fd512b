"""Load tables using their declared schemas and create small result DataFrames."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from jobforecast.functions.times import to_utc_ntz
from jobforecast.sources.csv_files import read_csv_header
from jobforecast.sources.folders import exists, first_data_file
from jobforecast.sources.schemas import TABLES

CATALOG_PREFIX = "table:"


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with :class:`MissingColumnError` if any required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"missing columns {missing}; the input has {df.columns}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types."""
    require_columns(df, schema.names)
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    utc_df = df.withColumns({name: to_utc_ntz(F.col(name)) for name in timestamp_cols})
    return utc_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_input(
    spark: SparkSession, location: str, multiline: bool = False
) -> DataFrame:
    """Read a catalog table (``table:<name>``), or a Parquet or CSV file or directory.

    CSV is detected by file extension, must have a header and is read as strings. Set
    ``multiline`` if quoted fields may contain line breaks.
    """
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if not (location.endswith(".csv") or ".csv" in first_data_file(spark, location)):
        return spark.read.parquet(location)
    return read_csv_header(spark, location, multiline)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a declared table from ``<data_dir>/<name>.parquet``, falling back to ``<name>.csv``.

    CSV is read in multiline mode because it comes from the extraction jobs, which write one file
    per task with fields that may contain line breaks.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if exists(spark, csv_path) and not exists(spark, parquet_path):
        return conform_to_schema(
            read_input(spark, csv_path, multiline=True), TABLES[name]
        )
    return conform_to_schema(spark.read.parquet(parquet_path), TABLES[name])


def load_events_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw ``ad_events`` and ``job_records`` tables."""
    return load_table(spark, data_dir, "ad_events"), load_table(
        spark, data_dir, "job_records"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, converting NaN to null.

    Using Arrow produces a local relation, which can be read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {name: [] for name in struct_type.names}
    for row in rows:
        for name, value in zip(struct_type.names, row, strict=True):
            columns[name].append(
                None if isinstance(value, float) and math.isnan(value) else value
            )
    return spark.createDataFrame(pa.table(columns), struct_type)
