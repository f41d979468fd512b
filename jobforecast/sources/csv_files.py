"""Read and write directories of CSV files, with or without a header.

Fields are read as strings, so a malformed value does not affect the rest of its record. Empty and
missing fields are null, extra fields are ignored and blank lines are skipped.

Set ``multiline`` to read files whose quoted fields may contain line breaks. It is off by default,
because Spark cannot split such files across tasks. A line with more than ``max_fields`` fields
raises an error; the parser allocates just one slot per field, so raising the limit is cheap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobforecast.sources.schemas import string_schema

# RFC 4180: quotes inside a quoted field are escaped by doubling, and spaces are preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MAX_FIELDS = 1 << 18

# Disable column pruning: after skipping an unused field that contains quotes and commas,
# Spark's parser can misread the following fields.
CSV_READ_OPTIONS = CSV_DIALECT | {"columnPruning": False, "maxColumns": MAX_FIELDS}


def read_csv_header(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Read CSV files with a header row. All files must have the same header."""
    reader = spark.read.options(**CSV_READ_OPTIONS, header=True, enforceSchema=False)
    return reader.csv(path, multiLine=multiline, maxColumns=max_fields)


def read_csv_positional(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    multiline: bool = False,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Read headerless CSV files, mapping the leading fields to ``column_names`` by position."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return reader.csv(
        path, string_schema(column_names), multiLine=multiline, maxColumns=max_fields
    )


def write_csv(
    df: DataFrame, path: str, header: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files to a new directory. Fails if the path already exists."""
    df.write.options(**CSV_DIALECT).partitionBy(*partition_by).csv(path, header=header)
