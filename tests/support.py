"""Helpers for building small DataFrames and comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobforecast.sources.schemas import TABLES
from jobforecast.sources.tables import create_local_dataframe

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month)


def create_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return create_local_dataframe(
        spark, ([row.get(c) for c in schema.names] for row in rows), schema.toDDL()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table."""
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated with each stage's input record count when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts.extend(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable, tolerance=1e-12
) -> None:
    """Assert that rows match as multisets, comparing floats within a tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected,
        key=_row_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            pytest.fail(f"found {actual_row}, expected {tuple(expected_row)}")


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match DuckDB's result."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert (
            actual_schema == expected_schema
        ), f"columns {actual_schema}, expected {expected_schema}"
        assert_same_rows(actual, expected.fetchall())
