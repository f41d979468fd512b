"""Declared schemas of the input tables. All columns are nullable and timestamps are in UTC."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of string columns, matching raw CSV input."""
    return _schema(**dict.fromkeys(column_names, _STRING))


AD_EVENTS = _schema(
    jobid=_STRING,
    clientid=_STRING,
    source=_STRING,
    medium=_STRING,
    visitspaid=_LONG,
    visitsorganic=_LONG,
    applicationspaid=_LONG,
    applicationstotal=_LONG,
    bestcost=_LONG,
    timestamp=_TIMESTAMP,
    loadedat=_TIMESTAMP,
)

JOB_RECORDS = _schema(
    jobid=_STRING,
    clientid=_STRING,
    state=_STRING,
    city=_STRING,
    onetcode=_STRING,
    datecreatedclient=_TIMESTAMP,
    loadedat=_TIMESTAMP,
)

PAID_HISTORY = string_schema(
    "jobid clientid source num_sources state city onetcode visits applications age cpa".split()
)

SPEND_HISTORY = string_schema(
    "jobid clientid applicationspaid spend visitsorganic age onetcode state city".split()
)

LINE_ARCHIVE = _schema(file_name=_STRING, line_no=_LONG, line=_STRING)

SPEND_EXTRACT = string_schema(
    "applicationspaid city state spend visitsorganic onetcode age".split()
)

# Column order of the headerless files exchanged with external ML tools, with the label first.
LEARNER_FIELDS = ("applications_paid", "spend", "visits_organic", "age")

TABLES = {
    "ad_events": AD_EVENTS,
    "job_records": JOB_RECORDS,
    "paid_history": PAID_HISTORY,
    "spend_history": SPEND_HISTORY,
    "presplit_train": LINE_ARCHIVE,
    "presplit_test": LINE_ARCHIVE,
    "spend_csv_lines": LINE_ARCHIVE,
}
