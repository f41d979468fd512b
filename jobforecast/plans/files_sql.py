"""DuckDB SQL for the file queries that do not depend on random sampling."""

from collections.abc import Sequence

from jobforecast.plans.extraction_sql import SPEND_TRAINING_TABLE
from jobforecast.plans.shared_sql import SPLIT_NAME, parse_number
from jobforecast.sources.schemas import LEARNER_FIELDS, SPEND_EXTRACT

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,]*'


def _records(relation: str, columns: Sequence[str]) -> str:
    """Build SQL to parse and unquote leading CSV fields of non-blank lines; empty ones are null."""
    fields = ", ".join(
        f"nullif(fields[{i}], '') AS {column}" for i, column in enumerate(columns, 1)
    )
    return f"""SELECT {fields} FROM (
        SELECT [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
        FROM {relation} WHERE trim(line) <> '')"""


READ_CSV_HEADER = _records(
    "(FROM spend_csv_lines WHERE line_no <> 1)", SPEND_EXTRACT.names
)

READ_CSV_POSITIONAL = f"""
SELECT side, {", ".join(f"{parse_number(name)} AS {name}" for name in LEARNER_FIELDS)}
FROM (SELECT 'train' AS side, * FROM ({_records("presplit_train", LEARNER_FIELDS)})
      UNION ALL SELECT 'test', * FROM ({_records("presplit_test", LEARNER_FIELDS)}))"""

WRITE_CSV = "SELECT nullif(COLUMNS(*), '') FROM spend_history"

EVENTS_TO_LEARNER_FILES = f"""
SELECT {SPLIT_NAME} AS side, applicationspaid::DOUBLE AS applications_paid, spend,
       visitsorganic::DOUBLE AS visits_organic, age
FROM ({SPEND_TRAINING_TABLE}) WHERE applicationspaid + spend + visitsorganic + age IS NOT NULL"""
