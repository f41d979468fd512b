"""Generate small test tables with deliberate data quality issues. All data is synthetic.

The tables contain nulls in every column, duplicates, malformed numbers and codes, Unicode edge
cases and skewed keys: one job, client and city each account for a third of the rows. Every table
is split across several files.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobforecast.sources.schemas import TABLES

# The last two values sort differently by code point than by UTF-16 code unit.
SOURCES = [
    "Alpha",
    "alpha",
    "Big Board",
    "Big  Board ",
    "A, B",
    "Tab\tFeed",
    "",
    "Ö",
    "ｚ",
    "😀",
]
STATES = ["NY", "CT", "TX", "ny", "", "NY, CT", "CT, NY", "ｚ", "😀"]
CITY_NAMES = (
    ["Hub"] * 6
    + [f"Town {n}" for n in range(8)]
    + ['Old "Mill", Upper', " Hub", "ｚ", "😀"]
)
VALID_ONET_CODES = [
    "15-1132.00",
    "15-1132.01",
    "29-1141.00",
    "41-2031.00",
    "15-1132",
    "151132.00",
]
MALFORMED_ONET_CODES = [
    "unknown",
    "",
    " 29-1141.00",
    "29–1141.00",
    "33-6085.",
    "1e3",
    ".5",
    "15-1132.00\n",
]
INVALID_NUMERIC_STRINGS = [
    "",
    *r"NaN Infinity -inf n/a \N - 12,50 $4 7d 1e999 0x1p3".split(),
]
SPEND_HEADER = "applicationspaid,city,state,spend,visitsorganic,onetcode,age"


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 1
) -> str:
    """Write every table in ``TABLES`` as Parquet; those missing from ``tables`` are empty."""
    for name, schema in TABLES.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::files], to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    start_times = {
        (jobid, clientid): datetime(2024, 1, 1) + timedelta(days=rng.uniform(0, 350))
        for jobid in ["", " ", "J1 ", "j1", *(f"J{n}" for n in range(50))]
        for clientid in ["C1", "C2", ""]
    }
    job_keys = list(start_times)
    events = [
        _generate_event(rng, key, start_times[key], 40)
        for key in rng.choices(job_keys[:-12], k=1600)
    ]
    events += [
        _generate_event(rng, ("J1", "C1"), datetime(2024, 1, 1), 365)
        for _ in range(800)
    ]
    records = [
        _generate_job_record(rng, key, start_times[key])
        for key in rng.choices(job_keys, k=300)
    ]
    records += [
        _generate_job_record(rng, ("J1", "C1"), datetime(2024, 1, 1))
        for _ in range(150)
    ]
    presplit_columns = ["applicationspaid", "spend", "visitsorganic", "age"]
    return {
        "ad_events": _corrupt_rows(rng, events),
        "job_records": _corrupt_rows(rng, records),
        "paid_history": _corrupt_rows(
            rng, [_generate_paid_ad(rng) for _ in range(600)]
        ),
        "spend_history": _corrupt_rows(
            rng, [_generate_spend_ad(rng) for _ in range(600)]
        ),
        "presplit_train": _generate_raw_lines(rng, presplit_columns, 200),
        "presplit_test": _generate_raw_lines(rng, presplit_columns, 100),
        "spend_csv_lines": _generate_raw_lines(
            rng, SPEND_HEADER.split(","), 300, SPEND_HEADER
        ),
    }


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_nulls = [
        {k: None if rng.random() < 0.03 else v for k, v in row.items()} for row in rows
    ]
    corrupted_rows = (
        rows_with_nulls + rng.choices(rows_with_nulls, k=len(rows) // 20) + [{}]
    )
    rng.shuffle(corrupted_rows)
    return corrupted_rows


def _generate_event(
    rng: random.Random, job_key: tuple[str, str], start: datetime, max_days: int
) -> dict:
    visits = rng.randint(0, 30)
    applications = rng.choice([0, 0, -1, visits // 8, visits // 8, visits // 5])
    event_time = start + timedelta(days=rng.uniform(0, max_days))
    return {
        "jobid": job_key[0],
        "clientid": job_key[1],
        "source": rng.choice(SOURCES),
        "medium": rng.choice(["CPA"] * 10 + ["CPC", "cpa", "CPA ", ""]),
        "visitspaid": visits,
        "visitsorganic": rng.randint(0, 50),
        "applicationspaid": applications,
        "applicationstotal": applications + 1,
        "bestcost": (
            0
            if job_key[0] == "J7"
            else applications * rng.randint(50_000, 150_000) + 900
        ),
        "timestamp": event_time,
        "loadedat": event_time
        + timedelta(hours=rng.choice([-1, 1, 1, 1, 24, 25, 700])),
    }


def _generate_job_attributes(rng: random.Random) -> dict:
    onet_code = rng.choice(
        VALID_ONET_CODES if rng.random() < 0.8 else MALFORMED_ONET_CODES
    )
    return {
        "state": rng.choice(STATES),
        "city": rng.choice(CITY_NAMES),
        "onetcode": onet_code,
    }


def _generate_job_record(
    rng: random.Random, job_key: tuple[str, str], start: datetime
) -> dict:
    created_at = start + timedelta(days=rng.uniform(-9, 3))
    return _generate_job_attributes(rng) | {
        "jobid": job_key[0],
        "clientid": job_key[1],
        "datecreatedclient": (
            datetime(1969, 12, 31) if rng.random() < 0.02 else created_at
        ),
        "loadedat": start + timedelta(days=rng.choice([0, 0, 60])),
    }


def _format_number_randomly(rng: random.Random, value: float) -> str:
    if rng.random() < 0.02:
        return rng.choice(INVALID_NUMERIC_STRINGS)
    return rng.choice(["{}", "{}", " {} ", "{:E}", "{:+}"]).format(round(value, 3))


def _generate_historical_job(rng: random.Random) -> dict:
    clientid = rng.choice(["C0"] * 4 + [f"C{n}" for n in range(1, 9)])
    return _generate_job_attributes(rng) | {
        "jobid": f"P{rng.randint(0, 400)}",
        "clientid": clientid,
    }


def _generate_paid_ad(rng: random.Random) -> dict:
    visits = rng.randint(10, 160)
    sources = rng.choices(SOURCES, k=rng.randint(0, 4))
    label = (
        rng.choice([-1, 0, 2.5])
        if rng.random() < 0.03
        else visits // 10 + rng.randint(0, 1)
    )
    return _generate_historical_job(rng) | {
        "source": ", ".join(sources),
        "num_sources": _format_number_randomly(rng, len(sources)),
        "visits": _format_number_randomly(rng, visits),
        "applications": _format_number_randomly(rng, label),
        "age": _format_number_randomly(rng, rng.uniform(-5, 60)),
        "cpa": _format_number_randomly(
            rng, rng.choice([15, rng.uniform(-1, 15), rng.uniform(5, 12)])
        ),
    }


def _generate_spend_ad(rng: random.Random) -> dict:
    label = rng.randint(0, 30)
    return _generate_historical_job(rng) | {
        "applicationspaid": _format_number_randomly(rng, label),
        "spend": _format_number_randomly(rng, label * rng.uniform(7, 12)),
        "visitsorganic": _format_number_randomly(rng, label * 9 + rng.randint(0, 80)),
        "age": _format_number_randomly(rng, rng.uniform(-5, 60)),
    }


def _generate_raw_lines(
    rng: random.Random, columns: list[str], n_lines: int, header: str = ""
) -> list[dict]:
    def format_csv_field(text: str) -> str:
        text = text.replace("\n", "")
        should_quote = "," in text or '"' in text or rng.random() < 0.1
        return '"{}"'.format(text.replace('"', '""')) if should_quote else text

    def generate_csv_line() -> str:
        ad = _generate_spend_ad(rng)
        fields = [format_csv_field(ad[column]) for column in columns] + ["surplus"]
        return ",".join(
            fields[: rng.choice([len(columns)] * 20 + [0, 1, 2, len(fields)])]
        )

    rows = []
    for file_name in ("a.csv", "b.csv"):
        lines = [
            header,
            *(generate_csv_line() for _ in range(n_lines // 2)),
            "  ",
            ",,,",
            "#1,2",
            header,
        ]
        rows += [
            {"file_name": file_name, "line_no": n, "line": line}
            for n, line in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    return rows
