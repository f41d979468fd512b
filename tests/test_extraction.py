"""Test extraction and traffic reports against hand-computed results."""

from datetime import date, timedelta

import pytest

from jobforecast.operators import audits, extraction, traffic
from jobforecast.sources.schemas import AD_EVENTS, JOB_RECORDS
from tests.support import assert_same_rows, day, create_dataframe

EVENT_FIELDS = "jobid clientid source medium visitspaid applicationspaid bestcost timestamp".split()
EVENTS = [
    ("j1", "c1", "beta", "CPA", 10, 2, 60000, day(3)),
    ("j1", "c1", "alpha", "CPA", 5, 0, 99999, day(11)),
    ("j1", "c1", "beta", "CPA", 5, 1, 30000, day(5)),
    ("j1", "c1", "gamma", "CPC", 100, 9, 500000, day(20)),
    ("j1", "c2", None, "CPA", 4, 1, 25000, day(2)),
    ("j2", "c1", "alpha", "CPA", 8, 2, 30000, day(6)),
    ("j2", "c1", "alpha", "CPA", 1, None, 10000, day(7)),
    ("j3", "c1", "alpha", "CPA", 7, 0, 40000, day(4)),
    ("j4", "c1", "alpha", "CPA", 7, 3, 0, day(4)),
    ("", "c1", "alpha", "CPA", 7, 1, 10000, day(4)),
    ("j5", "c1", "alpha", "CPA", 7, 1, 10000, day(4)),
    ("j6", "c1", "alpha", "CPA", 1, 0, 10000, day(4)),
    ("j6", "c1", "alpha", "CPA", 1, None, 10000, day(4)),
    ("j7", None, "alpha", "CPA", 7, 1, 10000, day(4)),
]
RECORD_FIELDS = "jobid clientid state onetcode datecreatedclient".split()
RECORDS = [
    ("j1", "c1", "NY", "15-1132.00", day(1)),
    ("j1", "c1", "CT", "15-1132.00", day(3)),
    ("j1", "c2", None, None, day(4)),
    ("j2", "c1", "TX", "29-1141.00", day(1)),
    ("j2", "c1", "TX", "29-1141.01", day(2)),
    ("j7", None, "CA", "41-2031.00", day(1)),
    *((jobid, "c1", "CA", "41-2031.00", day(1)) for jobid in ("j3", "j4", "j6", "")),
]
ONE_JOB = {"jobid": "j", "clientid": "c", "medium": "CPA"}


@pytest.fixture
def events(spark):
    return create_dataframe(
        spark, AD_EVENTS, (dict(zip(EVENT_FIELDS, e, strict=True)) for e in EVENTS)
    )


@pytest.fixture
def records(spark):
    return create_dataframe(
        spark, JOB_RECORDS, (dict(zip(RECORD_FIELDS, r, strict=True)) for r in RECORDS)
    )


def test_job_features(events, records):
    expected = [
        ("j1", "c1", "alpha, beta", 2, "CT, NY", "15-1132.00", 20, 3, 9.0, 3.0),
        ("j1", "c2", "", 0, "", None, 4, 1, -2.0, 2.5),
        ("j2", "c1", "alpha", 1, "TX", "29-1141.00", 9, 2, 6.0, 2.0),
        ("j2", "c1", "alpha", 1, "TX", "29-1141.01", 9, 2, 5.0, 2.0),
    ]
    assert_same_rows(extraction.job_features(events, records, keep_keys=True), expected)
    assert_same_rows(
        extraction.job_features(events, records), [row[2:] for row in expected]
    )


def test_job_features_filters_by_medium(events, records):
    expected = [("gamma", 1, "CT, NY", "15-1132.00", 100, 9, 18.0, 50 / 9)]
    assert_same_rows(extraction.job_features(events, records, medium="CPC"), expected)


def test_audit_reports_reason_for_dropped_events(events, records):
    audit = audits.audit_extraction(events, records)
    expected = [
        ("", "no_jobid"),
        ("j1", "other_medium"),
        ("j3", "no_applications"),
        ("j4", "no_cost"),
        ("j5", "no_job_record"),
        ("j6", "no_applications"),
        ("j6", "no_applications"),
        ("j7", "no_job_record"),
    ]
    assert audit.lost_events.columns == [*events.columns, "outcome"]
    assert_same_rows(audit.lost_events.select("jobid", "outcome"), expected)
    assert sum(row.event_count for row in audit.summary.collect()) == len(EVENTS)


def test_age_week_boundaries_are_exact(spark):
    epsilon = timedelta(microseconds=1)
    creation_times = [day(8), day(8), day(8) + epsilon]
    visits_by_time = {
        day(8): 1,
        day(8) + epsilon: 10,
        day(15): 100,
        day(15) + epsilon: 1000,
    }
    records_df = create_dataframe(
        spark, JOB_RECORDS, [ONE_JOB | {"datecreatedclient": t} for t in creation_times]
    )
    events = [
        ONE_JOB | {"timestamp": time, "visitspaid": visits}
        for time, visits in visits_by_time.items()
    ]
    weekly_df = traffic.applications_by_ad_age(
        create_dataframe(spark, AD_EVENTS, events), records_df
    )
    assert_same_rows(
        weekly_df.select("age_week", "visits"), [(-1, 1), (0, 110), (1, 1000)]
    )


def test_snapshots_count_distinct_sources_and_skip_empty_months(spark):
    month_source_pairs = [(1, "a"), (1, None), (3, "a"), (3, "b"), (4, None)]
    events = [
        ONE_JOB | {"timestamp": day(9, m), "source": s, "visitspaid": 1}
        for m, s in month_source_pairs
    ]
    snapshots_df = traffic.build_job_month_end_snapshots(
        create_dataframe(spark, AD_EVENTS, events)
    )
    expected = [
        (date(2024, 1, 1), 1, 2),
        (date(2024, 3, 1), 2, 4),
        (date(2024, 4, 1), 2, 5),
    ]
    assert_same_rows(
        snapshots_df.select("month_start", "num_sources", "visits"), expected
    )


def test_market_subtotals_count_each_job_once(events, records):
    benchmarks_df = traffic.market_cpa_benchmarks(events, records)
    subtotals_df = benchmarks_df.filter("grain IN ('all', 'occupation')")
    expected = [
        ("all", None, None, 3, 15.5 / 6, 2.5),
        ("occupation", None, None, 1, 2.5, 2.5),
        ("occupation", "15", None, 1, 3.0, 3.0),
        ("occupation", "29", None, 1, 2.0, 2.0),
    ]
    assert_same_rows(subtotals_df, expected)
