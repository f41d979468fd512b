"""Test reports and individual steps against hand-computed results on small tables."""

from datetime import date, datetime

import pytest

from jobforecast.models import diagnostics
from jobforecast.operators.ordering import top_n_rows
from jobforecast.plans import extraction, steps, traffic
from jobforecast.sources.schemas import AD_EVENTS, JOB_RECORDS
from jobforecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, day, create_dataframe, collect_tuples

EVENT_COLUMNS = "jobid clientid source medium visitspaid applicationspaid bestcost timestamp".split()
EVENTS = [
    ("both", "c", "a", "CPA", 10, 1, 20_000, day(1)),
    ("both", "c", "a", "CPA", 10, 0, 90_000, datetime(2024, 1, 7, 23, 59, 59)),
    ("both", "c", "b", "CPA", None, 2, 80_000, day(8)),
    ("both", "c", "z", "CPC", 5, 1, 70_000, day(9)),
    ("clicks", "c", "a", "CPC", 3, None, 5_000, day(2)),
    ("clicks", "c", None, "CPC", 4, None, 5_000, day(2)),
    ("both", "d", "a", "CPA", 20, None, 40_000, None),
    ("", "d", "a", None, 1, 1, 1_000, day(3)),
]
RECORD_COLUMNS = "jobid clientid onetcode state datecreatedclient".split()
RECORDS = [
    ("both", "c", "11", "TX", day(1)),
    ("both", "c", "11", "CA", day(3)),
    ("both", "c", None, None, None),
    ("clicks", "c", "13", "NY", day(1)),
    ("idle", "c", "13", "NY", day(1)),
    ("both", None, "13", "NY", day(1)),
]
NEW_YEAR_EPOCH_SECONDS = 1_704_067_200.0

EXPECTED = {
    steps.count_sources: [("both", "c", 3), ("clicks", "c", 1), ("both", "d", 1)],
    steps.job_totals: [
        ("both", "c", 25, 4),
        ("clicks", "c", 7, None),
        ("both", "d", 20, None),
    ],
    steps.join_events_jobs: [
        ("both", "c", "11", 4, 25, 4),
        ("both", "c", None, 4, 25, 4),
        ("clicks", "c", "13", 2, 7, None),
    ],
    steps.cost_per_application: [("both", "c", 10 / 3), ("both", "d", None)],
    steps.filter_valid_cpa: [("both", "c", 10 / 3)],
    steps.job_age_days: [("both", "c", "11", 6.0), ("both", "c", None, None)],
    traffic.attribute_cost: [
        ("c", "CPA", 3, 3, 190_000, 100_000),
        ("c", "CPC", 3, 1, 80_000, 0),
        ("d", "CPA", 1, 0, 40_000, 40_000),
        ("d", None, 1, 1, 1_000, 1_000),
    ],
    traffic.source_performance: [
        ("a", 2, 2, 40, 1, 6.0, 6.0, 0.025),
        ("b", 1, 1, 0, 2, 8.0, 4.0, None),
    ],
    # January 1 is in the 7-day window ending January 7, but not the one ending January 8.
    traffic.client_cpa_trend: [
        ("c", date(2024, 1, 1), 1, 2.0, 1, 2.0),
        ("c", date(2024, 1, 7), 0, 0.0, 1, 2.0),
        ("c", date(2024, 1, 8), 2, 8.0, 2, 4.0),
    ],
    extraction.unmatched_jobs: [
        ("both", "d", "record", 1, 0),
        ("idle", "c", "events", 1, 0),
    ],
    extraction.multi_code_overcount: [("c", 1, 1, 2, 3, 3)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("by_hand")
    for name, schema, columns, rows in [
        ("ad_events", AD_EVENTS, EVENT_COLUMNS, EVENTS),
        ("job_records", JOB_RECORDS, RECORD_COLUMNS, RECORDS),
    ]:
        row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
        create_dataframe(spark, schema, row_dicts).coalesce(2).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture
def scored(spark):
    rows = [
        ("a", "c", 1, 4),
        ("a", "c", 3, 4),
        ("b", "c", 1, 4),
        ("e", "c", 9, 4),
        ("f", None, 0, 2),
    ]
    return create_local_dataframe(
        spark, rows, "jobid string, clientid string, y double, prediction double"
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    assert_same_rows(query(spark, tables), EXPECTED[query])


def test_job_totals_filters_by_medium(spark, tables):
    expected = [("both", "c", 5, 1), ("clicks", "c", 7, None)]
    assert_same_rows(steps.job_totals(spark, tables, medium="CPC"), expected)


def test_salted_join_returns_each_event_once_per_onet_code(spark, tables, as_if_large):
    enriched_df = extraction.enrich_events(spark, tables)
    assert enriched_df.count() == 4 * 2 + 2
    cpc_events_df = enriched_df.filter("medium = 'CPC'").select(
        "source", "event_time", "state", "created"
    )
    assert_same_rows(
        cpc_events_df,
        [
            (
                "z",
                NEW_YEAR_EPOCH_SECONDS + 8 * 86400,
                "CA, TX",
                NEW_YEAR_EPOCH_SECONDS + 86400,
            ),
            ("z", NEW_YEAR_EPOCH_SECONDS + 8 * 86400, "", None),
            ("a", NEW_YEAR_EPOCH_SECONDS + 86400, "NY", NEW_YEAR_EPOCH_SECONDS),
            (None, NEW_YEAR_EPOCH_SECONDS + 86400, "NY", NEW_YEAR_EPOCH_SECONDS),
        ],
    )


def test_calibration(scored):
    expected = [(4, 4, 3.5, 1.0, 9.0), (2, 1, 0.0, 0.0, 0.0)]
    assert_same_rows(diagnostics.calibration(scored, "y"), expected)


def test_error_by_segment(scored):
    expected = [
        ("clientid", "c", 4, 0.5, 3.0, 11**0.5),
        ("clientid", None, 1, 2.0, 2.0, 2.0),
    ]
    assert_same_rows(diagnostics.error_by_segment(scored, "y", ["clientid"]), expected)


def test_underperforming_ads_breaks_ties_by_job_id(scored):
    ranking_fn = diagnostics.underperforming_ads
    assert_same_rows(ranking_fn(scored, "y"), [("c", 1, "a", 3.0), ("c", 2, "b", 3.0)])
    assert_same_rows(ranking_fn(scored, "y", per_client=1), [("c", 1, "a", 3.0)])


def test_top_n_rows_sorts_null_keys_last(scored):
    top_df = top_n_rows(scored, ["clientid", "y"], limit=4)
    assert collect_tuples(top_df) == [
        (1, "c", 1),
        (2, "c", 1),
        (3, "c", 3),
        (4, "c", 9),
    ]
