"""Test that every query with reference SQL matches DuckDB's result for that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from jobforecast.plans.catalog import named_queries
from tests.messy_tables import write_tables
from tests.support import assert_matches_sql

QUERIES = named_queries()


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def _assert_query_matches_sql(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), _get_reference_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(_assert_query_matches_sql, spark, data_dir, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "applications_by_ad_age",
        "count_vectorize",
        "extraction_audit",
        "feature_correlations",
        "forecast_calibration",
        "index_categories",
        "index_unseen_categories",
        "job_features",
        "market_cpa_benchmarks",
    ],
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, messy_dir, as_if_large, name
):
    _assert_query_matches_sql(spark, messy_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "count_vectorize",
        "declare_label_classes",
        "events_to_learner_files",
        "job_features_upsert",
        "linear_forecast",
        "market_cpa_benchmarks",
        "monthly_backtest",
        "read_csv_header",
        "stream_event_landing",
        "stream_job_features",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    _assert_query_matches_sql(spark, write_tables(tmp_path, {}), name)
