"""Test profiling and backtesting edge cases where statistics are undefined."""

from datetime import date

from jobforecast.models.over_time import monthly_backtest
from jobforecast.operators import profiling
from jobforecast.sources.schemas import AD_EVENTS
from jobforecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, day, create_dataframe


def test_correlations_include_pairs_with_undefined_correlation(spark):
    rows = [(1, 1, 0.1, None), (2, 10, 0.1, None), (3, 4, 0.1, None), (None, 2, 0.1, 5)]
    ads = create_local_dataframe(
        spark, rows, "a double, b double, flat double, rare double"
    )
    expected = [
        ("a", "b", 3, 3 / 84**0.5, 0.5),
        ("a", "flat", 3, None, None),
        ("a", "rare", 0, None, None),
        ("b", "flat", 4, None, None),
        ("b", "rare", 1, None, None),
        ("flat", "rare", 1, None, None),
    ]
    assert_same_rows(profiling.compute_correlations(ads, ads.columns), expected)


def test_category_effects_with_constant_labels_and_unique_categories(spark):
    rows = [("a", None, 1, 0.1), ("b", None, 2, 0.1), ("c", "x", 6, 0.1)]
    ads = create_local_dataframe(
        spark, rows, "city string, state string, y double, flat double"
    )
    expected = [("city", 3, 1.0, None), ("state", 2, 13.5 / 14, 13 / 14)]
    assert_same_rows(
        profiling.compute_category_effects(ads, "y", ["city", "state"]), expected
    )
    assert_same_rows(
        profiling.compute_category_effects(ads, "flat", ["state"]),
        [("state", 2, None, None)],
    )


def test_audit_columns_without_numeric_values(spark):
    history = create_local_dataframe(spark, zip([None, "", "NaN"]), "cpa string")
    expected = [("cpa", 0, 1, 2, None, None, None, 99999.0)]
    assert_same_rows(profiling.audit_columns(history, ["cpa"]), expected)


def test_backtest_requires_ten_training_jobs_and_nonsingular_fit(spark):
    def make_job_event(job_number, month):
        base_fields = {
            "jobid": f"J{job_number}",
            "clientid": "C",
            "medium": "CPA",
            "timestamp": day(1, month),
        }
        return base_fields | {
            "visitspaid": job_number,
            "applicationspaid": job_number,
            "bestcost": 7000 * job_number,
        }

    months = [1] * 9 + [2] + [5] * 2
    events = create_dataframe(
        spark, AD_EVENTS, [make_job_event(*pair) for pair in enumerate(months, start=1)]
    )
    assert_same_rows(monthly_backtest(events), [(date(2024, 5, 1), 10, 2, None, None)])
