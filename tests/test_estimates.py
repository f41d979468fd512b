"""Test that estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobforecast.models.diagnostics import bootstrap_r2
from jobforecast.models.over_time import first_week_forecast
from jobforecast.operators import estimates
from jobforecast.plans import evaluation, linear, linear_sql, profiling, traffic
from jobforecast.plans.shared_sql import PAID_EVENTS, SPLIT_NAME
from jobforecast.sources.schemas import AD_EVENTS
from jobforecast.sources.tables import create_local_dataframe
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    day,
    sample_dir,
    create_dataframe,
)


def exact(data_dir, sql):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(f"WITH {PAID_EVENTS} {sql}").fetchall()


def assert_approx_quantile(value, sorted_values, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_approx_jobs_per_source_within_error_bound(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT source, date_trunc('month', timestamp)::DATE AS month, count(*),
                  count(DISTINCT (jobid, clientid))
           FROM job_events WHERE timestamp IS NOT NULL GROUP BY source, ROLLUP (month)""",
    )
    actual = {
        row[:2]: row
        for row in traffic.approx_jobs_per_source(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for source, month, event_count, job_count in expected:
        assert actual[source, month].event_count == event_count
        assert abs(actual[source, month].job_estimate - job_count) <= max(
            2, 0.05 * job_count
        )


def test_high_cardinality_rollup_counts_jobs_once_across_months(spark):
    events_df = spark.range(400_000).select(
        (F.col("id") % 200_000).cast("string").alias("jobid"),
        *(
            F.lit(value).alias(name)
            for name, value in [("clientid", "C"), ("medium", "CPA")]
        ),
        F.lit("Alpha").alias("source"),
        F.when(F.col("id") < 200_000, day(9, 1))
        .otherwise(day(9, 2))
        .alias("timestamp"),
    )
    actual = [
        row.job_estimate
        for row in estimates.estimate_jobs_per_source(events_df).collect()
    ]
    assert actual == pytest.approx([200_000] * 3, rel=0.05)


def test_approx_cpa_quantiles_within_error_bound(spark, data_dir):
    prices_by_source = dict(
        exact(
            data_dir,
            """SELECT source, list_sort(list(bestcost / applicationspaid / 10000)) FROM paid_events
               WHERE applicationspaid > 0 AND bestcost IS NOT NULL GROUP BY source""",
        )
    )
    actual = traffic.approx_cpa_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        (s, pct) for s in prices_by_source for pct in (10, 50, 90, 99)
    }
    for row in actual:
        assert row.event_count == len(prices_by_source[row.source])
        assert_approx_quantile(
            row.price, prices_by_source[row.source], row.pct / 100, 0.005
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approx_feature_bins_within_error_bound(spark, scale):
    ads_pdf = pd.read_parquet(f"{sample_dir(scale)}/paid_history.parquet")
    actual_pdf = profiling.approx_feature_bins(spark, sample_dir(scale)).toPandas()
    assert set(actual_pdf.feature) == {"cpa", "visits", "age", "num_sources"}
    for feature, bin_edges in actual_pdf.sort_values("border_no").groupby("feature"):
        values = sorted(ads_pdf[feature].map(plain.number).dropna())
        assert list(bin_edges.border_no) == list(range(1, 316))
        assert set(bin_edges.value_count) == {len(values)}
        assert bin_edges.border.is_monotonic_increasing
        for row in bin_edges.itertuples():
            assert_approx_quantile(row.border, values, row.border_no / 316, 0.001)


def test_all_null_feature_has_no_bin_edges(spark):
    ads_df = create_local_dataframe(spark, [(None, 1)], "cpa double, age double")
    assert_same_rows(
        estimates.estimate_bin_edges(ads_df, ["cpa", "age"], 2), [("age", 1, 1, 1.0)]
    )


def test_approx_hot_jobs_match_exact_counts(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT jobid, clientid, count(*) AS n FROM ad_events
           WHERE jobid <> '' AND clientid IS NOT NULL
           GROUP BY jobid, clientid QUALIFY 1000 * n >= sum(n) OVER ()""",
    )
    assert_same_rows(traffic.approx_hot_jobs(spark, data_dir), expected)


def test_bootstrap_interval_matches_numpy_resampling(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        ads_pdf = conn.sql(linear_sql.LINEAR_FORECAST).df()
    labels = ads_pdf.applications.to_numpy()
    errors = (ads_pdf.prediction - ads_pdf.applications).to_numpy()
    sample_indices = np.random.default_rng(0).integers(
        len(ads_pdf), size=(5000, len(ads_pdf))
    )
    resampled_r2 = 1 - (errors[sample_indices] ** 2).mean(axis=1) / labels[
        sample_indices
    ].var(axis=1)

    (actual,) = evaluation.bootstrap_r2_interval(spark, data_dir).collect()
    assert actual.r2 == pytest.approx(1 - (errors**2).mean() / labels.var())
    assert 0.01 < (resampled_r2 < actual.r2_low).mean() < 0.05
    assert 0.95 < (resampled_r2 < actual.r2_high).mean() < 0.99


def test_bootstrap_is_independent_of_partitioning(spark, as_if_large):
    rows = [(n % 17, n % 17 + n % 3) for n in range(300)]
    scored_df = create_local_dataframe(spark, rows, "y double, prediction double")
    single_partition_df = bootstrap_r2(scored_df.coalesce(1), "y")
    assert_same_rows(bootstrap_r2(scored_df.repartition(5), "y"), single_partition_df)


def test_bootstrap_returns_null_for_constant_label(spark):
    scored_df = create_local_dataframe(
        spark, [(0.1, n) for n in range(30)], "y double, prediction double"
    )
    assert_same_rows(bootstrap_r2(scored_df, "y"), [(None, None, None)])


def test_first_week_totals(spark, data_dir):
    expected = exact(
        data_dir,
        f"""SELECT jobid, clientid,
                   coalesce(sum(applicationspaid) FILTER (timestamp < began + INTERVAL 7 DAY), 0),
                   coalesce(sum(applicationspaid) FILTER (timestamp < began + INTERVAL 28 DAY), 0)
            FROM (SELECT *, min(timestamp) OVER (PARTITION BY jobid, clientid) AS began
                  FROM job_events QUALIFY began + INTERVAL 28 DAY <= max(timestamp) OVER ())
            WHERE {SPLIT_NAME} = 'test' GROUP BY jobid, clientid""",
    )
    assert_same_rows(
        linear.first_week_forecast(spark, data_dir).drop("prediction"), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_first_week_forecast_outperforms_naive_baseline(spark, scale):
    jobs_pdf = linear.first_week_forecast(spark, sample_dir(scale)).toPandas()
    errors = jobs_pdf[["prediction", "applications_7d"]].sub(
        jobs_pdf.applications_28d, axis=0
    )
    rmse = (errors**2).mean() ** 0.5
    assert (jobs_pdf.prediction >= 0).all()
    assert rmse.prediction < 0.8 * rmse.applications_7d


def test_later_weeks_do_not_leak_into_test_predictions(spark):
    def run_forecast(late_test_applications):
        events = []
        for n in range(60):
            job = {
                "jobid": f"J{n}",
                "clientid": "C",
                "medium": "CPA",
                "visitspaid": 10 * n,
            }
            late_count = (
                n if plain.draw(f"J{n}", "C") % 100 < 70 else late_test_applications
            )
            events.append(job | {"timestamp": day(1), "applicationspaid": n})
            events.append(
                job
                | {
                    "timestamp": day(8),
                    "applicationspaid": late_count,
                    "visitspaid": late_count,
                }
            )
            events.append(job | {"timestamp": day(29)})
        return first_week_forecast(create_dataframe(spark, AD_EVENTS, events)).drop(
            "applications_28d"
        )

    assert run_forecast(0).count() > 10
    assert_same_rows(run_forecast(0), run_forecast(500))
