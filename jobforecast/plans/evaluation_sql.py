"""DuckDB reference SQL for the linear forecast's exact evaluation queries."""

from jobforecast.plans.shared_sql import (
    RAW_PREDICTION,
    PAID_ADS,
    SCORED_ADS,
    round_half_up_to_count,
    least_squares,
)

_MSE = "avg(error ** 2)"
_MAE = "avg(abs(error))"
_R2 = f"1 - {_MSE} / nullif(var_pop(applications), 0)"

SCORE = f"""WITH {SCORED_ADS}
SELECT jobid, clientid, side, applications, raw AS prediction FROM scored_ads"""

ROUND_TO_COUNT = f"""WITH {SCORED_ADS}
SELECT jobid, clientid, side, applications, raw, prediction AS rounded FROM scored_ads"""

REGRESSION_METRICS = f"""WITH {SCORED_ADS}
SELECT side, prediction_form, count(*) AS row_count, sqrt({_MSE}) AS rmse, {_MSE} AS mse,
       {_MAE} AS mae, {_R2} AS r2
FROM (SELECT *, unnest(['raw', 'rounded']) AS prediction_form,
             unnest([raw, prediction]) - applications AS error
      FROM scored_ads)
GROUP BY side, prediction_form"""

METRIC_RMSE = f"WITH {SCORED_ADS} SELECT sqrt({_MSE}) AS rmse FROM test_ads"

METRIC_MSE = f"WITH {SCORED_ADS} SELECT {_MSE} AS mse FROM test_ads"

METRIC_MAE = f"WITH {SCORED_ADS} SELECT {_MAE} AS mae FROM test_ads"

METRIC_R2 = f"WITH {SCORED_ADS} SELECT {_R2} AS r2 FROM test_ads"

QUALITY_GATE = f"""WITH {SCORED_ADS}
SELECT 'r2' AS metric, {_R2} AS metric_value, 0.75::DOUBLE AS bound,
       coalesce({_R2} > 0.75, false) AS passed
FROM test_ads
UNION ALL SELECT 'rmse', sqrt({_MSE}), 4, coalesce(sqrt({_MSE}) < 4, false) FROM test_ads"""

PREVIEW_PREDICTIONS = f"""WITH {SCORED_ADS}
SELECT row_number() OVER (
           ORDER BY jobid NULLS LAST, clientid NULLS LAST, applications, cpa, visits
       )::INTEGER AS row_no,
       jobid, clientid, applications, cpa, visits, prediction
FROM test_ads QUALIFY row_no <= 5000"""

FORECAST_ERROR_BY_SEGMENT = f"""WITH {SCORED_ADS}
SELECT column_name, segment, count(*) AS row_count, avg(error) AS bias, {_MAE} AS mae,
       sqrt({_MSE}) AS rmse
FROM test_ads UNPIVOT INCLUDE NULLS (segment FOR column_name IN (clientid, state, onetcode))
GROUP BY column_name, segment"""

FORECAST_CALIBRATION = f"""WITH {SCORED_ADS},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY prediction ORDER BY applications) AS at_or_below,
           count(*) OVER (PARTITION BY prediction) AS n
    FROM test_ads)
SELECT prediction::BIGINT AS prediction, count(*) AS row_count, avg(applications) AS mean_actual,
       min(applications) FILTER (10 * at_or_below >= n) AS p10_actual,
       min(applications) FILTER (10 * at_or_below >= 9 * n) AS p90_actual
FROM placed GROUP BY prediction"""

UNDERPERFORMING_ADS = f"""WITH {PAID_ADS},
model AS ({least_squares("complete_ads")}),
jobs AS (
    SELECT clientid, jobid, max({round_half_up_to_count(RAW_PREDICTION)} - applications) AS shortfall
    FROM complete_ads LEFT JOIN model ON true
    WHERE jobid IS NOT NULL AND clientid IS NOT NULL GROUP BY clientid, jobid)
SELECT clientid,
       row_number() OVER (PARTITION BY clientid ORDER BY shortfall DESC, jobid)::INTEGER AS place,
       jobid, shortfall
FROM jobs WHERE shortfall > 0 QUALIFY place <= 10"""
