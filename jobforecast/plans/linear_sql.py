"""DuckDB SQL for the linear model queries that use only CPA and visits as features."""

from jobforecast.plans.shared_sql import (
    RAW_PREDICTION,
    PAID_ADS,
    PRICED_JOBS,
    SCORED_ADS,
    SPLIT_NAME,
    round_half_up_to_count,
    least_squares,
)

LINEAR_FORECAST = f"""WITH {SCORED_ADS}
SELECT jobid, clientid, applications, cpa, visits, prediction FROM test_ads"""

PER_CLIENT_LINEAR_MODELS = f"""WITH {PAID_ADS},
models AS ({least_squares("complete_ads", "clientid")})
SELECT clientid, row_count, intercept, coef_cpa, coef_visits,
       sqrt(avg(({RAW_PREDICTION} - applications) ** 2)) AS rmse
FROM complete_ads JOIN models ON clientid = grouped WHERE row_count >= 10
GROUP BY clientid, row_count, intercept, coef_cpa, coef_visits"""

EVENTS_TO_FORECAST = f"""WITH {PRICED_JOBS},
jobs AS (SELECT *, {SPLIT_NAME} AS side FROM priced_jobs SEMI JOIN job_records USING (jobid, clientid)),
model AS ({least_squares("jobs WHERE side = 'train'")})
SELECT jobid, clientid, visits, applications, cpa, {round_half_up_to_count(RAW_PREDICTION)} AS prediction
FROM jobs LEFT JOIN model ON true WHERE side = 'test'"""

SCORE_CURRENT_JOBS = f"""WITH {PRICED_JOBS}, {PAID_ADS},
model AS ({least_squares("labelled_ads")})
SELECT jobid, clientid, visits, applications, cpa, {round_half_up_to_count(RAW_PREDICTION)} AS prediction
FROM priced_jobs LEFT JOIN model ON true"""

MONTHLY_BACKTEST = f"""WITH {PRICED_JOBS},
jobs AS (SELECT *, date_trunc('month', last_event)::DATE AS ended FROM priced_jobs),
months AS (SELECT DISTINCT ended AS month_start FROM jobs),
models AS ({least_squares("months JOIN jobs ON ended < month_start", "month_start")})
SELECT ended AS month_start, row_count AS train_jobs, count(*) AS test_jobs,
       sqrt(avg(({RAW_PREDICTION} - applications) ** 2)) AS rmse,
       avg(abs({RAW_PREDICTION} - applications)) AS mae
FROM jobs JOIN models ON ended = grouped WHERE row_count >= 10 GROUP BY ended, row_count"""
