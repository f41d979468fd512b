"""DuckDB SQL equivalents of the exact (non-approximate) traffic reports."""

from jobforecast.plans.shared_sql import PAID_EVENTS, PRICED_JOBS, TRAFFIC_AGGS, total

ATTRIBUTE_COST = f"""
SELECT clientid, medium, count(*) AS event_count, {total("applicationspaid")} AS applications,
       {total("bestcost")} AS logged_cost,
       {total("if(applicationspaid = 0 OR medium <> 'CPA', 0, bestcost)")} AS attributed_cost
FROM ad_events GROUP BY clientid, medium"""

SOURCE_PERFORMANCE = f"""WITH {PAID_EVENTS}
SELECT source, count(DISTINCT (jobid, clientid)) AS job_count,
       count(DISTINCT clientid) AS client_count, {TRAFFIC_AGGS},
       applications / nullif(visits, 0) AS conversion
FROM job_events GROUP BY source"""

CLIENT_CPA_TREND = f"""WITH {PAID_EVENTS},
days AS (
    SELECT clientid, timestamp::DATE AS event_date, {TRAFFIC_AGGS}, {total("earned")} AS units
    FROM job_events WHERE timestamp IS NOT NULL GROUP BY clientid, event_date)
SELECT clientid, event_date, applications, cost,
       (sum(applications) OVER seven_days)::BIGINT AS applications_7d,
       sum(units) OVER seven_days / 10000 / nullif(applications_7d, 0) AS cpa_7d
FROM days
WINDOW seven_days AS (PARTITION BY clientid ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)"""

JOB_MONTH_END_SNAPSHOTS = f"""WITH {PAID_EVENTS},
months AS (
    SELECT DISTINCT jobid, clientid, date_trunc('month', timestamp)::DATE AS month_start
    FROM job_events)
SELECT jobid, clientid, month_start, count(DISTINCT source) AS num_sources, {TRAFFIC_AGGS}
FROM months JOIN job_events USING (jobid, clientid)
WHERE timestamp < month_start + INTERVAL 1 MONTH
GROUP BY jobid, clientid, month_start"""

APPLICATIONS_BY_AD_AGE = f"""WITH {PAID_EVENTS},
creation AS (
    SELECT jobid, clientid, avg(epoch_us(datecreatedclient)) AS created
    FROM job_records GROUP BY jobid, clientid)
SELECT floor((epoch_us(timestamp) - created) / 604800e6)::BIGINT AS age_week,
       count(DISTINCT (jobid, clientid)) AS job_count, {TRAFFIC_AGGS}
FROM job_events JOIN creation USING (jobid, clientid)
WHERE age_week IS NOT NULL GROUP BY age_week"""

MARKET_CPA_BENCHMARKS = f"""WITH {PRICED_JOBS},
places AS (
    SELECT jobid, clientid, state,
           if(regexp_matches(onetcode, '^[0-9][0-9]'), onetcode[:2], NULL) AS occupation
    FROM job_records),
cells AS (
    SELECT jobid, clientid, 'both' AS grain, occupation, state FROM places
    UNION SELECT jobid, clientid, 'occupation', occupation, NULL FROM places
    UNION SELECT jobid, clientid, 'state', NULL, state FROM places
    UNION SELECT jobid, clientid, 'all', NULL, NULL FROM places)
SELECT grain, occupation, state, count(*) AS job_count, sum(cost) / sum(applications) AS cpa,
       median(cpa) AS median_cpa
FROM cells JOIN priced_jobs USING (jobid, clientid)
WHERE applications > 0 AND cost > 0 GROUP BY grain, occupation, state"""
