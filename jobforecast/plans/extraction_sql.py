"""The extraction queries as DuckDB SQL. Unlike the operators, it joins first and groups later."""

from jobforecast.plans.shared_sql import (
    PAID_EVENTS,
    PRICED_JOBS,
    concat_distinct,
    total,
)

_BATCH = "CASE WHEN loadedat >= '2024-12-01' THEN 3 WHEN loadedat >= '2024-11-01' THEN 2 ELSE 1 END"

_FEATURES = f"""{PAID_EVENTS},
codes AS (
    SELECT jobid, clientid, onetcode, {concat_distinct("state")} AS state, min(city) AS city,
           avg(epoch_us(datecreatedclient)) AS created, max({_BATCH}) AS record_batch
    FROM job_records GROUP BY jobid, clientid, onetcode),
features AS (
    SELECT jobid, clientid, onetcode, count(DISTINCT source) AS num_sources,
           sum(visitspaid)::BIGINT AS visits, sum(applicationspaid)::BIGINT AS applications,
           (epoch_us(max(timestamp)) - created) / 86400e6 AS age,
           sum(earned) / nullif(applications, 0) / 10000 AS cpa,
           {concat_distinct("source")} AS source, state, city,
           greatest(max({_BATCH}), record_batch) AS last_batch
    FROM paid_events JOIN codes USING (jobid, clientid)
    GROUP BY jobid, clientid, onetcode, state, city, created, record_batch
    HAVING cpa <> 0)"""

JOB_FEATURES = f"""WITH {_FEATURES}
SELECT source, num_sources, state, onetcode, visits, applications, age, cpa FROM features"""

PAID_TRAINING_TABLE = f"WITH {_FEATURES} SELECT * EXCLUDE (last_batch) FROM features"

JOB_FEATURES_UPSERT = (
    f"WITH {_FEATURES} SELECT * EXCLUDE (source, state, city) FROM features"
)

SPEND_TRAINING_TABLE = """
SELECT jobid, clientid, sum(applicationspaid)::BIGINT AS applicationspaid,
       sum(bestcost) / 10000 AS spend, sum(visitsorganic)::BIGINT AS visitsorganic,
       (epoch_us(max(timestamp)) - created) / 86400e6 AS age, onetcode, state, city
FROM ad_events JOIN (
    SELECT jobid, clientid, avg(epoch_us(datecreatedclient)) AS created,
           min(onetcode) AS onetcode, min(state) AS state, min(city) AS city
    FROM job_records GROUP BY jobid, clientid) USING (jobid, clientid)
WHERE jobid <> ''
GROUP BY jobid, clientid, created, onetcode, state, city"""

JOB_DIMENSION = f"""
SELECT jobid, clientid, onetcode, count(*) AS record_count, {concat_distinct("state")} AS state,
       avg(epoch_us(datecreatedclient)) / 1e6 AS created
FROM job_records GROUP BY jobid, clientid, onetcode"""

EXTRACTION_AUDIT = f"""
WITH marked AS (
    SELECT *, CASE
        WHEN coalesce(jobid, '') = '' THEN 'no_jobid'
        WHEN medium IS DISTINCT FROM 'CPA' THEN 'other_medium'
        WHEN NOT EXISTS (FROM job_records r WHERE r.jobid = e.jobid AND r.clientid = e.clientid)
            THEN 'no_job_record' END AS early
    FROM ad_events e),
judged AS (
    SELECT *, coalesce(early, CASE
        WHEN coalesce(sum(applicationspaid) OVER job, 0) = 0 THEN 'no_applications'
        WHEN coalesce(sum(if(applicationspaid = 0, 0, bestcost)) OVER job, 0) = 0 THEN 'no_cost'
        ELSE 'kept' END) AS outcome
    FROM marked WINDOW job AS (PARTITION BY jobid, clientid, early))
SELECT clientid, outcome, count(*) AS event_count, {total("applicationspaid")} AS applications,
       {total("bestcost")} AS logged_cost
FROM judged GROUP BY clientid, outcome"""

UNMATCHED_JOBS = f"""
SELECT * FROM (
    SELECT jobid, clientid, 'record' AS missing, count(*) AS row_count,
           {total("applicationspaid")} AS applications
    FROM ad_events ANTI JOIN job_records USING (jobid, clientid) GROUP BY jobid, clientid
    UNION ALL
    SELECT jobid, clientid, 'events', count(*), 0
    FROM job_records ANTI JOIN ad_events USING (jobid, clientid) GROUP BY jobid, clientid)
WHERE jobid <> '' AND clientid IS NOT NULL"""

MULTI_CODE_OVERCOUNT = f"""WITH {PRICED_JOBS},
code_counts AS (
    SELECT jobid, clientid, count(*) AS codes
    FROM (SELECT DISTINCT jobid, clientid, onetcode FROM job_records) GROUP BY jobid, clientid)
SELECT clientid, count(*) AS job_count, count(*) FILTER (codes > 1) AS multi_code_jobs,
       {total("codes")} AS feature_rows, {total("applications")} AS applications,
       {total("(codes - 1) * applications")} AS repeated_applications
FROM priced_jobs JOIN code_counts USING (jobid, clientid) GROUP BY clientid"""

ENRICH_EVENTS = f"""
SELECT ad_events.* EXCLUDE (timestamp, loadedat), epoch_us(timestamp) / 1e6 AS event_time,
       onetcode, state, created
FROM ad_events JOIN ({JOB_DIMENSION}) USING (jobid, clientid) WHERE jobid <> ''"""
