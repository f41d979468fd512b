"""DuckDB SQL for the final state of the streaming tables after all input has been processed."""

from jobforecast.plans.extraction_sql import JOB_DIMENSION, JOB_FEATURES_UPSERT
from jobforecast.plans.shared_sql import PAID_EVENTS, TRAFFIC_AGGS, total

STREAM_EVENT_LANDING = f"""
SELECT CASE WHEN coalesce(jobid, '') = '' THEN 'no_jobid'
            WHEN clientid IS NULL THEN 'no_clientid' ELSE 'landed' END AS outcome,
       timestamp::DATE AS event_date, count(*) AS event_count,
       {total("applicationspaid")} AS applications, {total("bestcost")} AS logged_cost
FROM ad_events GROUP BY outcome, event_date"""

STREAM_JOB_FEATURES = f"SELECT * EXCLUDE (last_batch) FROM ({JOB_FEATURES_UPSERT})"

STREAM_DAILY_SOURCE_CPA = f"""WITH {PAID_EVENTS}
SELECT timestamp::DATE AS event_date, source, {TRAFFIC_AGGS},
       count(*) FILTER (loadedat > timestamp + INTERVAL 24 HOURS) AS late_events
FROM paid_events WHERE timestamp IS NOT NULL GROUP BY event_date, source"""

STREAM_JOB_DIMENSION = JOB_DIMENSION
