"""DuckDB SQL equivalents of the individual extraction and preparation steps."""

from jobforecast.plans.extraction_sql import JOB_DIMENSION
from jobforecast.plans.shared_sql import (
    BROAD_CODE,
    DETAILED_CODE,
    MAJOR_CODE,
    PAID_ADS,
    PAID_EVENTS,
    SPLIT_NAME,
    parse_number_or_sentinel,
    concat_distinct,
    parse_number,
    frequency_rank,
)

SCAN_TABLE = "SELECT * FROM job_records"

FILTER_EVENTS = "SELECT * FROM ad_events WHERE medium = 'CPA' AND jobid <> ''"

EPOCH_SECONDS = """
SELECT jobid, clientid, epoch_us(datecreatedclient) / 1e6 AS created FROM job_records"""

MEAN_CREATED = f"SELECT jobid, clientid, onetcode, created FROM ({JOB_DIMENSION})"

DISTINCT_LIST = f"""
SELECT jobid, clientid, {concat_distinct("state")} AS state FROM job_records GROUP BY jobid, clientid"""

_ALL_EVENTS = (
    "job_events AS (FROM ad_events WHERE jobid <> '' AND clientid IS NOT NULL)"
)

COUNT_SOURCES = f"""WITH {_ALL_EVENTS}
SELECT jobid, clientid, count(DISTINCT source) AS num_sources
FROM job_events GROUP BY jobid, clientid"""

_TOTALS = (
    "sum(visitspaid)::BIGINT AS visits, sum(applicationspaid)::BIGINT AS applications"
)

JOB_TOTALS = f"""WITH {_ALL_EVENTS}
SELECT jobid, clientid, {_TOTALS} FROM job_events GROUP BY jobid, clientid"""

COST_PER_APPLICATION = f"""WITH {PAID_EVENTS}
SELECT jobid, clientid, sum(earned) / nullif(sum(applicationspaid), 0) / 10000 AS cpa
FROM job_events GROUP BY jobid, clientid"""

FILTER_VALID_CPA = f"SELECT * FROM ({COST_PER_APPLICATION}) WHERE cpa <> 0"

JOIN_EVENTS_JOBS = f"""WITH {_ALL_EVENTS}
SELECT jobid, clientid, onetcode, count(*) AS event_count, {_TOTALS}
FROM job_events JOIN ({JOB_DIMENSION}) USING (jobid, clientid)
GROUP BY jobid, clientid, onetcode"""

JOB_AGE_DAYS = f"""WITH {PAID_EVENTS}
SELECT jobid, clientid, onetcode, (epoch(max(timestamp)) - created) / 86400 AS age
FROM paid_events JOIN ({JOB_DIMENSION}) USING (jobid, clientid)
GROUP BY jobid, clientid, onetcode, created"""

PROJECT_COLUMNS = """
SELECT jobid, clientid, applicationspaid AS applications, spend, visitsorganic AS visits, age
FROM spend_history"""

DROP_COLUMNS = "SELECT * EXCLUDE (state, city, onetcode) FROM spend_history"

CAST_NUMERIC = f"""WITH {PAID_ADS}
SELECT jobid, clientid, cpa, visits, age, num_sources FROM typed_ads"""

FILL_MISSING = f"""
SELECT jobid, clientid, {parse_number_or_sentinel("cpa")} AS cpa, {parse_number_or_sentinel("visits")} AS visits,
       {parse_number_or_sentinel("age")} AS age, {parse_number_or_sentinel("num_sources")} AS num_sources
FROM paid_history"""

ONET_DETAILED = (
    f"SELECT jobid, clientid, onetcode, {DETAILED_CODE} AS detailed FROM paid_history"
)

ONET_BROAD = (
    f"SELECT jobid, clientid, onetcode, {BROAD_CODE} AS broad FROM paid_history"
)

ONET_MAJOR = (
    f"SELECT jobid, clientid, onetcode, {MAJOR_CODE} AS major FROM paid_history"
)

LABEL_CARDINALITY = f"""WITH {PAID_ADS}
SELECT coalesce(max(applications) + 1, 0)::BIGINT AS num_classes
FROM typed_ads WHERE applications >= 0 AND applications = floor(applications)"""

ASSEMBLE_FEATURES = f"""WITH {PAID_ADS}
SELECT jobid, clientid, unnest([0, 1]) AS place, unnest([cpa, visits]) AS value FROM clean_ads"""

ENCODE_FEATURES = f"""
WITH ads AS (
    SELECT *, {SPLIT_NAME} AS side FROM spend_history WHERE {parse_number("applicationspaid")} IS NOT NULL),
training AS (SELECT * FROM ads WHERE side = 'train')
SELECT jobid, clientid, side, {parse_number_or_sentinel("spend")} AS spend,
       {parse_number_or_sentinel("visitsorganic")} AS visitsorganic,
       {frequency_rank("ads.state", "training", "state")}::DOUBLE AS state,
       {frequency_rank("ads.city", "training", "city")}::DOUBLE AS city
FROM ads"""
