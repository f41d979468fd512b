"""DuckDB SQL for the profiling queries that compute exact results."""

from itertools import combinations

from jobforecast.plans.shared_sql import (
    BROAD_CODE,
    DETAILED_CODE,
    MAJOR_CODE,
    PAID_ADS,
    parse_number,
)

HISTORY_COLUMN_AUDIT = f"""
WITH cells AS (
    SELECT 'paid_history' AS table_name, column_name, cell FROM paid_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (applications, cpa, visits, age, num_sources))
    UNION ALL
    SELECT 'spend_history', column_name, cell FROM spend_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (applicationspaid, spend, visitsorganic, age)))
SELECT table_name, column_name, count(x) AS number_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(cell) FILTER (x IS NULL) AS malformed_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       avg(coalesce(x, 99999)) AS mean_filled
FROM (SELECT *, {parse_number("cell")} AS x FROM cells) GROUP BY table_name, column_name"""

OCCUPATION_CODE_LEVELS = rf"""
SELECT onetcode, count(*) AS record_count, {DETAILED_CODE} AS detailed, {BROAD_CODE} AS broad,
       {MAJOR_CODE} AS major, regexp_full_match(onetcode, '\d\d-\d\d\d\d\.\d\d') AS well_formed
FROM job_records WHERE onetcode IS NOT NULL GROUP BY onetcode"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS a, {b} AS b FROM typed_ads"
    for a, b in combinations(["age", "applications", "cpa", "num_sources", "visits"], 2)
)

FEATURE_CORRELATIONS = f"""WITH {PAID_ADS},
ranked AS (
    SELECT *,
           rank() OVER (pair ORDER BY a) + count(*) OVER (pair ORDER BY a) AS twice_rank_a,
           rank() OVER (pair ORDER BY b) + count(*) OVER (pair ORDER BY b) AS twice_rank_b
    FROM ({_PAIRS}) WHERE a IS NOT NULL AND b IS NOT NULL
    WINDOW pair AS (PARTITION BY column_a, column_b))
SELECT column_a, column_b, count(*) AS row_count, nullif(corr(a, b), 'NaN') AS pearson,
       nullif(corr(twice_rank_a, twice_rank_b), 'NaN') AS spearman
FROM ranked GROUP BY column_a, column_b"""

CATEGORY_EFFECTS = f"""WITH {PAID_ADS},
means AS (
    SELECT *, avg(applications) OVER (PARTITION BY column_name, category) AS category_mean
    FROM clean_ads UNPIVOT INCLUDE NULLS (category FOR column_name IN (state, city, onetcode)))
SELECT column_name, count(DISTINCT [category]) AS category_count,
       var_pop(category_mean) / nullif(var_pop(applications), 0) AS explained,
       1 - (1 - explained) * (count(*) - 1) / nullif(count(*) - category_count, 0) AS adjusted
FROM means GROUP BY column_name"""
