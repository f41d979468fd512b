"""DuckDB SQL for feature drift, using the population stability index (PSI) over binned values."""

from jobforecast.plans.extraction_sql import PAID_TRAINING_TABLE
from jobforecast.plans.shared_sql import PAID_ADS

_MEASURES = "cpa, visits, age, num_sources"
_CATEGORIES = "state, city, onetcode"

FEATURE_DRIFT = f"""WITH {PAID_ADS},
sides AS (
    SELECT true AS past, {_MEASURES}, {_CATEGORIES} FROM typed_ads UNION ALL
    SELECT false, {_MEASURES}, {_CATEGORIES} FROM ({PAID_TRAINING_TABLE})),
numbers AS (
    SELECT past, feature, x FROM sides UNPIVOT INCLUDE NULLS (x FOR feature IN ({_MEASURES}))),
texts AS (
    SELECT past, feature, x, bool_or(past) OVER (PARTITION BY feature, x) AS seen
    FROM sides UNPIVOT INCLUDE NULLS (x FOR feature IN ({_CATEGORIES}))),
ranked AS (
    SELECT feature, x, count(*) OVER (PARTITION BY feature ORDER BY x) AS up_to,
           count(*) OVER (PARTITION BY feature) AS total
    FROM numbers WHERE past AND x IS NOT NULL),
borders AS (
    SELECT feature, min(x) AS border FROM ranked JOIN range(11) tenths(n) ON 10 * up_to >= n * total
    GROUP BY feature, n),
scales AS (SELECT feature, list(border ORDER BY border) AS marks FROM borders GROUP BY feature),
binned AS (
    SELECT past, feature, x IS NULL AS missing,
           coalesce(len([b FOR b IN marks[2:10] IF b < x]), 0)::VARCHAR AS bin,
           NOT coalesce(x BETWEEN marks[1] AND marks[11], false) AS outside
    FROM numbers LEFT JOIN scales USING (feature)
    UNION ALL
    SELECT past, feature, x IS NULL, if(seen, x, NULL), NOT seen FROM texts),
bins AS (
    SELECT feature, missing, count(*) FILTER (past) AS before, count(*) FILTER (NOT past) AS now,
           count(*) FILTER (outside AND NOT missing) AS outside_rows
    FROM binned GROUP BY feature, missing, bin),
shares AS (
    SELECT *, (before + 0.5) / sum(before + 0.5) OVER (PARTITION BY feature) AS p,
           (now + 0.5) / sum(now + 0.5) OVER (PARTITION BY feature) AS c
    FROM bins)
SELECT feature, sum(before * missing::INTEGER)::BIGINT AS history_missing,
       sum(now * missing::INTEGER)::BIGINT AS current_missing,
       sum(outside_rows)::BIGINT AS current_outside, sum((c - p) * ln(c / p)) AS psi
FROM shares GROUP BY feature"""
