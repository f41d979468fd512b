"""DuckDB SQL fragments shared by multiple queries."""


def parse_number(column: str) -> str:
    """Build SQL to parse a string as a finite double, falling back to null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({column} AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def parse_number_or_sentinel(column: str) -> str:
    """Build SQL to parse a string as a finite double, falling back to the sentinel value."""
    return f"coalesce({parse_number(column)}, 99999)"


def concat_distinct(column: str) -> str:
    """Build a SQL aggregate that joins sorted distinct values into a comma-separated string."""
    return f"coalesce(string_agg(DISTINCT {column}, ', ' ORDER BY {column}), '')"


def total(expr: str) -> str:
    """Build a SQL aggregate that sums an expression as a BIGINT, treating nulls as zero."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def onet_code_prefix(pattern: str) -> str:
    """Build SQL to extract the occupation code prefix before ``pattern``, without hyphens."""
    return f"replace(regexp_split_to_array(onetcode, '{pattern}')[1], '-', '')"


def frequency_rank(expr: str, table: str, column: str) -> str:
    """Build SQL for a value's frequency rank in a column; null and unseen values rank last."""
    return f"""coalesce(
        (SELECT place FROM (
            SELECT {column} AS known,
                   row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS place
            FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}) WHERE known = {expr}),
        (SELECT count(DISTINCT {column}) FROM {table}))::INTEGER"""


def round_half_up_to_count(expr: str) -> str:
    """Build SQL to round a value half up, clamping negatives to zero."""
    return f"CASE WHEN {expr} < 0.5 THEN 0.0 ELSE round({expr}) END"


def least_squares(relation: str, group_key: str = "0") -> str:
    """Build SQL to regress applications on cpa and visits per group, using Cramer's rule."""
    return f"""
    SELECT grouped, row_count, coef_cpa, coef_visits,
           mean_label - coef_cpa * mean_cpa - coef_visits * mean_visits AS intercept
    FROM (
        SELECT *, nullif(cc * vv - cv * cv, 0) AS determinant,
               (cy * vv - vy * cv) / determinant AS coef_cpa,
               (vy * cc - cy * cv) / determinant AS coef_visits
        FROM (
            SELECT {group_key} AS grouped, count(*) AS row_count, avg(applications) AS mean_label,
                   avg(cpa) AS mean_cpa, avg(visits) AS mean_visits,
                   var_pop(cpa) AS cc, var_pop(visits) AS vv, covar_pop(cpa, visits) AS cv,
                   covar_pop(cpa, applications) AS cy, covar_pop(visits, applications) AS vy
            FROM {relation} GROUP BY grouped))"""


DETAILED_CODE = onet_code_prefix(r"\.")
BROAD_CODE = parse_number(onet_code_prefix(r"[0-9]\."))
MAJOR_CODE = parse_number(onet_code_prefix(r"[0-9]{4}\."))

SPLIT_HASH = "('0x' || md5('42|' || coalesce(jobid, '') || '|' || coalesce(clientid, ''))[:8])::BIGINT"
SPLIT_NAME = f"if({SPLIT_HASH} % 100 < 70, 'train', 'test')"
RAW_PREDICTION = "(intercept + coef_cpa * cpa + coef_visits * visits)"

PAID_EVENTS = """paid_events AS (
    SELECT *, CASE WHEN applicationspaid = 0 THEN 0 ELSE bestcost END AS earned
    FROM ad_events WHERE medium = 'CPA' AND jobid <> ''),
job_events AS (SELECT * FROM paid_events WHERE clientid IS NOT NULL)"""

TRAFFIC_AGGS = f"""{total("visitspaid")} AS visits, {total("applicationspaid")} AS applications,
    {total("earned")} / 10000 AS cost, cost / nullif(applications, 0) AS cpa"""

PRICED_JOBS = f"""{PAID_EVENTS},
priced_jobs AS (
    SELECT jobid, clientid, {TRAFFIC_AGGS}, max(timestamp) AS last_event
    FROM job_events GROUP BY jobid, clientid HAVING applications <> 0 AND cost <> 0)"""

_PAID_MEASURES = ("cpa", "visits", "age", "num_sources")

PAID_ADS = f"""typed_ads AS (
    SELECT * REPLACE ({parse_number("applications")} AS applications,
                      {", ".join(f"{parse_number(c)} AS {c}" for c in _PAID_MEASURES)}),
           {SPLIT_NAME} AS side
    FROM paid_history),
complete_ads AS (SELECT * FROM typed_ads WHERE applications + cpa + visits IS NOT NULL),
labelled_ads AS (
    SELECT * REPLACE ({", ".join(f"coalesce({c}, 99999) AS {c}" for c in _PAID_MEASURES)})
    FROM typed_ads WHERE applications IS NOT NULL),
clean_ads AS (SELECT * EXCLUDE (side) REPLACE ({DETAILED_CODE} AS onetcode) FROM labelled_ads)"""

SCORED_ADS = f"""{PAID_ADS},
model AS ({least_squares("labelled_ads WHERE side = 'train'")}),
scored_ads AS (
    SELECT labelled_ads.*, {RAW_PREDICTION} AS raw, {round_half_up_to_count(RAW_PREDICTION)} AS prediction
    FROM labelled_ads LEFT JOIN model ON true),
test_ads AS (SELECT *, prediction - applications AS error FROM scored_ads WHERE side = 'test')"""
