"""DuckDB SQL for the cleaning, encoding and splitting queries."""

from jobforecast.plans.shared_sql import (
    BROAD_CODE,
    DETAILED_CODE,
    SPLIT_HASH,
    PAID_ADS,
    SPLIT_NAME,
    parse_number_or_sentinel,
    parse_number,
    frequency_rank,
)

CLEAN_PAID_HISTORY = f"WITH {PAID_ADS} SELECT * FROM clean_ads"

CLEAN_SPEND_HISTORY = f"""
SELECT jobid, clientid, {parse_number("applicationspaid")} AS applications, {parse_number_or_sentinel("spend")} AS spend,
       {parse_number_or_sentinel("visitsorganic")} AS visits, {parse_number_or_sentinel("age")} AS age,
       coalesce({BROAD_CODE}, 99999) AS onet_broad, state, city
FROM spend_history WHERE applications IS NOT NULL"""

_HISTORY = (
    f"history AS (SELECT state, city, {DETAILED_CODE} AS onetcode FROM paid_history)"
)

INDEX_CATEGORIES = f"""WITH {_HISTORY},
occurrences AS (
    SELECT column_name, category, 1 AS n
    FROM history UNPIVOT INCLUDE NULLS (category FOR column_name IN (state, city, onetcode))
    UNION ALL SELECT unnest(['state', 'city', 'onetcode']), NULL, 0)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name
            ORDER BY category IS NULL, sum(n) DESC, category) - 1)::INTEGER AS category_index,
       category, sum(n)::BIGINT AS row_count
FROM occurrences GROUP BY column_name, category"""

INDEX_UNSEEN_CATEGORIES = f"""WITH {_HISTORY}
SELECT jobid, clientid, {frequency_rank("job.state", "history", "state")} AS indexed_location,
       {frequency_rank("job.city", "history", "city")} AS indexed_city,
       {frequency_rank("job.onetcode", "history", "onetcode")} AS indexed_onet
FROM (SELECT * REPLACE ({DETAILED_CODE} AS onetcode) FROM job_records) job"""

_TOKENS = r"""lists AS (
    SELECT *, regexp_split_to_array(lower(source), pattern) AS parts
    FROM (SELECT *, unnest(['whitespace', 'list']) AS split_mode,
                 unnest(['[ \t\n\v\f\r]', ', ']) AS pattern
          FROM (SELECT *, row_number() OVER () AS ad FROM paid_history))),
tokens AS (
    SELECT * FROM (
        SELECT ad, jobid, clientid, split_mode,
               (generate_subscripts(parts, 1) - 1)::INTEGER AS token_no, unnest(parts) AS token
        FROM lists)
    QUALIFY token_no <= max(token_no) FILTER (token <> '') OVER (PARTITION BY ad, split_mode))"""

TOKENIZE_SOURCES = f"WITH {_TOKENS} SELECT * EXCLUDE (ad) FROM tokens"

COUNT_VECTORIZE = f"""WITH {_TOKENS},
words AS (SELECT * FROM tokens WHERE split_mode = 'whitespace')
SELECT jobid, clientid, token, {frequency_rank("counted.token", "words", "token")} AS token_index,
       token_count
FROM (SELECT ad, jobid, clientid, token, count(*) AS token_count FROM words GROUP BY ALL) counted"""

ASSEMBLE_FEATURE_SETS = f"""WITH {PAID_ADS},
encoded AS (
    SELECT * REPLACE ({frequency_rank("ad.state", "clean_ads", "state")} AS state,
                      {frequency_rank("ad.onetcode", "clean_ads", "onetcode")} AS onetcode)
    FROM clean_ads ad)
SELECT jobid, clientid, applications, feature_set, x[1] AS x1, x[2] AS x2, x[3] AS x3
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS feature_set,
             unnest([[cpa, visits], [cpa], [cpa, age, num_sources], [cpa, age], [cpa, state],
                     [cpa, onetcode]]) AS x
      FROM encoded)"""

DECLARE_LABEL_CLASSES = f"""WITH {PAID_ADS},
valid AS (
    SELECT applications::BIGINT AS label FROM typed_ads
    WHERE applications >= 0 AND applications = floor(applications))
SELECT label, count(*) AS row_count, (SELECT max(label) + 1 FROM valid) AS num_classes,
       (SELECT count(*) FROM paid_history) - (SELECT count(*) FROM valid) AS invalid_rows
FROM valid GROUP BY label"""

TRAIN_TEST_SPLIT = f"""
SELECT jobid, clientid, onetcode, {SPLIT_NAME} AS side, ({SPLIT_HASH} // 100 % 3)::INTEGER AS fold_of_3,
       ({SPLIT_HASH} // 100 % 4)::INTEGER AS fold_of_4
FROM paid_history"""
