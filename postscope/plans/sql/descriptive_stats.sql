-- descriptive_stats: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH v AS (
  SELECT unnest(['id', 'favorite_count', 'retweet_count', 'text_start', 'text_stop']) AS column_name,
         unnest([id, favorite_count, retweet_count, display_text_range[1], display_text_range[2]]) AS value
  FROM tweets
),
r AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS k,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM v WHERE value IS NOT NULL
),
modes AS (
  SELECT DISTINCT ON (column_name) column_name, value FROM r GROUP BY column_name, value ORDER BY column_name, count(*) DESC, value
)
SELECT column_name, 'COUNT' AS stat, count(value) AS value FROM v GROUP BY column_name
UNION ALL SELECT column_name, 'MEAN', (sum(value) // count(*))::BIGINT FROM r GROUP BY column_name
UNION ALL SELECT column_name, 'MEDIAN', value FROM r WHERE k = n // 2 + 1
UNION ALL SELECT column_name, 'MODE', value FROM modes
UNION ALL SELECT column_name, 'MIN', min(value) FROM r GROUP BY column_name
UNION ALL SELECT column_name, 'MAX', max(value) FROM r GROUP BY column_name
UNION ALL SELECT column_name, 'P' || (25 * q), value FROM r, range(1, 5) AS quarter(q) WHERE k = q * (n // 4) + least(q, n % 4) AND (n >= 4 OR q <= n)
