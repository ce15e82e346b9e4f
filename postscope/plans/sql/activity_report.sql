-- activity_report: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH parts AS (
  SELECT 'hour' AS grain, strftime(make_timestamp(created_at * 1000000), '%H') AS part FROM tweets
  UNION ALL SELECT 'month', strftime(make_timestamp(created_at * 1000000), '%m') FROM tweets
  UNION ALL SELECT 'year', strftime(make_timestamp(created_at * 1000000), '%Y') FROM tweets
),
counts AS (SELECT grain, part, count(*) AS cnt FROM parts GROUP BY 1, 2),
r AS (SELECT grain, cnt, row_number() OVER (PARTITION BY grain ORDER BY cnt) AS rn, count(*) OVER (PARTITION BY grain) AS n FROM counts),
modes AS (SELECT grain, cnt, row_number() OVER (PARTITION BY grain ORDER BY count(*) DESC, cnt ASC) AS k FROM counts GROUP BY grain, cnt)
SELECT grain, 'COUNT' AS stat, count(*)::BIGINT AS value FROM counts GROUP BY grain
UNION ALL SELECT grain, 'MEAN', trunc(avg(cnt))::BIGINT FROM counts GROUP BY grain
UNION ALL SELECT grain, 'MEDIAN', cnt FROM r WHERE rn = n // 2 + 1
UNION ALL SELECT grain, 'MODE', cnt FROM modes WHERE k = 1
UNION ALL SELECT grain, 'MIN', min(cnt) FROM counts GROUP BY grain
UNION ALL SELECT grain, 'MAX', max(cnt) FROM counts GROUP BY grain
UNION ALL SELECT r.grain, 'P' || (q.q * 25)::VARCHAR, r.cnt FROM r, (VALUES (1), (2), (3), (4)) q(q)
  WHERE r.rn = q.q * (r.n // 4) + least(q.q, r.n % 4)
