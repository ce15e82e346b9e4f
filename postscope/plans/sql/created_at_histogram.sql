-- created_at_histogram: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH s AS (SELECT min(created_at)::DOUBLE AS lo_c, max(created_at)::DOUBLE AS hi_c FROM tweets),
e AS (
  SELECT CASE WHEN lo_c = hi_c THEN lo_c - 0.5 ELSE lo_c END AS lo0, CASE WHEN lo_c = hi_c THEN hi_c + 0.5 ELSE hi_c END AS hi0 FROM s
),
b AS (SELECT i::INT AS bin, lo0 + (i - 1) * ((hi0 - lo0) / 10) AS lo, lo0 + i * ((hi0 - lo0) / 10) AS hi FROM e, range(1, 11) r(i))
SELECT bin, lo, hi, (SELECT count(*) FROM tweets t WHERE t.created_at >= b.lo AND (t.created_at < b.hi OR b.bin = 10)) AS cnt FROM b
