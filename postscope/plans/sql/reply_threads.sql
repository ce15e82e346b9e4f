-- reply_threads: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH RECURSIVE links AS (
  SELECT id AS a, in_reply_to_status_id AS b FROM tweets WHERE in_reply_to_status_id IS NOT NULL
  UNION SELECT in_reply_to_status_id, id FROM tweets WHERE in_reply_to_status_id IS NOT NULL
),
reached AS (
  SELECT a AS start, a AS node FROM links
  UNION SELECT reached.start, links.b FROM reached JOIN links ON reached.node = links.a
),
thread AS (SELECT node AS id, min(start) AS component FROM reached GROUP BY node)
SELECT min(id) AS thread_id, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS accounts,
       make_timestamp(min(created_at) * 1000000) AS first_at, make_timestamp(max(created_at) * 1000000) AS last_at
FROM tweets JOIN thread USING (id) GROUP BY component HAVING count(DISTINCT id) > 1
