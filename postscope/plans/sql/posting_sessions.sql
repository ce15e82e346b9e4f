-- posting_sessions: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH posts AS (SELECT DISTINCT ON (id) * FROM tweets ORDER BY id, retweet_count DESC, favorite_count DESC, favorited DESC),
b AS (SELECT user_id, created_at, id, coalesce(created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id) >= 1800, true)::INT AS begins FROM posts),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY created_at, id) AS session FROM b)
SELECT user_id, make_timestamp(min(created_at) * 1000000) AS started_at, make_timestamp(max(created_at) * 1000000) AS ended_at, count(*) AS posts
FROM s GROUP BY user_id, session
