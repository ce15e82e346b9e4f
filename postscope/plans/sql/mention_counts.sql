-- mention_counts: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH ments AS (
  SELECT id, created_at, user_id, unnest(range(len(entities.user_mentions))) AS pos, unnest(entities.user_mentions) AS m
  FROM tweets
)
SELECT arg_min(m.name, struct_pack(a := id, b := pos, c := m.name)) AS name, m.screen_name AS screen_name, count(*) AS mention_count FROM ments GROUP BY m.screen_name
