-- explode_mentions: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH ments AS (
  SELECT id, created_at, user_id, unnest(range(len(entities.user_mentions))) AS pos, unnest(entities.user_mentions) AS m
  FROM tweets
)
SELECT id, pos::INT AS pos, m.id AS mention_id, m.name AS name, m.screen_name AS screen_name FROM ments
