-- interaction_edges: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH ments AS (
  SELECT id, created_at, user_id, unnest(range(len(entities.user_mentions))) AS pos, unnest(entities.user_mentions) AS m
  FROM tweets
),
e AS (
  SELECT user_id, 'mention' AS kind, m.screen_name AS target FROM ments
  UNION ALL SELECT user_id, 'reply', in_reply_to_screen_name FROM tweets WHERE in_reply_to_screen_name != 'null'
  UNION ALL SELECT user_id, 'retweet', substring(split_part(split_part(text, ': ', 1), ' ', 2), 2) FROM tweets WHERE starts_with(text, 'RT @')
  UNION ALL SELECT user_id, 'public', substring(split_part(text, ' ', 1), 3) FROM tweets WHERE starts_with(text, '.@')
)
SELECT user_id, kind, target, count(*) AS cnt FROM e WHERE target IS NOT NULL GROUP BY 1, 2, 3
