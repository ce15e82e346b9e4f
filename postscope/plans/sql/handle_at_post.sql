-- handle_at_post: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH posts AS (SELECT DISTINCT ON (id) * FROM tweets ORDER BY id, retweet_count DESC, favorite_count DESC, favorited DESC),
m AS (SELECT id, created_at, unnest(entities.user_mentions) AS m, generate_subscripts(entities.user_mentions, 1) - 1 AS pos FROM posts)
SELECT m.id, m.pos::INT AS pos, m.m.id AS mention_id, any_value(m.m.screen_name) AS mentioned_as, arg_max(p.screen_name, (p.created_at, p.id)) AS handle_then
FROM m LEFT JOIN posts p ON p.user_id = m.m.id AND p.created_at <= m.created_at
WHERE m.m.id IS NOT NULL GROUP BY m.id, m.pos, m.m.id
