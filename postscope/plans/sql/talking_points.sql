-- talking_points: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH posts AS (SELECT DISTINCT ON (id) * FROM tweets ORDER BY id, retweet_count DESC, favorite_count DESC, favorited DESC),
vis AS (
  SELECT *,
    CASE WHEN display_text_range[1] IS NULL OR display_text_range[2] IS NULL OR text IS NULL THEN NULL
         WHEN least(greatest(display_text_range[2], 0), length(text)) <= least(greatest(display_text_range[1], 0), length(text)) THEN ''
         ELSE substring(text,
                        least(greatest(display_text_range[1], 0), length(text)) + 1,
                        least(greatest(display_text_range[2], 0), length(text)) - least(greatest(display_text_range[1], 0), length(text)))
    END AS just_text,
    make_timestamp(created_at * 1000000) AS ts
  FROM posts
),
sw AS (SELECT coalesce(list(stopword), []) AS words FROM stopwords),
t AS (
  SELECT id, user_id, date_trunc('week', ts)::DATE AS week_start,
    list_filter(string_split(lower(just_text), ' '), lambda w: NOT list_contains(sw.words, w)) AS tokens
  FROM vis, sw WHERE NOT starts_with(text, 'RT @')
),
p AS (SELECT id, user_id, week_start, unnest(list_distinct([array_to_string(tokens[i:i+2], ' ') for i in range(1, len(tokens) - 1)])) AS phrase FROM t WHERE len(tokens) >= 3)
SELECT week_start, phrase, count(DISTINCT user_id) AS accounts, count(*) AS posts FROM p GROUP BY week_start, phrase HAVING count(DISTINCT user_id) > 1
