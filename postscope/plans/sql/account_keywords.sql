-- account_keywords: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH vis AS (
  SELECT *,
    CASE WHEN display_text_range[1] IS NULL OR display_text_range[2] IS NULL OR text IS NULL THEN NULL
         WHEN least(greatest(display_text_range[2], 0), length(text)) <= least(greatest(display_text_range[1], 0), length(text)) THEN ''
         ELSE substring(text,
                        least(greatest(display_text_range[1], 0), length(text)) + 1,
                        least(greatest(display_text_range[2], 0), length(text)) - least(greatest(display_text_range[1], 0), length(text)))
    END AS just_text,
    make_timestamp(created_at * 1000000) AS ts
  FROM tweets
),
w AS (SELECT user_id, unnest(string_split(lower(just_text), ' ')) AS word FROM vis),
c AS (SELECT user_id, word, count(*) AS cnt FROM w WHERE word NOT IN (SELECT stopword FROM stopwords) GROUP BY user_id, word),
s AS (
  SELECT *, cnt * ln((SELECT count(DISTINCT user_id) FROM c) / accounts) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS accounts FROM c)
  WHERE accounts < (SELECT count(DISTINCT user_id) FROM c)
)
SELECT user_id, rank::INT AS rank, word, cnt, accounts, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, word) AS rank FROM s) WHERE rank <= 20
