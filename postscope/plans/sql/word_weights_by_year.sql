-- word_weights_by_year: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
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
w AS (SELECT strftime(ts, '%Y') AS year, unnest(string_split(lower(just_text), ' ')) AS word FROM vis),
c AS (SELECT year, word, count(*) AS cnt FROM w WHERE word NOT IN (SELECT stopword FROM stopwords) GROUP BY 1, 2),
r AS (SELECT year, word, cnt, row_number() OVER (PARTITION BY year ORDER BY cnt DESC, word ASC) AS rank, max(cnt) OVER (PARTITION BY year) AS top FROM c)
SELECT year, word, cnt, rank::INT AS rank, cnt / top AS weight FROM r WHERE rank <= 200
