-- negative_tweets: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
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
rows AS (SELECT row_number() OVER () AS rk, id, user_id, screen_name, created_at, just_text FROM vis),
lex AS (SELECT word, avg(polarity) AS polarity, avg(intensity) AS intensity FROM lexicon WHERE word IS NOT NULL GROUP BY word),
toks AS (
  SELECT rk, unnest(range(len(regexp_extract_all(lower(just_text), '[\p{L}'']+')))) AS pos,
         unnest(regexp_extract_all(lower(just_text), '[\p{L}'']+')) AS tok
  FROM rows
),
ctx AS (
  SELECT rk, pos, tok, lag(tok, 1) OVER (PARTITION BY rk ORDER BY pos) AS p1, lag(tok, 2) OVER (PARTITION BY rk ORDER BY pos) AS p2 FROM toks
),
scored AS (
  SELECT ctx.rk, ctx.pos,
    CASE WHEN (coalesce(p1 IN ('no', 'not', 'never') OR ends_with(p1, 'n''t'), false))
           OR (b.intensity IS NOT NULL AND coalesce(p2 IN ('no', 'not', 'never') OR ends_with(p2, 'n''t'), false))
         THEN -0.5 * least(greatest(a.polarity * coalesce(b.intensity, 1.0), -1.0), 1.0)
         ELSE least(greatest(a.polarity * coalesce(b.intensity, 1.0), -1.0), 1.0) END AS s
  FROM ctx JOIN lex a ON a.word = ctx.tok AND a.polarity IS NOT NULL
  LEFT JOIN lex b ON b.word = ctx.p1 AND b.intensity IS NOT NULL
),
per_row AS (
  -- Mean in token order, rounded half away from zero on its shortest decimal form.
  SELECT rk, round(((sum(s ORDER BY pos)) / count(*))::VARCHAR::DECIMAL(38, 18), 6)::DOUBLE AS sentiment FROM scored GROUP BY rk
),
sent AS (SELECT rows.*, coalesce(per_row.sentiment, 0.0) AS sentiment FROM rows LEFT JOIN per_row USING (rk))
SELECT row_number() OVER (ORDER BY sentiment ASC, id ASC NULLS FIRST, screen_name ASC NULLS FIRST, just_text ASC NULLS FIRST) AS position,
  id, screen_name, just_text, sentiment
FROM sent WHERE sentiment < 0.0
