-- doc_term_matrix: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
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
sw AS (SELECT coalesce(list(stopword), []) AS words FROM stopwords),
nosw AS (SELECT row_number() OVER () AS rk, id, array_to_string(list_filter(string_split(lower(just_text), ' '), lambda t: NOT list_contains(sw.words, t)), ' ') AS text_no_sw FROM vis, sw),
terms AS (SELECT rk, id, unnest(regexp_extract_all(text_no_sw, '[\p{L}\p{N}_]{2,}')) AS term FROM nosw),
vocab AS (SELECT row_number() OVER (ORDER BY term) - 1 AS term_id, term FROM (SELECT DISTINCT term FROM terms))
SELECT id, term_id, count(*) AS cnt FROM terms JOIN vocab USING (term) GROUP BY rk, id, term_id
