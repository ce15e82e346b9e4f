-- post_search: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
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
t AS (SELECT id, regexp_extract_all(lower(just_text), '[\p{L}\p{N}_]{2,}') AS terms FROM vis),
l AS (SELECT id, len(terms) AS l, terms FROM t WHERE len(terms) > 0),
n AS (SELECT count(*) AS n, avg(l) AS mean FROM l),
f AS (SELECT id, l, term, count(*) AS f FROM (SELECT id, l, unnest(terms) AS term FROM l) GROUP BY id, l, term),
m AS (SELECT term, count(*) AS m FROM f GROUP BY term),
q AS (SELECT query, unnest(string_split(query, ' ')) AS term FROM (VALUES ('proud support'), ('dangerous crisis'), ('great win')) v(query)),
s AS (
  SELECT query, id, sum(ln(1 + (n.n - m + 0.5) / (m + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / n.mean))) AS score
  FROM q JOIN f USING (term) JOIN m USING (term), n GROUP BY query, id
)
SELECT query, rank::INT AS rank, id, score FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, id) AS rank FROM s) WHERE rank <= 10
