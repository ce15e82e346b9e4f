-- repost_sources: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH posts AS (SELECT DISTINCT ON (id) * FROM tweets ORDER BY id, retweet_count DESC, favorite_count DESC, favorited DESC),
r AS (SELECT id, created_at, substring(text, 5) AS rest, instr(substring(text, 5), ':') AS colon FROM posts WHERE starts_with(text, 'RT @')),
b AS (SELECT *, substring(rest, 1, colon - 1) AS handle, regexp_replace(substring(rest, colon + 1), '\A[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+\z', '', 'g') AS body FROM r),
s AS (SELECT *, ends_with(body, '…') AS cut, CASE WHEN ends_with(body, '…') THEN regexp_replace(body, '[\s\x0b\x{85}\p{Z}]*…\z', '') ELSE body END AS stem FROM b),
p AS (SELECT *, regexp_replace(text, '\A[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+\z', '', 'g') AS whole FROM posts),
f AS (
  SELECT s.id, max((p.created_at, p.id, p.user_id)) AS found
  FROM s LEFT JOIN p ON p.screen_name = s.handle AND p.created_at < s.created_at AND s.colon > 0 AND s.body <> ''
    AND (p.whole = s.stem OR (s.cut AND starts_with(p.whole, s.stem)))
  WHERE true GROUP BY s.id
)
SELECT id, found[2] AS source_id, found[3] AS source_user_id FROM f
