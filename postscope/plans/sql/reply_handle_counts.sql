-- reply_handle_counts: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT who, count(*) AS count FROM (
  SELECT unnest(list_filter(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda t: starts_with(t, '@'))) AS who FROM tweets WHERE starts_with(text, '@')
) GROUP BY who HAVING count(*) > 5
