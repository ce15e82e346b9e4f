-- reply_handles: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id, list_filter(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda t: starts_with(t, '@')) AS handles FROM tweets WHERE starts_with(text, '@')
