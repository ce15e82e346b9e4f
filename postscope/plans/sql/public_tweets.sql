-- public_tweets: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id, text AS full_text FROM tweets WHERE starts_with(text, '.@')
