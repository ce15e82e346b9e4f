-- retweet_handle: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id, substring(split_part(split_part(text, ': ', 1), ' ', 2), 2) AS handle FROM tweets WHERE starts_with(text, 'RT @')
