-- retweet_counts: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT substring(split_part(split_part(text, ': ', 1), ' ', 2), 2) AS screen_name, count(*) AS retweet_count FROM tweets WHERE starts_with(text, 'RT @') GROUP BY 1 HAVING count(*) > 5
