-- public_counts: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT substring(split_part(text, ' ', 1), 3) AS screen_name, count(*) AS public_count FROM tweets WHERE starts_with(text, '.@') GROUP BY 1 HAVING count(*) > 5
