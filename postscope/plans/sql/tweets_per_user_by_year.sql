-- tweets_per_user_by_year: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT user_id, strftime(make_timestamp(created_at * 1000000), '%Y') AS year, count(*) AS tweet_count FROM tweets GROUP BY 1, 2
