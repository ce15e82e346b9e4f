-- tweets_by_year_month: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT strftime(make_timestamp(created_at * 1000000), '%Y') AS year, strftime(make_timestamp(created_at * 1000000), '%m') AS month, count(*) AS cnt FROM tweets GROUP BY 1, 2
