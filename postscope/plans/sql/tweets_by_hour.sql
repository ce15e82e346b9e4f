-- tweets_by_hour: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT strftime(make_timestamp(created_at * 1000000), '%H') AS hour, count(*) AS cnt FROM tweets GROUP BY 1
