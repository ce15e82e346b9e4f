-- date_range: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT make_timestamp(min(created_at) * 1000000) AS start_date, make_timestamp(max(created_at) * 1000000) AS end_date FROM tweets
