-- hashtag_counts_by_year: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT year, hashtag, count(*) AS cnt FROM (SELECT strftime(make_timestamp(created_at * 1000000), '%Y') AS year, unnest(entities.hashtags) AS hashtag FROM tweets) GROUP BY 1, 2
