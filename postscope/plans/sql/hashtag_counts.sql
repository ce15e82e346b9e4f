-- hashtag_counts: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT hashtag, count(*) AS cnt FROM (SELECT unnest(entities.hashtags) AS hashtag FROM tweets) GROUP BY hashtag
