-- top_retweeted: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT row_number() OVER (ORDER BY retweet_count DESC, id ASC, favorite_count DESC, screen_name ASC NULLS FIRST, text ASC NULLS FIRST) AS position,
  id, screen_name, text, retweet_count
FROM tweets
