-- users_by_retweets: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT row_number() OVER (ORDER BY retweet_count DESC NULLS LAST, screen_name ASC NULLS LAST, name ASC NULLS LAST,
  tweet_count ASC NULLS LAST, public_count ASC NULLS LAST, mention_count ASC NULLS LAST, replies_received ASC NULLS LAST) AS position,
  screen_name, name, tweet_count, retweet_count, public_count, mention_count, replies_received
FROM tweet_user WHERE screen_name != 'null'
