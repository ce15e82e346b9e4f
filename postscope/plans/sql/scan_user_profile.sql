-- scan_user_profile: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT screen_name, name, tweet_count, retweet_count, public_count, mention_count, replies_received FROM tweet_user
