-- scan_tweets: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id, user_id, screen_name, created_at, text, display_text_range, retweet_count, favorite_count, favorited,
  in_reply_to_screen_name, in_reply_to_status_id, in_reply_to_status_id_str, in_reply_to_user_id, in_reply_to_user_id_str,
  quoted_status_id, quoted_status_id_str, entities
FROM tweets
