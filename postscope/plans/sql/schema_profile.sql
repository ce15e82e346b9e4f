-- schema_profile: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT 'id' AS column_name, 'bigint' AS dtype, count(id) AS non_null FROM tweets
UNION ALL
SELECT 'user_id' AS column_name, 'bigint' AS dtype, count(user_id) AS non_null FROM tweets
UNION ALL
SELECT 'screen_name' AS column_name, 'string' AS dtype, count(screen_name) AS non_null FROM tweets
UNION ALL
SELECT 'created_at' AS column_name, 'bigint' AS dtype, count(created_at) AS non_null FROM tweets
UNION ALL
SELECT 'text' AS column_name, 'string' AS dtype, count(text) AS non_null FROM tweets
UNION ALL
SELECT 'display_text_range' AS column_name, 'array<bigint>' AS dtype, count(display_text_range) AS non_null FROM tweets
UNION ALL
SELECT 'retweet_count' AS column_name, 'bigint' AS dtype, count(retweet_count) AS non_null FROM tweets
UNION ALL
SELECT 'favorite_count' AS column_name, 'bigint' AS dtype, count(favorite_count) AS non_null FROM tweets
UNION ALL
SELECT 'favorited' AS column_name, 'boolean' AS dtype, count(favorited) AS non_null FROM tweets
UNION ALL
SELECT 'in_reply_to_screen_name' AS column_name, 'string' AS dtype, count(in_reply_to_screen_name) AS non_null FROM tweets
UNION ALL
SELECT 'in_reply_to_status_id' AS column_name, 'bigint' AS dtype, count(in_reply_to_status_id) AS non_null FROM tweets
UNION ALL
SELECT 'in_reply_to_status_id_str' AS column_name, 'string' AS dtype, count(in_reply_to_status_id_str) AS non_null FROM tweets
UNION ALL
SELECT 'in_reply_to_user_id' AS column_name, 'bigint' AS dtype, count(in_reply_to_user_id) AS non_null FROM tweets
UNION ALL
SELECT 'in_reply_to_user_id_str' AS column_name, 'string' AS dtype, count(in_reply_to_user_id_str) AS non_null FROM tweets
UNION ALL
SELECT 'quoted_status_id' AS column_name, 'bigint' AS dtype, count(quoted_status_id) AS non_null FROM tweets
UNION ALL
SELECT 'quoted_status_id_str' AS column_name, 'string' AS dtype, count(quoted_status_id_str) AS non_null FROM tweets
UNION ALL
SELECT 'entities' AS column_name, 'struct<hashtags:array<string>,media:array<string>,symbols:array<string>,urls:array<string>,user_mentions:array<struct<id:bigint,name:string,screen_name:string>>>' AS dtype, count(entities) AS non_null FROM tweets
