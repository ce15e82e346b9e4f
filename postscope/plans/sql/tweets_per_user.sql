-- tweets_per_user: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT user_id, arg_min(screen_name, struct_pack(a := id, b := screen_name)) AS screen_name, count(*) AS tweet_count FROM tweets GROUP BY user_id
