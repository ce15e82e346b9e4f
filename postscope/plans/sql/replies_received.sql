-- replies_received: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT in_reply_to_screen_name AS screen_name, count(*) AS replies_received FROM tweets WHERE in_reply_to_screen_name != 'null' GROUP BY 1
