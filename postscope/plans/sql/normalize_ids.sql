-- normalize_ids: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id, in_reply_to_status_id, CAST(in_reply_to_status_id AS VARCHAR) AS in_reply_to_status_id_str, in_reply_to_user_id, CAST(in_reply_to_user_id AS VARCHAR) AS in_reply_to_user_id_str, quoted_status_id, CAST(quoted_status_id AS VARCHAR) AS quoted_status_id_str FROM tweets
