-- display_range_split: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id, display_text_range[1] AS text_start, display_text_range[2] AS text_stop FROM tweets
