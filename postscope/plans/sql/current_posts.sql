-- current_posts: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT DISTINCT ON (id) * FROM tweets ORDER BY id, retweet_count DESC, favorite_count DESC, favorited DESC
