-- entities_flatten: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id, entities.hashtags AS hashtags, entities.media AS media, entities.symbols AS symbols, entities.urls AS urls, entities.user_mentions AS user_mentions FROM tweets
