-- mention_arrays: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
SELECT id,
  list_transform(entities.user_mentions, lambda m: m.id) AS mention_ids,
  list_transform(entities.user_mentions, lambda m: m.name) AS names,
  list_transform(entities.user_mentions, lambda m: m.screen_name) AS screen_names
FROM tweets WHERE len(entities.user_mentions) > 0
