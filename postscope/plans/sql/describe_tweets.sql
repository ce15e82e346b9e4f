-- describe_tweets: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH x AS (SELECT id, favorite_count, retweet_count, display_text_range[1] AS text_start, display_text_range[2] AS text_stop FROM tweets)
SELECT 'id' AS column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS stat,
  unnest([count(id)::DOUBLE, avg(id::DOUBLE), stddev_samp(id::DOUBLE), min(id::DOUBLE), quantile_cont(id::DOUBLE, 0.25), quantile_cont(id::DOUBLE, 0.5), quantile_cont(id::DOUBLE, 0.75), max(id::DOUBLE)]) AS value
FROM x
UNION ALL
SELECT 'favorite_count' AS column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS stat,
  unnest([count(favorite_count)::DOUBLE, avg(favorite_count::DOUBLE), stddev_samp(favorite_count::DOUBLE), min(favorite_count::DOUBLE), quantile_cont(favorite_count::DOUBLE, 0.25), quantile_cont(favorite_count::DOUBLE, 0.5), quantile_cont(favorite_count::DOUBLE, 0.75), max(favorite_count::DOUBLE)]) AS value
FROM x
UNION ALL
SELECT 'retweet_count' AS column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS stat,
  unnest([count(retweet_count)::DOUBLE, avg(retweet_count::DOUBLE), stddev_samp(retweet_count::DOUBLE), min(retweet_count::DOUBLE), quantile_cont(retweet_count::DOUBLE, 0.25), quantile_cont(retweet_count::DOUBLE, 0.5), quantile_cont(retweet_count::DOUBLE, 0.75), max(retweet_count::DOUBLE)]) AS value
FROM x
UNION ALL
SELECT 'text_start' AS column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS stat,
  unnest([count(text_start)::DOUBLE, avg(text_start::DOUBLE), stddev_samp(text_start::DOUBLE), min(text_start::DOUBLE), quantile_cont(text_start::DOUBLE, 0.25), quantile_cont(text_start::DOUBLE, 0.5), quantile_cont(text_start::DOUBLE, 0.75), max(text_start::DOUBLE)]) AS value
FROM x
UNION ALL
SELECT 'text_stop' AS column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS stat,
  unnest([count(text_stop)::DOUBLE, avg(text_stop::DOUBLE), stddev_samp(text_stop::DOUBLE), min(text_stop::DOUBLE), quantile_cont(text_stop::DOUBLE, 0.25), quantile_cont(text_stop::DOUBLE, 0.5), quantile_cont(text_stop::DOUBLE, 0.75), max(text_stop::DOUBLE)]) AS value
FROM x
