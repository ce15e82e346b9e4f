"""Declared schemas, readers and writers of the post tables."""

from postscope.sources.tables import (
    LEXICON_SCHEMA,
    STOPWORDS_SCHEMA,
    TWEET_USER_SCHEMA,
    TWEETS_SCHEMA,
    read_lexicon,
    read_stopwords,
    read_tweet_user,
    read_tweets,
    table_path,
    write_table,
)

__all__ = [
    "LEXICON_SCHEMA",
    "STOPWORDS_SCHEMA",
    "TWEETS_SCHEMA",
    "TWEET_USER_SCHEMA",
    "read_lexicon",
    "read_stopwords",
    "read_tweet_user",
    "read_tweets",
    "table_path",
    "write_table",
]
