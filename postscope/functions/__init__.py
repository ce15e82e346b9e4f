"""``Column -> Column`` building blocks. All are built-in Spark expressions (no Python UDFs)."""

from postscope.functions.text import (
    WHITESPACE_TOKEN,
    display_text,
    filtered_tokens,
    is_negation,
    public_handle,
    range_start,
    range_stop,
    reply_handles,
    retweet_handle,
    sentiment_tokens,
    space_tokens,
    strip_filler_words,
    term_tokens,
    whitespace_tokens,
)
from postscope.functions.time import epoch_to_timestamp, utc_date, utc_hour, utc_month, utc_year

__all__ = [
    "WHITESPACE_TOKEN",
    "display_text",
    "epoch_to_timestamp",
    "filtered_tokens",
    "is_negation",
    "public_handle",
    "range_start",
    "range_stop",
    "reply_handles",
    "retweet_handle",
    "sentiment_tokens",
    "space_tokens",
    "strip_filler_words",
    "term_tokens",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_year",
    "whitespace_tokens",
]
