"""Text expressions: visible-text slicing, handle extraction and tokenisers.

All are Catalyst expressions, so they run inside whole-stage code generation on the executors.
Strings in Spark count code points, so an emoji outside the basic plane is one character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whitespace-separated token: white space is Unicode White_Space (tab, line and paragraph
# breaks, U+0085, no-break and other space separators) plus the separators U+001C-U+001F.
WHITESPACE_TOKEN = r"(?U)[^\s\x1c-\x1f]+"

# A term of the topic model: a run of two or more Unicode letters, numbers or underscores.
TERM_TOKEN = r"[\p{L}\p{N}_]{2,}"

# A sentiment token: a run of Unicode letters and ASCII apostrophes.
SENTIMENT_TOKEN = r"[\p{L}']+"

# Words that negate the sentiment word they precede.
NEGATIONS = ("no", "not", "never")

# Length argument of substring meaning "to the end of the string".
_REST = 2147483647

# Filler words removed by strip_filler_words, in the order the replacements run.
FILLER_WORDS = (" a ", " is ", " it ", " an ")


def range_start(display_range: Column) -> Column:
    """First element of a display range; NULL when the range is NULL or empty."""
    return F.get(display_range, 0)


def range_stop(display_range: Column) -> Column:
    """Second element of a display range; NULL when the range is NULL or too short."""
    return F.get(display_range, 1)


def display_text(text: Column, start: Column, stop: Column) -> Column:
    """Code points of ``text`` in the 0-based half-open range [start, stop).

    Both bounds are clipped to [0, length]; start >= stop gives ''; a NULL bound gives NULL.
    """
    length = F.char_length(text).cast("long")
    lo = F.least(F.greatest(start, F.lit(0)), length)
    hi = F.least(F.greatest(stop, F.lit(0)), length)
    return (
        F.when(start.isNull() | stop.isNull() | text.isNull(), F.lit(None).cast("string"))
        .when(lo >= hi, F.lit(""))
        .otherwise(F.substring(text, (lo + 1).cast("int"), (hi - lo).cast("int")))
    )


def public_handle(text: Column) -> Column:
    """For text starting with '.@': its first single-space token minus two characters."""
    first = F.substring_index(text, " ", 1)
    return F.when(text.startswith(".@"), F.substring(first, 3, _REST))


def retweet_handle(text: Column) -> Column:
    """For text starting with 'RT @': second single-space piece of the part before ': ', minus '@'."""
    head = F.substring_index(text, ": ", 1)
    second = F.split_part(head, F.lit(" "), F.lit(2))
    return F.when(text.startswith("RT @"), F.substring(second, 2, _REST))


def whitespace_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on runs of white space, in order; no empty tokens."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0)


def reply_handles(text: Column) -> Column:
    """For text starting with '@': every whitespace token that starts with '@', kept whole."""
    return F.when(text.startswith("@"), F.filter(whitespace_tokens(text), lambda t: t.startswith("@")))


def strip_filler_words(text: Column) -> Column:
    """Lower-case, then replace ' a ', ' is ', ' it ', ' an ' (in that order) by one space."""
    out = F.lower(text)
    for word in FILLER_WORDS:
        out = F.replace(out, F.lit(word), F.lit(" "))
    return out


def space_tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` split on every single U+0020 space (empty tokens kept)."""
    return F.split(F.lower(text), " ", -1)


def filtered_tokens(text: Column, stopwords: Sequence[str]) -> Column:
    """``space_tokens`` without the given stop words, order and repeats kept."""
    words = sorted({w for w in stopwords if w is not None})
    if not words:
        return space_tokens(text)
    # A long IN list is planned as a hash-set lookup (INSET), one probe per token.
    return F.filter(space_tokens(text), lambda t: ~t.isin(*words))


def term_tokens(text: Column) -> Column:
    """Topic-model terms: runs of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(text, F.lit(TERM_TOKEN), 0)


def sentiment_tokens(text: Column) -> Column:
    """Sentiment tokens of the lower-cased text: runs of letters and ASCII apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(SENTIMENT_TOKEN), 0)


def is_negation(token: Column) -> Column:
    """True for 'no', 'not', 'never' and words ending in n't."""
    return token.isin(*NEGATIONS) | token.endswith("n't")
