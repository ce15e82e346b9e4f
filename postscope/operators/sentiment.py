"""Lexicon-based sentiment of each post's visible text.

Scoring is a per-row array expression: the lexicon (checked to be dictionary-sized) is inlined
as two maps, so no post is shuffled to meet its words. Rules: tokens are runs of letters and
ASCII apostrophes of the lower-cased text; a word's polarity is the mean of its polarity entries
and an intensifier's multiplier the mean of its intensity entries; a scored word is multiplied
by the intensity of the token right before it and clamped to [-1, 1]; it is multiplied by -0.5
when the token before it, or before its intensifier, is a negation ('no', 'not', 'never', *n't);
the score is the mean over scored words, 0.0 without any, rounded to 6 decimals (Spark's
``round``: half away from zero on the shortest decimal form of the double, so a mean printed as
0.2619875 becomes 0.261988).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscope.functions.text import is_negation, sentiment_tokens
from postscope.functions.time import utc_year
from postscope.operators.interactions import earliest_label
from postscope.operators.ordering import with_positions
from postscope.operators.prepare import tweet_core, visible_text
from postscope.operators.stats import histogram_by

# Largest lexicon inlined into the scoring expression.
MAX_INLINE_LEXICON = 100_000
NEGATED_FACTOR = -0.5
DECIMALS = 6


class Lexicon(NamedTuple):
    """The averaged lexicon as maps: word -> polarity and word -> intensity.

    The words are literals too, or None where the maps are columns that hold each text's own words.
    """

    polarity: Column
    intensity: Column
    polarity_words: tuple[str, ...] | None
    intensity_words: tuple[str, ...] | None


def _averaged(lexicon: DataFrame) -> DataFrame:
    words = lexicon.where(F.col("word").isNotNull()).groupBy("word")
    return words.agg(F.avg("polarity").alias("polarity"), F.avg("intensity").alias("intensity"))


def lexicon_maps(lexicon: DataFrame) -> Lexicon | None:
    """The lexicon averaged per word, or None if it has more words than expressions can hold."""
    rows = _averaged(lexicon).limit(MAX_INLINE_LEXICON + 1).collect()
    if len(rows) > MAX_INLINE_LEXICON:
        return None
    pol = sorted((r["word"], float(r["polarity"])) for r in rows if r["polarity"] is not None)
    inten = sorted((r["word"], float(r["intensity"])) for r in rows if r["intensity"] is not None)
    return Lexicon(_map_literal(pol), _map_literal(inten), tuple(w for w, _ in pol), tuple(w for w, _ in inten))


def _map_literal(pairs) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k, _ in pairs]), F.array(*[F.lit(v).cast("double") for _, v in pairs])
    )


def _lookup(m: Column, words: tuple[str, ...] | None, key: Column) -> Column:
    """``m[key]``, probing a hash set (INSET) first so only hits pay for the map scan."""
    if words is None:
        return F.try_element_at(m, key)
    if not words:
        return F.lit(None).cast("double")
    return F.when(key.isin(*words), F.try_element_at(m, key))


def sentiment_score(text: Column, lexicon: Lexicon) -> Column:
    """The rounded polarity of ``text`` in [-1, 1]; 0.0 for NULL text or no lexicon hits.

    One left-to-right ``aggregate`` over the tokens carries the two previous tokens and the
    running sum and count of scored words, so the tokenizer runs once per post. A token that is
    not a lexicon word costs one hash-set probe; only hits look up values and check negations.
    """
    tokens = sentiment_tokens(text)
    if lexicon.polarity_words == ():
        return F.when(text.isNull() | text.isNotNull(), F.lit(0.0))
    start = F.struct(
        F.lit(None).cast("string").alias("p1"),
        F.lit(None).cast("string").alias("p2"),
        F.lit(0.0).alias("total"),
        F.lit(0).cast("long").alias("hits"),
    )

    def hit_score(token: Column, prev: Column, prev2: Column) -> Column:
        p = F.try_element_at(lexicon.polarity, token)
        boost = _lookup(lexicon.intensity, lexicon.intensity_words, prev)
        clamped = F.least(F.greatest(p * F.coalesce(boost, F.lit(1.0)), F.lit(-1.0)), F.lit(1.0))
        negated = F.coalesce(is_negation(prev), F.lit(False)) | (
            boost.isNotNull() & F.coalesce(is_negation(prev2), F.lit(False))
        )
        return F.when(negated, clamped * NEGATED_FACTOR).otherwise(clamped)

    def step(acc: Column, token: Column) -> Column:
        known = lexicon.polarity_words
        hit = F.try_element_at(lexicon.polarity, token).isNotNull() if known is None else token.isin(*known)
        total = acc.getField("total")
        hits = acc.getField("hits")
        return F.struct(
            token.alias("p1"),
            acc.getField("p1").alias("p2"),
            F.when(hit, total + hit_score(token, acc.getField("p1"), acc.getField("p2"))).otherwise(total).alias("total"),
            F.when(hit, hits + 1).otherwise(hits).alias("hits"),
        )

    def finish(acc: Column) -> Column:
        hits = acc.getField("hits")
        return F.when(hits > 0, F.round(acc.getField("total") / hits, DECIMALS)).otherwise(F.lit(0.0))

    return F.coalesce(F.aggregate(tokens, start, step, finish), F.lit(0.0))


def with_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "just_text", name: str = "sentiment") -> DataFrame:
    """``df`` plus the ``sentiment_score`` of its text.

    Large lexicons are joined to the words of the distinct texts, which gives each text a small lexicon of its own.
    """
    maps = lexicon_maps(lexicon)
    if maps is not None:
        return df.withColumn(name, sentiment_score(F.col(text_col), maps))
    used = df.select(text_col).distinct().select(text_col, F.explode(F.array_distinct(sentiment_tokens(F.col(text_col)))).alias("word"))
    own = lambda c: F.map_from_entries(F.collect_list(F.when(F.col(c).isNotNull(), F.struct("word", c)))).alias(f"_{c}")
    found = used.join(_averaged(lexicon), "word").groupBy(text_col).agg(own("polarity"), own("intensity"))
    joined = df.join(found, text_col, "left")
    score = sentiment_score(F.col(text_col), Lexicon(F.col("_polarity"), F.col("_intensity"), None, None))
    return joined.select(*df.columns, score.alias(name))


def scored_core(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The working post table with a ``sentiment`` column."""
    return with_sentiment(tweet_core(tweets), lexicon)


def sentiment_polarity(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    rows = tweets.select("id", visible_text(tweets).alias("just_text"))
    return with_sentiment(rows, lexicon).select("id", "sentiment")


def ranked_by_sentiment(scored: DataFrame, positive: bool) -> DataFrame:
    """Posts of a scored table with sentiment >= 0 (most positive first) or < 0 (most negative
    first), numbered by a distributed global order; ties by id, screen_name, just_text."""
    s = F.col("sentiment")
    rows = scored.select("id", "screen_name", "just_text", "sentiment")
    rows = rows.where(s >= 0.0) if positive else rows.where(s < 0.0)
    order = [s.desc() if positive else s.asc()] + [
        F.col(c).asc_nulls_first() for c in ("id", "screen_name", "just_text")
    ]
    return with_positions(rows, order).select("position", "id", "screen_name", "just_text", "sentiment")


def histogram_by_year(scored: DataFrame) -> DataFrame:
    """Per UTC year, sentiment in ten equal-width bins over that year's own range."""
    rows = scored.select(utc_year(_epoch(scored)).alias("year"), "sentiment")
    return histogram_by(rows, "year", "sentiment")


def mean_by_year(scored: DataFrame) -> DataFrame:
    return scored.groupBy(utc_year(_epoch(scored)).alias("year")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("mean_sentiment")
    )


def mean_by_account(scored: DataFrame) -> DataFrame:
    """Posts and mean sentiment per author, labelled with the handle of its earliest post."""
    return scored.groupBy("user_id").agg(
        earliest_label(F.col("screen_name"), F.col("id")).alias("screen_name"),
        F.count(F.lit(1)).alias("posts"),
        F.avg("sentiment").alias("mean_sentiment"),
    )


def _epoch(scored: DataFrame) -> Column:
    """Epoch seconds of ``created_at``, whether stored as a timestamp or as seconds."""
    if isinstance(scored.schema["created_at"].dataType, T.TimestampType):
        return F.unix_seconds(F.col("created_at"))
    return F.col("created_at")


__all__ = [
    "Lexicon",
    "histogram_by_year",
    "lexicon_maps",
    "mean_by_account",
    "mean_by_year",
    "ranked_by_sentiment",
    "scored_core",
    "sentiment_polarity",
    "sentiment_score",
    "with_sentiment",
]
