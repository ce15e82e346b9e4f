"""How messages spread: reposts and their sources, shared phrases, and the handles of mentioned accounts.

All functions take one row per post, as ``prepare.current_posts`` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.functions.time import utc_date
from postscope.operators.ordering import with_latest
from postscope.operators.words import with_kept_tokens

REPOST = "RT @"
CUT = "…"
#: Code points up to which texts are compared by the beginnings of 0, 1, 2, 4, ... code points.
LONGEST_PREFIX = 1 << 20
PHRASE_WORDS = 3


def _trimmed(text: Column) -> Column:
    """``text`` without Unicode white space at either end."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def _beginning(handle: Column, size: Column, text: Column) -> Column:
    return F.xxhash64(handle, size, text)


def text_beginnings(posts: DataFrame) -> DataFrame:
    """(start, source_id): hashes of each post's whole text and of its beginnings, with the handle.

    A post has many beginnings, so these rows hold no text.
    """
    own = posts.select(F.col("id").alias("source_id"), "screen_name", _trimmed(F.col("text")).alias("whole"))
    sizes = F.array(F.lit(-1), F.lit(0), *(F.lit(1 << k) for k in range(LONGEST_PREFIX.bit_length())))
    own = own.withColumn("n", F.explode(F.filter(sizes, lambda n: n <= F.length("whole"))))
    start = _beginning(F.col("screen_name"), F.col("n"), F.when(F.col("n") < 0, F.col("whole")).otherwise(F.left("whole", F.col("n"))))
    return own.select(start.alias("start"), "source_id")


def repost_sources(posts: DataFrame) -> DataFrame:
    """(id, source_id, source_user_id): the post that each repost ('RT @handle: text') repeats, or NULLs.

    The source is the handle's latest earlier post with this text. The text of a repost may end in '…'; the source then only
    begins with what precedes it. A cut text meets its sources by its beginning of 1, 2, 4, ... code points, the
    longest that it fills, so few others have to be compared. Only posts that share one with a repost send their text.
    """
    rest = F.substring("text", len(REPOST) + 1, 1 << 30)
    colon = F.instr(rest, ":")
    reposts = posts.where(F.col("text").startswith(REPOST)).select("id", "created_at", F.when(colon > 0, F.left(rest, colon - 1)).alias("handle"), _trimmed(F.substr(rest, colon + 1)).alias("body"))
    is_cut = F.col("body").endswith(CUT)
    stem = F.when(is_cut, F.regexp_replace("body", rf"(?U)\s*{CUT}\z", "")).otherwise(F.col("body"))
    reposts = reposts.select("id", "created_at", "handle", stem.alias("stem"), is_cut.alias("cut"), (F.col("body") != "").alias("said"))
    message = F.when(F.col("said"), F.sha2(F.concat_ws("\n", F.col("cut").cast("string"), "handle", "stem"), 256))
    reposts = reposts.withColumn("message", F.when(F.col("handle").isNotNull(), message))

    filled = F.when(F.length("stem") > 0, F.expr(f"shiftleft(1, int(log2(least(length(stem), {LONGEST_PREFIX}))))")).otherwise(0)
    size = F.when(F.col("cut"), filled).otherwise(-1)  # -1: the whole text
    wanted = reposts.where("message IS NOT NULL").select("message", "handle", "stem", "cut").distinct()
    wanted = wanted.withColumn("start", _beginning(F.col("handle"), size, F.when(F.col("cut"), F.left("stem", size)).otherwise(F.col("stem"))))
    own = posts.select(F.col("id").alias("source_id"), F.col("user_id").alias("source_user_id"), "created_at", "screen_name", _trimmed(F.col("text")).alias("whole"))
    fits = (F.col("screen_name") == F.col("handle")) & F.when(F.col("cut"), F.col("whole").startswith(F.col("stem"))).otherwise(F.col("whole") == F.col("stem"))
    source = F.struct("source_id", "source_user_id").alias("source")
    near = text_beginnings(posts).join(wanted, "start").drop("start")
    sources = own.join(near, "source_id").where(fits).select("message", "created_at", "source_id", source)
    found = with_latest(reposts.select("id", "created_at", "message"), sources, "message", "created_at", "source_id", "source", before=True)
    return found.select("id", "source.source_id", "source.source_user_id")


def handles_at_post(posts: DataFrame) -> DataFrame:
    """(id, pos, mention_id, mentioned_as, handle_then): each mention with the account's own handle at that time.

    ``handle_then`` comes from the account's latest post up to then; it is NULL for accounts that had not posted.
    """
    mentions = posts.select("id", "created_at", F.posexplode("entities.user_mentions").alias("pos", "m"))
    mentions = mentions.select("id", "created_at", "pos", F.col("m.id").alias("mention_id"), F.col("m.screen_name").alias("mentioned_as"))
    handles = posts.select(F.col("user_id").alias("mention_id"), "created_at", F.col("id").alias("post"), F.col("screen_name").alias("handle_then"))
    found = with_latest(mentions.where("mention_id IS NOT NULL"), handles, "mention_id", "created_at", "post", "handle_then")
    return found.select("id", "pos", "mention_id", "mentioned_as", "handle_then")


def talking_points(posts: DataFrame, stopwords: DataFrame, words: int = PHRASE_WORDS, accounts: int = 2) -> DataFrame:
    """(week_start, phrase, accounts, posts): phrases that several accounts used in the same week, from Monday on.

    A phrase is ``words`` tokens in a row once stop words are gone. Reposts are left out, as they repeat others.
    """
    own = posts.where(~F.coalesce(F.col("text").startswith(REPOST), F.lit(False)))
    week = F.date_trunc("week", utc_date(F.col("created_at"))).cast("date")
    tokens = with_kept_tokens(own, stopwords).select("user_id", week.alias("week_start"), "tokens")
    starts = F.sequence(F.lit(1), F.size("tokens") - (words - 1))
    phrases = F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, words), " ")))
    used = tokens.where(F.size("tokens") >= words).select("week_start", "user_id", F.explode(phrases).alias("phrase"))
    by_account = used.groupBy("week_start", "phrase", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    shared = by_account.groupBy("week_start", "phrase").agg(F.count("user_id").alias("accounts"), F.sum("posts").alias("posts"))
    return shared.where(F.col("accounts") >= accounts)
