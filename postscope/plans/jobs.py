"""Named jobs over a folder of ``<table>.parquet`` files.

Every job takes ``(spark, base)`` where ``base`` is the folder holding ``tweets.parquet``,
``tweet_user.parquet``, ``stopwords.parquet`` and ``lexicon.parquet``, and returns a lazy
``DataFrame`` (jobs that store a table write it first and return the stored table).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postscope.functions.text import strip_filler_words as strip_fillers
from postscope.functions.time import utc_year
from postscope.operators import activity, audience, bursts, interactions, messages, networks, prepare, search, sentiment, stats, words
from postscope.operators.ordering import with_positions
from postscope.operators.topics import fit_nmf
from postscope.session import pin_utc, scratch_path, state_path
from postscope.sources.tables import (
    TWEETS_SCHEMA,
    fingerprint,
    read_lexicon,
    read_stopwords,
    read_tweet_user,
    read_tweets,
    spread,
    table_path,
    write_table,
)

_LOG = logging.getLogger("postscope")

# Part of the key of every stored derived table; raise it when what a stored table holds changes.
STORED_FORMAT = "3"

TWEET_NUMERIC_COLUMNS = ("id", "favorite_count", "retweet_count", "text_start", "text_stop")
PROFILE_COUNT_COLUMNS = ("tweet_count", "retweet_count", "public_count", "mention_count", "replies_received")


def _tweets(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return spread(read_tweets(spark, table_path(base, "tweets")))


def _stopwords(spark: SparkSession, base: str) -> DataFrame:
    return read_stopwords(spark, table_path(base, "stopwords"))


def _lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_lexicon(spark, table_path(base, "lexicon"))


# --- sources and projections ------------------------------------------------------------


def scan_tweets(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return read_tweets(spark, table_path(base, "tweets"))


def scan_user_profile(spark: SparkSession, base: str) -> DataFrame:
    return read_tweet_user(spark, table_path(base, "tweet_user"))


def schema_profile(spark: SparkSession, base: str) -> DataFrame:
    return prepare.schema_profile(_tweets(spark, base))


def tweet_core(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest the raw posts into the working post table and store it.

    The type and non-null count of every input and output column are observed during the write
    itself (no extra scan), logged, and stored as the table ``<out>_report``; the stored working
    table is returned.
    """
    tweets = _tweets(spark, base)
    out = out or _new_version(spark, "tweet_core", base)
    core, before, after = prepare.observed_tweet_core(tweets)
    write_table(core, out)
    report = tweet_core_report(before.get, after.get, core.schema)
    _LOG.info("tweet_core column report: %s", "; ".join(f"{r[0]}:{r[1]}:{r[2]}:{r[3]}" for r in report))
    write_table(spark.createDataFrame(report, "stage string, column_name string, dtype string, non_null long"), f"{out}_report")
    return spark.read.parquet(out)


def current_posts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One current row per post, stored as a table with the columns of the posts."""
    out = out or _new_version(spark, "current_posts", base)
    write_table(prepare.current_posts(_tweets(spark, base)), out)
    return read_tweets(spark, out)


def _new_version(spark: SparkSession, job: str, base: str) -> str:
    """A folder of its own for each build, so that results of earlier builds stay readable."""
    return f"{state_path(spark, job, table_path(base, 'tweets'))}/{uuid.uuid4().hex}"


def tweet_core_report(before: dict, after: dict, core_schema) -> list[tuple[str, str, str, int]]:
    """(stage, column, type, non-null count) rows from observed metrics."""
    rows = [("input", f.name, f.dataType.simpleString(), int(before.get(f.name, 0))) for f in TWEETS_SCHEMA.fields]
    rows += [("output", f.name, f.dataType.simpleString(), int(after.get(f.name, 0))) for f in core_schema.fields]
    return rows


def stored_once(spark: SparkSession, job: str, key: str, build) -> DataFrame:
    """A table derived from the inputs, built by ``build()`` once per ``key`` and reused after.

    Each build writes to a fresh folder and only then records it in a small marker table, so a
    reader never sees a half-written table and two concurrent builds cannot clobber each other.
    """
    root = state_path(spark, job, key)
    marker = f"{root}/current"
    if _exists(spark, f"{marker}/_SUCCESS"):
        return spark.read.parquet(spark.read.parquet(marker).first()["path"])
    path = f"{root}/{uuid.uuid4().hex}"
    write_table(build(), path)
    write_table(spark.createDataFrame([(path,)], "path string"), marker)
    return spark.read.parquet(path)


def normalize_ids(spark: SparkSession, base: str) -> DataFrame:
    return prepare.normalize_ids(_tweets(spark, base))


def display_range_split(spark: SparkSession, base: str) -> DataFrame:
    return prepare.display_range_split(_tweets(spark, base))


def display_text(spark: SparkSession, base: str) -> DataFrame:
    return prepare.display_texts(_tweets(spark, base))


def entities_flatten(spark: SparkSession, base: str) -> DataFrame:
    return prepare.entities_flatten(_tweets(spark, base))


def mention_arrays(spark: SparkSession, base: str) -> DataFrame:
    return prepare.mention_arrays(_tweets(spark, base))


def explode_mentions(spark: SparkSession, base: str) -> DataFrame:
    return prepare.explode_mentions(_tweets(spark, base))


def public_tweets(spark: SparkSession, base: str) -> DataFrame:
    return prepare.public_tweets(_tweets(spark, base))


def tweets_in_year(spark: SparkSession, base: str, year: int = 2016) -> DataFrame:
    return prepare.tweets_in_year(_tweets(spark, base), year)


def head_tweets(spark: SparkSession, base: str, n: int = 25) -> DataFrame:
    return prepare.head_tweets(_tweets(spark, base), n)


def public_handle(spark: SparkSession, base: str) -> DataFrame:
    return interactions.public_handles(_tweets(spark, base))


def reply_handles(spark: SparkSession, base: str) -> DataFrame:
    return interactions.reply_handle_lists(_tweets(spark, base))


def retweet_handle(spark: SparkSession, base: str) -> DataFrame:
    return interactions.retweet_handles(_tweets(spark, base))


def strip_filler_words(spark: SparkSession, base: str) -> DataFrame:
    tweets = _tweets(spark, base)
    return tweets.select("id", strip_fillers(prepare.visible_text(tweets)).alias("stripped"))


# --- interactions -----------------------------------------------------------------------


def mention_counts(spark: SparkSession, base: str) -> DataFrame:
    return interactions.mention_counts(_tweets(spark, base))


def mention_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Who is mentioned most: every handle ranked by mentions, then handle (NULL last)."""
    counts = interactions.mention_counts(_tweets(spark, base))
    order = [F.col("mention_count").desc(), F.col("screen_name").asc_nulls_last(), F.col("name").asc_nulls_last()]
    ranked = with_positions(counts, order, "rank")
    return ranked.select("rank", "screen_name", "name", "mention_count")


def mention_counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    return interactions.mention_counts_by_year(_tweets(spark, base))


def replies_received(spark: SparkSession, base: str) -> DataFrame:
    return interactions.replies_received(_tweets(spark, base))


def tweets_per_user(spark: SparkSession, base: str) -> DataFrame:
    return interactions.tweets_per_user(_tweets(spark, base))


def tweets_per_user_by_year(spark: SparkSession, base: str) -> DataFrame:
    return interactions.tweets_per_user_by_year(_tweets(spark, base))


def public_counts(spark: SparkSession, base: str) -> DataFrame:
    return interactions.public_counts(_tweets(spark, base))


def reply_handle_counts(spark: SparkSession, base: str) -> DataFrame:
    return interactions.reply_handle_counts(_tweets(spark, base))


def retweet_counts(spark: SparkSession, base: str) -> DataFrame:
    return interactions.retweet_counts(_tweets(spark, base))


def hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    return interactions.hashtag_counts(_tweets(spark, base))


def hashtag_counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    return interactions.hashtag_counts_by_year(_tweets(spark, base))


def interaction_edges(spark: SparkSession, base: str) -> DataFrame:
    return interactions.interaction_edges(_tweets(spark, base))


def reply_threads(spark: SparkSession, base: str) -> DataFrame:
    return networks.reply_threads(_tweets(spark, base))


def account_influence(spark: SparkSession, base: str) -> DataFrame:
    return networks.account_influence(_tweets(spark, base))


def account_communities(spark: SparkSession, base: str) -> DataFrame:
    return networks.account_communities(_tweets(spark, base))


def _store_profile(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Compute the profile from one aggregation of the posts and write it to ``out``.

    The five count tables are slices of one aggregated table; it is kept (memory, spilling to
    disk) while the profile is written, so the posts are scanned and shuffled once.
    """
    totals = interactions.interaction_totals(_tweets(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(interactions.profile_from_totals(totals), out)
    finally:
        totals.unpersist()
    return read_tweet_user(spark, out)


def user_profile(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the account profile and store it as a table with the stored-profile columns."""
    return _store_profile(spark, base, out or _new_version(spark, "user_profile", base))


def users_by_replies(spark: SparkSession, base: str) -> DataFrame:
    """The built profile from least to most replied-to (NULL counts first), numbered."""
    profile = _store_profile(spark, base, scratch_path(spark, "profile"))
    order = [F.col("replies_received").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in interactions.PROFILE_COLUMNS if c != "replies_received"
    ]
    return with_positions(profile, order).select("position", *interactions.PROFILE_COLUMNS)


def users_by_retweets(spark: SparkSession, base: str) -> DataFrame:
    """Stored profiles of named accounts from most to least retweeted, numbered."""
    users = scan_user_profile(spark, base)
    named = users.where(F.col("screen_name") != F.lit("null"))
    order = [F.col("retweet_count").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in interactions.PROFILE_COLUMNS if c != "retweet_count"
    ]
    return with_positions(named, order).select("position", *interactions.PROFILE_COLUMNS)


def describe_users(spark: SparkSession, base: str) -> DataFrame:
    profile = _store_profile(spark, base, scratch_path(spark, "profile"))
    return stats.describe(profile, PROFILE_COUNT_COLUMNS)


def top_retweeted(spark: SparkSession, base: str) -> DataFrame:
    """All posts by stored retweet count (highest first), then id, then favourites (highest first)."""
    tweets = _tweets(spark, base).select("id", "screen_name", "text", "retweet_count", "favorite_count")
    order = [
        F.col("retweet_count").desc(),
        F.col("id").asc(),
        F.col("favorite_count").desc(),
        F.col("screen_name").asc_nulls_first(),
        F.col("text").asc_nulls_first(),
    ]
    return with_positions(tweets, order).select("position", "id", "screen_name", "text", "retweet_count")


# --- messages and their audience --------------------------------------------------------

#: What the posts are searched for unless the caller asks for something else.
SEARCHES = ("proud support", "dangerous crisis", "great win")


def _current(spark: SparkSession, base: str) -> DataFrame:
    return prepare.current_posts(_tweets(spark, base))


def repost_sources(spark: SparkSession, base: str) -> DataFrame:
    return messages.repost_sources(_current(spark, base))


def handle_at_post(spark: SparkSession, base: str) -> DataFrame:
    return messages.handles_at_post(_current(spark, base))


def talking_points(spark: SparkSession, base: str) -> DataFrame:
    return messages.talking_points(_current(spark, base), _stopwords(spark, base))


def word_bursts(spark: SparkSession, base: str) -> DataFrame:
    return bursts.word_bursts(_current(spark, base), _stopwords(spark, base))


def posting_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    return activity.posting_sessions(_current(spark, base), gap_minutes)


def audience_sketches(spark: SparkSession, base: str, first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """Accounts by how many others mentioned them in a span of months; sketches are stored once per input."""
    key = f"{fingerprint(spark, table_path(base, 'tweets'))}-f{STORED_FORMAT}"
    stored = stored_once(spark, "audience_sketches", key, lambda: audience.mention_sketches(_tweets(spark, base)))
    return audience.mentioners(stored, first_month, last_month)


def post_search(spark: SparkSession, base: str, queries: Sequence[str] = SEARCHES) -> DataFrame:
    """The best posts for each query, from an index that is stored once per input."""
    key = f"{fingerprint(spark, table_path(base, 'tweets'))}-f{STORED_FORMAT}"
    postings = stored_once(spark, "post_index", key, lambda: search.term_postings(_current(spark, base)))
    sizes = stored_once(spark, "post_index_sizes", key, lambda: search.index_sizes(postings))
    return search.search(search.PostIndex(postings, sizes), queries)


# --- activity and statistics ------------------------------------------------------------


def date_range(spark: SparkSession, base: str) -> DataFrame:
    return activity.date_range(_tweets(spark, base))


def tweets_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return activity.tweets_by(_tweets(spark, base), "hour")


def tweets_by_month(spark: SparkSession, base: str) -> DataFrame:
    return activity.tweets_by(_tweets(spark, base), "month")


def tweets_by_year(spark: SparkSession, base: str) -> DataFrame:
    return activity.tweets_by(_tweets(spark, base), "year")


def tweets_by_year_month(spark: SparkSession, base: str) -> DataFrame:
    return activity.tweets_by_year_month(_tweets(spark, base))


def activity_report(spark: SparkSession, base: str) -> DataFrame:
    return activity.activity_report(_tweets(spark, base))


def _numeric_tweet_columns(spark: SparkSession, base: str) -> DataFrame:
    return _tweets(spark, base).select(
        "*",
        F.get("display_text_range", 0).alias("text_start"),
        F.get("display_text_range", 1).alias("text_stop"),
    )


def describe_tweets(spark: SparkSession, base: str) -> DataFrame:
    return stats.describe(_numeric_tweet_columns(spark, base), TWEET_NUMERIC_COLUMNS)


def describe_tweets_approx(spark: SparkSession, base: str) -> DataFrame:
    return stats.describe_approx(_numeric_tweet_columns(spark, base), TWEET_NUMERIC_COLUMNS)


def descriptive_stats(spark: SparkSession, base: str, columns: Sequence[str] = TWEET_NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, median, mode, extremes and quartile ends of integer post columns."""
    return stats.descriptive_stats(_numeric_tweet_columns(spark, base), *columns)


def created_at_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.histogram(_tweets(spark, base), "created_at")


# --- words ------------------------------------------------------------------------------


def tokens_no_stopwords(spark: SparkSession, base: str) -> DataFrame:
    return words.tokens_no_stopwords(_tweets(spark, base), _stopwords(spark, base))


def text_no_stopwords(spark: SparkSession, base: str) -> DataFrame:
    return words.text_no_stopwords(_tweets(spark, base), _stopwords(spark, base))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    return words.top_words(_tweets(spark, base), _stopwords(spark, base))


def top_words_approx(spark: SparkSession, base: str) -> DataFrame:
    return words.top_words_approx(_tweets(spark, base), _stopwords(spark, base))


def word_weights_by_year(spark: SparkSession, base: str) -> DataFrame:
    return words.word_weights_by_year(_tweets(spark, base), _stopwords(spark, base))


def account_keywords(spark: SparkSession, base: str) -> DataFrame:
    return words.account_keywords(_tweets(spark, base), _stopwords(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return words.word_count(_tweets(spark, base))


def vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return words.vocabulary(_tweets(spark, base), _stopwords(spark, base))


def doc_term_matrix(spark: SparkSession, base: str) -> DataFrame:
    return words.doc_term_matrix(_tweets(spark, base), _stopwords(spark, base))


# --- sentiment --------------------------------------------------------------------------


def scored_posts(spark: SparkSession, base: str) -> DataFrame:
    """The working post table with its ``sentiment`` column, stored once per input.

    Scoring is the expensive per-row step of every sentiment job; the scored table is written
    under the checkpoint folder, keyed by the post and lexicon files, and reused by the others.
    """
    key = f"{fingerprint(spark, table_path(base, 'tweets'), table_path(base, 'lexicon'))}-f{STORED_FORMAT}"
    return stored_once(
        spark, "scored_posts", key, lambda: sentiment.scored_core(_tweets(spark, base), _lexicon(spark, base))
    )


def sentiment_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Every post's lexicon score, kept in the stored scored working table."""
    return scored_posts(spark, base).select("id", "sentiment")


def positive_tweets(spark: SparkSession, base: str) -> DataFrame:
    return sentiment.ranked_by_sentiment(scored_posts(spark, base), positive=True)


def negative_tweets(spark: SparkSession, base: str) -> DataFrame:
    return sentiment.ranked_by_sentiment(scored_posts(spark, base), positive=False)


def sentiment_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.histogram(scored_posts(spark, base), "sentiment")


def sentiment_histogram_by_year(spark: SparkSession, base: str) -> DataFrame:
    return sentiment.histogram_by_year(scored_posts(spark, base))


def sentiment_by_year(spark: SparkSession, base: str) -> DataFrame:
    return sentiment.mean_by_year(scored_posts(spark, base))


def sentiment_by_account(spark: SparkSession, base: str) -> DataFrame:
    return sentiment.mean_by_account(scored_posts(spark, base))


# --- topics -----------------------------------------------------------------------------

TOPICS = 9
TOPIC_TERMS = 15
#: Outer bound; the fit ends earlier, when its loss has settled.
TOPIC_ROUNDS = 200
#: Updates of each factor in a round.
TOPIC_REPEATS = 8


def topic_model(spark: SparkSession, base: str, k: int = TOPICS, max_iter: int = TOPIC_ROUNDS, seed: int = 0):
    """The NMF topic model of the posts' stop-word-free texts, fitted once per input and stored.

    Returns ``(W, H)`` as stored tables: ``W(doc, w0..)`` per post id and ``H(term, h0..)`` per
    term. Terms are the topic-model terms of ``vocabulary`` keyed by their text, so the fit needs
    no global numbering of the vocabulary. The fit is kept under the shared checkpoint folder,
    keyed by the input files and the parameters, so the topic jobs reuse one fit.
    """
    tweets_path, stop_path = table_path(base, "tweets"), table_path(base, "stopwords")
    key = f"{fingerprint(spark, tweets_path, stop_path)}-k{k}-i{max_iter}-s{seed}-f{STORED_FORMAT}"
    root = state_path(spark, "topic_model", key)
    done = f"{root}/complete"
    if not _exists(spark, done):
        entries = words.post_terms(_tweets(spark, base), _stopwords(spark, base))
        # One document per post id; the words of a post fetched twice count twice.
        X = entries.select(F.col("id").alias("doc"), "term", F.col("cnt").alias("value"))
        model = fit_nmf(X, k=k, max_iter=max_iter, seed=seed, repeats=TOPIC_REPEATS)
        write_table(model.W, f"{root}/W")
        write_table(model.H, f"{root}/H")
        write_table(spark.createDataFrame([(len(model.losses),)], "rounds int"), done)
    return spark.read.parquet(f"{root}/W"), spark.read.parquet(f"{root}/H")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _weights_long(df: DataFrame, key: str, prefix: str, k: int) -> DataFrame:
    items = F.array(
        *[F.struct(F.lit(i + 1).alias("topic"), F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)).alias("weight")) for i in range(k)]
    )
    return df.select(key, F.inline(items))


def nmf_doc_topics(spark: SparkSession, base: str, k: int = TOPICS) -> DataFrame:
    """(id, topic, weight): every post's weight on each topic; posts without terms weigh 0."""
    W, _ = topic_model(spark, base, k)
    ids = _tweets(spark, base).select(F.col("id").alias("doc")).distinct()
    return _weights_long(ids.join(W, "doc", "left"), "doc", "w", k).withColumnRenamed("doc", "id")


def topic_top_terms(spark: SparkSession, base: str, k: int = TOPICS, n: int = TOPIC_TERMS) -> DataFrame:
    """(topic, rank, term, weight): the ``n`` heaviest terms of each topic, rank 1 heaviest."""
    _, H = topic_model(spark, base, k)
    long = _weights_long(H, "term", "h", k)
    by_topic = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    top = long.withColumn("rank", F.row_number().over(by_topic)).where(F.col("rank") <= n)
    return top.select("topic", F.col("rank").cast("int").alias("rank"), "term", "weight")


def topic_share_by_year(spark: SparkSession, base: str, k: int = TOPICS) -> DataFrame:
    """(year, topic, weight, share): each topic's share of the year's total topic weight."""
    W, _ = topic_model(spark, base, k)
    years = _tweets(spark, base).groupBy(F.col("id").alias("doc")).agg(F.min("created_at").alias("created_at"))
    posts = years.join(W, "doc").select(utc_year(F.col("created_at")).alias("year"), *[f"w{i}" for i in range(k)])
    sums = posts.groupBy("year").agg(*[F.sum(f"w{i}").alias(f"w{i}") for i in range(k)])
    long = _weights_long(sums, "year", "w", k)
    total = F.sum("weight").over(Window.partitionBy("year"))
    return long.select(
        "year", "topic", "weight", F.when(total > 0, F.col("weight") / total).otherwise(F.lit(0.0)).alias("share")
    )
