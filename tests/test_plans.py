"""Physical plans: no Python UDFs, no cross products, filters and column pruning reach the scan,
and every window without partitioning runs over a small, bounded table."""

from __future__ import annotations

import re

import pytest

from postscope.plans import jobs

BATCH_JOBS = [
    "activity_report", "created_at_histogram", "describe_tweets_approx", "display_text", "entities_flatten",
    "explode_mentions", "hashtag_counts", "head_tweets", "interaction_edges", "mention_counts", "mention_leaderboard",
    "negative_tweets", "public_counts", "reply_handle_counts", "retweet_counts", "sentiment_by_account",
    "sentiment_histogram_by_year", "strip_filler_words", "text_no_stopwords", "top_retweeted", "top_words",
    "tweet_core", "tweets_per_user", "user_profile", "users_by_replies", "word_count", "word_weights_by_year",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cross_product(spark, tables_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("name", ["mention_leaderboard", "top_retweeted", "users_by_replies", "top_words", "head_tweets"])
def test_unpartitioned_windows_only_over_small_inputs(spark, tables_dir, name):
    """A window without PARTITION BY may only number per-partition offsets or a top-k result."""
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    for match in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        if match.group(1).strip():
            continue
        below = plan[match.end():]
        assert "_pa_part" in match.group(0) or "TakeOrderedAndProject" in below or "GlobalLimit" in below


def test_year_filter_reaches_the_scan(spark, tables_dir):
    plan = plan_of(jobs.tweets_in_year(spark, tables_dir, 2016))
    pushed = re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)
    assert "GreaterThanOrEqual(created_at,1451606400)" in pushed and "LessThan(created_at,1483228800)" in pushed


def test_mention_count_reads_only_needed_columns(spark, tables_dir):
    plan = plan_of(jobs.mention_counts(spark, tables_dir))
    schema = re.search(r"ReadSchema: (\S+)", plan).group(1)
    assert "text:" not in schema and "retweet_count" not in schema
    assert "user_mentions" in schema and "hashtags" not in schema


def test_word_limit_per_year_is_applied_before_the_shuffle(spark, tables_dir):
    plan = plan_of(jobs.word_weights_by_year(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
