"""Column functions on small hand-written rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postscope.functions import text, time


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "value, rng, expected",
    [
        ("a😀bcd", [1, 3], "😀b"),
        ("abc", [2, 1], ""),
        ("abc", [8, 10], ""),
        ("abc", [-5, 2], "ab"),
        ("abc", None, None),
        ("abc", [1], None),
    ],
)
def test_display_text(spark, value, rng, expected):
    df = spark.createDataFrame([(value, rng)], "t string, r array<bigint>")
    out = df.select(text.display_text(F.col("t"), text.range_start(F.col("r")), text.range_stop(F.col("r")))).first()[0]
    assert out == expected


@pytest.mark.parametrize(
    "value, expected",
    [(".@bob: hi", "bob:"), (".@bob\nhi there", "bob\nhi"), (".@ x", ""), ("hi .@bob", None), (" .@bob", None)],
)
def test_public_handle(spark, value, expected):
    assert one(spark, text.public_handle(F.col("v")), value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("RT @bob: a: b", "bob"), ("RT @bob:x y", "bob:x"), ("RT @", ""), ("rt @bob: x", None)],
)
def test_retweet_handle(spark, value, expected):
    assert one(spark, text.retweet_handle(F.col("v")), value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("@a hi @b, x@c", ["@a", "@b,"]),
        ("hi @a", None),
        ("@a @b\t@c @d\x1c@e", ["@a", "@b", "@c", "@d", "@e"]),
    ],
)
def test_reply_handles(spark, value, expected):
    assert one(spark, text.reply_handles(F.col("v")), value) == expected


def test_strip_filler_words_runs_in_order_without_overlap(spark):
    assert one(spark, text.strip_filler_words(F.col("v")), "X a a Y") == "x a y"
    assert one(spark, text.strip_filler_words(F.col("v")), "it is an apple") == "it apple"


def test_filtered_tokens_keeps_repeats_and_punctuation(spark):
    out = one(spark, text.filtered_tokens(F.col("v"), ["rt", "the", "&amp;"]), "RT The tax, &amp; the TAX tax")
    assert out == ["tax,", "tax", "tax"]


def test_filtered_tokens_keeps_empty_tokens_unless_listed(spark):
    assert one(spark, text.filtered_tokens(F.col("v"), ["x"]), "a  b") == ["a", "", "b"]
    assert one(spark, text.filtered_tokens(F.col("v"), ["x", ""]), "a  b") == ["a", "b"]


def test_term_tokens(spark):
    out = one(spark, text.term_tokens(F.col("v")), "été #gop don't https://t.co/ab")
    assert sorted(out) == ["ab", "co", "don", "gop", "https", "été"]


def test_calendar_parts_are_utc_regardless_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(1230767999,)], "c long").select(
            time.utc_hour(F.col("c")), time.utc_month(F.col("c")), time.utc_year(F.col("c"))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("23", "12", "2008")


def test_year_bounds():
    assert time.year_bounds(2016) == (1451606400, 1483228800)
