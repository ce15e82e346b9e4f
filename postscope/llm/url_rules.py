"""Allow and block rules for urls, applied by a sort-merge sweep over reversed hosts.

A host is written label by label from the right (``com.example.www.``), so a rule's host and all its
subdomains are one interval of keys. The ends of all rules' intervals are marks; each mark holds the
stack of the rules that are active from there on. Urls and marks are sorted together and every url
takes the stack of the last mark before it. Urls are dealt evenly over the partitions, whatever their
hosts, and the marks are copied to each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _marks(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes: ``key`` and the ``stack`` from there on."""
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        _reversed_host(_ascii_lower("host")).alias("host_key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.col("verdict").alias("verdict"),
            F.concat("host", "path").alias("rule"),
            F.col("path").alias("path"),
        ).alias("entry"),
    )
    own = rules.groupBy("host_key").agg(F.collect_set("entry").alias("entries"))
    labels = F.split(F.rtrim("host_key", F.lit(".")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    nested = own.select("host_key", F.explode(above).alias("above")).join(
        own.select(F.col("host_key").alias("above"), "entries"), "above"
    )
    inside = nested.groupBy("host_key").agg(F.flatten(F.collect_list("entries")).alias("stack"))
    outside = nested.where(F.col("above") != F.col("host_key")).groupBy("host_key").agg(F.flatten(F.collect_list("entries")).alias("outer"))
    # An interval ends before its key with the last "." raised to the next character, "/". Where several
    # intervals end at once the keys differ, as the inner one is longer.
    end = F.concat(F.expr("left(host_key, length(host_key) - 1)"), F.lit("/"))
    starts = inside.select(F.col("host_key").alias("key"), "stack")
    ends = inside.join(outside, "host_key", "left").select(end.alias("key"), F.coalesce("outer", F.slice("stack", 1, 0)).alias("stack"))
    return starts.unionByName(ends)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = DEFAULT_VERDICT
) -> DataFrame:
    """Per row: the id, ``host``, ``path``, the ``rule`` that decides (null if none) and the ``verdict``.

    ``rules`` has ``host``, ``path`` (from its first ``/``) and ``verdict``. A rule fits its host and all
    subdomains if the url's path starts with the rule's path. The longest fitting rule decides; among
    equally long ones ``block`` comes before ``allow``. Urls without ``://`` and null urls have an empty
    host and path and fit no rule. Rules with a null host or path fit nothing.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(
        F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    )
    urls = urls.select(
        F.pmod(F.xxhash64("id", "host", "path"), F.lit(parts)).alias("part"),
        _reversed_host(F.col("host")).alias("key"),
        F.lit(1).alias("is_url"),
        "id",
        "host",
        "path",
        F.lit(None).cast("array<struct<length:int,verdict:string,rule:string,path:string>>").alias("stack"),
    )
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part")
    marks = _marks(rules).select(every_part, "key", F.lit(0).alias("is_url"), "stack")
    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(marks, allowMissingColumns=True).withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter("active", lambda r: F.col("path").startswith(r["path"]))
    judged = swept.where(F.col("is_url") == 1).withColumn("best", F.array_max(fitting))
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
