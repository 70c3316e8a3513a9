"""Allow and block rules on URLs, matched through hashed host and path expressions.

Each URL is expanded into every host suffix joined with every path prefix
that a rule could have.  Expressions meet rules in an equi-join on a short hash prefix;
the full digest then confirms the match and the longest rule wins.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with url_host, url_path, url_rule and url_verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's path; the longest
    fitting rule (host and path together) wins, and block beats allow between equal rules.
    Without a rule url_rule is null and the verdict is ``default``.  Null URLs have
    an empty host and path; repeated rows stay; existing columns of those four names are replaced.
    """
    rule = F.concat("host", "path")
    digests = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & (F.col("host") != ""))
        .groupBy(rule.alias("rule"), F.length("path").alias("path_length"))
        .agg(F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    )
    # Path lengths that occur in rules: at most as many as a URL has characters.
    lengths = digests.agg(F.sort_array(F.collect_set("path_length")).alias("lengths"))

    distinct = pages.select(F.col(url).alias("url")).where(F.col("url").contains("://")).distinct()
    host, path = url_parts(F.col("url"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    known = F.array(*[F.lit(n) for n in lengths.first()["lengths"]]).cast("array<int>")
    prefixes = F.transform(
        F.filter(known, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    best = (
        distinct.select("url", host.alias("host"), path.alias("path"))
        .select("url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("url", "suffix", F.explode("prefixes").alias("prefix"))
        .select("url", F.sha2(F.concat("suffix", "prefix"), 256).alias("url_digest"))
        .withColumn("short", F.substring("url_digest", 1, PREFIX_DIGITS))
        .join(digests, "short")
        .where(F.col("url_digest") == F.col("digest"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "verdict", "rule")).alias("best"))
        .select(F.col("url").alias("judged_url"), "best")
    )
    host, path = url_parts(F.col("url"))
    added = ["url_host", "url_path", "url_rule", "url_verdict"]
    kept = [c for c in pages.columns if c.lower() not in added]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(url).alias("url"))
    return rows.join(best, F.col("url") == F.col("judged_url"), "left").select(
        "row.*",
        F.coalesce(host, F.lit("")).alias("url_host"),
        F.coalesce(path, F.lit("")).alias("url_path"),
        F.col("best.rule").alias("url_rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("url_verdict"),
    )
