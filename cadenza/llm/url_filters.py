"""Judge urls by allow and block rules on hosts and path prefixes.

A rule fits its host and every subdomain, if the url's path starts with the rule's path; of all
rules that fit, the longest wins.  Hosts are written with their labels reversed and closed by dots, so that
``www.example.com`` becomes ``com.example.www.`` and everything below a host is one interval of sorted keys.

A range join by sorting finds the rules.  Urls and rules are sorted together, and a sweep carries the stack of
nested rules that were open where the last rule began.  A url is in the intervals of those that its key still
starts with.  The sweep goes over hosts first, then over the paths below each rule host that a url is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.textio import read_table

#: The standing rules of the page report: host, path prefix, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Tasks that the urls of one host or top domain are dealt to; each gets a copy of its rules.
SPREAD = 64


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _swept(urls: DataFrame, rules: DataFrame, within: str, at: str, spread: int) -> DataFrame:
    """``urls`` with the ``stack`` of the last rule that begins at or before ``at``, among those of the same ``within``.

    Urls of one ``within`` are dealt to ``spread`` tasks, which all go past its rules.
    """
    points = urls.withColumn("_share", F.pmod(F.xxhash64("host", "path"), F.lit(spread))).withColumn("_is_url", F.lit(1))
    opened = rules.select(within, at, "stack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("_share"),
                          F.lit(0).alias("_is_url"))
    sweep = (Window.partitionBy(within, "_share").orderBy(at, "_is_url")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (points.unionByName(opened, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
            .where("_is_url = 1").drop("_share", "_is_url"))


def open_hosts(rules: DataFrame) -> DataFrame:
    """Each rule host's key with the stack of rule hosts that it is in, itself included, and its top domain."""
    keys = rules.where("host is not null and path is not null").select(host_key(F.col("host")).alias("key")).distinct()
    labels = F.split("key", r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda k: F.concat(F.array_join(F.slice(labels, F.lit(1), k), "."), F.lit(".")))
    return (keys.select("key", F.explode(outer).alias("root")).join(keys.withColumnRenamed("key", "root"), "root")
            .groupBy("key").agg(F.collect_list("root").alias("stack")).withColumn("top", F.substring_index("key", ".", 1)))


def open_rules(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules of its host that are open where it begins, itself included.

    A path holds at most its own length in nested prefixes, so a stack is bounded.  Of repeated
    rules with different verdicts, ``block`` holds.
    """
    own = (rules.where("host is not null and path is not null")
           .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
           .withColumn("root", host_key(F.col("host"))))
    outer = own.select("root", F.col("path").alias("prefix"),
                       F.struct(F.length(F.concat("host", "path")).alias("size"), "path",
                                F.concat("host", "path").alias("rule"), "verdict").alias("open"))
    inner = own.select("root", "path", F.explode(
        F.transform(F.sequence(F.lit(0), F.length("path")), lambda k: F.substring("path", F.lit(1), k))).alias("prefix"))
    return inner.join(outer, ["root", "prefix"]).groupBy("root", "path").agg(F.collect_list("open").alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", spread: int = SPREAD) -> DataFrame:
    """All rows of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (of these names, the new columns stay).

    ``urls`` has a column ``url``; ``rules`` has ``host``, ``path`` and ``verdict``.  A null url or one
    without ``://`` has an empty host and path and fits no rule.  Urls that no rule fits get ``default``
    and a null rule.  Repeated rows each keep their row.
    """
    kept = [c for c in urls.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    rows = urls.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    places = rows.select("host", "path").distinct()
    key = host_key(F.col("host"))
    hosts = _swept(places.withColumn("key", key).withColumn("top", F.substring_index("key", ".", 1)), open_hosts(rules), "top", "key", spread)
    inside = hosts.select("host", "path", F.explode(F.filter("stack", lambda root: F.startswith(F.col("key"), root))).alias("root"))
    swept = _swept(inside.withColumn("at", F.col("path")), open_rules(rules).withColumnRenamed("path", "at"), "root", "at", spread)
    still_open = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = (swept.select("host", "path", F.array_max(still_open).alias("best"))
            .where("best is not null").groupBy("host", "path").agg(F.max("best").alias("best")))
    return (rows.join(best, ["host", "path"], "left")
            .select(*kept, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the rule that decides it and the verdict, under the standing rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
