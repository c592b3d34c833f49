"""URL allow and block rules, applied by a sorted sweep over reversed-host keys.

A key is a host with its labels reversed, then the path: every rule is a prefix, that is,
an interval of keys.  Because a rule reaches all subdomains, a page is looked up under each
suffix of its host.  Rules and lookups are sorted together; each rule carries the stack of
rules it lies in, so the last rule before a lookup knows every rule that can hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROWS_PER_SWEEP = 20_000
SHARES = 64  # a host such as "com" meets its rules in this many shares


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``rule``, ``verdict`` rows from pairs such as ``("example.com/en/", "block")``."""
    return spark.createDataFrame(rules, "rule string, verdict string")


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _with_stacks(rules: DataFrame) -> DataFrame:
    """Rules by host and path, each with the rules of its host whose path begins its own, shortest first."""
    parsed = rules.filter("rule is not null").select(
        F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("host"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "rule", "verdict",
    )
    # A rule given twice counts once; block wins over allow.
    parsed = parsed.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct("verdict", "rule")).alias("said"))
    starts = parsed.select("host", "path", F.explode(F.expr("transform(sequence(0, length(path)), n -> substring(path, 1, n))")).alias("outer"))
    outer = parsed.select("host", F.col("path").alias("outer"), F.struct(F.length("path").alias("length"), F.col("path"), F.col("said.rule"), F.col("said.verdict")).alias("entry"))
    return starts.join(outer, ["host", "outer"]).groupBy("host", "path").agg(F.array_sort(F.collect_list("entry")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages(page_id, url)``.

    A rule ``host/path`` fits its host and all subdomains if the page's path starts with the
    rule's.  The longest fitting rule wins; among equally long ones that of the longer host.
    Pages without a fitting rule, and null or malformed urls, get a null rule and ``default``.
    Repeated pages are judged once and returned as often as they occur; no rules is fine.

    Work is one row per distinct host and path and host label.  Hosts with very many paths
    are dealt to several sweeps, each with that host's rules.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    stacks = _with_stacks(rules)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    lookups = located.select("host", "path").distinct()
    dealt = F.xxhash64("host", "path")
    lookups = lookups.select(F.col("host").alias("page_host"), "path", dealt.alias("dealt"), F.pmod(dealt, F.lit(SHARES)).alias("share"), F.explode(suffixes).alias("host"))
    sweeps = lookups.groupBy("host").count().join(stacks.select("host").distinct(), "host")
    sweeps = sweeps.select("host", F.ceil(F.col("count") / ROWS_PER_SWEEP).cast("int").alias("sweeps"))
    kind = "struct<length:int,path:string,rule:string,verdict:string>"
    shares = sweeps.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    asked = lookups.join(shares, ["host", "share"]).select(
        _reversed(F.col("host")).alias("key"), "path", "page_host", F.pmod("dealt", "sweeps").cast("int").alias("sweep"),
        F.length("host").alias("host_length"), F.lit(None).cast(f"array<{kind}>").alias("stack"),
    )
    given = stacks.join(sweeps, "host").select(
        _reversed(F.col("host")).alias("key"), "path", F.lit(None).cast("string").alias("page_host"),
        F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), F.length("host").alias("host_length"), F.col("stack").cast(f"array<{kind}>"),
    )
    sweep = Window.partitionBy("key", "sweep").orderBy("path", F.col("page_host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = given.unionByName(asked).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).filter("page_host is not null")
    fitting = F.try_element_at(F.filter("stack", lambda r: F.col("path").startswith(r["path"])), F.lit(-1))
    best = swept.withColumn("fit", fitting).filter("fit is not null")
    best = best.groupBy("page_host", "path").agg(
        F.max(F.struct((F.col("host_length") + F.col("fit.length")).alias("length"), "host_length", "fit.rule", "fit.verdict")).alias("best")
    )
    verdicts = best.select(F.col("page_host").alias("host"), "path", "best.rule", "best.verdict")
    return located.join(verdicts, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
