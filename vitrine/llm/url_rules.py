"""URL block and allow rules, matched by a sorted sweep over reversed hosts.

With its labels reversed and each closed by a dot (``net.example.www.``), a
host lies below every domain that it belongs to, so a rule's host covers one
interval of sorted hosts, and intervals are nested or apart. Sweeping the URLs
and the intervals' borders together in that order, the rules in force are a
stack that changes only at the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (verdict, rule): a host with all its subdomains, and how the path begins.
DEFAULT_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
UNMATCHED_VERDICT = "allow"
_RULE = "array<struct<size:int,rule:string,path:string,verdict:string>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels in reverse order, each followed by a dot; null for an empty host."""
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _borders(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: from ``key`` on, up to the next key, the rules in ``stack`` are in force."""
    parsed = rules.select("verdict", "rule", F.instr("rule", "/").alias("cut")).select(
        host_key(F.translate(F.expr("left(rule, cut - 1)"), _UPPER, _LOWER)).alias("key"),
        F.struct(
            F.length("rule").alias("size"), "rule", F.expr("substr(rule, cut)").alias("path"), "verdict"
        ).alias("entry"),
    )
    by_host = parsed.where(F.col("key").isNotNull()).groupBy("key").agg(F.collect_set("entry").alias("entries"))
    # Every domain above a key, itself included: its first 1, 2, ... labels.
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.")
    above = by_host.select(
        "key",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels)),
                lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")),
            )
        ).alias("domain"),
    )
    entries = above.join(by_host.withColumnRenamed("key", "domain"), "domain")
    stacks = entries.groupBy("key").agg(
        F.flatten(F.collect_list("entries")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("domain") != F.col("key"), F.col("entries")))).alias("outside"),
    )
    # "/" comes right after ".", so it closes the interval of the keys that begin with this one.
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return stacks.select(
        F.inline(
            F.array(
                F.struct(F.col("key"), F.col("inside").cast(_RULE).alias("stack")),
                F.struct(after.alias("key"), F.col("outside").cast(_RULE).alias("stack")),
            )
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, unmatched: str = UNMATCHED_VERDICT, strips: int | None = None
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` holds (verdict, rule). A rule fits its host and all subdomains
    if the URL's path begins with the rule's; the longest fitting rule decides
    (of equally long ones, the last in text order). URLs without a fitting
    rule, null ones included, get the verdict ``unmatched`` and a null rule.
    Columns of ``pages`` with the name of a result column are replaced.

    URLs are dealt over ``strips`` in turn, not by host, so a busy host is
    spread evenly; each strip is swept with its own copy of the
    rules' borders. ``strips`` defaults to the number of shuffle partitions.
    """
    strips = strips or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    wide = pages.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("page"))
    url = F.col("page")["url"]
    asked = wide.select(
        F.pmod(F.monotonically_increasing_id(), F.lit(strips)).cast("int").alias("strip"),
        F.coalesce(host_key(url_host(url)), F.lit("")).alias("key"),
        F.lit(1).alias("turn"),
        F.lit(None).cast(_RULE).alias("stack"),
        "page",
    )
    borders = _borders(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("strip"),
        "key",
        F.lit(0).alias("turn"),
        "stack",
        F.lit(None).cast(wide.schema["page"].dataType).alias("page"),
    )
    sweep = Window.partitionBy("strip").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    swept = asked.union(borders).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    judged = (
        swept.where(F.col("turn") == 1)
        .withColumn("path", url_path(url))
        .withColumn("best", F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))))
    )
    return judged.select(
        "page.*",
        url_host(url).alias("host"),
        "path",
        F.col("best")["rule"].alias("rule"),
        F.coalesce(F.col("best")["verdict"], F.lit(unmatched)).alias("verdict"),
    )
