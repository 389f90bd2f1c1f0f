"""Allow and block rules for URLs, applied by a sorted sweep.

A rule names a host and the start of a path, and holds for the host's subdomains too. With the
host's labels reversed, ``news.example.org/en/1`` becomes ``org.example.news/en/1``, and a rule is
the interval of all keys that begin with its own. URLs and the ends of these intervals are sorted
together; a sweep over them keeps a stack of the rules that are open, and a URL's rule is the one
on top. Nothing is compared with every rule, and the sort is cut into even slices whatever host
most URLs have.

The stack is relational: the number of open rules at a row is a running sum, and the rule on top is
the last one that was opened at that depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.llm.storage import stored

_OPENS, _URL, _CLOSES = 0, 1, 2
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest fitting rule of every URL: one row per row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when
    the URL's path starts with the rule's path. The longest rule (host and path together, then
    the longer host) wins; of two verdicts for the same rule, ``block`` wins. Returns ``page_id,
    host, path, rule, verdict``; without a fitting rule, ``rule`` is null and the verdict is
    ``default``. URLs that are null or have no ``://`` have an empty host and path and fit no rule.
    Repeated rows are returned as often as given; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.where("host <> ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(F.concat(F.array_join(_reversed_labels(F.col("host")), "."), "path").cast("binary").alias("key"),
                         F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict").alias("found"))

    # A URL is looked up once for each ending of its host that a rule could name.
    most_labels = rules.agg(F.max(F.size(F.split(F.substring_index(F.col("key").cast("string"), "/", 1), r"\.")))).first()[0] or 0
    labels = _reversed_labels(F.col("host"))
    endings = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    urls = pages.where("host <> ''").distinct().select("host", "path", F.explode(endings).alias("ending"))
    nothing = F.lit(None)
    events = (
        urls.select(F.concat("ending", "path").cast("binary").alias("key"), F.lit(_URL).alias("kind"), "host", "path", nothing.alias("found"))
        .union(rules.select("key", F.lit(_OPENS), nothing, nothing, "found"))
        # No UTF-8 text has the byte FF, so this key follows all that begin with the rule's.
        .union(rules.select(F.concat("key", F.unhex(F.lit("FF"))), F.lit(_CLOSES), nothing, nothing, nothing))
    )
    sliced = stored(events.repartitionByRange("key", "kind", "host").withColumn("slice", F.spark_partition_id()))

    step = F.when(F.col("kind") == _OPENS, 1).when(F.col("kind") == _CLOSES, -1).otherwise(0)
    sweep = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = sliced.groupBy("slice").agg(F.sum(step).alias("steps"))
    open_before = stored(steps.select("slice", (F.sum("steps").over(Window.orderBy("slice")) - F.col("steps")).alias("before")))
    swept = sliced.withColumn("own", F.sum(step).over(sweep)).join(open_before, "slice").withColumn("depth", F.col("own") + F.col("before"))
    by_depth = Window.partitionBy("slice", "depth").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    topped = stored(swept.withColumn("top", F.last("found", ignorenulls=True).over(by_depth)).select("slice", "depth", "kind", "key", "host", "path", "top"))

    # Rules that are still open where a slice begins: for each depth, the last one opened before it.
    opened = topped.where(F.col("kind") == _OPENS).groupBy("depth", "slice").agg(F.max_by("top", "key").alias("top"))
    begins = open_before.where("before > 0").select(F.explode(F.sequence(F.lit(1), F.col("before"))).alias("depth"), "slice", nothing.alias("top"))
    earlier = Window.partitionBy("depth").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = begins.withColumn("begins", F.lit(True)).union(opened.withColumn("begins", F.lit(False)))
    carried = carried.withColumn("carried", F.last("top", ignorenulls=True).over(earlier)).where("begins").select("slice", "depth", "carried")

    found = topped.where(F.col("kind") == _URL).join(carried, ["slice", "depth"], "left").where("depth > 0")
    best = found.groupBy("host", "path").agg(F.max(F.coalesce("top", "carried")).alias("found"))
    return pages.join(best, ["host", "path"], "left").select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
