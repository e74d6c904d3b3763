"""URL filter: a sorted sweep of canonical keys over nested prefix rules.

A rule is a host and a path (``example.org/es/``).  It fits its host and all subdomains when
the URL's path starts with the rule's path; the longest fitting rule decides.

Host labels are reversed (``org.example.``) and the path is appended, so a rule fits exactly
the keys that begin with its own key: an interval of the sort order.  Such intervals are
nested or apart.  Each rule therefore carries its stack, itself and the rules around it, and
a sweep in key order needs only the last rule met: the innermost rule on that stack that
begins the key is the one that fits.  A URL takes part once for itself and once for each
parent domain with as many labels as a rule can have, because a path rule of a parent domain
also fits its subdomains.

The sweep works on distinct (host, path) pairs in lanes dealt by their hash, each lane with all
the rules, so a busy host is spread over all lanes.  Rules are expected to be few against the
URLs; they are copied ``lanes`` times.

Defined results: a null URL, or one without ``://``, has an empty host and path and fits no
rule; rows are kept one to one, repeats included; existing columns with the output names are
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."), path)


def canonical_rules(rules: DataFrame) -> DataFrame:
    """(key, labels, stack) of each rule: its sort key, its host's label count and, in ``stack``,
    itself and all rules whose keys begin its own.

    ``rules`` has ``rule`` (``host/path``) and ``verdict``; of two verdicts for one rule, block wins.
    """
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    own = (rules.filter(F.col("rule").isNotNull()).groupBy("rule")
           .agg(F.when(F.bool_or(F.col("verdict") == "block"), "block").otherwise(F.min("verdict")).alias("verdict"))
           .withColumn("labels", F.split(F.translate(host, _UPPER, _LOWER), r"\."))
           .withColumn("key", _key(F.col("labels"), F.when(F.instr("rule", "/") > 0, path).otherwise("")))
           .withColumn("labels", F.size("labels")))
    begins = own.select(F.col("key").alias("inner"), "labels",
                        F.explode(F.expr("transform(sequence(1, length(key)), i -> left(key, i))")).alias("key"))
    return (begins.join(own.select("key", "rule", "verdict"), "key")
            .groupBy("inner", "labels").agg(F.collect_set(F.struct("key", "rule", "verdict")).alias("stack"))
            .select(F.col("inner").alias("key"), "labels", "stack"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", lanes: int = LANES) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` (or null) and its ``verdict`` (or ``default``)."""
    host, path = host_and_path(F.col(url))
    parsed = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    known = canonical_rules(rules)
    depth = known.agg(F.max("labels")).first()[0] or 0

    # a URL's key under its own host and under each parent domain that a rule could name
    keys = (parsed.select("host", "path").filter(F.col("host") != "").distinct()
            .withColumn("labels", F.split("host", r"\."))
            .withColumn("n", F.explode(F.expr(f"slice(sequence(1, size(labels)), 1, {depth})")))
            .select("host", "path", _key(F.expr("slice(labels, size(labels) - n + 1, n)"), F.col("path")).alias("key"),
                    F.pmod(F.xxhash64("host", "path"), F.lit(lanes)).alias("lane"), F.lit(None).alias("stack")))
    marks = known.select(F.lit(None).alias("host"), F.lit(None).alias("path"), "key",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), "stack")
    # rules come before URLs with the same key
    sweep = Window.partitionBy("lane").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.expr("filter(active, r -> startswith(key, r.key))")
    longest = F.struct(F.length("r.rule"), F.col("r.rule"), F.col("r.verdict"))
    decided = (marks.unionByName(keys).withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
               .filter(F.col("host").isNotNull())
               .select("host", "path", F.explode(fitting).alias("r"))
               .groupBy("host", "path").agg(F.max(longest).alias("r"))
               .select("host", "path", F.col("r.rule").alias("rule"), F.col("r.verdict").alias("verdict")))
    return (parsed.join(decided, ["host", "path"], "left")
            .select(*parsed.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
