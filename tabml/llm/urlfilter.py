"""URL filter: explicit host and path rules, and a path-template tree judged by labelled purity.

The tree has a branch for every frequent path segment of a host and one
wildcard branch for the rest, which are ids, dates and the like. A template
whose labels do not differ from its siblings' is judged together with them.
Everything is built from DataFrame aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir

WILDCARD = "*"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits a host (or its parent domain) and path, and its verdict; null without one.

    A rule such as ``example.net/en/`` is split at its first slash.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, meaning in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, meaning).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame, frequent: float = 0.01) -> DataFrame:
    """``host``, ``path`` and ``template`` for distinct paths with their number of pages ``n``.

    A segment stays as it is if at least two pages and the share ``frequent``
    of all pages below the same branch have it; otherwise it becomes ``*``.
    Segments with digits count as variable when they stand above others. Paths
    may have any number of segments; work grows with the square of it.
    """
    segment = F.split(F.regexp_replace("path", "^/", ""), "/")
    parts = paths.withColumn("all", segment).select(
        "host", "path", "n", F.posexplode("all").alias("level", "segment"))
    above = F.concat_ws("/", F.slice(segment, 1, F.col("level")))
    parts = parts.withColumn("above", F.regexp_replace(above, r"[^/]*[0-9][^/]*", WILDCARD))
    branches = parts.groupBy("host", "level", "above", "segment").agg(F.sum("n").alias("own"))
    totals = branches.groupBy("host", "level", "above").agg(F.sum("own").alias("total"))
    kept = branches.join(totals, ["host", "level", "above"]).where((F.col("own") >= 2) & (F.col("own") >= frequent * F.col("total")))
    named = parts.join(kept.select("host", "level", "above", "segment", F.lit(True).alias("kept")),
                       ["host", "level", "above", "segment"], "left")
    step = F.struct("level", F.when(F.col("kept"), F.col("segment")).otherwise(WILDCARD).alias("name"))
    grouped = named.groupBy("host", "path").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return grouped.select("host", "path", F.concat_ws("/", F.transform("steps", lambda s: s["name"])).alias("template"))


def template_purity(counts: DataFrame, prior: float, strength: float = 10, alike: float = 2) -> DataFrame:
    """``host``, ``template`` and ``purity``, the smoothed share of good labels.

    ``counts`` holds ``labelled`` and ``good`` for each template. Siblings differ in their last named
    segment only. One that lies within ``alike`` standard errors of the others is merged with those that do too.
    ``prior`` weighs as much as ``strength`` labels.
    """
    parent = F.regexp_replace("template", r"^(.*?)[^/*]+((?:/\*+)*)$", r"$1*$2")
    family = Window.partitionBy("host", "parent")
    own = counts.withColumn("parent", parent)
    rest, rest_good = F.sum("labelled").over(family) - F.col("labelled"), F.sum("good").over(family) - F.col("good")
    share = (F.sum("good").over(family) + 1) / (F.sum("labelled").over(family) + 2)
    apart = F.abs(F.col("good") / F.greatest("labelled", F.lit(1)) - rest_good / F.greatest(rest, F.lit(1)))
    error = F.sqrt(share * (1 - share) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(rest, F.lit(1))))
    merged = own.withColumn("branch", F.when((F.col("labelled") == 0) | (rest == 0) | (apart <= alike * error), F.col("parent"))
                            .otherwise(F.col("template")))
    branch = Window.partitionBy("host", "branch")
    purity = (F.sum("good").over(branch) + strength * prior) / (F.sum("labelled").over(branch) + strength)
    return merged.select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", key: str = "page_id", good: str = "good",
               least_purity: float = 0.5) -> DataFrame:
    """Each page's key with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``good`` is 1 or 0 for labelled pages and null for the others. A fitting
    rule decides; else the page is blocked if its template's purity is below
    ``least_purity``. Without any label everything counts as pure. A URL that
    is null or has no ``://`` has an empty host and path, judged like others.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(good).alias("good"))
    paths = rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("good").alias("labelled"),
                                             F.coalesce(F.sum("good"), F.lit(0)).alias("good")).checkpoint()
    seen = paths.agg(F.sum("labelled"), F.sum("good")).first()
    prior = seen[1] / seen[0] if seen[0] else 1.0
    templates = path_templates(paths).join(paths, ["host", "path"]).checkpoint()
    counts = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    judged = templates.select("host", "path", "template").join(template_purity(counts, prior), ["host", "template"])
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    learned = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return rows.join(judged, ["host", "path"]).select(
        F.col("key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "template", "purity")
