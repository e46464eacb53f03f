"""Judge urls by explicit rules and by the purity of their path templates.

The paths of a host form a tree.  Digits and rare segments become wildcards, so
that pages of one kind share a branch.  A branch has its own share of good
pages only where that differs from its parent's by more than chance; otherwise
it is judged with its parent.  Everything runs on built-in column functions, and
after the first grouping on one row per host and path shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path prefix, and what becomes of the urls below it.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """``(host, path)``; both empty where ``url`` is null or has no ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``(size, rule, verdict)``, or null.

    A rule fits its host and that host's subdomains, where the path starts
    with the rule's path.
    """
    fits = []
    for rule, verdict in rules:
        domain, slash, rest = rule.partition("/")
        fit = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                         F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def template_verdicts(pages: DataFrame, min_pages: int = 20, prior: float = 10.0, min_purity: float = 0.5,
                      z: float = 2.0, depth: int = 6) -> DataFrame:
    """``(host, shape, template, purity)`` from ``pages`` of ``(host, shape, good)``.

    ``shape`` is a path whose digits are wildcards already; ``good`` is 1, 0 or
    null where a page has no label.  A segment on fewer than ``min_pages``
    pages of its host and level is a wildcard too.  Levels below ``depth``
    count as one.
    """
    shapes = pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.sum("good").alias("good"), F.count("good").alias("labelled"))
    overall = shapes.agg(F.sum("good") / F.sum("labelled")).first()[0]
    overall = 1.0 if overall is None else float(overall)

    parts = shapes.select("*", F.posexplode(F.split("shape", "/", depth)).alias("level", "segment"))
    common = parts.groupBy("host", "level", "segment").agg((F.sum("pages") >= min_pages).alias("common"))
    steps = (parts.join(common, ["host", "level", "segment"])
             .groupBy("host", "shape", "pages", "good", "labelled")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "level", F.when(F.col("common"), F.col("segment")).otherwise("*").alias("segment")))).alias("steps"))
             .select("host", "shape", "good", "labelled", F.col("steps.segment").alias("steps")))
    branches = steps.select("*", F.explode(F.sequence(F.lit(0), F.size("steps"))).alias("level")).withColumn(
        "branch", F.array_join(F.slice("steps", F.lit(1), F.col("level")), "/"))
    own = branches.groupBy("host", "level", "branch").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.sum("labelled").alias("labelled"))
    path = (branches.select("host", "shape", "steps", "level", "branch").join(own, ["host", "level", "branch"])
            .groupBy("host", "shape", "steps")
            .agg(F.array_sort(F.collect_list(F.struct("level", "good", "labelled"))).alias("path")))

    smoothed = lambda good, n: (good + F.lit(prior * overall)) / (n + F.lit(prior))
    spread = lambda rate, n: F.sqrt(F.greatest(rate * (1 - rate), F.lit(0.01)) / F.greatest(n, F.lit(1)))
    purity = F.aggregate("path", F.lit(overall), lambda rate, step: F.when(
        (step["labelled"] > 0) & (F.abs(step["good"] / F.greatest(step["labelled"], F.lit(1)) - rate)
                                  > z * spread(rate, step["labelled"])),
        smoothed(step["good"], step["labelled"])).otherwise(rate))
    return path.select("host", "shape", F.array_join("steps", "/").alias("template"), purity.alias("purity"),
                       F.when(purity >= min_purity, "allow").otherwise("block").alias("verdict"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]] = RULES,
               url_col: str = "url", **options) -> DataFrame:
    """``(row, host, path, rule, verdict, template, purity)`` of each page.

    ``row`` holds the page's own columns.  ``labels`` has ``(number, good)``:
    whether the document that a url names by its last number is good.  Rules
    decide first, then the purity of the template.  Null and malformed urls
    share the empty host and path.
    """
    host, path = url_parts(F.col(f"`{url_col}`").cast("string"))
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                          host.alias("host"), path.alias("path"))
    judged = judged.withColumn("shape", F.regexp_replace("path", "[0-9]+", "*"))
    number = F.regexp_extract("path", "([0-9]+)[^0-9]*$", 1).try_cast("long")
    known = labels.select(F.col("number").cast("long").alias("number"), F.col("good").cast("int").alias("good"))
    seen = judged.select("host", "shape", number.alias("number")).join(known, "number", "left")
    verdicts = template_verdicts(seen, **options).withColumnRenamed("verdict", "learned")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (judged.join(verdicts, ["host", "shape"], "left").withColumn("fit", rule)
            .select("row", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", "learned").alias("verdict"), "template", "purity"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url, learning templates from the labelled documents."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("number"), F.col("quality").alias("good"))
    return judge_urls(pages, labels).select("row.page_id", "host", "path", "rule", "verdict", "template", "purity")
