"""URL filter that learns which path templates of a host lead to good pages.

The paths of a host form a tree of segments.  Level by level, segments that vary from page to
page (numbers, or names with few pages of their own) become a wildcard.  So do
branches whose share of good pages is statistically the same as that of their siblings, which
merges them.  This goes on to the end of the longest paths.  What stays apart is a template, such as ``/en/*``.  Its purity is
the share of good pages among its labelled ones, smoothed towards the
share of its host and of all pages.  Pages of templates below a threshold are blocked.

Given rules for hosts and paths come first, the longest that fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir

WILDCARD = "*"
MIN_PURITY = 0.5
PRIOR_PAGES = 10.0
LEAST_PAGES = 5  # of a branch that can stay apart; fewer say too little about it
SAME_Z = 1.96

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else ``''``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; ``''`` without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both NULL if none does.

    A rule ``example.org/en`` fits ``example.org`` and its subdomains where the path starts with ``/en``.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def _segments(path: Column) -> Column:
    return F.split(F.regexp_replace(path, "^/", ""), "/")


def _generalised(pages: DataFrame, level: int) -> DataFrame:
    """``pages`` with one more segment, or a wildcard for it, in ``template``."""
    branch = ["host", "template", "segment"]
    rows = pages.withColumn("segment", F.coalesce(F.get(_segments(F.col("path")), F.lit(level)), F.lit("")))
    branches = rows.groupBy(*branch).agg(
        F.count(F.lit(1)).alias("pages"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("pure")
    )
    siblings = branches.groupBy("host", "template").agg(
        F.sum("labelled").alias("all_labelled"),
        F.sum("pure").alias("all_pure"),
    )
    others = F.col("all_labelled") - F.col("labelled")
    share = F.col("all_pure") / F.col("all_labelled")
    error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
    gap = F.abs(F.col("pure") / F.col("labelled") - (F.col("all_pure") - F.col("pure")) / others)
    differs = (F.col("labelled") > 0) & (others > 0) & (error > 0) & (gap > SAME_Z * error)
    varies = F.col("segment").rlike(r"^\d+\b") | (F.col("pages") < LEAST_PAGES)
    kept = branches.join(siblings, ["host", "template"]).where((F.col("segment") != "") & differs & ~varies)
    kept = kept.select(*branch, F.lit(True).alias("kept"))
    name = F.when(F.col("segment") == "", "").when(F.col("kept"), F.concat(F.lit("/"), "segment")).otherwise("/" + WILDCARD)
    return rows.join(kept, branch, "left").withColumn("template", F.concat("template", name)).drop("segment", "kept")


def _with_templates(pages: DataFrame) -> DataFrame:
    """``pages`` with the template of the whole path in ``template``."""
    left, done, level = pages.withColumn("template", F.lit("")).checkpoint(eager=True), [], 0
    # only groups with more pages, and with good and bad ones, can hold a branch that stays apart
    divisible = (F.count(F.lit(1)) > LEAST_PAGES) & (F.min("good") < F.max("good"))
    while not left.groupBy("host", "template").agg(divisible.alias("divisible")).where("divisible").isEmpty():
        stepped = _generalised(left, level).checkpoint(eager=True)
        # a page that ends here still counts as a sibling of those that go on
        ended = F.size(_segments(F.col("path"))) <= level
        done.append(stepped.where(ended))
        left, level = stepped.where(~ended), level + 1
    rest = F.filter(_segments(F.col("path")), lambda segment, at: (at >= level) & (segment != ""))
    wildcards = F.repeat(F.lit("/" + WILDCARD), F.size(rest))
    return reduce(DataFrame.union, done, left.withColumn("template", F.concat("template", wildcards)))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), min_purity: float = MIN_PURITY) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``good``: 1 or 0 for labelled pages, else NULL.
    ``rules`` are pairs such as ``("example.org/en", "allow")``.  A NULL url, or one without
    ``://``, has an empty host and path and is judged like any other.  Without any labels all pages
    are allowed.  Repeated rows count as pages of their own.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("good").cast("long").alias("good"),
    )
    rows = _with_templates(rows)

    overall = rows.agg(F.avg("good")).first()[0]
    templates = rows.groupBy("host", "template").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("pure"))
    smooth = lambda pure, n, towards: (pure + PRIOR_PAGES * towards) / (n + PRIOR_PAGES)
    hosts = templates.groupBy("host").agg(smooth(F.sum("pure"), F.sum("n"), F.lit(1.0 if overall is None else overall)).alias("share"))
    purity = smooth(F.col("pure"), F.col("n"), F.col("share"))
    judged = templates.join(hosts, "host").select("host", "template", purity.alias("purity"))
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return rows.join(judged, ["host", "template"]).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(says, learned).alias("verdict"), "template", "purity"
    )
