"""Allows or blocks web addresses: by listed host and path rules first, then by
token combinations that labelled pages tie to bad content.

FP-growth mines the combinations; those with enough support and confidence are
kept and matched through an index on each rule's rarest token.  Only SQL and
Spark ML functions are used, so everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host, path and verdict; the longest rule that fits decides.
LISTED = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

_BLOCKED = "blocked"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """The text between :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    name = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host_name: Column, url_path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule for the host or a domain above it whose path begins
    the address's path; NULL where none fits."""
    kind = "struct<rule:string,verdict:string>"
    found = F.when(F.lit(False), F.lit(None).cast(kind))
    for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host_name == name) | host_name.endswith("." + name)) & url_path.startswith(start)
        found = found.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")).cast(kind))
    return found


def tokens(url: Column) -> Column:
    """Distinct parts of the host, the path and the query names, each marked with where it stands."""
    def parts(text: Column, by: str, mark: str) -> Column:
        return F.transform(F.array_remove(F.split(text, by), ""), lambda x: F.concat(F.lit(mark), x))

    names = F.regexp_replace(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), "=[^&]*", "")
    return F.array_distinct(F.concat(parts(host(url), r"[.\-]", "host:"), parts(path(url), r"[/.\-]", "path:"), parts(names, "&", "query:")))


def mine_rules(labelled: DataFrame, url: str, blocked: str, support: float, confidence: float) -> DataFrame:
    """(rule_id, parts, first): token combinations whose pages are blocked with the given confidence.

    ``support`` is the least share of the labelled pages that have the
    combination and are blocked; it stands for at least five pages.  ``first`` is the combination's rarest token."""
    baskets = labelled.select(F.concat(
        tokens(F.col(url)), F.when(F.col(blocked), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>"))
    ).alias("items")).where(F.size("items") > 0)
    support = min(1.0, max(support, 5 / max(baskets.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _BLOCKED).select(
        F.array_sort("antecedent").alias("parts")).withColumn("rule_id", F.xxhash64("parts"))
    often = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("part"), "freq")
    rarest = rules.select("rule_id", F.explode("parts").alias("part")).join(often, "part").groupBy("rule_id").agg(
        F.min(F.struct("freq", "part")).alias("rarest"))
    return rules.join(rarest, "rule_id").select("rule_id", "parts", F.col("rarest.part").alias("first"))


def judge_urls(
    pages: DataFrame, labelled: DataFrame, page_id: str = "page_id", url: str = "url", blocked: str = "blocked",
    listed: list[tuple[str, str, str]] | None = None, support: float = 0.001, confidence: float = 0.7,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, mined_rules.

    A listed rule decides where one fits.  Any other page is blocked if it has
    all tokens of a mined rule, and allowed otherwise.  Addresses that are NULL
    or have no :// have an empty host and path, fit no listed rule, and are
    allowed unless a mined rule fits.  Without labelled pages nothing is mined.
    Page ids must be unique."""
    rules = mine_rules(labelled, url, blocked, support, confidence)
    parts = pages.select(page_id, tokens(F.col(url)).alias("_tokens"))
    hits = (
        parts.select(page_id, "_tokens", F.explode("_tokens").alias("first")).join(rules, "first")
        .where(F.size(F.array_except("parts", "_tokens")) == 0)
        .groupBy(page_id).agg(F.count(F.lit(1)).alias("mined_rules"))
    )
    found = listed_rule(F.col("host"), F.col("path"), LISTED if listed is None else listed)
    judged = pages.select(page_id, host(F.col(url)).alias("host"), path(F.col(url)).alias("path")).withColumn("_listed", found)
    mined = F.when(F.col("mined_rules") > 0, "block").otherwise("allow")
    return judged.join(hits, page_id, "left").select(
        page_id, "host", "path", F.col("_listed.rule").alias("rule"),
        F.coalesce("_listed.verdict", mined).alias("verdict"), F.coalesce("mined_rules", F.lit(0)).alias("mined_rules"))
