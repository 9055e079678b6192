"""URL filtering with listed rules and association rules mined from their verdicts.

Listed rules allow or block a host, its subdomains and a path prefix; the
longest one that fits decides.  Their verdicts label part of the URLs.  FP-growth
finds token combinations of labelled URLs that go with one verdict, and the
other URLs are judged by the mined rules, found through an index on one token
of each rule.

A null URL, or one without ``://``, has an empty host and path and no tokens.
Where no mined rule fits, the verdict is ``allow``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABEL = "verdict="


@dataclass(frozen=True)
class ListedRule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: Sequence[ListedRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    found = [
        F.when(rule.fits(host, path), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in longest_first
    ]
    return F.coalesce(*found)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments of a URL, marked by kind."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    segments = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.array_distinct(F.concat(labels, F.transform(segments, lambda x: F.concat(F.lit("path:"), x))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``(antecedent, verdict, confidence, support)`` mined from rows with ``tokens`` and ``verdict``.

    The number of rules depends on ``min_support``, not on the number of URLs.
    A rule is dropped when a rule with fewer tokens gives the same verdict with
    at least its confidence.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(LABEL)).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.substring(F.col("consequent")[0], len(LABEL) + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    index = rules.withColumn("token", F.explode("antecedent"))
    shorter = index.select("token", "verdict", F.col("antecedent").alias("part"), F.col("confidence").alias("part_confidence"))
    implied = index.join(shorter, ["token", "verdict"]).where(
        (F.size("part") < F.size("antecedent"))
        & (F.size(F.array_except("part", "antecedent")) == 0)
        & (F.col("part_confidence") >= F.col("confidence"))
    )
    return rules.join(implied.select("antecedent", "verdict").distinct(), ["antecedent", "verdict"], "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, verdict)`` of the most confident rule that each distinct token set satisfies.

    Each rule is indexed under its rarest token among the rules, so common
    tokens lead to few rules.  Ties go to larger support, then longer and
    alphabetically later rules.
    """
    frequency = rules.select(F.explode("antecedent").alias("token")).groupBy("token").count()
    key = (
        rules.withColumn("token", F.explode("antecedent"))
        .join(frequency, "token")
        .groupBy("antecedent", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    )
    strength = F.struct("confidence", "support", F.size("antecedent"), "antecedent", "verdict")
    return (
        token_sets.withColumn("token", F.explode("tokens"))
        .join(key, "token")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max_by("verdict", strength).alias("mined_verdict"))
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[ListedRule], min_support: float = 0.005, min_confidence: float = 0.7
) -> DataFrame:
    """One row for each page: host, path, the listed rule that fits and the verdict."""
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parsed.withColumn("listed", listed_rule(rules, F.col("host"), F.col("path"))).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path"))
    )
    labelled = judged.where("listed is not null").select("tokens", "listed.verdict")
    unlisted = judged.where("listed is null").select("tokens").distinct()
    mined = match_rules(unlisted, mine_rules(labelled, min_support, min_confidence))
    return judged.join(mined, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "mined_verdict", F.lit("allow")).alias("verdict"),
    )
