"""Allow or block pages by URL rules, carried over to URLs that redirect to each other or name each other canonical."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.components import connected_components
from quiver.session import materialize

#: (rule, verdict): a host, which includes its subdomains, and the beginning of a path.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``, both empty for NULL and for URLs without ``://``."""
    def part(group: int):
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls(host, path, ...)`` with ``rule`` and ``rule_verdict`` of the longest of ``rules(rule, verdict)`` that fits, else NULL.

    Rules are joined to the distinct hosts and their parent domains, then to
    the URLs of those hosts, so that a long rule list costs no more per URL.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("of"),
                         F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("begins"))
    hosts = urls.select("host").distinct().select("host", F.explode(suffixes).alias("of"))
    fitting = hosts.join(parts, "of").groupBy("host").agg(
        F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "verdict", "begins")).alias("fitting"))
    best = F.array_max(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["begins"])))
    return urls.join(fitting, "host", "left").withColumn("best", best).withColumns(
        {"rule": F.col("best.rule"), "rule_verdict": F.col("best.verdict")}).drop("best", "fitting")


def resolve(url: str, target: str) -> str | None:
    """The URL that ``target`` means on the page ``url``; absolute ones and the page's scheme stay as they are written."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    try:
        scheme = url.partition(":")[0]
        return scheme + urljoin(url, target)[len(scheme):]
    except ValueError:  # a host that is none
        return None


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target``: the canonical URL and the refresh redirect that a page's head names, where it is another URL."""
    tag = lambda name, mark: F.regexp_extract("html", rf"(?is)<{name}\b[^>]*{mark}[^>]*>", 0)
    canonical = F.regexp_extract(tag("link", r"rel\s*=\s*[\"']?canonical"), r"(?is)href\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag("meta", r"http-equiv\s*=\s*[\"']?refresh"), r"(?is)url\s*=\s*[\"']?([^\"'\s>]+)", 1)
    links = pages.filter("html rlike '(?i)canonical|refresh'").select("url", F.explode(F.array(canonical, refresh)).alias("target"))
    links = links.filter("target <> '' and url like '%://%'").withColumn("target", F.regexp_replace("target", "&amp;", "&"))

    @F.pandas_udf("string")
    def resolved(urls: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([resolve(u, t) for u, t in zip(urls, targets)], dtype=object)

    return links.withColumn("target", resolved("url", "target")).filter("target like '%://%'")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``pages(page_id, url)`` with ``host, path, rule`` and ``verdict``.

    A URL's own rule decides. Without one, an equivalent URL decides: URLs are
    equivalent if they differ in the fragment only or ``links(url, target)``
    connect them, over any number of steps. Among them an allow rule takes
    precedence over a block rule. All else is allowed.
    """
    node = lambda c: F.xxhash64(F.substring_index(c, "#", 1))
    own = match_rules(with_parts(pages), rules)
    links = materialize(links.select("url", "target").distinct())
    ends = links.select("url").unionByName(links.select(F.col("target").alias("url")))
    roots = connected_components(links.select(node("url").alias("a"), node("target").alias("b")))
    ruled = match_rules(with_parts(ends.distinct()), rules).filter("rule is not null")
    rank = F.max(F.when(F.col("rule_verdict") == "allow", 2).otherwise(1))
    ruled = ruled.select(node("url").alias("node"), "rule_verdict")
    groups = ruled.join(roots, "node").groupBy("root").agg(rank.alias("rank"))
    aliases = roots.join(groups, "root").select("node", "rank")
    verdict = F.coalesce("rule_verdict", F.when(F.col("rank") == 1, "block"), F.lit("allow"))
    return own.withColumn("node", node("url")).join(aliases, "node", "left").select(*pages.columns, "host", "path", "rule", verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked by ``RULES``, with the rule that says so."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge(pages.select("page_id", "url"), rules, page_links(pages)).drop("url")
