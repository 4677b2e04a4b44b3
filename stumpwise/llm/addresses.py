"""Block and allow rules for page addresses, carried along redirects.

A rule names a host and the start of a path (``example.net/en/``) and fits that host and
all its subdomains. Pages that no rule fits take the decision of the addresses they are
equivalent to: redirects and canonical links are edges of a graph, and its connected
components share their decisions.
"""

from __future__ import annotations

from collections.abc import Iterable
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stumpwise.llm.components import smallest_reachable
from stumpwise.llm.rows import lower_ascii

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The host in lower case; empty for a null address or one without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, _AFTER_SCHEME, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address a page answers to without fragment, tracking parameters and old scheme."""
    bare = F.regexp_replace(url, r"(?s)#.*$", "")
    bare = F.regexp_replace(bare, r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?", "")
    return F.regexp_replace(F.regexp_replace(bare, r"[?&]$", ""), r"^(?i)http://", "https://")


@F.pandas_udf(StringType())
def _resolved(url: pd.Series, target: pd.Series) -> pd.Series:
    """A target as a browser at ``url`` takes it: character references read, relative parts joined."""
    def one(base: str | None, link: str | None) -> str | None:
        if not base or not link:
            return None
        try:
            return urljoin(base, unescape(link))
        except ValueError:  # not an address, such as one with half of a bracket
            return None

    return pd.Series([one(base, link) for base, link in zip(url, target)], dtype=object)


def alias_links(pages: DataFrame) -> DataFrame:
    """(url, target) edges from pages (url, html): canonical links, refreshes, plain forms.

    Every target is in its plain form, in which links to the same page meet.
    """
    declared = F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1)
    moved = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _REFRESH_URL, 1)
    links = pages.select("url", F.explode(F.array(declared, moved)).alias("link")).where("link <> ''").distinct()
    found = links.select("url", plain_address(_resolved("url", "link")).alias("target"))
    return found.union(plain_links(pages.select("url"))).where(F.col("target") != F.col("url")).distinct()


def plain_links(urls: DataFrame) -> DataFrame:
    """(url, target) from each address to its plain form."""
    return urls.toDF("url").select("url", plain_address(F.col("url")).alias("target"))


def fitting_rules(urls: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """(url, rule, decision) of the longest rule that fits; urls without one are left out.

    ``urls`` holds distinct addresses. Of two rules of one length, an allow rule wins.
    """
    spark = urls.sparkSession
    table = spark.createDataFrame([(*rule.partition("/")[::2], rule, decision) for rule, decision in rules],
                                  "rule_host string, rest string, rule string, decision string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    asked = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .where("host != ''").select("url", "path", F.explode(suffixes).alias("rule_host")))
    return (asked.join(table, "rule_host")
            .where(F.col("path").startswith(F.concat(F.lit("/"), F.col("rest"))))
            .groupBy("url")
            .agg(F.max(F.struct(F.length("rule"), F.col("decision") == "allow", "rule", "decision")).alias("best"))
            .select("url", "best.rule", "best.decision"))


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str]],
                redirects: DataFrame | None = None) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): host, path, rule and verdict.

    ``rules`` are (rule, "allow" or "block") pairs; ``redirects`` may add (url, target)
    edges from a crawl log. The rule that fits a page decides. Without one, an allowed
    address among the page's aliases allows it, else a blocked alias blocks it, else it
    is allowed. A null url has an empty host and path, no rule and no aliases. Repeated
    rows each get their row; other columns of ``pages`` are not read.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
        links = links.union(plain_links(redirects.select("url"))).union(plain_links(redirects.select("target")))
    alias = smallest_reachable(links)
    urls = pages.select("url").union(alias.select("node")).where("url is not null").distinct()
    ruled = fitting_rules(urls, rules)
    shared = (alias.join(ruled, alias["node"] == ruled["url"]).groupBy("component")
              .agg(F.min("decision").alias("shared")))  # "allow" sorts before "block"
    passed_on = alias.join(shared, "component").select(F.col("node").alias("url"), "shared")
    verdicts = (ruled.join(passed_on, "url", "full_outer")
                .select("url", "rule", F.coalesce("decision", "shared").alias("verdict")))
    return (pages.select("page_id", "url").join(verdicts, "url", "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                    "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
