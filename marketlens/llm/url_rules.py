"""Allow and block rules for URLs that also reach a page's other addresses.

A page's own address is judged by the longest rule that fits it.  Where none
fits, the page shares the verdict of the addresses that redirect to it or name
it as canonical, directly or over others.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.llm.components import connected_components
from marketlens.llm.shared import join_spread, settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name where a visitor came from, not what the page shows.
TRACKING = r"(?:utm_\w+|ref|gclid|fbclid|sessionid)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/ ? #`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or null; rules are (verdict, host, path)."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    return F.coalesce(*[
        F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(prefix),
               F.struct(F.lit(site + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, site, prefix in ordered])


def canonical_form(url: Column) -> Column:
    """The address that servers commonly redirect variants of ``url`` to.

    One scheme, no fragment, no tracking parameters, no ``.html`` and no
    trailing slash.
    """
    bare = F.regexp_replace(url, r"#(?s:.*)$", "")
    bare = F.regexp_replace(bare, rf"([?&]){TRACKING}=[^&]*(?=&|$)", "$1")
    bare = F.regexp_replace(F.regexp_replace(bare, r"([?&])&+", "$1"), r"[?&]+$", "")
    bare = F.regexp_replace(bare, r"(?:\.html?|/)(?=$|\?)", "")
    return F.concat(F.lit("https://"), url_host(bare), F.regexp_extract(bare, r"^(?s:.*?)://[^/?#]*(.*)$", 1))


@F.arrow_udf(StringType())
def resolve_link(base: pa.Array, link: pa.Array) -> pa.Array:
    """The address that ``link`` in a page at ``base`` leads to; null where it has none."""

    def resolve(page: str, target: str) -> str | None:
        try:
            return urljoin(page, unescape(target))
        except ValueError:  # such as an unclosed bracket in the host
            return None

    return pa.array([resolve(*pair) for pair in zip(base.to_pylist(), link.to_pylist())], pa.string())


def page_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``(url, alias)`` edges: the canonical link and the refresh target, and the common redirect target of each.

    Links are resolved against the page's address.
    """
    tag = r'(?is)<link\b(?=[^>]*\brel\s*=\s*["\']?canonical\b)[^>]*\bhref\s*=\s*["\']?([^"\'\s>]+)'
    refresh = r'(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["\']?refresh\b)[^>]*\burl\s*=\s*["\']?([^"\'\s>]+)'
    named = [F.regexp_extract(html_col, pattern, 1) for pattern in (tag, refresh)]
    url = F.col(url_col)
    # Stored, as the edges below read the links twice and the pages' html is large.
    found = settled(pages.where(F.contains(url, F.lit("://"))).select(
        url.alias("url"), F.filter(F.array(*named), lambda x: x != "").alias("links")), "named-links")
    targets = (found.select("url", F.explode("links").alias("link"))
               .select("url", resolve_link("url", "link").alias("alias")).where(F.contains("alias", F.lit("://"))))
    ends = found.select("url").unionByName(targets.select(F.col("alias").alias("url")))
    return targets.unionByName(ends.select("url", canonical_form(F.col("url")).alias("alias")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """``row``, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    A page with a rule of its own follows it.  Others are blocked if an alias
    is blocked by a rule and none is allowed by one: an explicit allow comes
    first.  Pages without a usable address, or with no judged alias, are allowed.
    """
    url = F.col(url_col)
    judged = (pages.select(F.struct("*").alias("row"), url.alias("url"), url_host(url).alias("host"),
                           url_path(url).alias("path"))
              .withColumn("own", longest_rule(F.col("host"), F.col("path"), rules)))
    # Stored, as the components read their edges several times and the pages' html is large.
    links = settled(page_links(pages, url_col, html_col).where("url <> alias"), "page-links")
    groups = connected_components(links, "url", "alias").withColumnRenamed("node", "url")
    own = longest_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"]
    verdicts = (groups.withColumn("own", own).groupBy("component")
                .agg(F.bool_or(F.col("own") == "allow").alias("allowed"),
                     F.bool_or(F.col("own") == "block").alias("blocked"))
                .select("component", (F.col("blocked") & ~F.coalesce("allowed", F.lit(False))).alias("blocked")))
    blocked = join_spread(groups, verdicts.where("blocked"), "component").select("url", "blocked")
    return join_spread(judged, blocked, "url", "left").select(
        "row", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce(F.col("own.verdict"), F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
