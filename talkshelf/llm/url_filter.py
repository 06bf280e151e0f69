"""URL rules that follow redirects and canonical links.

A rule names a host and the start of a path, and allows or blocks that host
and its subdomains; the longest rule that fits a URL decides. URLs without a
rule take the decision of their aliases: redirects and canonical links connect
URLs, and within a connected group an allowed URL clears the group, otherwise a
blocked one blocks it. All other URLs are allowed.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.components import connected_components
from talkshelf.llm.skew import join_lookup
from talkshelf.llm.storage import stored
from talkshelf.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]+)?"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
#: Scheme, host, path and query of an absolute or relative link.
LINK = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?")
#: Attributes keep a name without a semicolon as it is before "=", a letter or a digit: ``?a=1&copy=2``.
REFERENCE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*(?:;|(?![=A-Za-z0-9])))")

#: host, start of path, verdict
SAMPLE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def page_path_of(url: Column) -> Column:
    """The path, ``/`` when a host stands alone."""
    return F.when((host_of(url) != "") & (path_of(url) == ""), F.lit("/")).otherwise(path_of(url))


def page_of(url: Column) -> Column:
    """What tells a page apart from others: host, path and query."""
    return F.concat(host_of(url), page_path_of(url), F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 3))


def unescaped(value: str) -> str:
    """An attribute value with its character references, such as ``&amp;``, resolved."""
    return REFERENCE.sub(lambda m: html.unescape(m[0]) if m[1][0] == "#" else html5.get(m[1], m[0]), value)


def resolved(base: str, link: str) -> str | None:
    """The link as seen from the URL ``base``, without its fragment; None when it names no host."""
    scheme, host, path, query = LINK.match(link).groups()
    if scheme is None:
        scheme, base_host, base_path, base_query = LINK.match(base).groups()
        if host is None:
            host = base_host
            if not path:
                path, query = base_path, base_query if query is None else query
            elif not path.startswith("/"):
                path = base_path[: base_path.rfind("/") + 1] + path
    if scheme is None or host is None:
        return None
    steps = path.removeprefix("/").split("/")
    kept = []
    for step in steps:
        if step == "..":
            del kept[-1:]
        elif step != ".":
            kept.append(step)
    if steps[-1] in (".", ".."):
        kept.append("")
    return f"{scheme}://{host}/{'/'.join(kept)}{query or ''}"


def link_target(url: str | None, base: str, link: str) -> str | None:
    """Where a link on the page at ``url`` leads; ``base`` is what the page itself resolves links against, or empty."""
    url = url or ""
    return resolved(resolved(url, unescaped(base)) or url, unescaped(link))


def _link_targets(urls: pa.Array, bases: pa.Array, links: pa.Array) -> pa.Array:
    return pa.array(map(link_target, urls.to_pylist(), bases.to_pylist(), links.to_pylist()), pa.string())


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, target`` for the canonical link and the refresh redirect of every page.

    Targets are absolute, or null when a link names no host (``mailto:``).
    """
    markup = F.coalesce(F.col(html_col), F.lit(""))
    found = F.array(F.regexp_extract(markup, CANONICAL, 1), F.regexp_extract(markup, REFRESH, 1))
    links = pages.select(F.col(url_col).alias("url"), markup.alias("markup"), F.explode(found).alias("link")).where("link != ''")
    target = F.arrow_udf(_link_targets, "string")("url", F.regexp_extract("markup", BASE, 1), "link")
    return links.select("url", target.alias("target"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``rule`` and ``ruled``, the longest rule that fits ``host`` and ``path`` and its verdict, or nulls.

    Rules are looked up once per distinct host, by each of its parent domains;
    a host with very many URLs does not gather them in one task. Of equal rules
    an allowing one wins.
    """
    hosts = stored(urls.groupBy("host").agg(F.count(F.lit(1)).alias("_rows")), "hosts")
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    r = rules.select(F.lower("host").alias("_parent"), F.col("path").alias("start"), "verdict").where("_parent != ''")
    rule = F.concat("_parent", "start")
    found = F.struct((-F.length(rule)).alias("order"), "verdict", rule.alias("rule"), "start")
    fits = (hosts.select("host", "_rows", F.explode(parents).alias("_parent")).join(r, "_parent", "left")
            .groupBy("host").agg(F.first("_rows").alias("_rows"), F.sort_array(F.collect_set(F.when(rule.isNotNull(), found))).alias("_fits")))
    joined = join_lookup(urls, fits, "host", hosts.agg(F.sum("_rows")).first()[0] or 0)
    best = F.get(F.filter("_fits", lambda f: F.startswith(F.col("path"), f["start"])), F.lit(0))
    return joined.withColumn("_best", best).select(*urls.columns, F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("ruled"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``);
    ``links`` has ``url`` and ``target``. URLs are the same page when host, path
    and query are, an empty path being ``/``; rules look at host and path only. Null URLs and URLs without ``://`` have an empty host and path, fit no
    rule and are allowed. Columns named like the added ones are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    url = F.col(url_col)
    ruled = match_rules(pages.withColumns({"host": host_of(url), "path": path_of(url)}), rules)

    edges = stored(links.select(page_of(F.col("url")).alias("a"), page_of(F.col("target")).alias("b"), "url", "target")
                   .where("a != '' AND b != '' AND a != b"), "aliases")
    groups = connected_components(edges.select("a", "b"))
    ends = edges.select("url").unionByName(edges.select(F.col("target").alias("url")))
    ends = ends.select(page_of(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"), page_path_of(F.col("url")).alias("path"))
    decided = match_rules(ends.distinct(), rules).where("ruled IS NOT NULL").select("node", "ruled").join(groups, "node")
    # "allow" sorts before "block".
    decided = decided.groupBy("component").agg(F.min("ruled").alias("_alias"))
    aliases = stored(groups.join(decided, "component").select(F.col("node").alias("_node"), "_alias"), "alias-verdicts")
    judged = ruled.join(aliases, page_of(url) == F.col("_node"), "left")
    verdict = F.coalesce("ruled", "_alias", F.lit("allow"))
    return judged.withColumn("verdict", verdict).drop("ruled", "_node", "_alias")


def page_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL under the sample rules."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    rules = spark.createDataFrame(SAMPLE_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages.drop("html"), rules, alias_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")
