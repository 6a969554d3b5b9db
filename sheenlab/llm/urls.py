"""Block and allow rules for URLs that also reach a page's other addresses.

Redirects and canonical links say that two addresses lead to one page.  All
addresses joined by such links share the rules' decision on any of them: one
allowed address allows the others, else one blocked address blocks them.  A rule
that fits a URL itself always decides that URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.llm.common import saved, table
from sheenlab.llm.components import connected

#: (verdict, host, path) of the rules for crawled pages.
PAGE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Query parameters that only say how a reader came to the page.
TRACKING = "utm_[a-z]+|ref|gclid|fbclid"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """What lies between the first ``://`` and the next slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The URL without scheme, ``www.``, fragment, tracking parameters and closing slash; without ``://`` the URL itself."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike(f"^({TRACKING})(=|$)") & (p != "")), "&")
    short = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(F.contains(url, F.lit("://")), short).otherwise(url)


def canonical_links(pages: DataFrame) -> DataFrame:
    """(source, target) URLs of the canonical links that pages declare; a target may begin with one or two slashes."""
    tag = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*>""", 0)
    href = F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    base = F.regexp_extract("url", r"(?s)^(.*?://)[^/?#]*", 1)
    target = F.when(href.startswith("//"), F.concat(base, F.substring(href, 3, 1 << 30))).when(href.startswith("/"), F.concat(base, host(F.col("url")), href)).otherwise(href)
    return pages.where(F.contains(F.lower("html"), F.lit("canonical"))).select(F.col("url").alias("source"), target.alias("target")).where("target like '%://%'")


def fitting_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Of ``urls`` (columns ``host`` and ``path``), those that a rule fits, with the longest one as ``rule`` and ``own_verdict``.

    A rule fits its host and all subdomains if the path starts with its own.  Each
    host looks up its own endings, so the rules may be many.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = urls.select("host").distinct().select("host", F.explode(endings).alias("rule_host"))
    of_host = hosts.join(rules, "rule_host")
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule", "verdict")).alias("best")
    found = urls.select("host", "path").distinct().join(of_host, "host").where(F.startswith("path", "rule_path"))
    return found.groupBy("host", "path").agg(best).select("host", "path", "best.rule", F.col("best.verdict").alias("own_verdict"))


def judged(pages: DataFrame, redirects: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to every page; all but ``page_id`` and ``url`` is dropped.

    ``redirects`` has ``source`` and ``target`` URLs; canonical links come from the pages'
    ``html``.  Addresses differing only in scheme, ``www.``, fragment, tracking
    parameters or a closing slash are one address.  A URL without a rule or linked
    decision is allowed, and so is a null URL.  Rows may repeat.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame([(v, h, p, h + p) for v, h, p in rules], "verdict string, rule_host string, rule_path string, rule string")
    rows = saved(pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address")))
    fits = saved(fitting_rule(rows, listed))
    links = redirects.select("source", "target").unionByName(canonical_links(pages))
    roots = saved(connected(links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))))
    decided = rows.select("host", "path", "address").distinct().join(fits, ["host", "path"])
    votes = decided.join(roots, decided["address"] == roots["node"], "left").select(F.coalesce("root", "address").alias("root"), "own_verdict")
    shared = votes.groupBy("root").agg(F.min("own_verdict").alias("shared_verdict"))  # "allow" comes before "block"
    known = rows.select("address").distinct().join(roots, F.col("address") == roots["node"], "left")
    linked = known.select("address", F.coalesce("root", "address").alias("root")).join(shared, "root").select("address", "shared_verdict")
    return (
        rows.join(fits, ["host", "path"], "left")
        .join(linked, "address", "left")
        .select("page_id", "url", "host", "path", "rule", F.coalesce("own_verdict", "shared_verdict", F.lit("allow")).alias("verdict"))
    )
