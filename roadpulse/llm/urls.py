"""Allow and block decisions for web pages that carry over to the other addresses of a page.

Rules name a host with all its subdomains and the beginning of a path. A page
that no rule names may still be another address of one that a rule does: it
redirects there, names it as its canonical address, or differs only in what
sites redirect away (scheme, www. or m., default page ending, tracking
parameters, fragment). Such addresses form the connected components of a graph,
and each component shares one decision: an explicit allow wins over any block.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components, with_group_least
from roadpulse.llm.tables import read_table, written

# (verdict, host, path) of the standing rules.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of ``url``, which ends at its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str, str]]) -> Callable[[str, str], tuple[str | None, str | None]]:
    """A function that finds the longest of ``rules`` for a host and path, as its text and verdict, or two times None.

    Of equally long rules that of the longer host counts, of equal ones the
    allowing one. It looks up each parent domain and each length of path that
    rules have there, so its time hardly grows with the number of rules.
    """
    starts: dict[str, dict[str, str]] = {}
    for verdict, host, start in rules:
        own = starts.setdefault(host, {})
        own[start] = min(verdict, own.get(start, verdict))
    lengths = {host: sorted({len(s) for s in own}, reverse=True) for host, own in starts.items()}

    def find(host: str, path: str) -> tuple[str | None, str | None]:
        best, name = (None, None), host
        while True:
            start = next((path[:n] for n in lengths.get(name, ()) if path[:n] in starts[name]), None)
            if start is not None and len(name + start) > len(best[0] or ""):
                best = name + start, starts[name][start]
            if "." not in name:
                return best
            name = name.split(".", 1)[1]
    return find


def ruled(places: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``places`` (host, path, ...) with the rule that fits and its verdict, both null when none does."""
    @F.pandas_udf("rule string, verdict string")
    def chosen(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        find = longest_rule(rules)
        return pd.DataFrame([find(h, p) for h, p in zip(hosts, paths, strict=True)], columns=["rule", "verdict"], dtype=object)

    return places.withColumn("chosen", chosen("host", "path")).select(*places.columns, "chosen.rule", "chosen.verdict")


def _settled(url: Column) -> Column:
    """The address that a site's own redirects lead to, without scheme."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^:]*\.)|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(path_of(url), r"(/index)?\.html?$", ""), r"/+$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=")))
    return F.concat(host, path, F.lit("/"), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` parts followed."""
    def step(done: Column, part: Column) -> Column:
        shorter = F.when(F.size(done) > 1, F.slice(done, 1, F.size(done) - 1)).otherwise(done)
        return F.when(part == "..", shorter).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"/\.{1,2}$", "$0/"), "/")
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def _absolute(link: Column, url: Column) -> Column:
    """``link`` as found on the page ``url``; null for an empty link or one that leads to no other page."""
    link = F.regexp_replace(link, "(?i)&(amp|#38|#x26);", "&")
    site, path = F.regexp_extract(url, r"^((?s:.*?)://[^/?#]*)", 1), path_of(url)
    named, after = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"[?#](?s:.*)", 0)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "^(?s:.*)/", 0))
    target = F.when(named == "", path).when(named.startswith("/"), _without_dots(named)).otherwise(_without_dots(F.concat(folder, named)))
    return (F.when(link.contains("://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when((link != "") & (site != "") & ~link.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.concat(site, target, after)))


def judged_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html).

    Returns (page_id, host, path, rule, verdict). rule is the longest rule that
    fits the address itself, else null; its verdict is final. Other pages take
    the decision of their component, and are allowed if it has none. Of equally
    long rules that of the longer host counts, of equal ones the allowing one. A null
    address, or one without ``://``, has an empty host and path, is allowed and
    equals no other. Repeated rows stay; other columns are ignored.
    """
    html = F.col("html")
    marked = pages.select(
        "page_id", F.col("url"), _absolute(F.regexp_extract(html, CANONICAL_LINK, 1), F.col("url")).alias("canonical"),
        _absolute(F.regexp_extract(html, REDIRECT, 1), F.col("url")).alias("redirect"))
    marked = written(marked.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
                     .withColumn("node", F.when(F.col("url").contains("://"), F.xxhash64("url"))), "pages")

    def address(url: Column) -> Column:
        return F.struct(F.xxhash64(url).alias("other"), host_of(url).alias("host"), path_of(url).alias("path"))

    settled = F.concat(F.lit("://"), _settled(F.col("url")))
    aliases = [F.when(F.col("url").contains("://"), address(settled))]
    for link in ("canonical", "redirect"):
        target = F.concat(F.lit("://"), _settled(F.col(link)))
        aliases.append(F.when(F.col(link).isNotNull(), address(target)))
    edges = (marked.where("node is not null").select("node", F.explode(F.array(*aliases)).alias("to"))
             .where("to is not null").select("node", "to.*").distinct())
    edges = written(edges, "addresses")
    grouped = connected_components(edges, "node", "other")

    places = marked.where("node is not null").select("node", "host", "path").union(edges.select("other", "host", "path")).distinct()
    # "allow" sorts before "block", so the smallest verdict is the one that wins.
    decided = ruled(places, rules).groupBy("node").agg(F.min("verdict").alias("verdict"))
    verdicts = with_group_least(grouped.join(decided, "node"), "component", "verdict", "node", "shared").select("node", "shared")
    return ruled(marked.select("page_id", "node", "host", "path"), rules).join(verdicts, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the standing rules and what its other addresses share."""
    return judged_pages(read_table(spark, root, "pages"))
