"""Judge page addresses by allow and block rules that also hold for aliases.

One page is reached by many addresses: sites redirect to an encrypted or
bare host name, pages name their canonical address, links carry tracking
parameters. Addresses joined by such links form a component, and a page that
no rule mentions takes over what was decided for the others of its component.

Everything runs as DataFrame expressions. Addresses are judged once however
many pages share them, and components are found by repeated joins, so no
list of addresses, links or components leaves the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.workspace import cut_lineage

_ADDRESS = r"(?s)^(.*?://)([^/?#]*)([^?#]*)(\?[^#]*)?"
_TAG = r"(?i)<(?:link|meta)\s[^>]*+>"
_UNSEEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
_TRACKING = r"(?<=[?&])(?:utm_[^=&]*|gclid|fbclid|ref)(?:=[^&]*)?(?:&|$)"


def host(url: Column) -> Column:
    """What stands between `://` and the path, with A-Z in lower case; empty if there is no `://`."""
    found = F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 3), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address that sites usually redirect this one to.

    It is encrypted, its host has no `www.`, `m.` or default port, and it has
    neither a fragment nor tracking parameters. Null without `://`.
    """
    site = F.regexp_replace(F.regexp_replace(host(url), r"^(?:www|m)\.(?=.*\.)", ""), r":(?:80|443)$", "")
    place = F.when(path(url) == "", "/").otherwise(path(url))
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, _ADDRESS, 4), _TRACKING, ""), r"[?&]$", "")
    return F.when(url.contains("://"), F.concat(F.lit("https://"), site, place, query))


def _attribute(tag: Column, name: str) -> Column:
    found = [F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", i) for i in (1, 2, 3)]
    return F.replace(F.trim(F.concat(*found)), F.lit("&amp;"), F.lit("&"))


def declared_links(pages: DataFrame) -> DataFrame:
    """Canonical addresses and redirects that pages name in their own `html`: `source` and `target`.

    Comments, scripts and styles are not read. Targets without a host get
    that of the page. Pages whose `url` or `html` is null give none.
    """
    html = F.regexp_replace("html", _UNSEEN, "")
    naming = pages.where(F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh"))
    tags = naming.select(F.col("url").alias("source"), F.explode(F.regexp_extract_all(html, F.lit(_TAG), F.lit(0))).alias("tag"))
    canonical = F.when(_attribute(F.col("tag"), "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)"), _attribute(F.col("tag"), "href"))
    refresh = F.when(F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh", F.regexp_extract(_attribute(F.col("tag"), "content"), r"""(?i)url\s*=\s*['"]?([^'"]+)""", 1))
    named = tags.select("source", F.coalesce(canonical, refresh).alias("target")).where("target <> ''")
    scheme, site = F.regexp_extract("source", _ADDRESS, 1), F.regexp_extract("source", _ADDRESS, 2)
    whole = (
        F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.substring_index(scheme, "//", 1), "target"))
        .when(F.col("target").startswith("/"), F.concat(scheme, site, "target"))
        .otherwise(F.concat(scheme, site, F.regexp_extract(path(F.col("source")), "(?s)^(.*/)?", 1), "target"))
    )
    return named.select("source", whole.alias("target"))


def usual_redirects(pages: DataFrame) -> DataFrame:
    """A link from the `url` of each page to its plain address, where the two differ."""
    links = pages.select(F.col("url").alias("source"), plain_address(F.col("url")).alias("target"))
    return links.where("source <> target").distinct()


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct `url`s with `host`, `path`, and the `rule` that fits best and its `action`, or nulls.

    `rules` has `action` (allow or block), `host` and `path`. A rule fits its
    host and all hosts below it, where the path starts with the rule's. The
    longest wins, allow before block. Rules with a null are ignored.

    Addresses meet only rules of an equal host and an equal start of the
    path, so long lists of rules for one host cost no more than short ones.
    """
    rules = rules.where("action IS NOT NULL AND host IS NOT NULL AND path IS NOT NULL")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    starts = rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("sizes"))
    known = urls.where("url IS NOT NULL").select("url").distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    sites = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(deepest)), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i)))
    met = known.select("url", "path", F.explode(sites).alias("host")).join(starts, "host")
    fitting = F.transform(F.filter("sizes", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    named = rules.select("host", "path", "action", F.concat("host", "path").alias("rule"))
    best = F.max(F.struct(F.length("rule").alias("size"), (F.col("action") == "allow").alias("first"), "rule", "action")).alias("best")
    chosen = met.select("url", "host", F.explode(fitting).alias("path")).join(named, ["host", "path"]).groupBy("url").agg(best)
    return known.join(chosen, "url", "left").select("url", "host", "path", "best.rule", "best.action")


def _stars(links: DataFrame) -> DataFrame:
    """Each `node` with a link and its `component`: the smallest node that links lead to, in either direction."""
    edges, before = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        raised = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = raised.groupBy("a").agg(F.min("b").alias("low"))
        moved = raised.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(moved.unionByName(low.withColumnRenamed("low", "b")).distinct(), "aliases")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def judge_addresses(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct `url`s of `urls` with `host`, `path`, `rule` and `verdict` (allow or block).

    An address that a rule fits keeps that rule's verdict. Others take that of
    their aliases, the addresses that `links` (`source`, `target`) lead to in
    either direction: allow if one is allowed by a rule, block if one is
    blocked, and allow if there are neither. Link ends need not be among `urls`.

    Null addresses are left out, and links with a null are ignored. An empty
    table gives an empty result.
    """
    node = F.unhex(F.md5(F.col("url").cast("binary"))).alias("node")
    links = links.where("source IS NOT NULL AND target IS NOT NULL")
    ends = [links.select(F.col(end).alias("url"), F.lit(False).alias("asked")) for end in ("source", "target")]
    every = urls.where("url IS NOT NULL").select("url", F.lit(True).alias("asked")).unionByName(ends[0]).unionByName(ends[1])
    asked = every.groupBy("url").agg(F.max("asked").alias("asked"))
    judged = cut_lineage(match_rules(asked, rules).join(asked, "url").select("*", node), "judged-addresses")
    prints = links.select(*[F.unhex(F.md5(F.col(end).cast("binary"))).alias(name) for end, name in (("source", "a"), ("target", "b"))])
    member = _stars(prints)
    decided = judged.where("action IS NOT NULL").join(member, "node").groupBy("component").agg(F.min("action").alias("shared"))
    shared = member.join(decided, "component").select("node", "shared")
    verdict = F.coalesce("action", "shared", F.lit("allow")).alias("verdict")
    return judged.where("asked").join(shared, "node", "left").select("url", "host", "path", "rule", verdict)


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Every row of `pages` as `page_id`, `url`, `host`, `path`, `rule` and `verdict`.

    Pages without an address have an empty host and path, no rule, and are allowed.
    """
    told = pages.select("page_id", "url").join(judge_addresses(pages, rules, links), "url", "left")
    empty = [F.coalesce(name, F.lit("")).alias(name) for name in ("host", "path")]
    return told.select("page_id", "url", *empty, "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
