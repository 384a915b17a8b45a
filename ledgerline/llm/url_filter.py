"""Blocking web pages by host and path rules, also under the other addresses of a page.

A page blocked under one address is often crawled again under another that
redirects to it or names it as canonical. Addresses joined by such links are one
component, and a block of one of them holds for those that no rule covers.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import cut_lineage

_LINK_TAGS = r"(?is)<link\b[^>]*>"
_META_TAGS = r"(?is)<meta\b[^>]*>"
_CANONICAL = r"(?is)\brel\s*=\s*[\"']?[^\"'>]*\bcanonical\b"
_REFRESH = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"
_HREF = r"(?is)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
_REFRESH_URL = r"(?is)\bcontent\s*=\s*[\"']?[^\"'>]*?\burl\s*=\s*['\"]?([^\"'>\s]+)"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with all its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, capitals, capitals.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(url_host: Column, url_path: Column, rules: Sequence[Rule]) -> Column:
    """The name of the longest rule that fits, or null. `rules` is a short configured list."""
    rule = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((url_host == r.host) | url_host.endswith("." + r.host)) & url_path.startswith(r.path)
        rule = F.when(fits, F.lit(r.name)).otherwise(rule)
    return rule


def _verdict(rule: Column, rules: Sequence[Rule]) -> Column:
    out = F.lit(None).cast("string")
    for r in rules:
        out = F.when(rule == r.name, F.lit(r.verdict)).otherwise(out)
    return out


def _without_dots(place: Column) -> Column:
    """A path without its ``.`` and ``..`` steps. Steps above the root are left out."""
    steps = F.split(place, "/")
    left = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.when(place.contains("/."), F.concat(
        F.array_join(left, "/"), F.when(place.rlike(r"/\.{1,2}$"), F.lit("/")).otherwise(F.lit("")))).otherwise(place)


def _address(url: Column) -> Column:
    """One spelling for an address: host in lower case, no fragment, no ``..`` steps, an empty path as ``/``."""
    scheme = F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1))
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    place = _without_dots(path(url))
    return F.concat(scheme, F.lit("://"), host(url), F.when(place == "", F.lit("/")).otherwise(place), query)


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) addresses from canonical tags and page-level redirects in the pages' HTML."""
    base, markup = F.col(url), F.col(html)
    canonical = F.transform(
        F.filter(F.regexp_extract_all(markup, F.lit(_LINK_TAGS), F.lit(0)), lambda t: t.rlike(_CANONICAL)),
        lambda t: F.concat(*[F.regexp_extract(t, _HREF, i) for i in (1, 2, 3)]))
    refresh = F.transform(
        F.filter(F.regexp_extract_all(markup, F.lit(_META_TAGS), F.lit(0)), lambda t: t.rlike(_REFRESH)),
        lambda t: F.regexp_extract(t, _REFRESH_URL, 1))
    origin = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path(base), r"[^/]*$", "")
    to = F.replace(F.trim("to"), F.lit("&amp;"), F.lit("&"))
    target = (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
              .when(to.startswith("?") | to.startswith("#"), F.concat(origin, path(base), to))
              .when(to.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), to))
              .when(to.startswith("/"), F.concat(origin, to))
              .otherwise(F.concat(origin, F.when(folder == "", F.lit("/")).otherwise(folder), to)))
    return (pages.where(base.contains("://") & markup.rlike(r"(?i)\b(?:canonical|refresh)\b"))
            .select(base, F.explode(F.concat(canonical, refresh)).alias("to")).where(F.trim("to") != "")
            .select(_address(base).alias("source"), _address(target).alias("target")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", html: str = "html",
               redirects: DataFrame | None = None) -> DataFrame:
    """(key, host, path, rule, verdict) for each row of `pages`.

    The longest rule that fits a url decides. Any other url takes part in the
    decisions of its aliases: it is allowed if a rule allows one of them, else
    blocked if a rule blocks one, else allowed. Aliases are joined by the HTML's
    canonical tags and refresh redirects, and by `redirects` (source, target), such
    as a crawler's log of HTTP redirects. A null url, or one without ``://``, has
    an empty host and path and is allowed. Repeated rows are each judged.
    """
    links = alias_links(pages, url, html)
    if redirects is not None:
        links = links.union(redirects.where("source is not null and target is not null").select(
            _address(F.col("source")), _address(F.col("target"))))
    components = cut_lineage(connected_components(links, "source", "target"))
    own = _verdict(matched_rule(host(F.col("node")), path(F.col("node")), rules), rules)
    decided = (components.withColumn("own", own).groupBy("component")
               .agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked"))
               .where(F.col("blocked") & ~F.coalesce("allowed", F.lit(False))))
    blocked = components.join(decided, "component", "left_semi").select("node", F.lit("block").alias("aliased"))
    judged = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
                          _address(F.col(url)).alias("_address"))
    judged = judged.withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules))
    return (judged.join(blocked, F.col("_address") == F.col("node"), "left")
            .select(key, "host", "path", "rule",
                    F.coalesce(_verdict(F.col("rule"), rules), "aliased", F.lit("allow")).alias("verdict")))
