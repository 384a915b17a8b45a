"""The main text of web pages, by the containers that pages of a host agree on.

Each page is scored on its own first: the container that holds its running text, with few
links and fragments, wins. Pages of one host are mostly made from the same template, so
the winner's path of tags and classes gets a vote, and Spark counts the votes of
each host. Pages are then read again by the paths that won. A page on which scoring
went astray, because it has little text or long remarks beside it, is put right by the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.url_filter import host
from ledgerline.session import cut_lineage

#: Share of a host's votes from which a path is tried on all its pages.
AGREED = 0.05
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]{0,9999}+"|=\s*+'[^']{0,9999}+'|=)*+"""
#: Comments, elements whose content is no page text, tags, and declarations.
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|iframe|noframes|xmp)\b{_ATTRIBUTES}>.*?(?:</\1\b[^>]*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>|[!?/][^>]*+>)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_SENTENCE = re.compile(r"[.!?。！？…][\"'”’»)]*$|[,;:、，]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Open elements that a start tag ends, and those that keep it from looking further out.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
         "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
_ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in _ENDS.items()}

_ENDS_P = frozenset(("p",)), None  # a paragraph holds inline elements only
_TABLE_PARTS = frozenset("table thead tbody tfoot tr td th".split())
#: Elements that hold text but cannot be a page's container.
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote".split())

_ASIDE_TAGS = frozenset("nav aside footer button dialog menu select noscript object template svg".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
#: Words in the class or id of elements that stand beside the main text.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored sponsors promo promotion banner "
    "cookie cookies consent gdpr notice notices newsletter subscribe subscription signup login share sharing social "
    "sidebar related recommended recommendations menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "comment comments disqus reply replies respond footer popup modal overlay toolbar".split())
_HEADER_WORDS = frozenset(("header", "masthead"))
_ABOUT_WORDS = frozenset("with has no without".split())
_MAIN_WORDS = frozenset("article articlebody post entry story content main".split())


class Page:
    """The elements of a page, in order, and its blocks of text."""

    def __init__(self, html: str):
        self.tags, self.names, self.parents = [""], [""], [0]
        self.aside, self.main, self.linked = [False], [False], [False]
        #: (element, text, characters in links) of each block.
        self.blocks: list[tuple[int, str, int]] = []
        self._read(html)
        self._settle_asides()

    def _read(self, html: str) -> None:
        stack, pieces, linked, at = [0], [], 0, 0
        for found in _MARKUP.finditer(html, 0, html.rfind(">") + 1):
            start, end = found.span()
            if start > at:
                pieces.append(html[at:start])
                if self.linked[stack[-1]]:
                    linked += start - at
            at = end
            closing, tag, attributes = found.group(2, 3, 4)
            if not tag:
                continue
            tag = tag.lower()
            if tag not in _INLINE and pieces:
                self._block(stack, pieces, linked)
                pieces, linked = [], 0
            elif tag == "br":
                pieces.append(" ")
            if closing or tag == "a":
                self._close(stack, tag)
            if not closing and tag not in _VOID and not (tag == "svg" and attributes.endswith("/")):
                self._open(stack, tag, attributes)
        self._block(stack, [*pieces, html[at:]], linked)

    def _block(self, stack: list[int], pieces: list[str], linked: int) -> None:
        # Apart from it, hardly any character reference is common enough to cost time.
        text = "&".join(map(unescape, "".join(pieces).split("&amp;")))
        text = " ".join(text.split())
        if text:
            self.blocks.append((stack[-1], text, linked))

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            ended, within = _ENDS.get(tag, _ENDS_P)
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = self.tags[stack[depth]]
                if open_tag in ended:
                    del stack[depth:]
                elif within is None and open_tag not in _INLINE or within and open_tag in within:
                    break
        parent = stack[-1]
        name, aside, main = _described(tag, attributes, self.main[parent])
        stack.append(len(self.tags))
        self.tags.append(tag)
        self.names.append(name)
        self.parents.append(parent)
        self.aside.append(aside)
        self.main.append(main or self.main[parent])
        self.linked.append(tag == "a" or self.linked[parent])

    def _close(self, stack: list[int], tag: str) -> None:
        """Ends the innermost open element of this name, if it lies in the same block or table cell."""
        for depth in range(len(stack) - 1, 0, -1):
            open_tag = self.tags[stack[depth]]
            if open_tag == tag:
                del stack[depth:]
            elif not (tag in _INLINE and open_tag not in _INLINE or open_tag in _TABLE_PARTS and tag not in _TABLE_PARTS):
                continue
            return

    def _settle_asides(self) -> None:
        """What lies in an aside is one. A form around most of the page is not."""
        if "form" in self.tags:
            size = [0] * len(self.tags)
            for element, text, _ in self.blocks:
                size[element] += len(text)
            for i in range(len(size) - 1, 0, -1):
                size[self.parents[i]] += size[i]
            for i, tag in enumerate(self.tags):
                self.aside[i] |= tag == "form" and 2 * size[i] < size[0]
        for i in range(1, len(self.aside)):
            self.aside[i] |= self.aside[self.parents[i]]

    def paths(self) -> list[str]:
        """Each element's path of tags with their classes and ids, in which numbers count as equal."""
        paths = [""]
        for parent, name in zip(self.parents[1:], self.names[1:]):
            paths.append(f"{paths[parent]}/{name}")
        return paths

    def container(self) -> int:
        """The element that holds the running text, with as little else as possible."""
        score = [0.0] * len(self.tags)
        for element, text, linked in self.blocks:
            if not self.aside[element]:
                heading = self.tags[element] in ("h1", "h2", "h3")
                fragment = 0 if heading or len(text) > 25 and _SENTENCE.search(text) else 25
                score[element] += len(text) - 3 * min(linked, len(text)) - fragment
        for i in range(len(score) - 1, 0, -1):
            score[self.parents[i]] += score[i]
        for i in range(1, len(score)):
            if self.tags[i] in ("article", "main"):
                score[i] *= 1.25
        able = [i for i, tag in enumerate(self.tags) if tag not in _INLINE and tag not in _TEXT_TAGS]
        return max(able, key=lambda i: (score[i], i))

    def text(self, agreed: Sequence[str]) -> str:
        """The blocks in the elements of the first path in `agreed` that has any; else those of the page's own container."""
        paths = self.paths() if len(agreed) else []
        for path in agreed:
            if path in paths:
                found = self._text([p == path for p in paths])
                if found:
                    return found
        own = self.container()
        return self._text([i == own for i in range(len(self.tags))])

    def _text(self, inside: list[bool]) -> str:
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parents[i]]
        return "\n\n".join(text for element, text, _ in self.blocks if inside[element] and not self.aside[element])


@lru_cache(maxsize=10_000)
def _described(tag: str, attributes: str, in_main: bool) -> tuple[str, bool, bool]:
    """An element's name in paths, whether it stands beside the main text, and whether it holds that."""
    aside = tag in _ASIDE_TAGS or tag == "header" and not in_main
    if not attributes or attributes.isspace():
        return tag, aside, tag in ("article", "main")
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)}
    named = [*sorted(set(given.get("class", "").split())), *given.get("id", "").split()]
    role, folded = given.get("role", "").lower(), attributes.lower()
    main = tag in ("article", "main") or role in ("article", "main")
    aside |= (role in _ASIDE_ROLES or "hidden" in folded and "hidden" in _QUOTED.sub("", folded).split()
              or "display:none" in folded.replace(" ", ""))
    for one in named if tag not in ("html", "body") else ():
        words = {w.lower() for w in _WORDS.findall(one)}
        beside = words & _ASIDE_WORDS or words & _HEADER_WORDS and not (in_main or words & _MAIN_WORDS)
        aside |= bool(beside) and not words & _ABOUT_WORDS
    return re.sub(r"\d+", "0", ".".join([tag, *named])), aside, main


def agreed_paths(pages: DataFrame, url: str = "url", html: str = "html", share: float = AGREED) -> DataFrame:
    """(site, paths): the container paths with at least `share` of each host's votes, the most voted first."""
    @F.pandas_udf("string")
    def vote(markup: pd.Series) -> pd.Series:
        def best(x: str | None) -> str | None:
            page = Page(x or "")
            return page.paths()[page.container()] if page.blocks else None
        return markup.map(best)

    votes = (pages.select(host(F.col(url)).alias("site"), vote(F.col(html)).alias("path"))
             .where("site != '' and path is not null").groupBy("site", "path").agg(F.count(F.lit(1)).alias("n")))
    votes = cut_lineage(votes)
    total = votes.groupBy("site").agg(F.sum("n").alias("total"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    return (votes.join(total, "site").where(F.col("n") >= share * F.col("total"))
            .groupBy("site").agg(ranked["path"].alias("paths")))


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) for each row of `pages`.

    The text is the article with its headings: menus, page headers and footers, sidebars,
    notices, adverts, forms, scripts, styles, hidden elements and reader comments are left
    out. Character references are decoded, white space within a block counts as one
    space, and blocks are parted by an empty line. A page without an article gives the
    container with the most running text. Null and empty pages have an empty text. Pages
    without a host are read on their own. Repeated rows are each returned, and each has a vote.
    """
    paths = cut_lineage(agreed_paths(pages, url, html))

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for markup, agreed in batches:
            yield pd.Series([Page(x).text([] if a is None else a) if x else "" for x, a in zip(markup, agreed)],
                            dtype=object)

    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(html).alias("_html"))
    return (rows.join(paths, host(F.col("_url")) == F.col("site"), "left")
            .select(F.col("_key").alias(key), F.col("_url").alias(url), text("_html", "paths").alias("text")))
