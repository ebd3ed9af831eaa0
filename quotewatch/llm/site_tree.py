"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one tree of element paths.  For each path
with text the tree keeps how its words and its presentation (the elements
inside it) differ from page to page.  Their entropy is the path's importance:
a notice that reads the same everywhere has none.  Unimportant branches are
removed from each page.  So are hidden elements, reader comments, and elements
whose tag or class says what they are, such as menus and forms, unless they
hold the article or most of the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from hashlib import blake2b
from html import unescape
from zlib import adler32, crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast
from ..session import run_folder
from .url_filter import host_of

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|iframe|svg|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)/?>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
#: A class or id of the element that holds a page's reader comments, or one of them.
_COMMENTS = re.compile(r"(user-?|reader-?)?comments?(-?(list|area|section|thread|wrapper|container|content|body|form))?|disqus(-thread)?|respond|replies")

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same kind begins.
ONE_AT_A_TIME = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("nav aside footer form dialog menu button header".split())
#: Words in a class, id or role that name something other than the article.
ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu menubar modal "
    "nav navbar navigation newsletter notice notification overlay pager pagination popup promo promotion recommended "
    "related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)


#: Elements whose id may be made from the text of a heading, and which may also hold comments.
CONTAINERS = frozenset("div section ol ul dl article aside".split())
#: Paths removed from a host at most for them to be sent along with each of its pages.
FEW_PATHS = 500


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _phrase_hash(phrase: bytes) -> int:
    """64 bits from two checksums, which are much quicker than a digest for millions of short texts."""
    return (crc32(phrase) - 2**31) << 32 | adler32(phrase)


def _phrases(text: str) -> list[bytes]:
    """Cut ``text`` after each word with an odd number of bytes.

    A text is cut alike wherever it recurs, and a changed word changes only
    the phrases around it.
    """
    found, phrase = [], []
    for word in text.encode("utf-8", "replace").split():
        phrase.append(word)
        if len(word) % 2:
            found.append(b" ".join(phrase))
            phrase = []
    return [*found, b" ".join(phrase)] if phrase else found


class Page:
    """The elements of a page and its text, each piece with the element that it stands in.

    An element is a number; its parent has a lower one, so that what is true
    of parents or children is found in one pass, however deep the page is.
    """

    def __init__(self, html: str | None):
        self.tags, self.parents, self.paths = [""], [0], [0]
        #: Words of an element's class and role, and of its id.
        self.names: list[set[str]] = [set()]
        self.ids: list[set[str]] = [set()]
        self.hidden, self.comments = [False], [False]
        #: Pieces of text as element and text; no text where a block ends.
        self.pieces: list[tuple[int, str | None]] = []
        self._open, self._count = [0], Counter()
        html, last = html or "", 0
        for part in _PART.finditer(html):
            self._text(html[last : part.start()])
            last = part.end()
            tag = (part[3] or "").lower()
            if tag == "br":
                self._text(" ")
            if not tag:
                continue
            if tag not in INLINE:
                self.pieces.append((self._open[-1], None))
            if part[2]:
                self._close(tag)
            elif tag not in VOID:
                self._start(tag, part[4])
        self._text(html[last:])
        self.pieces.append((self._open[-1], None))

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self._open[-1], text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ONE_AT_A_TIME:
            self._close(tag)
        found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        spaced = {k: re.sub(r"(?<=[a-z])(?=[A-Z])", "-", found.get(k, "")).lower() for k in ("class", "role", "id")} if found else {}
        words = {k: re.findall("[a-z]+", v) for k, v in spaced.items()}
        own = [*spaced.get("class", "").split(), *(spaced.get("id", "").split() if tag in CONTAINERS else [])]
        parent = self._open[-1]
        self._open.append(len(self.tags))
        self._count[tag] += 1
        self.tags.append(tag)
        self.parents.append(parent)
        self.names.append({*words.get("class", []), *words.get("role", [])})
        self.ids.append(set(words.get("id", [])))
        self.hidden.append("hidden" in found or found.get("aria-hidden") == "true" or bool(_UNSEEN.search(found.get("style", ""))))
        self.comments.append(tag not in ("html", "body") and any(_COMMENTS.fullmatch(name.replace("_", "-")) for name in own))
        self.paths.append(_hash(f"{self.paths[parent]}>{tag}.{'.'.join(w for v in words.values() for w in v)}"))

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag`` and all inside it, if there is one that it can end."""
        if not self._count[tag]:
            return
        for k in range(len(self._open) - 1, 0, -1):
            opened = self.tags[self._open[k]]
            if opened == tag:
                self._count.subtract(self.tags[i] for i in self._open[k:])
                del self._open[k:]
                return
            if tag in ONE_AT_A_TIME and opened in ("ul", "ol", "dl", "table", "div", "article", "section", "body"):
                return

    def _dropped(self, removed: Set[int]) -> tuple[list[bool], list[bool]]:
        """By element, whether it goes, and whether it is part of the article."""
        number = range(1, len(self.tags))
        # Comments go first, so that articles or long texts among them protect nothing.
        gone = [False] * len(self.tags)
        for i in number:
            gone[i] = gone[self.parents[i]] or self.hidden[i] or self.comments[i]
        aside = list(gone)
        for i in number:
            aside[i] = aside[i] or aside[self.parents[i]] or (self.tags[i] in ASIDE and self.tags[i] != "form")
        size, articles = [0] * len(self.tags), [not gone[i] and tag in MAIN for i, tag in enumerate(self.tags)]
        for i, text in self.pieces:
            if text and not aside[i]:
                size[i] += len(text.strip())
        for i in reversed(number):
            size[self.parents[i]] += size[i]
            articles[self.parents[i]] |= articles[i]
        within = [False] * len(self.tags)
        for i in number:
            tag, above = self.tags[i], within[self.parents[i]]
            within[i] = above or tag in MAIN
            holds = articles[i] or 2 * size[i] > size[0] or tag in ("html", "body")
            # Ids inside an article often repeat a heading's text.
            names = self.names[i] if above else self.names[i] | self.ids[i]
            named = not ASIDE_NAMES.isdisjoint(names - {"header"} if within[i] else names) and not holds
            kind = tag in ASIDE and not (above and tag == "header") and not (holds and tag == "form")
            gone[i] = gone[i] or gone[self.parents[i]] or named or kind or self.paths[i] in removed
        return gone, within

    def blocks(self, removed: Set[int] = frozenset()) -> list[tuple[int, bool, str]]:
        """The element in which each block of text ends, whether that is part of the article, and the text."""
        gone, within = self._dropped(removed)
        found, parts = [], []
        for i, text in self.pieces:
            if text is not None:
                if not gone[i]:
                    parts.append(text)
            elif parts:
                block = " ".join(unescape("".join(parts)).split())
                parts = []
                if block:
                    found.append((i, within[i], block))
        return found

    def text(self, removed: Set[int] = frozenset()) -> str:
        """The blocks joined by spaces: those of the article if the page marks one."""
        blocks = self.blocks(removed)
        marked = [text for _, main, text in blocks if main]
        return " ".join(marked or [text for *_, text in blocks])

    def features(self) -> dict[int, tuple[list[int], int]]:
        """For each path with text: hashes of all its phrases, and one of the elements right inside it."""
        phrases, inside = defaultdict(set), Counter()
        for i, _, text in self.blocks():
            phrases[self.paths[i]].update(_phrases(text))
        for i in range(1, len(self.tags)):
            above = self.paths[self.parents[i]]
            if above in phrases:
                inside[above] = crc32(self.tags[i].encode(), inside[above])
        return {path: (list(map(_phrase_hash, found)), inside[path]) for path, found in phrases.items()}


def unimportant_paths(pages: DataFrame, least_pages: int = 5, least: float = 0.3) -> DataFrame:
    """The paths to remove from the pages of each host: ``host, path``.

    A path's importance lies between 0 and 1.  Every phrase of its text counts.
    One that every page has there adds nothing and one of a single page adds
    most, so a notice in which only a number changes has little.  The elements
    inside the path count for a quarter.  Every path on ``least_pages`` pages or more is
    judged.  It goes if its importance is below the share ``least`` of the most
    important path's, so pages that are all alike keep their text.
    """
    seen = _paths(pages)
    # Pages per value first, so that a host of any size is added up in many tasks.
    values = seen.select("host", "path", F.inline(F.concat(
        F.transform("phrases", lambda phrase: F.struct(F.lit(True).alias("is_content"), phrase.alias("value"))),
        F.array(F.struct(F.lit(False).alias("is_content"), F.col("inside").alias("value"))),
    ))).groupBy("host", "path", "is_content", "value").agg(F.count("*").alias("n"))
    paths = values.groupBy("host", "path").agg(
        F.sum(F.when(~F.col("is_content"), F.col("n"))).alias("pages"),
        *[F.sum(F.when(kind, F.col("n"))).alias(f"{name}_n") for name, kind in (("content", F.col("is_content")), ("inside", ~F.col("is_content")))],
        *[F.sum(F.when(kind, F.col("n") * F.log("n"))).alias(f"{name}_same") for name, kind in (("content", F.col("is_content")), ("inside", ~F.col("is_content")))],
    )
    entropy = lambda name: F.when(F.col("pages") > 1, 1 - F.col(f"{name}_same") / (F.col(f"{name}_n") * F.log("pages"))).otherwise(1.0)
    paths = paths.select("host", "path", "pages", (0.75 * entropy("content") + 0.25 * entropy("inside")).alias("importance"))
    hosts = paths.groupBy("host").agg(F.max("importance").alias("highest"))
    low = paths.join(hosts, "host").filter((F.col("pages") >= least_pages) & (F.col("importance") < least * F.col("highest")))
    return low.select("host", "path")


def _paths(pages: DataFrame) -> DataFrame:
    """``host, page, path, phrases, inside`` for each path with text of each page; ``page`` is a hash of its HTML."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for host, key, html in zip(rows["host"], rows["page"], rows["html"]):
                found += [(host, key, path, phrases, inside) for path, (phrases, inside) in Page(html).features().items()]
            yield pd.DataFrame(found, columns=["host", "page", "path", "phrases", "inside"], dtype=object)

    rows = pages.select(host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"), "html")
    return rows.mapInPandas(read, "host string, page bigint, path bigint, phrases array<bigint>, inside bigint")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (page_id, url, html).

    White space inside a block is one space, and blocks are joined by one in
    page order.  A null page, or one without an article, has an empty text.
    Pages with a null URL, or one without a host, are taken as one site.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "site-trees")
    unimportant_paths(pages).write.parquet(folder)
    low = spark.read.parquet(folder)
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"))
    if low.groupBy("host").count().filter(F.col("count") > FEW_PATHS).isEmpty():
        rows = rows.join(bounded_broadcast(low.groupBy("host").agg(F.collect_set("path").alias("paths"))), "host", "left")
    else:
        # Each page gets those of its own paths only, however many its host has.
        own = _paths(pages).select("host", "page", "path").join(low, ["host", "path"])
        rows = rows.join(own.groupBy("host", "page").agg(F.collect_set("path").alias("paths")), ["host", "page"], "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [Page(html).text(frozenset(() if paths is None else paths)) for html, paths in zip(rows["html"], rows["paths"])]
            yield pd.DataFrame({"page_id": rows["page_id"].astype("Int64"), "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return rows.mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint")
