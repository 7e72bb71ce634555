"""The main text of web pages, by a style tree of each site.

The pages of one host are merged into one tree: blocks with the same way down
through tags and classes are one node of it. A node that shows the same texts
in the same style on most pages carries the site's frame, one with ever new
texts its articles; entropy over the site's distinct pages measures this.
Importance is passed up from the texts to the element around them, so that a
heading that every article has stays with its article. Nodes of low importance
are cut from every page.

What HTML itself or a class marks as menu, advert or comments goes as well, but
a form or a marked element that the page's text lies in is only a wrapper.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.frames import saved
from shoal.sources.tables import read_table

CONTENT_SHARE = 0.9
LEAST_IMPORTANCE = 0.3
# So many pages without a node's texts are added to those seen: two pages alone do not make a frame.
UNSEEN_PAGES = 2
# An element around texts of this importance keeps its repeated headings and paragraphs.
ARTICLE_IMPORTANCE = 0.5
TEXT_TAGS = r"/(h[1-6]|p|li|dt|dd|td|th|blockquote|pre|figcaption|caption)\.[^/]*$"
# A host with more than one of so many pages is spread over several tasks.
HOST_PARTS = 1000

# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text.
OTHER = frozenset(
    "head title script style noscript template nav footer aside button select option textarea input label iframe object "
    "svg canvas audio video menu dialog search".split())
# Words in classes, ids and roles of menus, sidebars, notices, adverts and comments.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Elements that show where a page's text is.
MAIN = frozenset("article main h1".split())
PROSE = MAIN | {"p", "table"}
# An element that ends an open one of these when it starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


class Block(NamedTuple):
    way: str
    style: str
    text: str
    marks: frozenset[int]


class Element(NamedTuple):
    tag: str
    way: str
    other: bool
    marks: frozenset[int]


class Page(HTMLParser):
    """Collects blocks of text with their way through the tree, their inline styles and the marked elements around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", "", False, frozenset())]
        self.main: set[frozenset[int]] = set()
        self.prose: set[int] = set()
        self.marked = 0
        self.text: list[str] = []
        self.style: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        inner = self.open[-1]
        if text and not inner.other:
            self.blocks.append(Block(inner.way, " ".join(self.style), text, inner.marks))
        self.text, self.style = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in OTHER:
            self.flush()
            ends = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in ends:
                    del self.open[i:]
                    break
                if self.open[i].tag not in ("p", "td", "th"):
                    break
            if tag not in VOID:
                self.enter(tag, dict(attrs))
        elif tag == "br":
            self.text.append(" ")
        else:
            self.style.append(tag)

    def enter(self, tag: str, given: dict[str, str | None]) -> None:
        around = self.open[-1]
        names = " ".join(given.get(a) or "" for a in ("class", "id", "role")).lower()
        other = tag in OTHER or "hidden" in given and tag not in ("html", "body")
        other = other or tag == "header" and not any(e.tag in ("article", "main") for e in self.open)
        marks = around.marks
        if tag == "form" or tag not in ("html", "body") and not MARKS.isdisjoint(re.split(r"[^a-z]+", names)):
            self.marked += 1
            marks = marks | {self.marked}
        if tag in PROSE and not (other or around.other):
            self.prose |= marks
            if tag in MAIN:
                self.main.add(marks)
        classes = re.sub(r"\d+", "0", ".".join((given.get("class") or "").split())).replace("/", "")
        self.open.append(Element(tag, f"{around.way}/{tag}.{classes}", other or around.other, marks))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in OTHER:
            self.flush()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def article(self, frame: Collection[str]) -> list[str]:
        """The texts outside of ``frame``, the site's nodes of low importance, and of marked elements.

        A marked element is only a wrapper, and its mark does not count, if it
        holds most of that text and next to nothing of it, no article and no
        main heading lies outside of marked elements.
        """
        live = [b for b in self.blocks if b.way not in frame]
        total = sum(len(b.text) for b in live)
        wrappers: set[int] = set()
        while not any(m <= wrappers for m in self.main):
            held: Counter[int] = Counter()
            for b in live:
                held.update(dict.fromkeys(b.marks - wrappers or {0}, len(b.text)))
            wrapper = min((m for m, n in held.items() if m in self.prose and 2 * n > total), default=None)
            if wrapper is None or 10 * held[0] > total:
                break
            wrappers.add(wrapper)
        return [b.text for b in live if b.marks <= wrappers]


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every block of the pages: its host, its way, and its page, text and style as numbers.

    Pages with the same unmarked texts have one number.
    """
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"]):
            blocks = Page(html or "").blocks
            own = [b.text for b in blocks if not b.marks] or [b.text for b in blocks]
            page = number("\n".join(own))
            rows += [(host, b.way, page, number(b.text), number(b.style), len(b.text)) for b in blocks]
        yield pd.DataFrame(rows, columns=["host", "way", "page", "text", "style", "chars"])


def number(text: str) -> int:
    """A 63-bit number of a text."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()) >> 1


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = ["\n".join(Page(html or "").article(frozenset(frame) if frame is not None else ()))
                 for html, frame in zip(batch["html"], batch["frame"])]
        yield batch[["page_id", "url"]].assign(text=found)


def importance(nodes: DataFrame) -> DataFrame:
    """How much of a site's own text each node of its tree holds: ``host, way, importance, chars``.

    Importance is the quadratic entropy of a node over the pages that have it:
    the chance that a text of one page is not on another one too, and with a
    small share the same for styles. Unlike a logarithmic entropy it does not
    change with the size of the site. Equal pages count once.
    """
    out = None
    for name in ("text", "style"):
        shown = nodes.groupBy("host", "way", "page", name).agg(F.max("chars").alias("chars"))
        pages = shown.groupBy("host", "way").agg(F.count_distinct("page").alias("pages"))
        each = shown.groupBy("host", "way", name).agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"))
        met = each.groupBy("host", "way").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("again"), F.sum("chars").alias("chars"))
        part = met.join(pages, ["host", "way"]).select(
            "host", "way", (1 - F.col("again") / (F.col("n") * (F.col("pages") - 1 + UNSEEN_PAGES))).alias(name),
            *(["chars"] if name == "text" else []))
        out = part if out is None else out.join(part, ["host", "way"])
    return out.select("host", "way", (CONTENT_SHARE * F.col("text") + (1 - CONTENT_SHARE) * F.col("style")).alias("importance"), "chars")


def frames(nodes: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """The nodes to cut from the pages of each host: ``host, frame``.

    Those are nodes of low importance, but for headings, paragraphs and the
    like in an element whose texts, taken together, are important.
    """
    each = saved(importance(nodes).withColumn("around", F.regexp_extract("way", "^(.*)/", 1)), "importance")
    around = each.groupBy("host", "around").agg((F.sum(F.col("importance") * F.col("chars")) / F.sum("chars")).alias("passed_up"))
    in_article = F.col("way").rlike(TEXT_TAGS) & (F.col("passed_up") >= ARTICLE_IMPORTANCE)
    low = each.where(F.col("importance") < least).join(around, ["host", "around"]).where(~in_article)
    return low.groupBy("host").agg(F.collect_list("way").alias("frame"))


def main_text(pages: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """The article of each page: ``page_id, url, text``, one line for each block.

    Character references are decoded and white space within a block is one
    space. Null and empty pages, and pages of nothing but frame, have an empty
    text; very long pages are read to their end. Pages without a host are one
    site. Each row gives one row, repeated ones too.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    given = pages.select("page_id", "url", "html", host.alias("host"))
    nodes = given.select("host", "html").mapInPandas(
        _nodes, "host string, way string, page long, text long, style long, chars long")
    frame = saved(frames(saved(nodes, "nodes"), least), "frames")
    # Hosts with many pages are dealt over parts that each meet a copy of the host's frame; there are fewer than HOST_PARTS such hosts.
    share = F.ceil(F.count(F.lit(1)) * HOST_PARTS / max(1, given.count())).alias("parts")
    large = F.broadcast(saved(given.groupBy("host").agg(share).where("parts > 1"), "large-hosts"))
    parts = F.coalesce("parts", F.lit(1))
    copies = frame.join(large, "host", "left").select("host", "frame", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = given.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), parts))
    return dealt.join(copies, ["host", "part"], "left").select("page_id", "url", "html", "frame").mapInPandas(
        _texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
