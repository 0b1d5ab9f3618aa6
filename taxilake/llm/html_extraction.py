"""Main text of web pages, by a style tree of each site.

The pages of one host are merged into a tree of their layout elements. A branch that is on
many pages, and whose tags and text hardly change while the pages around it do, is part of
the site's frame and is removed from every page. Adverts, notices and comments do change from
page to page; elements that are made for them, or are named so, go by that.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import text_slices
from .components import stored

#: Elements whose text is never shown as such, and those that hold no article text.
UNSEEN = frozenset("head script style noscript template textarea select iframe object svg canvas audio video".split())
APART = frozenset("nav aside footer button dialog menu".split())
#: Elements that hold no article text unless the article itself lies in them.
AROUND = frozenset("header form".split())
ARTICLE = frozenset("article main".split())
LAYOUT = frozenset("html body div section table tbody thead tfoot tr td th ul ol li dl fieldset figure".split()) | (
    UNSEEN | APART | AROUND | ARTICLE)
#: Elements within a line of text; all others part words.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be left out: what each closes, and what keeps it from looking further out.
_CELLS, _ROWS = {"td", "th"}, {"td", "th", "tr"}
CLOSES = {"td": _CELLS, "th": _CELLS, "tr": _ROWS, "li": {"li"}} | dict.fromkeys(
    ("tbody", "thead", "tfoot"), _ROWS | {"tbody", "thead", "tfoot"})
_BOUNDS = frozenset(("table", "ul", "ol", "menu"))
#: Words that mark menus, adverts, notices, sidebars and reader comments as a class, id or role.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup "
                  "promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
                  "complementary contentinfo".split())
#: Words beside such a word that leave its meaning: "ad-slot", but not "share-prices".
_PLAIN = frozenset("area bar block box container content form inner item list main page panel section site slot top bottom "
                   "left right unit widget wrap wrapper".split())
#: A branch goes if it varies less than this share of how much the pages vary.
LEAST_IMPORTANCE = 0.2
#: Share and number of a site's distinct pages that a branch of its frame must be on.
LEAST_SHARE, LEAST_PAGES = 0.25, 4
#: Branches to remove that may be sent to every task; beyond that they are joined by host.
BROADCAST_BRANCHES = 50_000
#: Pages that a task reads at once, in bytes; a larger page is read alone.
_HTML_AT_ONCE = 4 << 20


@lru_cache(100_000)
def _branch(parent: int, label: str) -> int:
    """The number of a layout branch: that of the branch around it and its own element in 63 bits."""
    return int.from_bytes(blake2b(f"{parent} {label}".encode(errors="surrogatepass"), digest_size=8).digest()) >> 1


@lru_cache(100_000)
def _is_marked(names: str) -> bool:
    """Whether a class, id or role is, as a whole, a word of ``MARKS``, alone or with words that leave its meaning."""
    for name in names.split():
        words = re.split(r"[-_]+|\d+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        marks = MARKS.intersection(words)
        if marks and all(word in marks or word in _PLAIN for word in words if word):
            return True
    return False


class _PageReader(HTMLParser):
    """Collects a page's text as runs: its branch, the innermost doubtful element around it (or -1), in an article, text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, bool, bool]] = []  # element, branch, doubtful, in an article, unseen
        self.opened: Counter[str] = Counter()
        self.runs: list[tuple[int, int, bool, str]] = []
        self.doubtful: list[tuple[int, bool]] = []  # the next one around each, and whether it may hold the article
        self.holds_article: set[int] = set()

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            return
        if tag == "h1" or tag in ARTICLE:
            around = self.open[-1][2] if self.open else -1
            while around >= 0 and around not in self.holds_article:
                self.holds_article.add(around)
                around = self.doubtful[around][0]
        self._add(" ")
        if tag not in LAYOUT:
            return
        if tag in CLOSES:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in CLOSES[tag]:
                    outermost = k
                    while outermost and self.open[outermost - 1][0] in CLOSES[tag]:
                        outermost -= 1
                    self._close(outermost)
                    break
                if self.open[k][0] in _BOUNDS:
                    break
        _, branch, around, in_article, unseen = self.open[-1] if self.open else ("", 0, -1, False, False)
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        named = bool(names) and tag not in ("html", "body") and _is_marked(names)
        if tag in APART or named or tag in AROUND and not in_article:
            self.doubtful.append((around, tag not in APART))
            around = len(self.doubtful) - 1
        self.open.append((tag, _branch(branch, f"{tag} {names}"), around, in_article or tag in ARTICLE, unseen or tag in UNSEEN))
        self.opened[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in INLINE:
            return
        self._add(" ")
        if self.opened[tag]:
            self._close(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag))

    def handle_data(self, data):
        self._add(data)

    def _close(self, start: int) -> None:
        for tag, *_ in self.open[start:]:
            self.opened[tag] -= 1
        del self.open[start:]

    def _add(self, text: str) -> None:
        _, branch, around, in_article, unseen = self.open[-1] if self.open else ("", 0, -1, False, False)
        if not unseen and (text != " " or not self.runs or self.runs[-1][3] != " "):
            self.runs.append((branch, around, in_article, text))


def page_runs(html: str) -> list[tuple[int, bool, str]]:
    """A page's text in runs: the layout branch, whether it may be article text, and the text.

    Text in elements made or named for menus, adverts, notices or comments is not, unless the article or its heading
    lies in them. Where a page has an article element, only text in one is.
    """
    reader = _PageReader()
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"</?[a-zA-Z!]", html[cut:]):
        html = html[:cut]  # a page that breaks off inside a tag
    reader.feed(html)
    reader.close()
    kept = []  # of every doubtful element; those around it come first
    for number, (around, may_hold) in enumerate(reader.doubtful):
        kept.append(may_hold and number in reader.holds_article and (around < 0 or kept[around]))
    shown = [doubt < 0 or kept[doubt] for _, doubt, _, _ in reader.runs]
    articles = any(own and run[2] for own, run in zip(shown, reader.runs, strict=True))
    return [(branch, own and (in_article or not articles), text)
            for own, (branch, _, in_article, text) in zip(shown, reader.runs, strict=True)]


def page_host(url: Column) -> Column:
    """The host in a url: after the first :// and before the path, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def _branches(pages: DataFrame) -> DataFrame:
    """A row per page and layout branch: host, path, checksums of the branch's and of the whole page's text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", max_bytes=_HTML_AT_ONCE):
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                own: dict[int, int] = {}
                page = 0
                for path, _, text in page_runs(html or ""):
                    if not text.isspace():
                        content = text.encode(errors="surrogatepass")
                        own[path] = zlib.crc32(content, own.get(path, 0))
                        page = zlib.crc32(content, page)
                rows += [(host, path, content, page) for path, content in own.items()]
            host, path, content, page = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(host, pa.string()), *(pa.array(x, pa.int64()) for x in (path, content, page))],
                ["host", "path", "content", "page"])

    return pages.mapInArrow(read, "host string, path long, content long, page long")


def style_tree(pages: DataFrame) -> DataFrame:
    """Every layout branch of every host: host, path, pages, share, importance.

    A branch is told by its elements, their classes and all those around them; that is its presentation.
    pages and share say how many of the host's distinct pages have it, and what part of them.
    Importance is the entropy of the branch's content over that of the pages that have
    it: near 1 for text that changes with the page, 0 for text that stays the same. It is
    1 where the pages themselves do not differ. ``pages`` has host and html.
    """
    branches = stored(_branches(pages), "page-branches")
    seen = branches.select("host", "path", F.explode(F.array(
        F.struct(F.lit(True).alias("own"), F.col("content").alias("value")),
        F.struct(F.lit(False).alias("own"), F.col("page").alias("value")))).alias("seen"))
    counted = seen.groupBy("host", "path", "seen.own", "seen.value").agg(F.count("*").alias("n"))
    surprise = F.sum(F.col("n") * F.log2("n"))
    entropies = counted.groupBy("host", "path", "own").agg(
        F.sum("n").alias("rows"), surprise.alias("repeats"), F.count("*").alias("distinct"))
    sites = branches.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("site"))
    entropy = F.log2("rows") - F.col("repeats") / F.col("rows")
    own, page = F.sum(F.when(F.col("own"), entropy)), F.sum(F.when(~F.col("own"), entropy))
    return entropies.groupBy("host", "path").agg(
        F.max(F.when(~F.col("own"), F.col("distinct"))).alias("pages"),
        F.when(page > 1e-9, own / page).otherwise(1.0).alias("importance")).join(sites, "host").select(
        "host", "path", "pages", (F.col("pages") / F.col("site")).alias("share"), "importance")


def extract_main_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Article text of every page: page_id, url, text.

    Character references are decoded, white space becomes single blanks and blocks are
    joined by one. Null or empty html gives empty text. Every input row gives one
    row, repeated ones too; other columns are ignored. A null url counts as host "".
    Table cells, rows and list items may lack their end tags.
    """
    hosted = pages.select("page_id", "url", "html", page_host(F.col("url")).alias("host"))
    tree = style_tree(hosted.select("host", "html"))
    is_frame = (F.col("importance") < least_importance) & (F.col("share") >= LEAST_SHARE) & (F.col("pages") >= LEAST_PAGES)
    frame = tree.where(is_frame).groupBy("host").agg(F.collect_set("path").alias("frame")).checkpoint()
    if (frame.agg(F.sum(F.size("frame"))).first()[0] or 0) <= BROADCAST_BRANCHES:
        frame = F.broadcast(frame)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", max_bytes=_HTML_AT_ONCE):
            texts = []
            for html, removed in zip(batch["html"].to_pylist(), batch["frame"].to_pylist(), strict=True):
                branches = set(removed or ())
                texts.append(" ".join("".join(text if kept and path not in branches else " "
                                              for path, kept, text in page_runs(html or "")).split()))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(frame, "host", "left").select("page_id", "url", "html", "frame").mapInArrow(
        extract, f"page_id {kind}, url string, text string")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page, and its length in characters."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
