"""Main text of web pages by consensus of the pages of a host.

Each page's containers are scored by how much running text they hold outside links. The container
that wins on a page votes for its path of tags and classes, generalised so that numbers in class
names do not matter. Per host, the path with most votes is where articles stand, and every page is
extracted again from there; a page without that path uses its own best container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import text as tx
from claimflow.session import ensure_importable, new_run_dir

# Elements that never hold article text. A header does inside an article, and a form where it is put around the whole page.
SKIPPED = frozenset(
    "script style noscript template head nav header footer aside button select textarea input iframe object svg canvas "
    "audio video dialog menu".split()
)
# Words in a class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice outbrain pagination pager popup "
    "promo promoted related reply replies respond search share sharing shares sidebar signup skip social sponsor sponsored "
    "subscribe subscription taboola tags toolbar widget complementary contentinfo alert alertdialog".split()
)
# Those of them that mark what readers wrote, which can be longer than the article.
READERS = frozenset("comment comments discussion disqus reply replies respond".split())
# Those that also name a topic or a part of an article: a paragraph marked so is left out only if it is no sentence.
TOPICS = frozenset("banner header menu navigation related search share shares sharing skip social tags".split())
WORDED = frozenset("p h1 h2 h3 h4 h5 h6 li dd td th blockquote figcaption pre".split())
SENTENCE = re.compile(r"[.!?\u2026:\u3002\uff01\uff1f][\"'\u2019\u201d\u00bb)\]]*$")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
UNSPOKEN = frozenset("a label".split())  # what they hold is no running text
# A start tag that ends an open element of these kinds; those never contain each other.
ENDS = {
    **dict.fromkeys("p div article section ul ol table blockquote pre h1 h2 h3 h4 h5 h6 main figure hr dl address".split(), {"p"}),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
    "option": {"option"},
}
SCOPES = frozenset("article aside body div footer header main nav section table ul ol dl td th blockquote form".split())


# Elements that can be the container of an article; the search does not go below an article.
CONTAINERS = frozenset("html body main article section div td center blockquote".split())
UNMARKED = frozenset("html body main article".split())
LANDMARKS = frozenset("main article".split())
# Elements open at once; a deeper one is put beside the last of them, as browsers do.
DEEPEST = 512
MAJORITY = 0.6  # share of the text around it with which an article or main element is preferred

HOST = r"^[a-z][a-z0-9+.\-]*://(?:[^/@?#]*@)?([^/:?#]+)"


class Element:
    __slots__ = ("tag", "path", "skipped", "marked", "parent", "at", "end", "chars", "running")

    def __init__(self, tag: str, path: str, skipped: bool, parent: Element | None, at: int):
        self.tag, self.path, self.skipped, self.parent = tag, path, skipped, parent
        self.marked = ""  # what its name and attributes mark it as
        self.at, self.end = at, at + 1  # its place in page order, and where the elements in it end
        self.chars = 0  # running text in it, outside links and skipped elements
        self.running = 0  # blocks with such text

    def holds(self, other: Element) -> bool:
        return self.at <= other.at < self.end


class Page(HTMLParser):
    """Text blocks of a page, each with the element it stands in. Unclosed tags are closed as browsers do."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", "", False, None, 0)]
        self.open = [self.elements[0]]
        self.blocks: list[tuple[str, Element]] = []
        self.plain: list[tuple[int, bool]] = []  # per block: characters outside links, and whether they have a word
        self.parts: list[str] = []
        self.links = self.linked = 0
        self.spoken = False
        self.feed(html)
        self.close()
        self.end_block()
        self.skip_marked()

    def measure(self) -> None:
        """Add up the text in every element, innermost elements first."""
        for element in self.elements:
            element.chars = element.running = 0
        for (_, element), (chars, spoken) in zip(self.blocks, self.plain):
            element.chars += chars
            element.running += spoken
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.running += element.running
            element.parent.end = max(element.parent.end, element.end)

    def skip_marked(self) -> None:
        """Leave out marked elements, but not a wrapper that stands around the article itself."""
        self.measure()
        for (text, element), (chars, _) in zip(self.blocks, self.plain):
            if element.marked == "topic" and element.tag in WORDED and 2 * chars > len(text) and SENTENCE.search(text):
                element.marked = ""
        wrappers = set()
        for tag in LANDMARKS:
            # The longest one; shorter ones can be teasers of other articles.
            found = [x for x in self.elements if x.tag == tag and not x.skipped and x.marked != "readers"]
            element = max(found, key=lambda x: x.chars, default=None)
            while element:
                wrappers.add(element)
                element = element.parent
        # Without an article or main element, the text is where most of the page's text is.
        most = self.elements[0].chars * (1 if wrappers else MAJORITY)
        for element in self.elements[1:]:
            around = element in wrappers or element.marked != "readers" and element.chars > most
            element.skipped = element.parent.skipped or element.skipped or bool(element.marked) and element.tag not in UNMARKED and not around
        kept = [(block, plain) for block, plain in zip(self.blocks, self.plain) if not block[1].skipped]
        self.blocks, self.plain = [block for block, _ in kept], [plain for _, plain in kept]
        self.measure()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        element = self.open[-1]
        if text and not element.skipped:
            self.blocks.append((text, element))
            self.plain.append((max(0, len(text) - self.linked), self.spoken))
        self.parts, self.linked, self.spoken = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.links += tag in UNSPOKEN
        if tag == "br":
            self.parts.append(" ")
        skipped = tag in SKIPPED or tag not in UNMARKED and _hidden(attrs)
        marked = _marked(attrs)
        if marked == "topic" and tag in INLINE and tag != "a" and self.open[-1].tag in WORDED:
            marked = ""
        if tag in VOID or tag in INLINE and not skipped and not marked:
            return
        self.end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in ENDS.get(tag, ()):
                del self.open[place:]
                break
            if self.open[place].tag in SCOPES:
                break
        if len(self.open) > DEEPEST:
            self.open.pop()
        parent = self.open[-1]
        if tag == "form":
            marked = marked or "around"
        if tag == "header" or marked == "topic" and _words(attrs) & MARKS == {"header"}:
            if any(x.tag in LANDMARKS for x in self.open):  # the heading of an article, not of the site
                skipped, marked = _hidden(attrs), "" if marked == "topic" else marked
        classes = next((value for name, value in attrs if name == "class" and value), "")
        path = xxhash.xxh3_128_hexdigest(f"{parent.path}>{_general(tag, classes)}".encode("utf-8", "replace"))
        self.open.append(Element(tag, path, parent.skipped or skipped, parent, len(self.elements)))
        self.open[-1].marked = marked
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        self.links = max(0, self.links - (tag in UNSPOKEN))
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self.end_block()
                del self.open[place:]
                return
            if tag in INLINE and self.open[place].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.linked += len(data) if self.links else 0
        self.spoken = self.spoken or not self.links and re.search(r"\w", data) is not None

    def container(self) -> Element:
        """Where the article stands: the innermost container that leaves no running text of it outside.

        The search starts from the article or main element that holds most of the text around it, if there is one.
        """
        most = best = self.elements[0]
        for element in self.elements[1:]:
            inside = element.parent is most or element.parent.tag not in CONTAINERS and most.holds(element)
            if inside and most.tag != "article" and element.tag in CONTAINERS and element.chars > MAJORITY * most.chars:
                most = element
                best = most if most.tag in LANDMARKS else best
        for element in self.elements[1:]:
            if best.tag != "article" and element.tag in CONTAINERS and element.running == best.running > 0 and best.holds(element):
                best = element
        return best

    def text(self, path: str | None) -> str:
        """Blocks of the containers at ``path``; of the page's own best container if they hold none."""
        places = set()
        for element in self.elements:
            if element.path == path or element.parent in places:
                places.add(element)
        found = [text for text, element in self.blocks if element in places]
        if not found:
            best = self.container()
            found = [text for text, element in self.blocks if best.holds(element)]
        return "\n".join(found)


def _words(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words in the class, id and role of an element."""
    words = set()
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            words |= _split(value)
    return words


@lru_cache(maxsize=4096)
def _split(value: str) -> frozenset[str]:
    return frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))


@lru_cache(maxsize=4096)
def _general(tag: str, classes: str) -> str:
    """A tag with its classes, without the numbers in them."""
    return ".".join([tag, *sorted({re.sub(r"\d+", "", x) for x in classes.lower().split()} - {""})])


def _marked(attrs: list[tuple[str, str | None]]) -> str:
    """What attributes mark an element as, or nothing.

    ``readers``: their comments; ``topic``: something around an article, or only its topic; ``around``: surely the former.
    """
    marks = _words(attrs) & MARKS
    return "" if not marks else "readers" if marks & READERS else "topic" if marks <= TOPICS else "around"


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value or ""):
            return True
    return False


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, html in tx.slices(batches, column="html"):
        best = [Page(x).container() for x in html.to_pylist()]
        yield pa.record_batch({"host": batch["host"], "path": pa.array([x.path for x in best], pa.string()), "chars": pa.array([x.chars for x in best], pa.int64())})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, html in tx.slices(batches, column="html"):
        texts = [Page(x).text(path) for x, path in zip(html.to_pylist(), batch["path"].to_pylist())]
        yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Blocks of the article stand in page order, one per line, with white space inside a block turned
    into single spaces. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; the header of an article belongs to it, and a form around the whole page is none. A null page, or one without such text, gives an empty string.
    Pages without a host in their ``url`` vote together. Repeated rows are kept, other columns are
    dropped; an empty table gives an empty result.
    """
    ensure_importable(spark)
    host = F.coalesce(F.regexp_extract(F.lower("url"), HOST, 1), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string, chars long").filter("chars > 0")
    votes = votes.groupBy("host", "path").agg(F.sum("chars").alias("chars"))
    winners = f"{new_run_dir(spark, 'pages')}/winners"
    votes.groupBy("host").agg(F.max(F.struct("chars", "path"))["path"].alias("path")).write.parquet(winners)
    # The size of the written table is known, so Spark broadcasts it only while it is small.
    return pages.join(spark.read.parquet(winners), "host", "left").mapInArrow(_texts, "page_id long, url string, text string")
