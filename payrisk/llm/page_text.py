"""Main text of web pages, told from menus and adverts by how a site repeats them.

All pages of a host are merged into one style tree: elements that lie on the
same path of tags and class names are one node.  What a template repeats has
low entropy importance, in its texts (content) and in the sequences of
elements around them (presentation); an article differs from page to page.
Nodes of low importance are removed from every page of the host.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.storage import stored

#: Elements that begin a block of their own; all others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup html iframe legend li main
    menu nav ol option p pre search section select summary table tbody td textarea tfoot th thead title tr
    ul""".split())

#: Elements whose content isn't text to read.
UNREAD = frozenset("script style noscript template svg math object canvas audio video head title".split())

#: Elements that end when one of the same group begins beside them, and the elements that limit the search.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
SCOPE = frozenset("article aside body div dl footer form header main menu nav ol section select table ul".split())

#: Elements known by their tag alone, as their classes describe the page around them.
PLAIN = frozenset("html body article main".split())

#: Parts that name themselves as something else than the article, by tag, class or id.
ASIDE = ("ad|ads|advert|adverts|advertisement|aside|banner|breadcrumb|breadcrumbs|button|comment|comments|consent|"
         "cookie|cookies|dialog|disclaimer|footer|form|login|menu|nav|navbar|navigation|newsletter|notice|notices|"
         "popup|promo|related|reply|replies|search|select|share|sharing|sidebar|signup|social|sponsor|sponsored|"
         "subscribe|textarea|toolbar|widget")

#: Their importance counts for half: comments differ on every page, so entropy alone can't tell them from articles.
ASIDE_WEIGHT = 0.5

#: Nodes below this importance are removed.
THRESHOLD = 0.65

#: Share of the presentation around a node in its importance; the rest is its content.
PRESENTATION = 0.2

#: So many pages of unique content are added to what was measured, as a few pages prove little.
PRIOR_PAGES = 20


@lru_cache(maxsize=10_000)
def label(tag: str, names: str) -> str:
    """An element in a path: its tag and the words of its classes and id, without numbers, as these differ by page.

    Names like ``has-sidebar`` describe the surroundings and are left out.
    """
    if tag in PLAIN:
        return tag
    names = re.sub(r"(?<!\S)(has|with|no|is)-\S*", "", re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower())
    return ".".join([tag, *re.findall(r"[a-z]+", names)])


class BlockReader(HTMLParser):
    """Collects the text blocks of a page with their paths, and the sequence of child elements of each path.

    Elements left open are closed as browsers do it: a paragraph ends where
    the next block begins, and a list item where the next one does.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, list[str]]] = [("", "", [])]  # tag, path, labels of the children
        self.unread: list[str] = []
        self.words: list[str] = []
        self.blocks: list[tuple[str, str]] = []
        self.styles: list[tuple[str, str]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            self.blocks.append((self.open[-1][1], text))

    def leave(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        self.end_block()
        while len(self.open) > depth:
            _, path, children = self.open.pop()
            if children:
                self.styles.append((path, " ".join(children)))

    def find(self, tags: tuple[str, ...], scope: frozenset[str] = frozenset()) -> int | None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return depth
            if self.open[depth][0] in scope:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr", "img", "wbr"):
            self.words.append("" if tag == "wbr" else " ")
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.append(tag)
            elif tag == "body":  # a head or title left open
                self.unread.clear()
        if tag in UNREAD and not self.unread:
            self.unread.append(tag)
        if tag not in BLOCKS or self.unread:
            return
        ended = self.find(SIBLINGS.get(tag, ()), SCOPE) or self.find(("p",), SCOPE)
        self.leave(ended or len(self.open))
        names = label(tag, " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        self.open[-1][2].append(names)
        self.open.append((tag, f"{self.open[-1][1]}/{names}", []))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in UNREAD:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.pop()
            return
        if tag in BLOCKS:
            depth = self.find((tag,))
            if depth:
                self.leave(depth)

    def handle_data(self, data):
        if not self.unread:
            self.words.append(data)


def read_blocks(html: str | None) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """The (path, text) blocks of a page and the (path, children) of its elements."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.leave(1)
    return reader.blocks, reader.styles


def parsed(pages: DataFrame) -> DataFrame:
    """Texts and styles of rows of an id, ``url``, ``host`` and ``html``; ``deal`` numbers the rows of a batch."""
    def pairs(name):
        return T.StructField(f"{name}s", T.ArrayType(T.StructType().add("path", "string").add(name, "string")))

    schema = T.StructType([*pages.schema[:3], T.StructField("deal", T.IntegerType()), pairs("text"), pairs("style")])

    def arrow(rows, name):
        flat = [pair for row in rows for pair in row]
        values = pa.StructArray.from_arrays([pa.array([pair[i] for pair in flat], pa.string()) for i in (0, 1)],
                                            ["path", name])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)

    def read(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [read_blocks(html.as_py()) for html in part.column(3)]
                numbers = pa.array(range(first, first + len(part)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], numbers, arrow([f[0] for f in found], "text"),
                     arrow([f[1] for f in found], "style")], schema.names)

    return pages.mapInArrow(read, schema)


def entropy_importance(values: DataFrame, pages: DataFrame, by_node: bool) -> DataFrame:
    """Per ``host`` and ``path``, how much ``value`` differs between the pages that have the path, from 0 to 1.

    For content, each distinct text counts alike, by how evenly it is spread
    over pages.  For presentation (``by_node``), the entropy of the element's
    different sequences counts.
    """
    counts = values.groupBy("host", "path", F.xxhash64("value").alias("value")).agg(F.count("*").alias("c"))
    weight = F.col("c") if by_node else F.lit(1)
    spread = counts.groupBy("host", "path").agg((F.sum(weight * F.log("c")) / F.sum(weight)).alias("spread"))
    share = F.when(F.col("n") > 1, 1 - F.least(F.lit(1.0), F.col("spread") / F.log("n"))).otherwise(1.0)
    measured = (F.col("n") * share + PRIOR_PAGES) / (F.col("n") + PRIOR_PAGES)
    return spread.join(pages, ["host", "path"]).select("host", "path", measured.alias("importance"))


def style_tree(pages: DataFrame) -> DataFrame:
    """The nodes that hold text: ``host``, ``path``, ``importance`` and whether they name themselves ``aside``."""
    texts = pages.select("host", F.explode(F.array_distinct("texts")).alias("t")).select(
        "host", "t.path", F.col("t.text").alias("value"))
    styles = pages.select("host", F.explode(F.array_distinct("styles")).alias("s")).select(
        "host", "s.path", F.col("s.style").alias("value"))
    nodes = pages.select("host", F.explode(F.array_union("texts.path", "styles.path")).alias("path"))
    nodes = stored(nodes.groupBy("host", "path").agg(F.count("*").alias("n")), "page-nodes")
    around = entropy_importance(styles, nodes, True).withColumnsRenamed({"path": "parent", "importance": "around"})
    found = entropy_importance(texts, nodes, False).withColumn("parent", F.regexp_replace("path", "/[^/]*$", ""))
    importance = (1 - PRESENTATION) * F.col("importance") + PRESENTATION * F.coalesce("around", F.lit(1.0))
    aside = (F.col("path").rlike(rf"[/.]({ASIDE})([/.]|$)")
             | F.col("path").rlike(r"^((?!/(article|main)\b).)*[/.]header([/.]|$)"))  # an article may have a header too
    return found.withColumn("aside", aside).join(around, ["host", "parent"], "left").select(
        "host", "path", "aside", (importance * F.when(aside, ASIDE_WEIGHT).otherwise(1.0)).alias("importance"))


def extract_text(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    The text is the page's blocks, one a line, without those in nodes of low
    importance on the page's host.  Where that would leave nothing, as on a
    host that shows one article everywhere, only parts that name themselves
    as something else are removed.  Pages without an address form one host.
    Null and empty pages have an empty text; repeated rows and ids stay.

    A host with more than a thousandth of all pages is dealt to several tasks.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))
    read = stored(parsed(pages.select(page_id, url, host.alias("host"), F.col(html).cast("string"))), "pages")
    low = style_tree(read).where(F.col("importance") < THRESHOLD).groupBy("host").agg(
        F.collect_list("path").alias("low"), F.collect_list(F.when(F.col("aside"), F.col("path"))).alias("aside"))
    share = 1000 / max(read.count(), 1)
    large = read.groupBy("host").agg(F.ceil(share * F.count("*")).cast("int").alias("parts")).where("parts > 1")
    large = F.broadcast(stored(large, "large-hosts"))  # fewer than 1000 rows, as each has a thousandth of the pages
    parts = F.coalesce("parts", F.lit(1))
    low = stored(low.join(large, "host", "left").select(
        "host", "low", "aside", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")), "low-nodes")
    dealt = read.join(large, "host", "left").withColumn("part", F.pmod("deal", parts)).join(low, ["host", "part"], "left")

    def without(nodes):
        return F.filter("texts", lambda t: ~F.array_contains(nodes, t["path"]))

    none = F.array().cast("array<string>")
    kept = without(F.coalesce("low", none))
    kept = F.when(F.size(kept) > 0, kept).otherwise(without(F.coalesce("aside", none)))
    text = F.array_join(F.transform(kept, lambda t: t["text"]), "\n")
    return dealt.select(page_id, url, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
