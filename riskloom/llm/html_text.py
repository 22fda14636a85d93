"""Main text of web pages, with the help of a style tree for each site.

Pages of one host share their layout.  Their element trees are merged by style path (tags and classes from
the body down).  An element also has nodes of its own, by its place among its parent's children from the start and
from the end, so that a notice below an article's paragraphs is not mixed up with them.  For every node two
entropies over the host's pages are computed: of its presentation (the elements in it) and of its content (the text
in it).  A branch that looks and reads the same on nearly every page is of low importance and is removed from each
page.  So are elements that say what they are: menus, headers, footers, sidebars, notices, adverts, forms,
comments, scripts and styles.  A place in ``article`` or ``main`` adds to a branch's importance, but text there can
be removed, and text elsewhere can stay.  Names of classes and ids count as a whole.  Where such an element holds the
page's main element, as a form around the whole page or a menu that is never closed, the text of article and main
elements in it stays.

Null and empty pages have an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import broadcast_arrays, staged, table
from riskloom.llm.url_filter import host_of

#: Importance, 0 to 1, below which a branch is removed, and distinct pages needed to judge it.
MIN_IMPORTANCE, MIN_PAGES = 0.2, 8

#: Importance that a branch gains by its place in an article or main element.
MAIN_IMPORTANCE = 0.1

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
DROPPED = frozenset("button canvas head iframe noscript object script select style svg template textarea".split())
#: Dropped as well, unless they hold the page's main element.
DROPPED_AROUND = frozenset("aside dialog footer form header menu nav".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sidebar "
    "social sponsored subscribe toolbar widget".split()
)
#: Style paths of elements in an article or main element, itself included.
_MAIN_PATH = re.compile("/(article|main)([./]|$)")
#: Elements that end when one of the same group begins beside them.
_ENDS = {t: g for g in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for t in g}
_HOLDERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"},
            "p": {"article", "aside", "blockquote", "body", "div", "footer", "li", "main", "section", "td"}}


def _says_dropped(names: str) -> bool:
    """Whether a class or id consists of listed words only, as in ``cookie-notice``, but not ``with-sidebar``."""
    words = (re.findall("(?<![a-z0-9])[a-z]+", name) for name in names.lower().split())
    return any(w and DROPPED_NAMES.issuperset(w) for w in words)


class Page(HTMLParser):
    """Reads a page into blocks of text, each with its style path, and notes what each path holds."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, number, whether its text is dropped, the article or main element around it (0: none),
        #: and the elements around it, itself included, whose tag, role or names say that they are dropped.
        self.open: list[tuple[str, int, bool, int, frozenset[int]]] = [("", 0, False, 0, frozenset())]
        #: Of each element by number: its parent, style path, place among the parent's children, and children's tags.
        self.elements: list[tuple[int, str, int, list[str]]] = [(0, "", 0, [])]
        self.found: list[tuple[int, str, int, frozenset[int]]] = []
        #: Of each outermost article or main element: its tag, and the named elements around it.
        self.mains: dict[int, tuple[str, frozenset[int]]] = {}
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        spared = self._around_main()
        self.blocks = [(element, text) for element, text, main, named in self.found if not named or main and named <= spared]

    def _around_main(self) -> frozenset[int]:
        """Named elements that hold the main element: ``main``, else an article outside named ones, else the longest."""
        size = dict.fromkeys(self.mains, 0)
        for _, text, main, _ in self.found:
            if main:
                size[main] += len(text)
        rank = lambda m: (self.mains[m][0] == "main", not self.mains[m][1], size[m])
        best = max((m for m in size if size[m]), key=rank, default=0)
        return self.mains[best][1] if best else frozenset()

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            _, element, dropped, main, named = self.block_at
            if text and not dropped:
                self.found.append((element, text, main, named))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in INLINE or tag in VOID:
            if tag not in INLINE:
                self._end_block()
            return
        self._end_block()
        if tag in _ENDS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in _ENDS[tag]:
                    del self.open[i:]
                    break
                if self.open[i][0] in _HOLDERS.get(tag, ()):
                    break
        _, parent, dropped, main, named = self.open[-1]
        element = len(self.elements)
        a = {k: v or "" for k, v in attrs}
        _, path, _, siblings = self.elements[parent]
        path = f"{path}/{tag}" + "".join("." + c for c in sorted(a.get("class", "").split()))
        self.elements.append((parent, path, len(siblings), []))
        siblings.append(tag)
        dropped = dropped or tag in DROPPED or "hidden" in a
        says = tag in DROPPED_AROUND and not (tag == "header" and main) or a.get("role", "") in DROPPED_ROLES
        if says or tag not in ("html", "body") and _says_dropped(f"{a.get('class', '')} {a.get('id', '')}"):
            named |= {element}
        if not main and tag in ("article", "main"):
            main = element
            self.mains[main] = tag, named
        self.open.append((tag, element, dropped, main, named))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.text:
            self.block_at = self.open[-1]
        self.text.append(data)

    def _nodes_of(self, element: int) -> list[int]:
        """The style tree's nodes for an element: by its path, and by its place from the start and from the end."""
        parent, path, place, _ = self.elements[element]
        if path.rpartition("/")[2].partition(".")[0] in ("html", "body"):
            return []
        behind = len(self.elements[parent][3]) - place
        return [_digest(path), _digest(f"{path} {place}"), _digest(f"{path} -{behind}")]

    def tree(self) -> tuple[list[list[int]], list[tuple[int, bool, int, int]]]:
        """Each block's nodes, by their places in the second list: the nodes, whether in a main element, with both digests."""
        around: dict[int, list[int]] = {0: []}
        elements: dict[int, dict[int, None]] = {}
        texts: dict[int, list[str]] = {}
        for element, text in self.blocks:
            chain = []
            while element not in around:
                chain.append(element)
                element = self.elements[element][0]
            for inner in reversed(chain):
                nodes = self._nodes_of(inner)
                around[inner] = around[element] + nodes
                for node in nodes:
                    elements.setdefault(node, {})[inner] = None
                element = inner
            for node in around[element]:
                texts.setdefault(node, []).append(text)
        branches = []
        for node, parts in texts.items():
            first = self.elements[next(iter(elements[node]))][1]
            tags = " ".join(tag for e in elements[node] for tag in self.elements[e][3])
            branches.append((node, bool(_MAIN_PATH.search(first)), _digest(tags), _digest("\n".join(parts))))
        number = {node: i for i, node in enumerate(texts)}
        return [[number[node] for node in around[element]] for element, _ in self.blocks], branches


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _read(html: str) -> tuple:
    page = Page(html)
    texts = [text for _, text in page.blocks]
    around, branches = page.tree()
    return texts, around, *(list(zip(*branches, strict=True)) or [()] * 4), _digest("\n".join(texts))


#: Blocks of text with the places of the nodes around them, the page's nodes, and a digest of the whole text.
_PARTS = ("texts array<string>, around array<array<int>>, nodes array<long>, main array<boolean>, "
          "presentations array<long>, contents array<long>, page long")


def unimportant_branches(parts: DataFrame) -> DataFrame:
    """host and node of every branch whose presentation and content hardly vary over the host's pages.

    Equal pages count once.  Values are counted before they meet by host, so a busy host is no burden.
    """
    branch = F.explode(F.arrays_zip("parts.nodes", "parts.main", "parts.presentations", "parts.contents"))
    nodes = parts.select("host", "parts.page", branch.alias("b")).distinct()
    values = nodes.select("host", F.col("b.nodes").alias("node"), F.col("b.main").alias("main"), F.expr(
        "stack(2, 'presentation', b.presentations, 'content', b.contents) as (kind, value)"))
    key = ["host", "node", "main", "kind"]
    counts = values.groupBy(*key, "value").agg(F.count("*").alias("n"))
    entropy = (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")) / F.log(F.sum("n"))
    by_kind = counts.groupBy(*key).agg(F.sum("n").alias("pages"), entropy.alias("entropy"))
    importance = F.max("entropy") + F.when(F.col("main"), MAIN_IMPORTANCE).otherwise(0.0)
    return (by_kind.filter(F.col("pages") >= MIN_PAGES).groupBy("host", "node", "main").agg(importance.alias("importance"))
            .filter(F.col("importance") < MIN_IMPORTANCE).select("host", "node"))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The other columns of ``pages``, and ``text_col``, the main text of each page, instead of its html.

    A column of that name is replaced.
    """

    @F.pandas_udf(_PARTS)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for html in batches:
            yield pd.DataFrame([_read(h) for h in html], columns=range(7))

    kept = F.struct(*(c for c in pages.columns if c not in (html_col, text_col))).alias("kept")
    parts = pages.select(kept, host_of(F.col(url_col)).alias("host"), read(F.coalesce(F.col(html_col), F.lit(""))).alias("parts"))
    parts = staged(parts, "page_parts", "zstd")
    low = unimportant_branches(parts).groupBy("host").agg(F.collect_set("node").alias("low"))
    low = broadcast_arrays(staged(low, "style_trees"), "low", 8)

    blocks = F.arrays_zip("parts.texts", "parts.around")
    important = F.when(F.col("low").isNull(), blocks).otherwise(
        F.filter(blocks, lambda b: ~F.exists(b["around"], lambda i: F.get("gone", i))))
    text = F.array_join(F.transform("blocks", lambda b: b["texts"]), "\n\n")
    gone = F.transform("parts.nodes", lambda node: F.array_contains("low", node))
    return parts.join(low, "host", "left").withColumn("gone", gone).withColumn("blocks", important).select("kept.*", text.alias(text_col))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = extract(table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
