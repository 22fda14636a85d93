"""Find benchmark items in documents, also where a few characters were changed.

An item may differ from a passage by a fixed share of its length.  With that budget of k edits it is split
into k + 1 pieces, of which at least one must occur unchanged.  All pieces are looked up in one pass over a
document, and every hit is verified with Myers' bit-parallel edit distance.

Texts and items are compared in lower case with single spaces.  Null and empty texts and items match nothing.
Items of fewer than ``LEAST`` characters, such as "Yes", stand in many texts that never saw the benchmark; they are
not looked for, and ``too_short`` lists them.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table

#: Edits allowed, as a share of an item's length.
EDITS = 0.08

#: Fewest characters of an item, with single spaces, whose presence says something about a document.
LEAST = 40

#: Characters of items that are looked for at once; more items take more passes over the documents.
BLOCK_CHARS = 4_000_000


def normal(text: str) -> str:
    return " ".join(text.lower().split())


class Item:
    """A normalised item, ready for Myers' algorithm."""

    def __init__(self, text: str, share: float = EDITS) -> None:
        self.text, self.size, self.budget = text, len(text), int(len(text) * share)
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Offset and text of budget + 1 pieces that make up the item."""
        n = self.budget + 1
        for i in range(n):
            start, end = self.size * i // n, self.size * (i + 1) // n
            yield start, self.text[start:end]

    def distance(self, text: str) -> int:
        """Smallest edit distance between the item and any part of ``text``."""
        every = (1 << self.size) - 1
        last = 1 << self.size - 1
        up, down, score = every, 0, self.size
        best = score
        for c in text:
            same = self.places.get(c, 0)
            vertical = same | down
            level = (((same & up) + up) ^ up) | same
            rise, fall = down | ~(level | up), up & level
            score += bool(rise & last) - bool(fall & last)
            best = min(best, score)
            rise, fall = rise << 1 & every, fall << 1 & every
            up, down = (fall | ~(vertical | rise)) & every, rise & vertical
        return best


class Finder:
    """Looks for many items at once."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = {i: Item(t) for i, t in items}
        places: dict[str, list] = {}
        for i, item in self.items.items():
            for start, piece in item.pieces():
                places.setdefault(piece, []).append((i, start + len(piece)))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Items in a normalised text, with the edits of the best match."""
        found: dict[int, int] = {}
        seen = set()
        for end, places in self.pieces.iter(text):
            for i, offset in places:
                item = self.items[i]
                width = item.budget + 1
                near = (end + 1 - offset) // width
                if (i, near) in seen or found.get(i) == 0:
                    continue
                seen.add((i, near))
                first = near * width - item.budget
                edits = item.distance(text[max(0, first) : first + item.size + width + 2 * item.budget])
                if edits <= item.budget:
                    found[i] = min(edits, found.get(i, edits))
        return found


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item found in it: ``id_col``, ``item_col`` and edits.

    The items are sent to all tasks in blocks of bounded size.
    """
    kinds = dict(docs.dtypes)[id_col], dict(benchmark.dtypes)[item_col]
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, edits int"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    # No rows, and made without Python, which would keep workers of another kind alive on every executor.
    found = docs.limit(0).select(F.col(id_col), F.lit(None).cast(kinds[1]).alias(item_col), F.lit(0).alias("edits"))
    for part in _blocks(benchmark, item_col, item_text_col):
        found = found.union(texts.mapInPandas(_search(part, id_col, item_col), schema))
    return found


def _blocks(benchmark: DataFrame, item_col: str, item_text_col: str) -> Iterator[list[tuple]]:
    """Ids and normalised texts of the items that are long enough, a bounded number of characters at once."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        part = [(i, t) for i, t in ((r.item, normal(r.text)) for r in part.collect()) if len(t) >= LEAST]
        if part:
            yield part


def too_short(benchmark: DataFrame, item_text_col: str = "text") -> DataFrame:
    """The items that :func:`leaks` cannot judge, null ones included."""
    text = F.trim(F.regexp_replace(F.coalesce(F.col(item_text_col), F.lit("")), r"\s+", " "))
    return benchmark.where(F.length(text) < LEAST)


def _search(items: list, id_col: str, item_col: str):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(items)
        for rows in batches:
            out = [(d, i, e) for d, t in zip(rows["id"], rows["text"], strict=True) for i, e in finder.find(normal(t)).items()]
            yield pd.DataFrame(out, columns=[id_col, item_col, "edits"])

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Each row is judged by its own text, so ids may be null or repeated.  Null texts stay.
    """
    for part in _blocks(benchmark, item_col, item_text_col):
        docs = docs.filter(~_holds(part)(F.col(text_col)))
    return docs


def _holds(items: list[tuple]):
    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(items)
        for texts in batches:
            yield pd.Series([bool(t) and bool(finder.find(normal(t))) for t in texts], dtype=bool)

    return holds


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))
