"""Remove text that occurs more than once, byte by byte, by refining buckets of equal strings.

Every string of ``LENGTH`` bytes that also starts elsewhere, in the same document or another, is removed with
all the bytes that it covers.  As in suffix sorting by bucket-pointer refinement, starts are first put into
buckets by a short string (q-gram).  Longer strings are told apart by the bucket numbers at later offsets: a
start's number for 100 bytes joins the numbers for 50 bytes of itself and of the offset 50 bytes on, and that for
200 bytes joins two of those.  Only buckets that hold different continuations are refined.

A corpus has too many starts to give each a row, so neighbours go together.  The q-gram with the smallest
hash in a window of ``LENGTH`` bytes is the window's anchor.  It depends on the window's content alone, and
neighbouring windows share it.  A run of windows with one anchor is one row.  Each round buckets the runs by
anchor, then by their whole text: runs of equal text repeat.  Where one anchor has runs of different text, one
run of each text goes on to the next round, with longer q-grams, which cut it into shorter runs.  In the last
round the q-gram is the window itself.

Buckets are numbered by 64-bit hashes and compared within their anchor's bucket, so two hashes must agree.  Equal
strings have equal numbers everywhere, so a later round works out the numbers of the few runs that are left where
their text is, instead of storing eight bytes for each byte of text.
Texts are UTF-8 bytes; null texts are empty.  Ids must be unique; a document without an id keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import CHUNK, broadcast_arrays, broadcast_within, mix, staged, table, tables, utf8

#: Length of a repeated string, and of the q-grams of each round.
LENGTH, GRAMS = 200, (50, 130, 180, 200)

#: Windows in a run at most.  Runs are handled together until they pass this size, so with the last one they fit a chunk.
_PIECE = (CHUNK - LENGTH) // 2

#: The bits of a key that hold a position in a chunk.
_AT = np.uint64((1 << 20) - 1)


class Buckets:
    """Bucket numbers of all offsets of a text, for strings of any length from the first q-gram's on."""

    def __init__(self, a: np.ndarray) -> None:
        t, q = tables(), GRAMS[0]
        total = np.zeros(len(a) + 1, np.uint64)
        np.cumsum(t.byte[a] * t.power[: len(a)], out=total[1:])
        self.known = {q: mix((total[q:] - total[:-q]) * t.inverse[: len(a) - q + 1])}

    def of(self, length: int) -> np.ndarray:
        """The numbers of all offsets: those of a shorter length, refined by their own numbers at a later offset."""
        if length not in self.known:
            shorter = _shorter(length)
            number = self.of(shorter)
            later = number[length - shorter :]
            self.known[length] = _refine(number[: len(later)], later)
        return self.known[length]

    def at(self, start: np.ndarray, length: int) -> np.ndarray:
        """The numbers of a few offsets."""
        if length == GRAMS[0]:
            return self.known[length][start]
        shorter = _shorter(length)
        return _refine(self.at(start, shorter), self.at(start + length - shorter, shorter))


def _shorter(length: int) -> int:
    """The longest doubling of the first q-gram's length below ``length``."""
    shorter = GRAMS[0]
    while 2 * shorter < length:
        shorter *= 2
    return shorter


def _refine(number: np.ndarray, later: np.ndarray) -> np.ndarray:
    return mix(number * np.uint64(3) + later)


def _anchors(buckets: Buckets, size: int, gram: int) -> np.ndarray:
    """For each window of a text of ``size`` bytes, where its q-gram of smallest hash starts (leftmost of equals)."""
    span, n, windows = LENGTH - gram + 1, size - gram + 1, size - LENGTH + 1
    keys = np.full(-(-n // span) * span, ~np.uint64(0))
    keys[:n] = buckets.of(gram) & ~_AT | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, span)
    # A window's q-grams are the end of one block and the beginning of the next.
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    right = np.minimum.accumulate(blocks, axis=1).ravel()
    return (np.minimum(left[:windows], right[span - 1 : span - 1 + windows]) & _AT).astype(np.int64)


def _before(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def runs(text: bytes, first: np.ndarray, last: np.ndarray, gram: int) -> np.ndarray:
    """Cut runs of windows, given by their first and last starts, where the anchor changes.

    Rows hold first start, last start, anchor bucket and whole-text bucket.
    """
    a, out = np.frombuffer(text, np.uint8), [np.zeros((0, 4), np.int64)]
    piece = np.cumsum(last - first + LENGTH) // _PIECE
    for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(piece)) + 1):
        f, count = first[part], last[part] - first[part] + 1
        if not len(f):
            continue
        size = count + LENGTH - 1
        moved = f - _before(size)  # from a place in the joined runs to its place in the text
        joined = Buckets(a[np.arange(size.sum()) + np.repeat(moved, size)])
        start = np.arange(count.sum()) + np.repeat(_before(size) - _before(count), count)
        anchor = _anchors(joined, int(size.sum()), gram)[start]
        edge = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(start) != 1)) + 1
        begin, end = np.append(0, edge), np.append(edge, len(start)) - 1
        p, s, e, back = anchor[begin], start[begin], start[end], np.repeat(moved, count)[begin]
        shape = ((p - s) * LENGTH + e - s).astype(np.uint64)
        # Windows with one anchor overlap, so the first and the last hold all of the run's text.
        whole = mix(joined.at(s, LENGTH) + mix(joined.at(e, LENGTH) + mix(shape)))
        out.append(np.column_stack([s + back, e + back, joined.of(gram)[p].view(np.int64), whole.view(np.int64)]))
    return np.concatenate(out)


def _buckets(gram: int):
    """Runs of every text: of all its windows, or of those listed in the columns first and last."""

    def cut(text: bytes, first: np.ndarray | None, last: np.ndarray | None) -> np.ndarray:
        if first is None:
            first = np.arange(0, len(text) - LENGTH + 1, _PIECE)
            last = np.minimum(first + _PIECE, len(text) - LENGTH + 1) - 1
        return runs(text, np.asarray(first, np.int64), np.asarray(last, np.int64), gram)

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [cut(*x) for x in zip(rows["text"], rows["first"], rows["last"], strict=True)]
            each = np.concatenate([np.zeros((0, 4), np.int64), *found])
            out = pd.DataFrame(each, columns=["first", "last", "anchor", "whole"])
            out.insert(0, "id", rows["id"].repeat([len(f) for f in found]).reset_index(drop=True))
            yield out

    return buckets


def _refined(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of one round's runs: those that repeat as a whole, and one of each text that needs another round."""
    several = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    found = staged(found.join(broadcast_within(staged(several, "text_anchors"), 16), "anchor"), "text_shared")
    texts = staged(found.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("one")), "text_buckets")
    equal = found.join(broadcast_within(texts.filter("n > 1").select("anchor", "whole"), 32), ["anchor", "whole"])
    mixed = texts.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    return equal.select("id", "first", "last"), texts.join(mixed, "anchor").select("one.*")


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and the byte spans (starts, ends) covered by repeated strings, for documents that have any."""
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).filter(
        F.col("id").isNotNull() & (F.length("text") >= LENGTH))
    kind = dict(texts.dtypes)["id"]
    schema = f"id {kind}, first int, last int, anchor long, whole long"
    none = F.lit(None).cast("array<int>")
    listed, spans = texts.select("id", "text", none.alias("first"), none.alias("last")), []
    for gram in GRAMS:
        equal, open_runs = _refined(staged(listed.mapInPandas(_buckets(gram), schema), "text_runs"))
        spans.append(equal)
        by_id = staged(open_runs.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("r"))
                       .select("id", F.col("r.first"), F.col("r.last")), "text_open")
        listed = texts.join(broadcast_arrays(by_id, "first", 8), "id").select("id", "text", "first", "last")

    @F.pandas_udf("starts array<int>, ends array<int>")
    def merged(spans: pd.Series) -> pd.DataFrame:
        def merge(s: list) -> tuple:
            pairs = np.array([(x["first"], x["last"] + LENGTH) for x in s])
            return _merged(pairs[:, 0], pairs[:, 1])

        return pd.DataFrame([merge(s) for s in spans], columns=range(2))

    by_id = reduce(DataFrame.union, spans).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return by_id.select("id", merged("spans").alias("m")).select(F.col("id").alias(id_col), "m.starts", "m.ends")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document."""
    spans = broadcast_arrays(staged(repeated_spans(docs, id_col, text_col), "text_spans"), "starts", 8)

    @F.pandas_udf("binary")
    def rest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        def cut(text: bytes, a: np.ndarray | None, b: np.ndarray | None) -> bytes:
            if a is None:
                return text
            return b"".join(text[i:j] for i, j in zip([0, *b], [*a, len(text)], strict=True))

        return pd.Series([cut(*x) for x in zip(texts, starts, ends, strict=True)], dtype=object)

    both = docs.select(id_col, utf8(text_col).alias("_text")).join(spans, id_col, "left")
    return both.withColumn("kept", rest("_text", "starts", "ends")).select(
        id_col, F.length("_text").cast("long").alias("n_bytes"),
        (F.length("_text") - F.length("kept")).cast("long").alias("n_removed"),
        F.when(F.col("starts").isNull(), 0).otherwise(F.size("starts")).cast("long").alias("n_spans"), "kept")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Removed bytes and spans of every document, and a digest of what remains."""
    cut = without_repeats(table(spark, base, "documents").select("doc_id", "text"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
