"""Remove passages that an earlier document holds already, by compacting a de Bruijn graph of word strings.

Each string of ``SPAN`` words is an edge of the graph, and a document is a walk over its edges.  An edge is
removed from a document, with all the words that it covers, if a document with a smaller id has it too.

A corpus has too many edges to give each a row.  So walks are cut into pieces where the rarest-looking string of
``GRAM`` words (the one with the smallest hash) in an edge changes.  That depends on the edge alone, so equal
passages are cut alike, and edges that are equal lie in pieces with the same mark.

* Pieces that several documents hold are repeated as a whole.  Where one always follows another, and that one
  always comes before it, no walk branches between them; joins that double their reach each time compact such
  pieces into one path, however long.  A path has its source where the smallest id holds it.
* Where pieces with the same mark differ, the graph branches.  Only there, edges get rows of their own, from one
  document for each different piece.
* What was found are coordinates: a span of one document and its source in another.  Before a span is removed, its
  words are compared with those at the source by a second, independent digest.

Null and empty texts, and those of fewer than ``SPAN`` words, lose nothing, nor do documents without an id.  Ids
should be unique: of rows that repeat one, only words that stand at the place found are removed. Of exact copies, the
one with the smallest id keeps its words.  Very long texts are taken whole and need some 100 bytes of memory a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import broadcast_within, mix, staged, table, utf8, word_hashes

#: Words in a repeated string, and in the strings that mark where to cut.
SPAN, GRAM = 50, 16

#: Lower bits of a mark's hash, which make room for its position.
_AT = np.uint64((1 << 20) - 1)

_LEFT = np.uint64(0xD1342543DE82EF95)


def _strings(hashes: np.ndarray, size: int, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` words, from those of all strings of ``size`` words."""
    while size < length:
        step = min(size, length - size)
        hashes = mix(hashes[:-step] * _LEFT + hashes[step:])
        size += step
    return hashes


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        keys = np.minimum(keys[:-step], keys[step:])
        size += step
    return keys


def pieces(text: bytes) -> np.ndarray:
    """Cut a text's edges into pieces: first and last edge, mark, hash, and the hashes before and after (0: none)."""
    words = word_hashes(text, fold=False)
    if len(words) < SPAN:
        return np.zeros((0, 6), np.int64)
    grams = _strings(words, 1, GRAM)
    edges = _strings(grams, GRAM, SPAN)
    mark = _least(grams & ~_AT | np.arange(len(grams), dtype=np.uint64) & _AT, SPAN - GRAM + 1)
    cut = np.flatnonzero(np.diff(mark)) + 1
    first, last = np.append(0, cut), np.append(cut, len(edges)) - 1
    # A piece's first and last edge cover all of its words.
    piece = mix(edges[first] * _LEFT + edges[last] + mix((last - first).astype(np.uint64)))
    around = np.concatenate([[0], piece, [0]]).astype(np.uint64)
    hashes = np.column_stack([mark[first] >> np.uint64(20), piece, around[:-2], around[2:]]).view(np.int64)
    return np.column_stack([first, last, hashes])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [pieces(t) for t in rows["text"]]
        out = pd.DataFrame(np.concatenate(found), columns=["first", "last", "mark", "piece", "before", "after"])
        out.insert(0, "id", rows["id"].repeat([len(f) for f in found]).reset_index(drop=True))
        yield out


def _single_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash and place of each edge between the places listed in the columns first and last."""
    for rows in batches:
        out = [pd.DataFrame({"id": rows["id"][:0], "at": np.zeros(0, int), "edge": np.zeros(0, int)})]
        for i, text, first, last in zip(rows["id"], rows["text"], rows["first"], rows["last"], strict=True):
            edges = _strings(word_hashes(text, fold=False), 1, SPAN).view(np.int64)
            size = last - first + 1
            at = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
            at = at[at < len(edges)]
            out.append(pd.DataFrame({"id": i, "at": at, "edge": edges[at]}))
        yield pd.concat(out)


def _paths(repeated: DataFrame) -> DataFrame:
    """Compact pieces that always follow each other: the first piece of each path, with the path's source and edges."""
    follows = repeated.where("least_after = most_after and most_after != 0").select("piece", F.col("least_after").alias("next"))
    leads = repeated.where("least_before = most_before and most_before != 0").select(F.col("piece").alias("next"), F.col("least_before").alias("piece"))
    links = staged(follows.join(leads, ["piece", "next"]), "passage_links")
    inner = links.select(F.col("next").alias("piece"))
    reach = staged(repeated.select("piece", "edges").join(links, "piece", "left"), "passage_reach")
    while reach.where("next is not null").take(1):
        beyond = reach.select(F.col("piece").alias("next"), F.col("edges").alias("more"), F.col("next").alias("far"))
        reach = staged(reach.join(beyond, "next", "left").select(
            "piece", (F.col("edges") + F.coalesce("more", F.lit(0))).alias("edges"), F.col("far").alias("next")), "passage_reach")
    return repeated.select("piece", "source").join(reach.join(inner, "piece", "left_anti").select("piece", "edges"), "piece")


def _branches(texts: DataFrame, found: DataFrame, kinds: DataFrame) -> DataFrame:
    """Repeated spans where pieces with the same mark differ, from single edges."""
    mixed = kinds.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    owned = kinds.join(mixed, "mark").select("piece", F.col("source.id").alias("id"))
    open_pieces = found.join(owned, ["piece", "id"], "left_semi").groupBy("id").agg(
        F.collect_list(F.struct("first", "last")).alias("open")).select("id", "open.first", "open.last")
    kind = dict(texts.dtypes)["id"]
    edges = staged(texts.join(open_pieces, "id").mapInPandas(_single_edges, f"id {kind}, at long, edge long"), "passage_edges")
    sources = edges.groupBy("edge").agg(F.min(F.struct("id", "at")).alias("source"), F.max("id").alias("most"))
    sources = staged(sources.where("source.id < most").select("edge", "source"), "passage_sources")
    repeated = edges.join(broadcast_within(sources, 32), "edge").where("source.id < id")
    # Neighbouring edges whose sources are neighbours too are one span.
    repeated = repeated.withColumn("shift", F.col("at") - F.col("source.at"))
    same = ["id", "source.id", "shift"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("at"))
    return repeated.withColumn("span", F.col("at") - place).groupBy("id", F.col("source.id").alias("source_id"), "shift", "span").agg(
        F.min("at").alias("at"), F.count("*").alias("edges")).select(
        "id", "at", "edges", F.struct(F.col("source_id").alias("id"), (F.col("at") - F.col("shift")).alias("at")).alias("source"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans that an earlier document holds too: id, at, edges (strings of ``SPAN`` words), and their source (id, at)."""
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).where("id is not null")
    kind = dict(texts.dtypes)["id"]
    cut = staged(texts.mapInPandas(
        _cut, f"id {kind}, first long, last long, mark long, piece long, before long, after long"), "passage_pieces")
    several = cut.groupBy("mark").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("mark")
    found = staged(cut.join(broadcast_within(staged(several, "passage_marks"), 16), "mark"), "passage_shared")
    kinds = staged(found.groupBy("mark", "piece").agg(
        F.min(F.struct("id", F.col("first").alias("at"))).alias("source"), F.max("id").alias("most"),
        F.max(F.col("last") - F.col("first") + 1).alias("edges"),
        F.min("before").alias("least_before"), F.max("before").alias("most_before"),
        F.min("after").alias("least_after"), F.max("after").alias("most_after")), "passage_kinds")
    paths = staged(_paths(kinds.where("source.id < most")), "passage_paths")
    whole = found.select("id", F.col("first").alias("at"), "piece").join(broadcast_within(paths, 48), "piece")
    return whole.where("source.id < id").select("id", "at", "edges", "source").union(_branches(texts, found, kinds))


def _digest(words: list[bytes], at: int, edges: int) -> int:
    """Digest of the words that ``edges`` neighbouring strings cover."""
    passage = b" ".join(words[at : at + edges + SPAN - 1])
    return int.from_bytes(blake2b(passage, digest_size=8).digest(), "little", signed=True)


def _with_digests(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the digest of the words at each span's source."""
    places = spans.select(F.col("source.id").alias("id"), F.col("source.at").alias("at"), "edges").distinct()

    @F.pandas_udf("array<struct<at:long,edges:long,digest:long>>")
    def digests(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        def each(text: bytes, places: list) -> list:
            words = text.split()
            return [{**p, "digest": _digest(words, p["at"], p["edges"])} for p in places]

        return pd.Series(list(map(each, texts, wanted)), dtype=object)

    by_id = places.groupBy("id").agg(F.collect_list(F.struct("at", "edges")).alias("wanted"))
    known = texts.join(by_id, "id").select(F.col("id").alias("source_id"), F.inline(digests("text", "wanted")))
    known = staged(known.withColumnRenamed("at", "source_at"), "passage_digests")
    return spans.select("id", "at", "edges", F.col("source.id").alias("source_id"), F.col("source.at").alias("source_at")).join(
        known, ["source_id", "source_at", "edges"]).select("id", "at", "edges", "digest")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_words, n_removed and kept (the remaining words, joined by spaces) of every document."""
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    spans = staged(repeated_spans(docs, id_col, text_col), "passage_spans")
    by_id = _with_digests(spans, texts).groupBy("id").agg(F.collect_list(F.struct("at", "edges", "digest")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept binary")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans, strict=True):
            words = kept = text.split()
            if found is not None:
                keep = np.ones(len(words), bool)
                for s in found:
                    if _digest(words, s["at"], s["edges"]) == s["digest"]:
                        keep[s["at"] : s["at"] + s["edges"] + SPAN - 1] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    both = texts.join(staged(by_id, "passage_cuts"), "id", "left")
    return both.select(F.col("id").alias(id_col), rest("text", "spans").alias("rest")).select(id_col, "rest.*")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Removed words of every document, and a digest of what remains."""
    cut = without_repeats(table(spark, base, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
