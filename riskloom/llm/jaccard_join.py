"""Link documents whose word-shingle sets are similar, with adaptive multi-match prefixes.

All shingles are put in one order, rare ones first.  If two sets are similar enough, the first shingles of
both (their prefixes) must share one, and prefixes longer by l - 1 must share l.  Each document picks the l
that makes its estimated cost least: a longer prefix costs rows, but leaves fewer candidates to verify.  A
pair must share the smaller of its two numbers.  Every candidate pair is verified on the whole sets.

Copies and near copies come in large groups, so no group is expanded into all its pairs:

* documents with equal sets are one class with one representative;
* each document is first compared with the most typical document among those that it shares prefix shingles
  with, which joins most of a group;
* only pairs that these links have not joined yet are then listed, counted, compared by bitmap and verified.

The frequencies come from a table of counters of fixed size that all documents are added to.  It only
decides the order; results are exact.

Documents without words have no shingles and link to nothing.  Rows that repeat an id are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import broadcast_within, mix, shingle_hashes, staged, table, utf8
from riskloom.llm.components import connect

#: Words in a shingle, and shared percentage of two sets' union from which they link.
WORDS, PERCENT = 5, 75

#: Counters of shingle frequency.
COUNTERS = 1 << 16

#: Fewest bits in the bitmap of a set; larger sets have up to three bits for each shingle.
LEAST_BITS = 512

#: Most prefix shingles that a document may ask to be shared, and the cost of a candidate in prefix rows.
MOST_SHARED, CANDIDATE_COST = 8, 2.0


def _least(percent: int, n: int) -> int:
    """Shingles that a set of ``n`` shares at least with any similar set."""
    return -(-percent * n // 100)


def _bitmap(s: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit of a map whose size is a power of two."""
    size = max(LEAST_BITS, 1 << (3 * len(s) // 2).bit_length())
    odd = np.bincount((s >> np.uint64(20) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_similar(x: Column, y: Column, percent: int) -> Column:
    """Whether the bitmaps of two sets (structs of n and bits) allow them to be similar.

    Bits that differ are at most the shingles that the sets don't share, and a similar pair has few of those.
    Of two sizes, the larger map is folded once; maps that differ by more are not compared.
    """

    def halved(a: Column) -> Column:
        half = (F.size(a) / 2).cast("int")
        return F.zip_with(F.slice(a, F.lit(1), half), F.slice(a, half + 1, half), lambda p, q: p.bitwiseXOR(q))

    def fitted(a: Column, b: Column) -> Column:
        return F.when(F.size(a) > F.size(b), halved(a)).otherwise(a)

    pairs = F.zip_with(fitted(x["bits"], y["bits"]), fitted(y["bits"], x["bits"]), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differ = F.aggregate(pairs, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))
    return (100 + percent) * differ <= (100 - percent) * (x["n"] + y["n"])


def _survey(words: int):
    """Each document's set size, two digests and a bitmap of its set; then the task's shingle counts."""

    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for rows in batches:
            out, bits = np.zeros((len(rows), 3), np.int64), []
            for i, text in enumerate(rows["text"]):
                s = shingle_hashes(text, words)
                np.add.at(counts, s & np.uint64(COUNTERS - 1), 1)
                out[i] = len(s), s.sum(dtype=np.uint64).view(np.int64), mix(~s).sum(dtype=np.uint64).view(np.int64)
                bits.append(_bitmap(s))
            yield pd.DataFrame(
                {"id": rows["id"], "n": out[:, 0], "a": out[:, 1], "b": out[:, 2], "bits": bits, "counter": -1})
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"id": None, "n": counts[used], "a": 0, "b": 0, "bits": None, "counter": used})

    return survey


def _prefixes(percent: int, words: int, counts: np.ndarray):
    """Prefix of each document, the number of matches that it asks for, and its share of common shingles."""
    usual = counts.mean()
    often = usual + 4 * usual**0.5

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for i, text in zip(rows["id"], rows["text"], strict=True):
                s = shingle_hashes(text, words)
                n, seen = len(s), counts[s & np.uint64(COUNTERS - 1)]
                if not n:
                    continue
                shared = np.arange(1, min(MOST_SHARED, _least(percent, n)) + 1)
                lengths = n - _least(percent, n) + shared
                order = np.lexsort((s, seen))[: lengths[-1]]
                others = np.cumsum(np.maximum(seen[order] - usual, 0))[lengths - 1]
                best = int(np.argmin(lengths + CANDIDATE_COST * others / shared))
                inner = n - -(-2 * percent * n // (100 + percent)) + best + 1
                out.append((i, n, best + 1, inner, float((seen > often).mean()), s[order[: lengths[best]]].view(np.int64)))
            yield pd.DataFrame(out, columns=["id", "n", "shared", "inner", "typical", "prefix"])

    return prefixes


def verified(docs: DataFrame, pairs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The ``pairs`` (a, b) of ids whose whole shingle sets are similar.  ``docs`` has id and text."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, words).view(np.int64) for t in texts], dtype=object)

    def sets(side: str) -> DataFrame:
        wanted = pairs.select(F.col(side).alias("id")).distinct()
        return docs.join(broadcast_within(wanted, 16), "id", "left_semi").select(
            F.col("id").alias(side), shingles("text").alias(f"set_{side}"))

    both = pairs.join(sets("b"), "b").join(sets("a"), "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter((100 + percent) * common >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that their bitmaps allow to be similar."""
    x, y = (sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")
    both = pairs.join(x, "a").join(y, "b")
    return both.filter(_may_be_similar(F.col("set_a"), F.col("set_b"), percent)).select("a", "b")


def _first_partners(shared: DataFrame) -> DataFrame:
    """For each document, the typical document that it shares most prefix shingles with."""
    counted = shared.filter(F.col("id") != F.col("pivot")).groupBy("id", "pivot").agg(F.count("*").alias("n"))
    return counted.groupBy("id").agg(F.max(F.struct("n", "pivot")).alias("best")).select(
        F.col("best.pivot").alias("a"), F.col("id").alias("b"))


def _open_pairs(shared: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that are not in one component yet.

    In a shingle's bucket, most documents belong to the component of its typical document.  Each pair across
    components has a member outside of it, so only those are matched with the rest of the bucket.
    """
    by_token = Window.partitionBy("token")
    own = F.coalesce("component", "id")
    rows = (
        shared.join(joined, "id", "left").withColumn("component", own)
        .withColumn("home", F.max(F.when(F.col("id") == F.col("pivot"), F.col("component"))).over(by_token))
        .withColumn("mixed", F.min("component").over(by_token) != F.max("component").over(by_token))
        .filter("mixed").withColumn("guest", F.col("component") != F.col("home"))
        .select("token", "id", "n", "pos", "shared", "inner", "component", "guest")
    )
    # Rows are many, so only small sets carry their bitmap here; pairs of larger ones are compared afterwards.
    short = F.when(F.size("set.bits") <= LEAST_BITS // 64, F.col("set.bits")).alias("bits")
    rows = staged(rows, "jaccard_open").join(sets.select("id", F.struct("set.n", short).alias("set")), "id")
    x, y = rows.filter("guest").alias("x"), rows.alias("y")
    small_first = F.struct("x.n", "x.id") < F.struct("y.n", "y.id")
    pick = lambda c: F.when(small_first, F.col(f"x.{c}")).otherwise(F.col(f"y.{c}"))
    # Shingles stand in one order, so a pair shares at most those from here on, and those that it was asked for before.
    most = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos")) + F.least("x.shared", "y.shared") - 1
    pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
                   & (~F.col("y.guest") | (F.col("x.id") < F.col("y.id"))) & pick("inner")
                   & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
                   & ((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n")))
                   & F.coalesce(_may_be_similar(F.col("x.set"), F.col("y.set"), percent), F.lit(True)))
    return (
        pairs.groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .agg(F.count("*").alias("found"), F.min(F.least("x.shared", "y.shared")).alias("asked"))
        .filter("found >= asked").select("a", "b")
    )


def link(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
         words: int = WORDS) -> DataFrame:
    """One row per document: ``id_col``, n_shingles and component_id, the smallest id that links lead to."""
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    survey = staged(texts.mapInPandas(_survey(words), f"id {kind}, n long, a long, b long, bits array<long>, counter int"),
                    "jaccard_survey")
    counts = np.zeros(COUNTERS, np.int64)
    for r in survey.filter("counter >= 0").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        counts[r.counter] = r.n
    sizes = survey.filter("counter < 0")

    groups = sizes.filter("n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    groups = broadcast_within(staged(groups.filter("copies > 1"), "jaccard_groups"), 64)
    copies = sizes.join(groups, ["n", "a", "b"]).filter("id != first")
    copies = staged(copies.select(F.col("first").alias("a"), F.col("id").alias("b")), "jaccard_copies")

    single = texts.join(broadcast_within(copies.select(F.col("b").alias("id")), 16), "id", "left_anti")
    found = single.mapInPandas(
        _prefixes(percent, words, counts),
        f"id {kind}, n int, shared int, inner int, typical double, prefix array<long>")
    by_token = Window.partitionBy("token")
    shared = (
        found.select("id", "n", "shared", "inner", "typical", F.posexplode("prefix").alias("pos", "token"))
        .withColumn("inner", F.col("pos") < F.col("inner"))
        .withColumn("pivot", F.max(F.struct("typical", "id")).over(by_token)["id"])
        .withColumn("useful", (F.count("*").over(by_token) > 1) & F.max("inner").over(by_token))
        .filter("useful").select("token", "id", "n", "pos", "shared", "inner", "pivot")
    )
    shared = staged(shared, "jaccard_shared")

    sets = sizes.select("id", F.struct("n", "bits").alias("set"))
    partners = staged(_likely(_first_partners(shared), sets, percent), "jaccard_partners")
    joined = connect(verified(texts, partners, percent, words))
    pairs = staged(_likely(_open_pairs(shared, joined, sets, percent), sets, percent), "jaccard_pairs")
    rest = verified(texts, pairs, percent, words)
    near = joined.select(F.col("component").alias("a"), F.col("id").alias("b"))
    components = connect(rest.union(near).union(copies))
    return sizes.join(components, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near copies: the document with the smallest id of each component stays."""
    linked = staged(link(docs, id_col, text_col).filter(F.col("component_id") != F.col(id_col)), "jaccard_dropped")
    return docs.join(broadcast_within(linked.select(id_col), 16), id_col, "left_anti").select(docs.columns)


def document_links(spark: SparkSession, base: str) -> DataFrame:
    """Shingle count and component of every document."""
    return link(table(spark, base, "documents"))
