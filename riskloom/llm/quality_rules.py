"""Rule-based quality verdicts: length, repetition, and distance from how a language usually looks.

Every text gets two histograms, of character classes and of common words: the most frequent ones of each language in
the corpus.  References for each language are made the same way from the whole corpus.  A text fails if, even for the nearest language, the
Jensen-Shannon distance of its character classes, or of its common words, is too large.  Short texts have
unsteady histograms, so each comparison waits for a minimum length.

Words are runs without ASCII white space.  Null and empty texts have no words and fail.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import table, utf8, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: Most frequent words taken from each language; the histogram's last bin holds all other words.
COMMON = 20

#: Largest distances from the nearest reference, and words needed before each is judged.
MAX_CLASS_DISTANCE, MIN_CLASS_WORDS = 0.30, 10
MAX_WORD_DISTANCE, MIN_WORD_WORDS = 0.26, 150

_CLASSES = ("lower", "upper", "digit", "space", "point", "symbol", "other")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _class_matrix() -> np.ndarray:
    """Which class each byte belongs to; bytes of non-ASCII letters are ``other``."""
    kind = np.full(256, _CLASSES.index("symbol"))
    kind[97:123], kind[65:91], kind[48:58] = 0, 1, 2
    kind[[9, 10, 11, 12, 13, 32]] = 3
    kind[list(b".,;:!?'\"()-")] = 4
    kind[128:] = 6
    return np.eye(len(_CLASSES))[kind]


_CLASS_OF_BYTE = _class_matrix()


def _lower_words(text: bytes) -> list[bytes]:
    return text.translate(_LOWER).split()


def histograms(text: bytes, common: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by character class and by common word."""
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE
    low = _lower_words(text)
    bins = np.fromiter(map(common.get, low, repeat(len(common))), np.int64, len(low))
    return classes, np.bincount(bins, minlength=len(common) + 1).astype(float)


def divergence(p: np.ndarray, references: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram from the nearest row of ``references``."""
    p = p / max(p.sum(), 1e-12)
    q = references / np.maximum(references.sum(axis=1, keepdims=True), 1e-12)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0).min()))


def repeated_words(text: bytes) -> int:
    """Words inside a five-word window that occurs at least twice in the text."""
    w = word_hashes(text, fold=False)
    n = len(w) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + w[i : n + i]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    often = np.zeros(n, bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    edge = np.zeros(len(w) + 1, np.int64)
    edge[:n] += often
    edge[WINDOW : WINDOW + n] -= often
    return int(np.count_nonzero(np.cumsum(edge)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


@dataclass
class References:
    """The common words with their bins, and for each language a row of counts by class and one by common word."""

    common: dict[bytes, int]
    classes: np.ndarray
    words: np.ndarray


def common_words(known: DataFrame) -> dict[bytes, int]:
    """The ``COMMON`` most frequent words of each language in ``known`` (text, lang), numbered.

    Words are counted in each task and then by Spark; parts of a language are ranked before the language as a whole.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                counts = Counter(chain.from_iterable(map(_lower_words, texts)))
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})

    words = known.mapInPandas(counted, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    for part in (F.pmod(F.hash("word"), F.lit(64)), F.lit(0)):
        rank = F.row_number().over(Window.partitionBy("lang", part).orderBy(F.desc("n"), "word"))
        words = words.withColumn("rank", rank).where(F.col("rank") <= COMMON)
    return {w: i for i, w in enumerate(sorted({bytes(r.word) for r in words.select("word").collect()}))}


def references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """What each language looks like, over all rows with a text and a language."""
    known = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        utf8(text_col).alias("text"), F.col(lang_col).alias("lang"))
    common = common_words(known)
    size = len(_CLASSES) + len(common) + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size))
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                total[lang] += np.concatenate(histograms(text, common))
        if total:
            yield pd.DataFrame({"lang": list(total), "counts": [v.tolist() for v in total.values()]})

    parts = known.mapInPandas(sums, "lang string, counts array<double>")
    sums_by_bin = parts.select("lang", F.posexplode("counts")).groupBy("lang", "pos").agg(F.sum("col").alias("n"))
    rows = sums_by_bin.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "n"))).alias("bins")).collect()
    counts = np.array([[b.n for b in r.bins] for r in rows]).reshape(-1, size)
    return References(common, counts[:, : len(_CLASSES)], counts[:, len(_CLASSES) :])


def measure(docs: DataFrame, known: References, text_col: str = "text") -> DataFrame:
    """Add the counts, the distances (null where the text is too short to judge) and the verdicts.

    Columns of these names are replaced.
    """
    names = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

    @F.pandas_udf(f"{names}, class_distance double, word_distance double")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_measures(t, known) for t in texts], columns=range(7))

    kept = F.struct(*(c for c in docs.columns if c not in {*(n.split()[0] for n in names.split(", ")), "class_distance", "word_distance"}))
    m = docs.select(kept.alias("kept"), measured(utf8(text_col)).alias("measured")).select("kept.*", "measured.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (
        F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    return m.withColumns({"base_failed": failed, "kept": ~failed & ~far})


def _measures(text: bytes, known: References) -> tuple:
    by_class, by_word = histograms(text, known.common)
    n_words, judged = int(by_word.sum()), len(known.classes) > 0
    return (
        n_words,
        _code_points(text) - int(by_class[_CLASSES.index("space")]),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines(text),
        repeated_words(text),
        divergence(by_class, known.classes) if judged and n_words >= MIN_CLASS_WORDS else None,
        divergence(by_word, known.words) if judged and n_words >= MIN_WORD_WORDS else None,
    )


def _code_points(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode())


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdicts of every document."""
    docs = table(spark, base, "documents")
    return measure(docs.select("doc_id", "text"), references(docs)).drop("text")
