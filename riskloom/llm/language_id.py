"""Language identification with hyperdimensional profiles.

Each letter of any script has a random vector of +1 and -1, made from its code point.  A trigram's vector binds (multiplies) its letters' vectors,
each permuted (rotated) by its place.  A text's profile bundles (adds) the vectors of its trigrams, a
language's prototype bundles the profiles of its texts, and a text gets the language whose prototype has
the largest cosine with its profile.

Letters are lower-cased; whatever is no letter separates words.  Texts that are null or have no letter are
``und`` with score 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import fold, mix, table

UNKNOWN = "und"

#: Length of the vectors.
DIMENSIONS = 768

#: Best cosine that a long text in one of the known languages reaches at least.  Short texts bundle few trigrams, so they
#: need less: half of it at ``HALF_CHARS`` characters.
MIN_SCORE, HALF_CHARS = 0.15, 100

#: Characters read at once, and trigram vectors bundled at once.
_PIECE, _BLOCK = 1 << 18, 1024

#: Bits that hold a code point in a trigram's number.
_BITS = 21


class Space:
    """Letters and their vectors; every task makes the same ones, and frees them when it ends."""

    def __init__(self) -> None:
        points = range(0x40000)
        letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
        low = np.fromiter((ord(chr(p).lower()[0]) for p in points), np.int64, len(points))
        self.letter = np.where(letters, low, 0)  # 0 separates words
        #: Row of each letter met so far in the vectors for the first, second and third place of a trigram.
        self.row = np.full(len(points), -1, np.int32)
        self.places = [np.zeros((0, DIMENSIONS), np.int8)] * 3

    def _meet(self, letters: np.ndarray) -> None:
        """Make the vectors of new letters."""
        new = np.unique(letters[self.row[letters] < 0])
        if len(new):
            self.row[new] = len(self.places[0]) + np.arange(len(new))
            seeds = new.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
            signs = np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8), axis=1).astype(np.int8) * 2 - 1
            self.places = [np.concatenate([old, np.roll(signs, 2 - i, axis=1)]) for i, old in enumerate(self.places)]

    def weights(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's trigrams and how often each is bundled, damped by a square root; empty without letters."""
        found = []
        for i in range(0, len(text), _PIECE):
            piece = " " * (i == 0) + text[max(0, i - 2) : i + _PIECE] + " " * (i + _PIECE >= len(text))
            points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")
            s = self.letter[np.minimum(points, len(self.letter) - 1)]
            s = s[np.append(True, (s[1:] > 0) | (s[:-1] > 0))]  # one separator between words
            if len(s) > 2:
                found.append(np.unique((s[:-2] << _BITS | s[1:-1]) << _BITS | s[2:], return_counts=True))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0)
        used, counts = found[0] if len(found) == 1 else _added(*map(np.concatenate, zip(*found, strict=True)))
        return used, np.sqrt(counts)

    def profile(self, text: str) -> np.ndarray | None:
        """The text's bundled vector; None without letters."""
        used, weight = self.weights(text)
        return self.bundled(used, weight) if len(used) else None

    def bundled(self, used: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Sum of the vectors of the trigrams ``used``, each times its weight."""
        weight, total = weight.astype(np.float32), np.zeros(DIMENSIONS, np.float32)
        letters = [used >> 2 * _BITS, used >> _BITS & (1 << _BITS) - 1, used & (1 << _BITS) - 1]
        self._meet(np.concatenate(letters))
        first, second, third = (self.row[x] for x in letters)
        for i in range(0, len(used), _BLOCK):
            part = slice(i, i + _BLOCK)
            bound = self.places[0][first[part]] * self.places[1][second[part]] * self.places[2][third[part]]
            total += weight[part] @ bound.astype(np.float32)
        return total


def _added(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the sum of each one's amounts."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, amounts, len(distinct))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A prototype for each language, from all rows that have a text and a language.

    Only sums leave a task: one vector for each language in it.  Every text counts alike, however long, and
    trigram weights are added up before they are bundled, which gives the same sum.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, total = Space(), defaultdict(lambda: np.zeros(DIMENSIONS))
        for rows in batches:
            found = defaultdict(list)
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                used, weight = space.weights(text)
                found[lang].append((used, weight / max(np.linalg.norm(weight), 1e-9)))
            for lang, parts in found.items():
                total[lang] += space.bundled(*_added(*map(np.concatenate, zip(*parts, strict=True))))
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    parts = known.mapInPandas(sums, "lang string, vector array<double>")
    rows = (
        parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("vector")).collect()
    )
    return {r.lang: np.array([v.value for v in r.vector]) for r in sorted(rows, key=lambda r: r.lang)}


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add lang_pred and score, the cosine with that language's prototype (0 where it is negative).

    Columns of these names are replaced.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.array([v / max(np.linalg.norm(v), 1e-9) for v in prototypes.values()]).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        space = Space()
        for texts in batches:
            which, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for i, text in enumerate(texts):
                if len(matrix) and (p := space.profile(text)) is not None:
                    cosine = matrix @ p / max(np.linalg.norm(p), 1e-9)
                    which[i] = cosine.argmax()
                    score[i] = min(1.0, max(0.0, cosine[which[i]]))
            yield pd.DataFrame({"lang": names[which], "score": score})

    # Marked as not deterministic, a filter on the prediction does not run it a second time.
    found = docs.withColumn("lang_pred", best.asNondeterministic()(F.coalesce(F.col(text_col), F.lit(""))))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})


def in_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts that have no letters or are in none of the languages that ``lang_col`` names.

    The score that is asked for grows with the length of the text.  A missing language is filled in.
    """
    found = predict(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("_text")), fit(docs, text_col, lang_col), "_text")
    size = F.length("_text")
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE * size / (size + HALF_CHARS))
    lang = F.coalesce(F.col("row")[lang_col], F.col("lang_pred"))
    return found.filter(known).select(*(lang.alias(c) if c == lang_col else F.col("row")[c].alias(c) for c in docs.columns))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    prototypes = fit(docs.filter(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes).drop("text")
