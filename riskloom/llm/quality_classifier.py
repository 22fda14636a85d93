"""Document quality by attention over passages (multiple-instance learning with gated attention).

A document is a bag of passages and only the bag has a label.  Each passage is encoded from the frequencies
of its pairs of character classes and from how much it repeats itself.  A gate learns how much each passage matters; the document's score comes
from the weighted mean of its passage codes, so a few bad passages in a long text can decide.

The model is fitted on a bounded sample of labelled documents and scores every whole text.  Null and empty
texts count as one empty passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import fold, smallest, table, utf8

#: Bytes in a passage.
PASSAGE = 768

#: Labelled documents that a model is fitted on at most, and passages that they may have together.
SAMPLE, SAMPLE_PASSAGES = 5000, 120_000

#: Score from which a document is predicted to be good.
THRESHOLD = 0.3

_CLASSES, _GRAM_BINS = 26, 1024

#: Pairs of character classes, and the share of repeated four-byte strings.
FEATURES = _CLASSES * _CLASSES + 1


def _byte_classes() -> np.ndarray:
    """Letters, digits and other letters by kind; each frequent sign by itself."""
    kind = np.full(256, 25)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 1, 2, 3
    kind[[9, 11, 12, 13, 32]] = 4
    for i, signs in enumerate((b"\n", b".", b",", b";:", b"!", b"?", b"'\"", b"()[]{}", b"-_", b"|", b"#", b"$", b"%",
                               b"&", b"*", b"+=", b"/\\", b"<>", b"@", b"~^`")):
        kind[list(signs)] = 5 + i
    kind[list(b"aeiou")] = 25
    return kind.astype(np.int64)


_CLASS_OF = _byte_classes()


def passages(text: bytes) -> np.ndarray:
    """One row per passage: square roots of the shares of its class pairs, then its repetition."""
    width, rows = _CLASSES * _CLASSES, []
    for i in range(0, max(1, len(text)), PASSAGE * 256):
        part = text[i : i + PASSAGE * 256 + 1]
        a = np.frombuffer(part, np.uint8)
        kinds = _CLASS_OF[a]
        pairs = kinds[:-1] * _CLASSES + kinds[1:]
        at = np.arange(len(pairs)) // PASSAGE
        n = int(at[-1]) + 1 if len(at) else 1
        counts = np.bincount(at * width + pairs, minlength=n * width).reshape(n, width)
        shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        rows.append(np.column_stack([shares, _repetition(a, n)]).astype(np.float32))
    return np.concatenate(rows)


def _repetition(a: np.ndarray, n: int) -> np.ndarray:
    """For each passage, three times the share of its four-byte strings that occur in it before."""
    if len(a) < 4:
        return np.zeros(n)
    v = a.astype(np.uint32)
    grams = (v[:-3] << 24 | v[1:-2] << 16 | v[2:-1] << 8 | v[3:]) * np.uint32(2654435761) >> np.uint32(22)
    at = np.arange(len(grams)) // PASSAGE
    counts = np.bincount(at * _GRAM_BINS + grams, minlength=n * _GRAM_BINS).reshape(n, _GRAM_BINS)
    return 3 * (1 - (counts > 0).sum(axis=1) / np.maximum(counts.sum(axis=1), 1))


class AttentionModel:
    """Gated attention over passage codes.

    code = tanh(x E);  weight = softmax((tanh(code V) * sigmoid(code U)) w);  score = sigmoid(sum(weight code) c + b)
    """

    def __init__(self, features: int, code: int = 32, gate: int = 16, seed: int = 7) -> None:
        draw = np.random.default_rng(seed).normal
        self.p = {
            "E": draw(0, features**-0.25, (features, code)), "V": draw(0, code**-0.5, (code, gate)),
            "U": draw(0, code**-0.5, (code, gate)), "w": draw(0, gate**-0.5, gate), "c": draw(0, code**-0.5, code),
            "b": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        p = self.p
        code = np.tanh(x @ p["E"])
        t, s = np.tanh(code @ p["V"]), 1 / (1 + np.exp(-code @ p["U"]))
        sizes = np.diff(np.append(starts, len(x)))
        logit = (t * s) @ p["w"]
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(code * weight[:, None], starts)
        return code, t, s, sizes, weight, bag, 1 / (1 + np.exp(-(bag @ p["c"] + p["b"])))

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A score for each bag; ``starts`` holds the first row of each."""
        return self._forward(x, starts)[-1]

    def fit(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.01) -> None:
        """Minimise cross-entropy with Adam, over all bags at once."""
        p = self.p
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            code, t, s, sizes, weight, bag, score = self._forward(x, starts)
            d_out = (score - y).astype(np.float32) / len(y)
            d_bag = np.repeat(d_out[:, None] * p["c"], sizes, axis=0)
            d_weight = (code * d_bag).sum(axis=1)
            mean = np.repeat(np.add.reduceat(weight * d_weight, starts), sizes)
            d_gate = (weight * (d_weight - mean))[:, None] * p["w"]
            d_v, d_u = d_gate * s * (1 - t * t), d_gate * t * s * (1 - s)
            d_code = (d_bag * weight[:, None] + d_v @ p["V"].T + d_u @ p["U"].T) * (1 - code * code)
            grads = {
                "E": x.T @ d_code, "V": code.T @ d_v, "U": code.T @ d_u,
                "w": (t * s).T @ (weight * (d_weight - mean)), "c": bag.T @ d_out, "b": d_out.sum(keepdims=True),
            }
            for k, g in grads.items():
                g = g + 1e-5 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                p[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(
                    np.float32)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = SAMPLE) -> AttentionModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their id, with all their passages.

    Where documents are long, fewer are drawn, so that their passages fit in memory.
    Without any labelled document the model stays untrained and scores near one half.
    """
    place = F.xxhash64(id_col, F.lit(1)).alias("place")
    drawn = smallest(labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("y"), place),
                     "place", sample)
    texts = docs.select(id_col, utf8(text_col).alias("text")).join(F.broadcast(drawn), id_col)
    sizes = texts.select("place", F.length("text").alias("size")).orderBy("place").collect()
    total = np.cumsum([r.size // PASSAGE + 1 for r in sizes])
    fitting = max(1, int(np.searchsorted(total, SAMPLE_PASSAGES, "right")))

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([passages(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    bags = (texts.filter(F.col("place") <= sizes[:fitting][-1].place).select(id_col, "y", encoded("text").alias("x"))
            .orderBy(id_col).collect()) if sizes else []
    model = AttentionModel(FEATURES)
    if bags:
        parts = [np.frombuffer(r.x, np.float16).reshape(-1, FEATURES) for r in bags]
        starts = np.cumsum([0, *map(len, parts[:-1])])
        model.fit(np.concatenate(parts).astype(np.float32), starts, np.array([r.y for r in bags]))
    return model


def score(docs: DataFrame, model: AttentionModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the score, 0 to 1, of every whole text."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        start = np.zeros(1, np.int64)
        for texts in batches:
            yield pd.Series([float(model.score(passages(t), start)[0]) for t in texts])

    return docs.withColumn(score_col, scored(utf8(text_col)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = fit(docs, table(spark, base, "labels").filter(~held_out))
    scored = score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
