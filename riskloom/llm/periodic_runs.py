"""Find stretches of a text that repeat with a period, and collapse each to its first occurrence.

A run is a stretch of words that repeats the ``period`` words before it at least once and that no neighbouring
word extends; the period is the smallest one.  Runs are found by catching squares (a string followed by itself) as
words are appended.  Whenever a block of 1, 2, 4, 8, ... words is complete, at a multiple of its length, it becomes
a catcher for periods of two to four times its length: the later half of any such square holds a whole block, which
stands one period earlier as well.  From there the comparison advances word by word in both directions until words
differ, and all squares of one stretch merge into one run.

Blocks of one length advance together, for many texts at once, with a mark of its own behind each text so that no
run crosses it.  Words are compared by 64-bit hashes, and blocks by hashes of their halves' hashes.

Null and empty texts have no words and no runs.  Every text is judged by itself, so repeated rows and ids don't
matter.  Very long texts are taken whole and alone; they need some 200 bytes of memory for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import mix, small_batches, utf8, word_hashes

#: Words in the shortest run that is reported.
LEAST = 12

#: Words of several texts that are searched together.
_TOGETHER = 1 << 17

_LEFT = np.uint64(0xD1342543DE82EF95)


def _caught(blocks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Period, first start and last start of each series of neighbouring blocks that all stand one period earlier."""
    most = 4 * length - 2
    earlier = np.lib.stride_tricks.sliding_window_view(np.append(np.zeros(most, np.uint64), blocks), 2 * length)[::length]
    own = blocks[::length]
    block, column = np.nonzero(earlier[: len(own)] == own[:, None])
    order = np.lexsort((block, column))
    block, period = block[order], most - column[order]
    new = np.ones(len(block), bool)
    new[1:] = (np.diff(period) != 0) | (np.diff(block) != 1)
    last = np.append(new[1:], True)[: len(new)]
    return period[new], block[new] * length, block[last] * length


def find_runs(words: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """Rows of start, end and period of all runs of at least ``least`` words, by start and period.

    ``longest`` is the length of the longest text in ``words``, which bounds the periods.
    """
    names, length, found = [words], 1, [np.zeros((0, 3), np.int64)]
    while 2 * (2 * length - 1) <= longest and len(names[-1]):
        period, start, end = _caught(names[-1], length)
        end = end + length
        for level in range(len(names) - 2, -1, -1):
            name, step = names[level], 1 << level
            back = start - step
            there = back >= period
            start = np.where(there & (name[back * there] == name[(back - period) * there]), back, start)
            there = end < len(name)
            end = np.where(there & (name[end * there] == name[(end - period) * there]), end + step, end)
        start = start - period
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.column_stack([start, end, period])[long])
        names.append(mix(names[-1][:-length] * _LEFT + names[-1][length:]))
        length *= 2
    runs = np.concatenate(found)
    # A stretch is also caught at multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[bytes], least: int = LEAST) -> Iterator[np.ndarray]:
    """The runs of each text."""
    waiting, size = [], 0
    for i, text in enumerate(texts):
        waiting.append(word_hashes(text, fold=False))
        size += len(waiting[-1])
        if size < _TOGETHER and i < len(texts) - 1:
            continue
        marks = mix(~np.arange(len(waiting), dtype=np.uint64))
        begin = np.cumsum([0, *(len(w) + 1 for w in waiting)])
        runs = find_runs(np.concatenate([np.append(w, m) for w, m in zip(waiting, marks, strict=True)]),
                         max(map(len, waiting)), least)
        edge = np.searchsorted(runs[:, 0], begin)
        for a, b, at in zip(edge[:-1], edge[1:], begin[:-1], strict=True):
            yield runs[a:b] - [at, at, 0]
        waiting, size = [], 0


def _collapsed(text: bytes, runs: np.ndarray) -> tuple[int, bytes]:
    """Number of words, and the words that no run repeats, joined by spaces."""
    words = text.split()
    if not len(runs):
        return len(words), b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    return len(words), b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def collapse(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """``id_col``, n_words, runs (start, length, period; words from 0) and collapsed: the text without repetitions.

    A word is left out if any run holds it after that run's first ``period`` words.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    def periodic(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, text_runs(list(texts), least), strict=True):
            listed = [{"start": a, "length": b - a, "period": p} for a, b, p in runs.tolist()]
            n, rest = _collapsed(text, runs)
            out.append((n, listed, rest))
        return pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col), periodic(utf8(text_col)).alias("found")).select(id_col, "found.*")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, for every document.

    The longest run has the most words; of equals it is the first, then the one of smallest period.  Its
    exponent says how often it repeats, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse(docs, id_col, text_col).withColumn("best", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("best.start"), (-F.col("best.col1")).alias("length"),
        F.col("best.period"), F.expr("1000 * -best.col1 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
