"""Helpers shared by the text operators: table access, staging, and vectorised hashing of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import work_path

#: Byte size up to which a side of a join may be broadcast.
BROADCAST_BYTES = 32 << 20

#: Rows and bytes that Python workers take at once while a table is staged; texts and shingle sets are large values.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20

#: Bytes hashed at once; the tables of powers are that long.
CHUNK = 1 << 18
_STEP = 0x9E3779B97F4A7C15


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def utf8(text_col: str) -> Column:
    """The text as UTF-8 bytes; null reads as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def small_batches(spark: SparkSession) -> None:
    """Hand few texts at once to Python workers, in all that the session runs from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def staged(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    It cuts the lineage: a lost executor costs the tasks it ran, not the steps before.  Tables that hold mostly text
    take a third less room with ``zstd``.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, job)
    limits = {"maxRecordsPerBatch": BATCH_ROWS, "maxBytesPerBatch": BATCH_BYTES}
    before = {f"spark.sql.execution.arrow.{k}": spark.conf.get(f"spark.sql.execution.arrow.{k}") for k in limits}
    for key, limit in zip(before, limits.values(), strict=True):
        spark.conf.set(key, limit)
    try:
        df.write.parquet(path, compression=compression)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcasting if its rows take at most ``limit`` bytes; else it is shuffled.

    Without a hint Spark would judge by the size of the files, which are many times smaller than the rows in memory.
    ``df`` is counted, so it should be a stored table.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df.hint("merge")


def broadcast_arrays(df: DataFrame, of: str, item_bytes: int) -> DataFrame:
    """Mark a stored table for broadcasting if the items of its arrays, counted in ``of``, take few enough bytes."""
    size = df.agg(F.sum(F.size(of) * F.lit(item_bytes).cast("long") + 64)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def smallest(df: DataFrame, place: str, n: int) -> DataFrame:
    """A sample of ``df``: the ``n`` rows with the smallest ``place``, a 64-bit hash.

    Only rows below a bound that about 2 n fall under are sorted, however many tasks read ``df``.
    """
    share = 2 * n / max(1, df.count())
    if share < 1:
        df = df.where(F.col(place) < int(share * 2**64) - 2**63)
    return df.orderBy(place).limit(n)


def _powers(base: int) -> np.ndarray:
    p = np.full(CHUNK + 1, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class _Tables:
    """Lookup tables, built once per Python worker."""

    def __init__(self) -> None:
        lower = np.arange(256)
        lower[65:91] += 32
        self.byte = mix(np.arange(1, 257, dtype=np.uint64))
        self.folded = self.byte[lower]
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.power = _powers(_STEP)
        self.inverse = _powers(pow(_STEP, -1, 1 << 64))


_tables: list[_Tables] = []


def tables() -> _Tables:
    if not _tables:
        _tables.append(_Tables())
    return _tables[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(a: np.ndarray, space: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a long text behind white space, so that temporary arrays stay small."""
    at = 0
    while len(a) - at > CHUNK:
        blanks = np.flatnonzero(space[a[at : at + CHUNK]])
        if not len(blanks):
            break
        yield a[at : at + blanks[-1] + 1]
        at += int(blanks[-1]) + 1
    yield a[at:]


def word_hashes(text: bytes, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word (a run without ASCII white space); ``fold`` reads A-Z as a-z."""
    t = tables()
    byte = t.folded if fold else t.byte
    out = []
    for a in _pieces(np.frombuffer(text, np.uint8), t.space):
        if len(a) > CHUNK:  # one word longer than a chunk
            out += [np.array([_long_word(w, byte)], np.uint64) for w in a.tobytes().split()]
            continue
        edge = np.flatnonzero(np.diff(t.space[a], prepend=True, append=True))
        total = np.zeros(len(a) + 1, np.uint64)
        np.cumsum(byte[a] * t.power[: len(a)], out=total[1:])
        start, end = edge[::2], edge[1::2]
        out.append(mix((total[end] - total[start]) * t.inverse[start]))
    return np.concatenate(out)


def _long_word(word: bytes, byte: np.ndarray) -> int:
    t = tables()
    a, value, at = np.frombuffer(word, np.uint8), 0, 1
    for i in range(0, len(a), CHUNK):
        part = byte[a[i : i + CHUNK]]
        value = (value + at * int((part * t.power[: len(part)]).sum())) % (1 << 64)
        at = at * int(t.power[CHUNK]) % (1 << 64)
    return int(mix(np.array([value], np.uint64))[0])


def shingle_hashes(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    w = word_hashes(text)
    if not len(w):
        return w
    size = min(size, len(w))
    total = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_STEP) + w[i : len(w) - size + 1 + i]
    return np.unique(mix(total))
