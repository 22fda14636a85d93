"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The vocabulary's tokens become the pieces of a sentencepiece BPE model: each byte is written as one
printable character and a piece's score is its negative rank, so the best-scored merge is the merge of
lowest rank.  The model normalises nothing.  Texts are split into pre-tokens by the vocabulary's
pattern, each is encoded by itself, and ids are decoded through the inverse byte mapping.

Ids travel as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Encodings of pre-tokens that a worker remembers, and the longest pre-token among them.
_REMEMBERED, _LONGEST = 100_000, 40

#: One printable character per byte, none of them white space or sentencepiece's own mark.
_CHARS = [chr(0x100 + b) for b in range(256)]
_TO_CHARS = {b: c for b, c in enumerate(_CHARS)}


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank; ranks must be 0, 1, 2 and so on."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[i] for i in range(len(tokens))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: varint, 32-bit float, or length-delimited."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_bytes(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    pieces = [
        _field(1, _field(1, t.decode("latin-1").translate(_TO_CHARS).encode()) + _field(2, -float(rank)))
        for rank, t in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normaliser


class Codec:
    """Encodes single texts; each task makes its own."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.split = regex.compile(PATTERN).findall
        # A pre-token that is itself in the vocabulary is that one token.
        self.whole: dict[str, bytes] = {}
        for rank, token in enumerate(tokens):
            try:
                self.whole[token.decode()] = np.uint32(rank).tobytes()
            except UnicodeDecodeError:
                continue
        self.known = dict(self.whole)

    def encode(self, text: str) -> bytes:
        parts = self.split(text)
        new = [p for p in set(parts) if p not in self.known]
        if new:
            if len(self.known) > _REMEMBERED:
                self.known = dict(self.whole)
                new = [p for p in set(parts) if p not in self.known]
            mapped = [p.encode().decode("latin-1").translate(_TO_CHARS) for p in new]
            ids = self.model.encode(mapped, num_threads=1)
            self.known.update((p, np.array(i, "<u4").tobytes()) for p, i in zip(new, ids, strict=True))
        out = b"".join(map(self.known.__getitem__, parts))
        for p in new:
            if len(p) > _LONGEST:
                del self.known[p]
        return out


def decoded(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokens: list[bytes], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``: the text's token ids.  Null and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value)  # gone after the task, as workers are many and live long
        for texts in batches:
            yield pd.Series([codec.encode(t) for t in texts], dtype=object)

    return docs.withColumn(ids_col, ids(F.coalesce(F.col(text_col), F.lit(""))))


def decode(docs: DataFrame, tokens: list[bytes], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``: the bytes that the ids stand for.  Null ids decode to nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([decoded(i, shared.value) for i in ids], dtype=object)

    return docs.withColumn(bytes_col, texts(F.coalesce(F.col(ids_col), F.lit(b""))))


def vocabulary(folder: str | None = None) -> list[bytes]:
    """The default vocabulary, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_digests(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return digests(docs, vocabulary(tokenizer_dir))


def digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode ``docs`` (doc_id, text), decode the ids again, and digest both."""
    both = decode(encode(docs.select("doc_id", "text"), tokens).drop("text"), tokens)
    return both.select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
