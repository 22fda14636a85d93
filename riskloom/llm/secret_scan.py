"""Find credentials in texts by pattern and by how little they compress.

Three patterns find assigned secrets, access keys and long hexadecimal strings.  Further candidates are
long strings of letters and digits near words that speak of credentials, or directly behind another finding,
as the lines of a private key are.  Each is compressed behind the text around it, with a zstandard dictionary of common identifiers.  Names and words repeat what is there
already and add few bytes.  A string that adds nearly as much as a random one of its length and
characters is reported as ``novel``.

Spans are written ``kind:start:end`` in code points, end exclusive.  Null texts read as empty ones.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "novel")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_WORDS = ("(?:api)?key|pass(?:word|wd|phrase)?|pwd|secret|token|auth(?:orization|entication)?|bearer|credential|"
          "private|signature|session(?:id)?")
#: A word that speaks of credentials, also as a part of an identifier such as ``accessKey`` or ``AUTH_TOKEN``.
CONTEXT = re.compile(f"(?a)(?:(?<![A-Za-z])(?i:{_WORDS})|(?<=[a-z])(?=[A-Z])(?i:{_WORDS}))s?(?![a-z])")
#: What may stand between parts of one credential.
GAP = re.compile(r"\W*+")
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
_CONTEXT_HINTS = (b"key", b"pass", b"pwd", b"secret", b"token", b"auth", b"bearer", b"credential", b"private", b"signature", b"session")

#: Characters on either side of a candidate that may name it, and that it is compressed with.
AROUND = 200

#: What a candidate must add to the compressed text, as a share of what a random string would add.
NOVELTY = 0.8

IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 import return function class public "
    "private static void string number boolean default config settings environment variable parameter "
    "username password passwd secret token access refresh session cookie authorization authentication "
    "bearer credential signature certificate public_key private_key api_key client_id client_secret "
    "getElementById createElement addEventListener application/json Content-Type text/html charset=utf-8 "
    "http://www. https://www. .com/ .org/ .net/ /index.html /usr/local/bin /home/user example localhost "
    "database connection server request response message error warning version update insert select"
)


class Novelty:
    """Measures the bytes that a string adds to its compressed surroundings, against a random string."""

    def __init__(self, identifiers: str = IDENTIFIERS) -> None:
        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = lambda b, z=zstandard.ZstdCompressor(level=9, dict_data=words): len(z.compress(b))

    def share(self, text: str, start: int, end: int) -> float:
        before, after = text[max(0, start - AROUND) : start].encode(), text[end : end + AROUND].encode()
        value, around = text[start:end].encode(), after + b"\n" + before
        chance = bytes(random.Random(len(value)).choices(sorted(set(value)), k=len(value)))
        alone = self.size(around)
        return (self.size(around + value) - alone) / max(1, self.size(around + chance) - alone)


def spans(text: str, novelty: Novelty) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every finding, in order of start, then kind as listed."""
    found = []
    low = text.encode().lower()
    if any(k in low for k in _ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if found or any(k in low for k in _CONTEXT_HINTS):
        taken = sorted(found)
        at, last = 0, None  # last: where the latest credential ends

        def sensitive(start: int, end: int) -> bool:
            return bool(
                last is not None and GAP.fullmatch(text, last, start)
                or CONTEXT.search(text, max(0, start - AROUND), start) or CONTEXT.search(text, end, end + AROUND))

        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while at < len(taken) and taken[at][1] <= start:
                a, b, kind = taken[at]
                if kind != "hex" or sensitive(a, b):  # a plain number in hexadecimal says nothing about what follows
                    last = b
                at += 1
            if at < len(taken) and taken[at][0] < end:
                continue
            value = m[0]
            if not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
                continue
            if sensitive(start, end) and novelty.share(text, start, end) >= NOVELTY:
                found.append((start, end, "novel"))
                last = end
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: an array of ``kind:start:end``, empty where nothing is found."""

    @F.pandas_udf("array<string>")
    def listed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty()
        for texts in batches:
            yield pd.Series([[f"{kind}:{a}:{b}" for a, b, kind in spans(t, novelty)] for t in texts], dtype=object)

    return docs.withColumn(spans_col, listed(F.coalesce(F.col(text_col), F.lit(""))))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[redacted]") -> DataFrame:
    """Replace every finding in ``text_col`` by ``mark``; null texts stay null."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty()
        for texts in batches:
            yield pd.Series([None if t is None else _without(t, spans(t, novelty), mark) for t in texts], dtype=object)

    return docs.withColumn(text_col, clean(text_col))


def _without(text: str, found: list[tuple[int, int, str]], mark: str) -> str:
    out, at = [], 0
    for start, end, _ in found:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Findings of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    return summary(table(spark, base, "documents").select("doc_id", "text"))


def summary(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the findings in ``docs`` (doc_id, text)."""
    found = find(docs).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.startswith(kind + ":"))).cast("long")
    base = F.filter("spans", lambda s: ~s.startswith("novel:"))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )
