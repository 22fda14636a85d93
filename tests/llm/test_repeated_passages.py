"""Repeated passages against a plain search over all word strings, on small made-up texts."""

from __future__ import annotations

import random

from riskloom.llm import repeated_passages
from riskloom.llm.repeated_passages import SPAN


def plain(texts):
    """Remaining words of each text, by id."""
    owner, words = {}, {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(words):
        for at in range(len(words[i]) - SPAN + 1):
            owner.setdefault(tuple(words[i][at : at + SPAN]), i)
    out = {}
    for i, w in words.items():
        gone = {at + k for at in range(len(w) - SPAN + 1) if owner[tuple(w[at : at + SPAN])] < i for k in range(SPAN)}
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def kept(spark, texts):
    rows = [(i, t, 7, "a", 1, "m") for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at int, source string, edges int, mark string")
    return {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect()}


def test_what_remains_equals_a_plain_search(spark):
    rng = random.Random(8)
    draw = lambda n, size=500: [f"w{rng.randrange(size)}" for _ in range(n)]
    shared = [draw(n) for n in (49, 50, 51, 70, 200, 900)]
    texts = [" ".join(draw(rng.randrange(200)) + rng.choice(shared) + draw(rng.randrange(80)) + rng.choice(shared)) for _ in range(150)]
    long = draw(3000)
    for _ in range(20):  # near copies
        copy = list(long)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(len(copy))] = "new"
        texts.append(" ".join(copy[rng.randrange(300) :]))
    texts += [" ".join(long)] * 5 + [None, "", " \t\n", "ß é x " * 40, "ß é x " * 60, "x " * 400, "x " * 130, "X " * 130]
    texts += [" ".join(draw(120_000) + shared[4]), " ".join(draw(3, 2) * 70), " ".join(draw(300, 2))]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    texts = list(zip(ids, texts, strict=True))
    got, want = kept(spark, texts), plain(texts)
    assert {i: got[i][:2] for i in got} == {i: want[i][:2] for i in want}
    assert got == want and sum(n > 0 for _, n, _ in want.values()) > 100


def test_rows_without_or_with_the_same_id(spark):
    text = " ".join(f"w{i}" for i in range(80))
    got = kept(spark, [(None, text), (4, text), (4, "short"), (4, text), (9, text), (9, "other")])
    assert got[None] == (80, 0, text.encode()) and got[4][1] == 0
    assert kept(spark, [(None, None)]) == {None: (0, 0, b"")}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(docs).collect() == []
