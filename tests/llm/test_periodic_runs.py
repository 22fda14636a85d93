"""Periodic runs against a plain search over all periods, on small made-up texts."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from riskloom.llm import periodic_runs
from riskloom.llm.periodic_runs import text_runs


def plain(words, least):
    """Every maximal stretch of each period, without those that have a smaller period."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(p, len(words) + 1):
            same = i < len(words) and words[i] == words[i - p]
            if same and start is None:
                start = i - p
            if not same and start is not None:
                if i - start >= max(least, 2 * p):
                    found.setdefault((start, i), p)
                start = None
    return sorted((a, b, p) for (a, b), p in found.items())


def made(rng):
    """Words over few letters, with planted repetitions, also nested ones."""
    words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 3, 10])]) for _ in range(rng.randrange(90))]
    for _ in range(rng.randrange(3)):
        a = rng.randrange(len(words) + 1)
        part = words[a : a + rng.choice([1, 2, 3, 5, 8, 13, 30])]
        words[a:a] = part * rng.randrange(1, 5) + part[: rng.randrange(3)]
    return words


def thue_morse(n):
    return ["ab"[i.bit_count() & 1] for i in range(n)]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(3)
    texts = [made(rng) for _ in range(400)] + [[], ["a"], ["a"] * 500, thue_morse(600), thue_morse(256) * 2 + ["a"]]
    got = text_runs([" ".join(t).encode() for t in texts], least)
    for words, runs in zip(texts, got, strict=True):
        assert list(map(tuple, runs.tolist())) == plain(words, least)


def test_texts_searched_in_several_lots(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_TOGETHER", 50)
    rng = random.Random(4)
    texts = [made(rng) for _ in range(60)]
    got = list(text_runs([" ".join(t).encode() for t in texts]))
    assert [list(map(tuple, r.tolist())) for r in got] == [plain(t, 12) for t in texts]


def test_collapsed_texts(spark):
    menu = "home news sport "
    texts = [None, "", " \t\n", "one  two\tthree", "lead " + menu * 5 + "tail", "x " * 200_000, "ß é " * 6, "ß é " * 6]
    rows = [(i if i != 3 else None, t, "r", "f", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found string, n_words int")
    got = {r.doc_id: r for r in periodic_runs.collapse(docs).collect()}
    assert {i: r.collapsed.decode() for i, r in got.items()} == {
        0: "", 1: "", 2: "", None: "one two three", 4: "lead home news sport tail", 5: "x", 6: "ß é", 7: "ß é"}
    assert [tuple(r) for r in got[4].runs] == [(1, 15, 3)] and got[5].n_words == 200_000
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(digests[4])[1:6] == (1, 1, 15, 3, 5000) and tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert digests[4].runs_sha256 == sha256(b"1,15,3\n").hexdigest() and digests[0].runs_sha256 == sha256(b"").hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []
