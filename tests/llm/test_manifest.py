"""The manifest against trees built level by level in plain Python, on small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest

from riskloom.llm import manifest

DDL = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string, path string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    def written(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    return h(*(written(row[k]) for k in manifest.FIELDS))


def tree(nodes):
    """The root, and each node's siblings from the lowest level up."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for member in groups[i]:
                    siblings[member] += [nodes[j] for j in pair if j != i]
        groups = [[m for i in pair for m in groups[i]] for pair in pairs]
        nodes = [h(*(nodes[i] for i in pair)) for pair in pairs]
    return nodes[0], siblings


def expected(rows):
    by_lang = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        by_lang.setdefault(r["lang"], []).append(r)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = [tree([leaf(r) for r in by_lang[lang]]) for lang in langs]
    root, above = tree([subroot for subroot, _ in parts])
    return sorted(
        (str(r["doc_id"]), leaf(r), subroot, root, h(*own, *upper))
        for lang, (subroot, siblings), upper in zip(langs, parts, above, strict=True)
        for r, own in zip(by_lang[lang], siblings, strict=True))


def rows(*sizes):
    """Made-up rows, ``sizes`` of each language, whose further columns have names that the operator uses inside."""
    langs = [None, "", "de", "en", "ü"]
    out = []
    for lang, size in zip(langs, sizes, strict=False):
        for _ in range(size):
            i = len(out) * 7919 % 100_003
            out.append({"doc_id": i, "text": [None, "", "é 1:2", "x" * 5000][i % 4], "lang": lang, "source": None if i % 3 else "web",
                        "n_chars": None if i % 5 == 0 else i, "tree": "t", "digest": "d", "path": "p"})
    return out


@pytest.mark.parametrize("sizes,block", [((1,), 10), ((0, 0, 3), 2), ((1, 2, 3, 4, 5), 1), ((5, 1, 16, 37, 8), 2), ((0, 9, 65), 3)])
def test_roots_and_siblings_equal_trees_built_level_by_level(spark, monkeypatch, sizes, block):
    monkeypatch.setattr(manifest, "LEVELS", block)
    monkeypatch.setattr(manifest, "BLOCK", 1 << block)
    made = rows(*sizes)
    docs = spark.createDataFrame(made, DDL)
    got = manifest.verify(docs, docs).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(made)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_missing_and_repeated_rows(spark):
    made = rows(3, 2, 4)
    odd = [{**made[0], "doc_id": None}, made[-1]]  # a row without an id, and one that is there twice
    docs = spark.createDataFrame(made + odd, DDL)
    copy = spark.createDataFrame([{**made[0], "text": "changed"}, *made[2:], odd[0]], DDL)
    got = manifest.verify(docs, copy).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(made + odd)
    assert sorted(r.doc_id for r in got if not r.verified) == sorted(r["doc_id"] for r in made[:2])
    assert [r.folded_root for r in got if r.doc_id == made[1]["doc_id"]] == [None]


def test_no_rows(spark):
    docs = spark.createDataFrame([], DDL)
    assert manifest.verify(docs, docs).collect() == []
