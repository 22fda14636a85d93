"""Url rules, secret patterns and quality counts against plain versions, on random made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskloom.llm import quality_rules, secret_scan, url_filter


def plain_verdict(url, rules):
    """Compare the url with every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = host.lower()
    fits = [(len(h + p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_verdicts_equal_a_search_of_all_rules(spark):
    rng = random.Random(1)
    name = lambda: ".".join(rng.choice(["a", "b", "ab", "c-d"]) for _ in range(rng.randrange(1, 5)))
    path = lambda: "".join(rng.choice(["/", "/x", "x", "/y/"]) for _ in range(rng.randrange(4)))
    rules = {(name(), "/" + path()): rng.choice(["allow", "block"]) for _ in range(60)}
    rules = [(verdict, *key) for key, verdict in rules.items()]
    urls = [f"{rng.choice(['http', 'X'])}://{rng.choice([str.upper, str])(name())}{path()}{rng.choice(['', '?a/x', '#://b/'])}" for _ in range(1500)]
    urls += [None, "", "a.b/x", "://", "://a", "http://a.b?x://c/"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = url_filter.judge(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def plain_secrets(text):
    name = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token")) + "|[aA][pP][iI]_?[kK][eE][yY])"
    assign = name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(start, end, kind) for start, _, kind, end in sorted(found)]


def test_secret_patterns_equal_plain_expressions():
    rng, novelty = random.Random(2), secret_scan.Novelty()
    parts = ["token", "SECRET", "api_key", "ApiKey", "passWD", "password", "=", ":", " ", "  ", "'", '"', "\n", "é", "😀", "AKIA", "ABC123",
             "0123456789abcdef", "deadbeef", "xyz.", "K", "ſecret", "-_/+", "the"]  # made-up credentials
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert [s for s in secret_scan.spans(text, novelty) if s[2] != "novel"] == plain_secrets(text), text


def test_quality_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    parts = ["a", "b", "c", "é#", "<😀>", "\u00a0", "\x0b", "\n", "\n", "\r\n", "\t", "$%"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(60))) for _ in range(600)]
    known = quality_rules.references(spark.createDataFrame([("a b", "x")], "text string, lang string"))
    got = quality_rules.measure(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), known).collect()
    for r in got:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
