"""Spelling variants against a comparison of all pairs (words made up for the test)."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute_force(words):
    forms, out = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if _near(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[w] = [forms[w], None, n, len(near), words[forms[w]] if forms[w] else None]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w][1] = root
    return out


def _found(spark, words):
    rows = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    return {r["word"]: [r[c] for c in ("form", "root", "n", "n_near", "form_n")] for r in rows}


@pytest.fixture
def words():
    rng = np.random.default_rng(5)
    out = {}
    letters = list("abcdeéÿÀ")
    for _ in range(250):
        word = "".join(rng.choice(letters, rng.integers(6, 11)))
        for _ in range(5):
            out[word] = int(5 * 10 ** rng.uniform(0, 4))
            at, kind = rng.integers(0, len(word) + 1), rng.integers(0, 3)
            word = word[:at] + (str(rng.choice(letters)) if kind else "") + word[at + (kind != 1):]
    # Very long words, and letters repeated at the ends.
    return {w: n for w, n in out.items() if len(w) >= 6} | {"a" * 3000: 9, "a" * 3001: 90, "a" * 2999 + "b": 5, "a" * 6: 7, "a" * 7: 7}


def test_variants_equal_comparing_all_pairs(spark, words):
    assert _found(spark, words) == _brute_force(words)


def test_large_subtrees_are_split(spark, words, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 7)
    monkeypatch.setattr(spelling, "TASK_WORDS", 100)
    assert _found(spark, words) == _brute_force(words)


def test_words_of_documents(spark):
    texts = ["Straße straße STRASSE, naïve×naïve÷x", None, "", "don't stop-gap 123abcdef", "Ābcdefg " + "wording " * 40, "Éclair éclair"]
    docs = [(i, t) for i, t in enumerate(texts * 80)] + [(None, "wording")]
    want = Counter()
    for i, t in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    given = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS id", "'y' AS run")
    counted = spelling.count_words(spelling.altered_runs(given), least=2)
    assert {r["word"]: r["n"] for r in counted.collect()} == {w: n for w, n in want.items() if n >= 2}
    assert any(w not in " ".join(filter(None, texts)).lower() for w in want)


def test_no_words(spark):
    assert _found(spark, {}) == {}
