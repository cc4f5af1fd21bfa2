"""Spelling variants against brute force over all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from innkeep.llm import spelling

DRAW = random.Random(6)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def changed(word: str) -> str:
    at = DRAW.randrange(len(word))
    return word[:at] + DRAW.choice(["", "a", "é", word[at] * 2, "b" + word[at]]) + word[at + 1:]


def test_position_index_finds_all_words_one_edit_apart(monkeypatch):
    monkeypatch.setattr(spelling, "SETS", 64)
    words = {"".join(DRAW.choices("abé", k=DRAW.randint(1, 9))) for _ in range(500)} | {"a" * 300, "a" * 301}
    words = sorted(words)
    found = Counter((words[a], words[b]) for own, other in
                    spelling.one_edit_apart(np.array([x.encode("latin-1") for x in words], object)) for a, b in zip(own, other))
    assert found == Counter((a, b) for a in words for b in words if one_edit(a, b))


@pytest.mark.parametrize("block", [8192, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    stems = ["".join(DRAW.choices("abcdeé", k=DRAW.randint(6, 9))) for _ in range(25)] + ["prefix" + x for x in "abcdefghijklmnopqrstuvwxyz"]
    words = {w: 5 ** DRAW.randint(1, 4) for s in stems for w in (s, changed(s), changed(changed(s)), changed(s))}
    words |= {"qwertyu": 1200, "qwertyuu": 200, "qwertyuux": 30, "qwertyuuxx": 4}
    texts = [f"{w} {w.upper() if w.isascii() else w}, 1{w}2" for w, n in words.items() for _ in range(n // 3 + 1)]
    texts += [None, "", "short words\n12", "ÀÉÎ×÷ÿ " * 5]
    DRAW.shuffle(texts)
    docs = spark.createDataFrame([(k, t, "w") for k, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    wanted, forms = {}, {}
    for w, n in counts.items():
        near = sorted((x for x in counts if one_edit(w, x)), key=lambda x: (-counts[x], x))
        forms[w] = near[0] if near and counts[near[0]] >= 5 * n else None
        wanted[w] = [n, len(near), counts.get(forms[w])]
    found = {x.word: x for x in spelling.spelling_variants(docs).collect()}
    assert {w: [x.n, x.n_near, x.form_n] for w, x in found.items()} == wanted
    assert {w: x.form for w, x in found.items()} == forms
    for w, x in found.items():
        while forms[w]:
            w = forms[w]
        assert x.root == w
    assert any(forms[f] for f in forms.values() if f)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
