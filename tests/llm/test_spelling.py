"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from samples import documents, odd_texts, with_clashes, words

from henhouse.llm import spelling
from henhouse.llm.spelling import count_words, one_edit_apart, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    """Every text one edit away."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    kept = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    letters = "".join(set("".join(kept)))
    near = {word: sorted(edits(word, letters) & kept.keys()) for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        form[word] = best if best and kept[best] >= 2 * kept[word] else None
    rows = set()
    for word in kept:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, kept[word], len(near[word]), kept.get(form[word])))
    return rows


def test_variants_equal_comparing_all_words(spark):
    random = np.random.default_rng(5)
    counts: dict[str, int] = {"été" * 2: 9, "étéeté": 4, "x" * 60: 9, "x" * 59: 4, "x" * 58 + "y": 3, "aaaaa": 3, "aaaaaa": 6,
                              "aaaaaaa": 12, "short": 2, "abcd": 50, "ÀÿÀÿÀ": 7, "ÀÿÀÿÿ": 14, "e" * 33: 3, "e" * 32: 3}
    for word in words(2, 300):
        for _ in range(3):  # made-up misprints of made-up words
            counts[word] = int(random.integers(1, 60))
            at, letter = int(random.integers(0, len(word) + 1)), "aeiouxyzé"[random.integers(0, 9)]
            word = [word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word[:at] + word[at + 1:]][random.integers(0, 3)]
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9)], "word string, n long")
    expected = plain_variants(counts)
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in spelling_variants(with_clashes(rows)).select(columns).collect()} == expected
    assert sum(row[4] for row in expected) > 300 and any(row[1] != row[2] for row in expected if row[1])
    assert spelling_variants(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="at least 5 letters"):
        spelling_variants(rows, least_letters=4)


def test_search_compares_large_leaves_in_parts(monkeypatch):
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 3)
    names = [f"word{a}{b}".encode() for a in "éèê" for b in "éèêë"]
    some = spelling.Words(names)
    found = {(a, b) for one, other in spelling.Trie(some, some.path, np.arange(len(names))).search(some.path)
             for a, b in zip(one[some.near(one, other)].tolist(), other[some.near(one, other)].tolist())}
    assert found == {(a, b) for a, x in enumerate(names) for b, y in enumerate(names) if one_edit_apart(x, y)}


def test_one_edit():
    pairs = [(b"abcde", b"abde", True), (b"abcde", b"abxde", True), (b"abcde", b"bacde", False), (b"abc", b"abc", False),
             (b"aab", b"ab", True), (b"ab", b"aba", True), (b"", b"a", True), (b"ab", b"abcd", False), (b"abc", b"bcd", False)]
    assert all(one_edit_apart(a, b) == one_edit_apart(b, a) == near for a, b, near in pairs)


def test_words_are_counted(spark):
    texts = [*odd_texts(), "Été ÉTÉ Ünder-stood x÷y", "ab " * 50]
    expected = Counter(w for text in texts if text for w in re.findall("[A-Za-zÀ-ÿ]+", text.encode().lower().decode()))
    assert dict(count_words(with_clashes(documents(spark, texts))).collect()) == expected


def test_slices_do_not_cut_words(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_CHARS", 4)
    text = "one three fourteen " * 3 + "a" * 11
    slices, at = [], 0
    while at < len(text):
        found, at = spelling.words_from(text, at)
        slices += found
    assert slices == text.split()
