"""Texts longer than a block are worked on block by block, with the result of a single pass."""

from __future__ import annotations

import numpy as np
import pytest
from samples import words

from henhouse.llm import language, minhash, text_arrays
from henhouse.llm.language import infer_mixtures, word_log_likelihoods
from henhouse.llm.minhash import sketch
from henhouse.llm.text_arrays import LOWER, WORD, between_words, word_hashes
from henhouse.llm.text_statistics import describe

TEXTS = [" ".join(words(5, 900)) + ".\nLine\n\nLine\n" + "x" * 700 + " end", "y" * 900, " " * 300, "a", "",
         "été 1, 2! " * 90]


def answers(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    logs = np.log(np.random.default_rng(2).dirichlet(np.ones(language.BUCKETS), 3).T + 1e-9).astype(np.float32)
    weighed, bounds = word_log_likelihoods(LOWER[data], offsets, logs)
    mixtures = infer_mixtures(weighed, bounds) if len(weighed) and len(offsets) == 2 else ()
    return [*word_hashes(data, offsets), describe(data, offsets), sketch(data, offsets, 5), weighed, bounds, *mixtures]


@pytest.mark.parametrize("text", TEXTS)
@pytest.mark.parametrize("block", [1, 7, 64])
def test_blocks_change_nothing(monkeypatch, text, block):
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.array([0, len(data)])
    whole = answers(data, offsets)
    monkeypatch.setattr(text_arrays, "PIECE_BYTES", block)
    monkeypatch.setattr(minhash, "BLOCK_WORDS", block)
    monkeypatch.setattr(language, "BLOCK_WORDS", block)
    for one, other in zip(whole, answers(data, offsets), strict=True):
        assert np.allclose(one, other) if one.dtype.kind == "f" else (one == other).all()


def test_several_texts_in_small_blocks(monkeypatch):
    texts = [text.encode() for text in TEXTS * 2]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    whole = answers(data, offsets)
    monkeypatch.setattr(text_arrays, "PIECE_BYTES", 50)
    for one, other in zip(whole, answers(data, offsets), strict=True):
        assert np.allclose(one, other)


def test_cuts_keep_words_whole():
    text = b"ab cd  efghijkl m" * 200_000
    data = np.frombuffer(text, np.uint8)
    parts = [part.tobytes() for part, _ in between_words(data, np.array([0, len(data)]), WORD)]
    assert len(parts) > 3 and b"".join(parts) == text
    assert all(not part[-1:].isalnum() for part in parts[:-1])
