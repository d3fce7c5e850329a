"""Importance resampling against a plain count of words and word pairs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import functions as F
from samples import documents, odd_texts, with_clashes, words

from henhouse.llm import resampling
from henhouse.llm.resampling import drawn, features_of, resample
from henhouse.llm.text_arrays import utf8_pieces


def plain_features(text: str | None, most_words: int = 2) -> tuple[int, Counter]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[k:k + n]) for n in range(1, most_words + 1) for k in range(len(found) - n + 1)]
    return len(found), Counter(crc32(run.encode()) % 10_000 for run in runs)


def plain_draw(texts: list[str | None], target: list[str | None], percent: int, min_words: int) -> set[tuple]:
    found = [plain_features(text) for text in texts]
    corpus = sum((f for _, f in found), Counter())
    wanted = sum((plain_features(text)[1] for text in target), Counter())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                          / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in corpus}
    rows = []
    for k, (n_words, features) in enumerate(found):
        weight = sum(gain[b] * n for b, n in features.items()) // max(features.total(), 1)
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((k, n_words, features.total(), weight, score))
    order = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(order[:percent * len(order) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in rows}


def test_draw_equals_a_plain_count(spark):
    texts = [*odd_texts(), *(" ".join(words(s % 40, 5 + s % 60)) for s in range(150))]
    target = [" ".join(words(s, 50)) for s in range(5)] + [None, ""]
    found = resample(with_clashes(documents(spark, texts)), documents(spark, target))
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in found.select(columns).collect()} == plain_draw(texts, target, 25, 20)
    whole = resample(documents(spark, texts), documents(spark, target), percent=100, min_words=1)
    assert {tuple(r) for r in whole.select(columns).collect()} == plain_draw(texts, target, 100, 1)


def test_slices_and_pieces_give_the_same_features(monkeypatch):
    texts = ["", "a", "Hello, World  foo", " x!!Y é ç 9z " * 5, "z" * 3000 + " b", None, "b c"]
    for slice_bytes in (4, 1 << 20):
        monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
        for piece in (1, 20, 1 << 20):
            for most_words in (1, 2, 4):
                found = []
                for _, data, offsets in utf8_pieces(pa.array(texts), piece):
                    buckets, n_words, n_features = features_of(data, offsets, most_words, 10_000)
                    for n, k in zip(n_words.tolist(), n_features.tolist()):
                        found.append((n, Counter(buckets[:k].tolist())))
                        buckets = buckets[k:]
                assert found == [plain_features(text, most_words) for text in texts]


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(words(3, 30))
    docs = documents(spark, [text] * 8).withColumn("doc_id", F.when(F.col("doc_id") > 2, F.lit(5)).when(
        F.col("doc_id") > 0, F.col("doc_id")))  # one null, 1, 2 and five times 5
    rows = resample(docs, docs, percent=50).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]
    kept = drawn(with_clashes(docs), docs.limit(0), percent=50)
    assert kept.count() == 4 and kept.columns == with_clashes(docs).columns
    assert resample(docs.limit(0), docs).count() == 0
