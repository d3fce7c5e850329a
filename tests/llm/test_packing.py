"""Packing against plain best fit, exhaustive search and the tokenizer itself."""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
from samples import documents, odd_texts, with_clashes, words
from tokenizers import Tokenizer

from henhouse.llm import packing
from henhouse.llm.packing import best_fit, lower_bound, packed_pieces, sequences


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, free in enumerate(room) if free >= length]
        if fits:
            room[min(fits, key=lambda k: room[k])] -= length
        else:
            room.append(capacity - length)
    return len(room)


def fewest(lengths: list[int], capacity: int, room: tuple[int, ...] = ()) -> int:
    """Fewest sequences, by trying everything."""
    if not lengths:
        return len(room)
    first, rest = lengths[0], lengths[1:]
    tries = [fewest(rest, capacity, (*room, capacity - first))]
    tries += [fewest(rest, capacity, (*room[:k], free - first, *room[k + 1:]))
              for k, free in enumerate(room) if free >= first and free not in room[:k]]
    return min(tries)


def test_best_fit_and_its_bound():
    random = np.random.default_rng(3)
    for _ in range(60):
        capacity = int(random.integers(5, 40))
        lengths = random.integers(1, capacity + 1, int(random.integers(1, 200)))
        sequence, offset = best_fit(lengths, capacity)
        assert len(set(sequence.tolist())) == plain_best_fit(lengths.tolist(), capacity) >= lower_bound(lengths, capacity)
        filled: dict[int, list] = {}
        for where, start, length in sorted(zip(sequence.tolist(), offset.tolist(), lengths.tolist())):
            assert start == sum(filled.get(where, []))
            filled.setdefault(where, []).append(length)
        assert max(map(sum, filled.values())) <= capacity
        few = lengths[:7]
        assert lower_bound(few, capacity) <= fewest(few.tolist(), capacity)
    assert lower_bound(np.full(10, 700), 2048) == 5 and lower_bound(np.full(10, 1500), 2048) == 10


def test_documents_come_back_from_their_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACKED_TOGETHER", 40)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*odd_texts(), *(" ".join(words(s, 3 + s % 90)) for s in range(300))]
    packed = packed_pieces(with_clashes(documents(spark, texts)), tokenizer, capacity=128).cache()
    known = Tokenizer.from_file(tokenizer)
    expected = [[*known.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    rows = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for k, ids in enumerate(expected):
        parts = [r for r in rows if r["doc_id"] == k]
        assert [x for r in parts for x in np.frombuffer(r["ids"], "<u4").tolist()] == ids
        assert [r["start"] for r in parts] == [0, *accumulate(r["length"] for r in parts)][:-1]
        assert [r["piece"] for r in parts] == list(range(len(parts))) and all(r["length"] == 128 for r in parts[1:])
    whole = sequences(packed).collect()
    assert sum(r["n_tokens"] for r in whole) == sum(map(len, expected)) and max(r["n_tokens"] for r in whole) <= 128
    least = lower_bound(np.array([r["length"] for r in rows]), 128)
    assert least <= len(whole) <= 1.01 * least + 1
    one = next(r for r in whole if len(r["doc_ids"]) > 1)
    assert bytes(one["ids"]) == b"".join(bytes(r["ids"]) for r in sorted(rows, key=lambda r: r["offset"])
                                         if r["sequence_id"] == one["sequence_id"])


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, ["same"] * 3).selectExpr("cast(null as long) doc_id", "text")
    rows = packed_pieces(docs, tokenizer).collect()
    assert sorted(r["offset"] for r in rows) == [0, 2, 4] and len({r["sequence_id"] for r in rows}) == 1
    assert packed_pieces(docs.limit(0), tokenizer).count() == 0
