"""Exact round trips through token files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from samples import SCHEMA, documents, odd_texts, with_clashes, words
from tokenizers import Tokenizer

from henhouse.llm import token_files
from henhouse.llm.token_files import TextEncoder, read_token_files, train_dictionary, write_token_files


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(tokenizer: str, text: str | None) -> list[int]:
    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 0]


def test_round_trip_and_single_documents(spark, tokenizer, tmp_path):
    texts = [*odd_texts(), *(" ".join(words(s, 80)) for s in range(200))]
    write_token_files(with_clashes(documents(spark, texts)), f"{tmp_path}/tokens", tokenizer)
    rows = {r["doc_id"]: r for r in read_token_files(spark, f"{tmp_path}/tokens").collect()}
    assert sorted(rows) == list(range(len(texts)))
    start = 0
    for k, text in enumerate(texts):
        expected = ids_of(tokenizer, text)
        assert np.frombuffer(rows[k]["ids"], "<u4").tolist() == expected
        assert (rows[k]["start"], rows[k]["n_tokens"]) == (start, len(expected))
        start += len(expected)
    some = read_token_files(spark, f"{tmp_path}/tokens", [3, 150]).collect()
    assert {r["doc_id"]: bytes(r["ids"]) for r in some} == {k: bytes(rows[k]["ids"]) for k in (3, 150)}


def test_pieces_join_to_the_whole_text(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        encode = TextEncoder(file.read())
    pieces = ["a", " ", "\n", "\t", " ", "\x1c", "'s", "!", "7", "é", "  ", "\r\n", "B", ".", ",", "_"]
    random = np.random.default_rng(0)
    texts = ["".join(random.choice(pieces, random.integers(0, 12))) for _ in range(6000)]
    width = encode.id_type.itemsize
    for text, ids in zip(texts, encode.encode(texts)):
        expected = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, encode.id_type).tolist() == expected, repr(text)
        assert len(ids) == width * len(expected)


def test_repeated_and_null_ids_and_empty_table(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(5, "b", None, None, 1), (5, "b", None, None, 1), (None, None, None, None, None)], SCHEMA)
    write_token_files(docs, f"{tmp_path}/odd", tokenizer)
    rows = sorted((r["start"], r["doc_id"], r["n_tokens"]) for r in read_token_files(spark, f"{tmp_path}/odd").collect())
    assert rows == [(0, None, 1), (1, 5, 2), (3, 5, 2)]
    write_token_files(docs.limit(0), f"{tmp_path}/empty", tokenizer)
    assert read_token_files(spark, f"{tmp_path}/empty").count() == 0


def test_few_short_documents_among_long_ones_train_the_dictionary(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "TRAINING_DOCS", 200)
    monkeypatch.setattr(token_files, "TRAINING_BYTES", 4000)
    texts = [" ".join(words(s, 500)) for s in range(200)] + ["long " * 1000] * 3000
    with open(tokenizer, encoding="utf-8") as file:
        assert train_dictionary(documents(spark, texts), TextEncoder(file.read()), 0)
