"""Fingerprints and groups against a plain version that compares all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from samples import SCHEMA, documents, odd_texts, with_clashes, words
from xxhash import xxh64_intdigest

from henhouse.llm.components import connected_components
from henhouse.llm.simhash import _links_in_cells, fingerprint_links, near_duplicates, one_of_each_group


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not found:
        return 0
    shingles = [" ".join(found[k:k + 4]) for k in range(max(1, len(found) - 3))]
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = words(3, 400)
    copies = [" ".join([*base[:k * 9], "other", *base[k * 9 + 1:]]) for k in range(25)]
    return [*odd_texts(), *copies, *(" ".join(words(s, 30)) for s in range(20, 40))]


def test_fingerprints_and_groups(spark, texts):
    rows = near_duplicates(with_clashes(documents(spark, texts))).collect()
    prints = {k: plain_fingerprint(text) for k, text in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {k: f"{p:016x}" for k, p in prints.items()}
    expected = plain_groups(prints, 4)
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 15  # the edited copies do link


def test_dense_and_sparse_cells_lose_no_link(spark):
    random = np.random.default_rng(5)
    centres = random.integers(0, 2**63, 30, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for centre in centres[:3]:  # three dense groups, some of their members far apart
        for _ in range(150):
            flips = random.choice(64, random.integers(1, 7), replace=False)
            prints.add(int(centre) ^ sum(1 << int(bit) for bit in flips))
    numbered = dict(enumerate(sorted(prints)))
    rows = [(node, p - (1 << 64) if p >> 63 else p) for node, p in numbered.items()]
    classes = spark.createDataFrame(rows, "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(fingerprint_links(classes)).collect()}
    expected = {k: g for k, g in plain_groups(numbered, 4).items() if k != g}
    assert found == expected


def test_chain_and_star_components(spark):
    links = [(k, k + 1) for k in range(60)] + [(1000, k) for k in range(1001, 1300)] + [(7, 7), (None, 3), (5000, 5000)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, **{k: 1000 for k in range(1001, 1300)}}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["one two three four five"] * 3 + ["something else altogether"])
    kept = one_of_each_group(with_clashes(docs.union(docs)))
    assert kept.columns == with_clashes(docs).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3]


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d", None, None, None), (4, "a b c d", None, None, None),
                                  (None, "q", None, None, None)], SCHEMA)
    groups = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert groups == {(None, 4), (4, 4), (None, None)}
    assert {(r["doc_id"], r["text"]) for r in one_of_each_group(docs).collect()} == {(4, "a b c d"), (None, "q")}
    assert near_duplicates(docs.limit(0)).count() == one_of_each_group(docs.limit(0)).count() == 0


def test_shared_ids_take_no_other_text_along(spark):
    one, two = " ".join(words(80, 50)), " ".join(words(81, 50))
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (None, two)], "doc_id long, text string")
    assert sorted(tuple(r) for r in one_of_each_group(docs).collect()) == [(1, one), (2, two)]


def test_large_cells_lose_no_link():
    random = np.random.default_rng(6)
    prints = random.integers(0, 2**63, 6000).astype(np.uint64)
    for k in range(0, 3000, 2):  # pairs at 0 to 4 bits, and one dense group
        prints[k + 1] = prints[k] ^ np.uint64(sum(1 << int(b) for b in random.choice(64, k % 5, replace=False)))
    for k in range(3001, 3400):
        prints[k] = prints[3000] ^ np.uint64(1 << int(random.integers(64)))
    nodes = np.arange(6000)
    found = _links_in_cells(np.zeros(6000, np.int64), nodes, prints, prints, 4)
    links = {tuple(sorted(pair)) for a, b in found for pair in zip(a.tolist(), b.tolist())}
    assert all((k, k + 1) in links for k in range(0, 3000, 2))
    group = {3000}
    for _ in range(3):
        group |= {x for pair in links if group & set(pair) for x in pair}
    assert group == set(range(3000, 3400)) and all(np.bitwise_count(prints[a] ^ prints[b]) <= 4 for a, b in links)
