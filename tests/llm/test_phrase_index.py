"""Contamination against a plain search of every window in every text."""

from __future__ import annotations

import re

import numpy as np
from samples import SCHEMA, documents, odd_texts, with_clashes, words

from henhouse.llm import phrase_index
from henhouse.llm.phrase_index import build_segment, contamination, find_near, without_contaminated


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_contamination(text: str | None, items: dict[int, str | None], window: int) -> tuple:
    doc, hit, found = plain_words(text), set(), set()
    for item_id, item in items.items():
        own = plain_words(item)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == own[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def corpus() -> tuple[list[str | None], dict[int, str | None]]:
    items = {1: " ".join(words(50, 30)), 2: " ".join(words(51, 13)), 10: "Only, three WORDS!", 11: "a", 12: None, 13: "?",
             14: " ".join(words(50, 20)[5:])}
    passage = words(50, 30)
    texts = [t if len(t or "") < 10_000 else t[:3000] for t in [t or None for t in odd_texts()]]
    texts += [" ".join([*words(60, 40), *passage[3:17], *words(61, 5), *passage[:15], *words(62, 400)]),
              "-".join(passage), " ".join(passage[:12]), " ".join(passage[12:]), "only three", "words only three words",
              " ".join(words(51, 13) * 3), " ".join([*words(51, 13), *words(63, 247)]), " ".join([*words(51, 13), *words(63, 248)])]
    return texts, items


def check(spark):
    texts, items = corpus()
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = contamination(with_clashes(documents(spark, texts)), benchmark).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in rows}
    assert found == {k: plain_contamination(text, items, 13) for k, text in enumerate(texts)}


def test_contamination(spark):
    check(spark)


def test_several_passes_and_segments_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "PASS_BYTES", 200)
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 2000)
    check(spark)


def test_contaminated_documents_go(spark):
    texts, items = corpus()
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = with_clashes(documents(spark, texts))
    kept = without_contaminated(docs.union(docs), benchmark)
    clean = [k for k, text in enumerate(texts) if not plain_contamination(text, items, 13)[3]]
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(clean * 2)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, items).count() == 0
    rows = contamination(documents(spark, ["a b", None]), items).collect()
    assert {(r["n_words"], r["n_hit"], r["contaminated"]) for r in rows} == {(2, 0, False), (0, 0, False)}


def test_proximity_matches_a_plain_scan():
    random = np.random.default_rng(3)
    hashes = random.integers(0, 12, 400).astype(np.uint64)
    firsts = np.array([0, 0, 90, 91, 400])
    segment = build_segment(hashes, firsts)
    for trio in ([1, 2, 3], [4, 5, 6], [7, 7, 8]):
        found = find_near(segment, np.array(trio, np.uint64), 4).tolist()
        rarest = min(trio, key=lambda t: int((hashes == t).sum()))
        expected = []
        for at in np.flatnonzero(hashes == rarest).tolist():
            doc = np.searchsorted(firsts, at, "right")
            near = hashes[max(at - 4, firsts[doc - 1]):min(at + 5, firsts[doc])].tolist()
            if all(t in near for t in trio):
                expected.append(at)
        assert found == expected
    assert not len(find_near(segment, np.array([1, 99], np.uint64), 4))


def test_documents_get_proximity_matches(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 300)
    passage = words(70, 13)
    loose = " ".join([*words(71, 30), *passage[6:], "between", *passage[:6], *words(72, 30)])
    far = " ".join([*passage[:6], *words(73, 60), *passage[6:]])
    texts = [loose, far, " ".join(passage), " ".join(passage[:12]), None, ""]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination(documents(spark, texts), items).collect()}
    assert {k: r["near_ids"] for k, r in found.items()} == {0: ["7"], 1: [], 2: ["7"], 3: [], 4: [], 5: []}
    assert [k for k, r in found.items() if r["contaminated"]] == [2]


def test_null_and_shared_ids_are_judged_by_text(spark):
    passage, clean = " ".join(words(90, 20)), " ".join(words(91, 20))
    docs = spark.createDataFrame([(1, passage), (1, clean), (None, passage), (None, clean)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert {tuple(r) for r in without_contaminated(docs, items).collect()} == {(1, clean), (None, clean)}
