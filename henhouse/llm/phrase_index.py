"""A positional inverted index of a corpus, and exact phrase search in it.

The index is cut by documents: each row of the index table covers a run of
whole documents and holds every word of theirs as a list of positions. A
search looks phrases up in every row on its own, so documents, postings and
matches never move between tasks. For one phrase, the position list of its
rarest word gives the candidates; the lists of the other words, rarest first,
are shifted by their offset in the phrase and intersected with them.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from henhouse.llm.text_arrays import utf8_pieces, word_hashes
from henhouse.session import materialise, package_on_workers

#: Text covered by one row of the index; a longer document has its own row.
SEGMENT_BYTES = 2 << 20
#: Text of the phrases sought in one pass over the index.
PASS_BYTES = 32 << 20
_INDEX_SCHEMA = ("segment string, doc_ids array<{id}>, doc_words array<long>, "
                 "terms binary, list_starts binary, positions binary")
_MATCH_SCHEMA = "segment string, document int, item_id {id}, start long, stop long"


class Segment(NamedTuple):
    """Terms in ascending order; the positions of term i are lists[starts[i]:starts[i + 1]]."""

    first_words: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    positions: np.ndarray


def build_segment(words: np.ndarray, first_words: np.ndarray) -> Segment:
    """Invert a run of documents' words, given as hashes."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    starts = np.flatnonzero(np.concatenate([[len(words) > 0], ordered[1:] != ordered[:-1]])[:len(words)])
    return Segment(first_words, ordered[starts], np.append(starts, len(words)), order)


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def find_phrase(segment: Segment, phrase: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Ascending start positions of a phrase whose words are terms number ``rows``."""
    lists = sorted(range(len(phrase)), key=lambda k: segment.starts[rows[k] + 1] - segment.starts[rows[k]])
    at = None
    for offset in lists:
        places = segment.positions[segment.starts[rows[offset]]:segment.starts[rows[offset] + 1]] - offset
        at = places if at is None else at[_within(at, places)]
        if not len(at):
            return at
    ends = segment.first_words[np.searchsorted(segment.first_words, at, "right")]
    return at[(at >= 0) & (at + len(phrase) <= ends)]


def find_near(segment: Segment, words: np.ndarray, span: int) -> np.ndarray:
    """Positions of the rarest of ``words`` that have all others within ``span`` words.

    "Within" counts both directions and stays inside a document.
    """
    rows = np.searchsorted(segment.terms, words)
    if not len(segment.terms) or not _within(words, segment.terms).all():
        return np.zeros(0, np.int64)
    return _near(segment, rows, span)


def _near(segment: Segment, rows: np.ndarray, span: int) -> np.ndarray:
    """``find_near`` for words that are terms number ``rows``."""
    lists = sorted((segment.positions[segment.starts[r]:segment.starts[r + 1]] for r in rows), key=len)
    at = lists[0]
    document = np.searchsorted(segment.first_words, at, "right")
    low = np.maximum(at - span, segment.first_words[document - 1])
    high = np.minimum(at + span + 1, segment.first_words[document])
    for places in lists[1:]:
        fits = np.searchsorted(places, low) < np.searchsorted(places, high)
        at, low, high = at[fits], low[fits], high[fits]
        if not len(at):
            break
    return at


def build_index(docs: DataFrame) -> DataFrame:
    """Index all words of ``text``; one row per run of documents, written to shared storage.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. Null and empty texts are indexed without words.
    """
    schema = _INDEX_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in utf8_pieces(batch.column(1), SEGMENT_BYTES):
                hashes, first_words = hash_texts(batch.column(1)[rows])
                segment = build_segment(hashes, first_words)
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid4().hex]),
                    pa.array([batch.column(0)[rows].to_pylist()], pa.list_(batch.column(0).type)),
                    pa.array([np.diff(first_words)], pa.list_(pa.int64())), pa.array([segment.terms.tobytes()]),
                    pa.array([segment.starts.astype(np.uint32).tobytes()]),
                    pa.array([segment.positions.astype(np.uint32).tobytes()])],
                    ["segment", "doc_ids", "doc_words", "terms", "list_starts", "positions"])

    package_on_workers(docs.sparkSession)
    return materialise(docs.select("doc_id", "text").mapInArrow(run, schema), "phrase-index")


def hash_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, one after another, and the first word of each; a few texts at a time to save memory."""
    hashes, bounds, words = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, data, offsets in utf8_pieces(texts):
        found, first = word_hashes(data, offsets)
        hashes.append(found)
        bounds.append(first[1:] + words)
        words += len(found)
    return np.concatenate(hashes), np.concatenate(bounds)


def item_windows(first_words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first word and size of every run of ``window`` words; shorter items are one run."""
    counts = np.diff(first_words)
    sizes = np.minimum(counts, window)
    runs = np.where(counts > 0, counts - sizes + 1, 0)
    item = np.repeat(np.arange(len(counts)), runs)
    return item, np.arange(len(item)) + (first_words[:-1] - np.cumsum(runs) + runs)[item], sizes[item]


def merged_spans(places: np.ndarray, size: int,
                 first_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, stop) of equally long spans, merged where they overlap or touch."""
    places = np.unique(places)
    document = np.searchsorted(first_words, places, "right") - 1
    new = np.concatenate([[True], (places[1:] > places[:-1] + size) | (document[1:] != document[:-1])])
    return document[new], places[new], places[np.append(new[1:], True)] + size


def find_items(index: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """All places where a window of an item's words occurs in indexed documents.

    ``items`` has ``item_id`` and ``text``. Returns ``segment``, ``document``
    (row within the segment), ``item_id``, ``start`` and ``stop``: word
    positions in the segment; overlapping windows of an item are merged.
    """
    return _search(index, items, window, None)


def find_items_near(index: DataFrame, items: DataFrame, window: int = 13, span: int = 20) -> DataFrame:
    """All places where the words of an item's window stand close together, in any order.

    Takes and returns what ``find_items`` does, but the positions are those of
    the window's rarest word in the segment, where all its other words are
    within ``span`` words of it in the same document. Neighbouring positions of
    an item are merged.
    """
    return _search(index, items, window, span)


def _search(index: DataFrame, items: DataFrame, window: int, span: int | None) -> DataFrame:
    """Exact matches of the items' windows, or proximity matches if there is a ``span``.

    Items are sought in passes of bounded size over the index. The matches of a
    pass are written before the next one starts, so the driver and every task
    hold the words of one pass's items at a time, each word once.
    """
    def searcher(ids: list, words: np.ndarray, first_words: np.ndarray, id_type: pa.DataType):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, starts, sizes = item_windows(first_words, window)
            for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows)):
                segment = Segment(np.concatenate([[0], np.cumsum(row["doc_words"])]).astype(np.int64),
                                  np.frombuffer(row["terms"], np.uint64),
                                  np.frombuffer(row["list_starts"], np.uint32).astype(np.int64),
                                  np.frombuffer(row["positions"], np.uint32).astype(np.int64))
                if not len(segment.terms):
                    continue
                terms = np.searchsorted(segment.terms, words)
                missing = np.concatenate([[0], np.cumsum(~_within(words, segment.terms))])
                found: dict = {}
                for k in np.flatnonzero(missing[starts + sizes] == missing[starts]):
                    part = slice(starts[k], starts[k] + sizes[k])
                    at = find_phrase(segment, words[part], terms[part]) if span is None \
                        else _near(segment, terms[part], span)
                    if len(at):
                        found.setdefault((ids[items[k]], int(sizes[k]) if span is None else 1), []).append(at)
                for (item_id, size), places in found.items():
                    spans = merged_spans(np.concatenate(places), size, segment.first_words)
                    rows = len(spans[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"]] * rows), pa.array(spans[0], pa.int32()),
                         pa.array([item_id] * rows, id_type), pa.array(spans[1]), pa.array(spans[2])],
                        ["segment", "document", "item_id", "start", "stop"])
        return run

    package_on_workers(index.sparkSession)
    id_type = items.schema["item_id"].dataType
    schema = _MATCH_SCHEMA.format(id=id_type.simpleString())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(size / PASS_BYTES) or 1
    found = index.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        sought = part.where(F.octet_length("text") > 0).select("item_id", "text").toArrow()
        if sought.num_rows:
            run = searcher(sought["item_id"].to_pylist(), *hash_texts(sought["text"]), to_arrow_type(id_type))
            found = found.union(materialise(index.mapInArrow(run, schema), "phrase-matches"))
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20,
                  span: int | None = 20) -> DataFrame:
    """How much of every document consists of passages of test items.

    Returns, per row of ``docs``, ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any window of an item that occurs), ``item_ids`` (sorted as text,
    each once) and ``contaminated``: some words are hit, and they are at least
    one in ``one_in``. ``near_ids`` names, in the same form, the items that have
    a window whose words all stand within ``span`` words of its rarest one; it
    decides nothing and is left out if ``span`` is None. Texts without words are never contaminated; items
    without words or with a null text match nothing. Repeated rows repeat.
    """
    index = build_index(docs)
    spans = F.array_sort(F.collect_list(F.struct("start", "stop")))
    fold = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stop")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0).cast("long"), span["stop"] - F.greatest(seen["stop"], span["start"]))).alias("n"),
            F.greatest(seen["stop"], span["stop"]).alias("stop")), lambda seen: seen["n"])
    hits = (find_items(index, items, window).groupBy("segment", "document")
            .agg(fold.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    every = (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("document", "d"))
             .select("segment", "document", F.col("d.doc_ids").alias("doc_id"), F.col("d.doc_words").alias("n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    found, names = every.join(hits, ["segment", "document"], "left"), ["item_ids"]
    if span is not None:
        near = (find_items_near(index, items, window, span).groupBy("segment", "document")
                .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("near_ids")))
        found, names = found.join(near, ["segment", "document"], "left"), ["item_ids", "near_ids"]
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        *(F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in names),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, **settings: int) -> DataFrame:
    """Drop the documents that test items contaminate; columns stay as they are.

    Every row is judged by its text alone, so null and repeated ids don't matter.
    """
    key = F.xxhash64("text")
    found = contamination(docs.select(key.alias("doc_id"), "text"), items, span=None, **settings)
    found = found.where("contaminated").select(F.col("doc_id").alias("_contaminated")).distinct()
    return docs.join(materialise(found, "contaminated-texts"), key == F.col("_contaminated"), "left_anti")
