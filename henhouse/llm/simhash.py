"""Near-duplicate documents by SimHash fingerprints of word shingles.

Every text becomes a 64-bit fingerprint; texts link when few bits differ.
Comparing all fingerprints is avoided by a coarser picture of them: cut the 64
bits into two-bit segments and keep only how many bits each segment has set.
The Manhattan distance of two such count vectors never exceeds the number of
differing bits, so a range join on the counts loses no link. The join uses a
grid: the segments form ``max_bits + agree`` groups, a close pair has at least
``agree`` groups with equal counts, and each choice of ``agree`` groups is one
grid whose cells hold the pairs to verify. Work per fingerprint is the number
of grids (35 by default), whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from henhouse.llm.components import connected_components
from henhouse.session import materialise, package_on_workers

HASH_SEED = 42
#: Shingles whose bits are counted at once.
VOTE_ROWS = 1 << 16
#: Cells up to this size are compared pair by pair, larger ones by search.
SMALL_CELL = 32
#: Cells beyond this size are divided further before the search.
LARGE_CELL = 1024
_ODD_BITS, _EVEN_BITS = 0x5555555555555555, -0x5555555555555556


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote, bit by bit, of the hashes of a text's shingles."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for row in range(0, count, VOTE_ROWS):
        stop = min(row + VOTE_ROWS, count)
        spans = zip(starts[row:stop].tolist(), ends[row + width - 1:stop + width - 1].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row per document: ``doc_id`` and ``fingerprint`` as a signed 64-bit number.

    Texts without words, null texts included, have fingerprint zero; texts of
    fewer words than a shingle are one shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    package_on_workers(docs.sparkSession)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment in unary: 00, 01 or 11.

    In this form the Manhattan distance of two count vectors is the number of
    differing bits of their codes.
    """
    either = fingerprint.bitwiseOR(F.shiftrightunsigned(fingerprint, 1)).bitwiseAND(F.lit(_ODD_BITS))
    both = fingerprint.bitwiseAND(F.shiftleft(fingerprint, 1)).bitwiseAND(F.lit(_EVEN_BITS))
    return either.bitwiseOR(both)


def grid_masks(max_bits: int, agree: int) -> list[int]:
    """Bit masks of the grids: every choice of ``agree`` of the segment groups."""
    groups = [sum(3 << 2 * s for s in part.tolist())
              for part in np.array_split(np.arange(32), max_bits + agree)]
    masks = [sum(chosen) for chosen in combinations(groups, agree)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _close(one: tuple, other: tuple, max_bits: int) -> np.ndarray:
    """Manhattan bound on the segment counts first, then the exact distance."""
    close = np.bitwise_count(one[1] ^ other[1]) <= max_bits
    return close & (np.bitwise_count(one[0] ^ other[0]) <= max_bits)


def _search_cell(nodes: np.ndarray, prints: np.ndarray, counts: np.ndarray,
                 max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly what the cell's close pairs connect.

    Each fingerprint reached is compared with those not reached yet, so a
    dense group of near copies costs about its size, not its square.
    """
    links, left = [], np.arange(len(nodes))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = _close((prints[at], counts[at]), (prints[left], counts[left]), max_bits)
            found = left[close]
            if len(found):
                links.append((np.full(len(found), nodes[at]), nodes[found]))
                queue.extend(found.tolist())
                left = left[~close]
    return links


def _divide_cell(nodes: np.ndarray, prints: np.ndarray, counts: np.ndarray,
                 max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of a large cell, found among fingerprints that agree in one of ``max_bits + 1`` sets of bits.

    A close pair differs in fewer bits than there are sets, so no link is lost, and
    unrelated fingerprints hardly ever meet.
    """
    links = []
    for first in range(max_bits + 1):
        shared = prints & np.uint64(sum(1 << bit for bit in range(first, 64, max_bits + 1)))
        order = np.argsort(shared, kind="stable")
        links += _links_in_cells(shared[order], nodes[order], prints[order], counts[order], max_bits, divided=True)
    return links


def _links_in_cells(cells: np.ndarray, nodes: np.ndarray, prints: np.ndarray, counts: np.ndarray,
                    max_bits: int, divided: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal cells."""
    links = []
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    sizes = np.diff(np.append(starts, len(cells)))
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        part = slice(start, start + size)
        search = _divide_cell if size > LARGE_CELL and not divided else _search_cell
        links += search(nodes[part], prints[part], counts[part], max_bits)
    last = np.repeat(starts + sizes, sizes)
    at = np.flatnonzero(np.repeat(sizes, sizes) <= SMALL_CELL)
    for step in range(1, SMALL_CELL):
        at = at[at + step < last[at]]
        if not len(at):
            break
        close = _close((prints[at], counts[at]), (prints[at + step], counts[at + step]), max_bits)
        links.append((nodes[at[close]], nodes[at[close] + step]))
    return links


def fingerprint_links(classes: DataFrame, max_bits: int = 4, agree: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between the ``node`` numbers of close fingerprints.

    ``classes`` has one row per distinct fingerprint. The links connect the
    same groups as all pairs within ``max_bits`` would; inside large cells
    redundant ones are left out. A task keeps the fingerprints of one cell in
    memory, 24 bytes each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def links() -> pa.RecordBatch:
            columns = [np.concatenate(parts) for parts in zip(*held)]
            found = _links_in_cells(*columns[:2], *(c.view(np.uint64) for c in columns[2:]), max_bits)
            a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) \
                if found else (np.zeros(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cells = columns[0]
            cut = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
            if cut or held and held[-1][0][-1] != cells[-1]:
                held.append([c[:cut] for c in columns])
                yield links()
                held = []
            held.append([c[cut:] for c in columns])
        if held:
            yield links()

    package_on_workers(classes.sparkSession)
    counts = segment_counts(F.col("fingerprint"))
    grids = F.array(*[F.xxhash64(F.lit(n), counts.bitwiseAND(F.lit(mask)))
                      for n, mask in enumerate(grid_masks(max_bits, agree))])
    return (classes.where(F.col("node").isNotNull())
            .select(F.explode(grids).alias("cell"), F.col("node").cast("long").alias("node"),
                    "fingerprint", counts.alias("counts"))
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    agree: int = 3) -> DataFrame:
    """Group documents whose fingerprints connect through links of few bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links reach, the document's
    own included. One row per input row: repeated rows repeat. Rows without a
    ``doc_id`` get their group's number but connect no groups; a group of only
    such rows has a null number. Other columns are ignored.
    """
    prints = materialise(fingerprints(docs, shingle_words), "fingerprints")
    classes = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                          "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, max_bits, agree))
    named = (classes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, agree: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group, once.

    Columns stay as they are. Repeated rows are kept once. Rows are told apart
    by id and text, so those with null or shared ids are grouped by their own
    text; a group keeps a row without an id only if it has no other.
    """
    keys = {"_unnamed": F.col("doc_id").isNull(), "_text_key": F.xxhash64("text")}
    row = F.struct(keys["_unnamed"].alias("unnamed"), "doc_id", keys["_text_key"].alias("text_key"))
    prints = materialise(fingerprints(docs.select(row.alias("doc_id"), "text"), shingle_words), "fingerprints")
    classes = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                          .withColumn("node", F.col("fingerprint")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, max_bits, agree))
    named = classes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    kept = named.groupBy("group").agg(F.min("first").alias("kept"))
    copies = (prints.join(named.join(kept, "group").select("fingerprint", "kept"), "fingerprint")
              .where(~F.col("doc_id").eqNullSafe(F.col("kept")))
              .select(F.col("doc_id.unnamed").alias("_unnamed"), F.col("doc_id.text_key").alias("_text_key"),
                      F.xxhash64("doc_id.doc_id").alias("_id_key")).distinct())
    # the same plain keys in both steps, so that whole texts are shuffled once
    keyed = docs.withColumns({**keys, "_id_key": F.xxhash64("doc_id")})
    names = ["_unnamed", "_id_key", "_text_key"]
    return (keyed.join(materialise(copies, "near-copies"), names, "left_anti")
            .dropDuplicates([*names, "doc_id", "text"]).select(docs.columns))
