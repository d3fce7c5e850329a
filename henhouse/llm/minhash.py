"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; its hash picks a bin and competes for the bin's
minimum. Bins that stay empty take over another bin's value, chosen by a fixed
random sequence per bin, so two texts fill them alike. Only the low bits of each
bin are stored. Two fingerprints agree in a bin with the texts' Jaccard
likeness, plus the chance that low bits agree anyway, which is taken off again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from henhouse.llm.text_arrays import scramble, utf8_pieces, word_hashes
from henhouse.session import package_on_workers

#: Bins of a fingerprint (a power of two) and bits kept of each; 128 bytes together.
BINS, BITS = 256, 4
_EMPTY = np.uint64(2**64 - 1)
#: Words of one long text whose shingles are hashed at once.
BLOCK_WORDS = 1 << 20


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and its row.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    widths = np.minimum(counts, size)
    runs = np.where(counts > 0, counts - widths + 1, 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(owner)) + (bounds[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]))[owner]
    total = np.zeros(len(owner), np.uint64)
    for k in range(size):
        inside = k < widths[owner]
        total[inside] = scramble(total[inside] * np.uint64(0x9E3779B97F4A7C15) + words[start[inside] + k])
    return total, owner


def fill_empty(bins: np.ndarray) -> np.ndarray:
    """Give every empty bin the value of a full one; rows that are all empty become zero."""
    bins[(bins == _EMPTY).all(axis=1)] = 0
    full = bins != _EMPTY
    places = np.arange(bins.shape[1], dtype=np.uint64)
    turn = 0
    rows, empty = np.nonzero(~full)
    while len(rows):
        turn += 1
        source = (scramble(places + np.uint64(turn << 20)) % np.uint64(bins.shape[1])).astype(np.int64)[empty]
        hit = full[rows, source]
        bins[rows[hit], empty[hit]] = bins[rows[hit], source[hit]]
        rows, empty = rows[~hit], empty[~hit]
    return bins


def sketch(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """Packed fingerprints, one row of bytes per text."""
    words, bounds = word_hashes(data, offsets)
    blocks = [(words, bounds)]
    if len(bounds) == 2:  # one text: blocks overlap by a shingle less a word, so each shingle is in one
        starts = range(0, max(len(words) - shingle_words, 0) + 1, BLOCK_WORDS)
        parts = [words[at:at + BLOCK_WORDS + shingle_words - 1] for at in starts]
        blocks = [(part, np.array([0, len(part)])) for part in parts]
    bins = np.full((len(offsets) - 1) * BINS, _EMPTY)
    for block in blocks:
        hashes, owner = shingle_hashes(*block, shingle_words)
        cell = owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
        np.minimum.at(bins, cell, hashes // np.uint64(BINS))
    low = (fill_empty(bins.reshape(-1, BINS)) % np.uint64(1 << BITS)).astype(np.uint8)
    return low[:, ::2] << BITS | low[:, 1::2]


def fingerprint_texts(docs: DataFrame, texts: dict[str, str], keep: list[str], shingle_words: int = 5) -> DataFrame:
    """Fingerprints of whole texts, for one or more text columns at once.

    ``texts`` maps a text column to the name of its fingerprint, a binary
    column; the columns in ``keep`` come along. Words are runs of ASCII
    letters, digits and non-ASCII characters, in lower case for A-Z. Texts
    without words, null texts included, have an all-zero fingerprint.
    """
    keep = [name for name in keep if name not in texts.values()]
    schema = T.StructType([*(docs.schema[name] for name in keep),
                           *(T.StructField(name, T.BinaryType()) for name in texts.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([row.tobytes() for _, data, offsets in utf8_pieces(column)
                                for row in sketch(data, offsets, shingle_words)], pa.binary())
                      for column in batch.columns[:len(texts)]]
            yield pa.RecordBatch.from_arrays([*batch.columns[len(texts):], *prints], schema.names)

    package_on_workers(docs.sparkSession)
    columns = [F.col(name).alias(f"_text{k}") for k, name in enumerate(texts)]
    return docs.select(*columns, *keep).mapInArrow(run, schema)


def bin_likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated Jaccard likeness of packed fingerprints, 0 to 1; null if either is null."""
    known = np.array(one.is_valid()) & np.array(other.is_valid())
    a, b = (np.frombuffer(b"".join(side.filter(pa.array(known)).to_pylist()), np.uint8).reshape(-1, BINS * BITS // 8)
            for side in (one, other))
    differs = a ^ b
    equal = ((differs >> BITS) == 0).sum(axis=1) + ((differs & ((1 << BITS) - 1)) == 0).sum(axis=1)
    chance = 0.5 ** BITS
    found = np.full(len(known), np.nan)
    found[known] = np.clip((equal / BINS - chance) / (1 - chance), 0, 1)
    return pa.array(found, mask=~known)


def likeness(one: str, other: str) -> Column:
    """Likeness of two fingerprint columns."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return bin_likeness(a, b)

    return compare(one, other)
