"""Vectorised text helpers for tasks: Arrow strings as UTF-8 byte arrays.

A text column arrives in a task as one block of UTF-8 bytes plus offsets, so
words can be found and hashed for thousands of documents in a few numpy calls
instead of one Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone, block by block.
PIECE_BYTES = 1 << 20

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of lower-case words: digits, letters a-z and all non-ASCII characters.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def utf8_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for runs of rows of about ``limit`` bytes.

    ``offsets`` has one more entry than rows and starts at zero. Null texts
    are empty. A text longer than the limit forms a piece of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, what = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield slice(row, stop), data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def between_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut one long text into blocks of about ``PIECE_BYTES``, each as (bytes, offsets).

    Runs of bytes for which the table ``inside`` holds stay whole. A piece of
    several texts comes back as it is.
    """
    at = 0
    while len(offsets) == 2 and len(data) - at > PIECE_BYTES:
        gaps = np.flatnonzero(~inside[data[at:at + PIECE_BYTES]])
        if len(gaps):
            stop = at + int(gaps[-1]) + 1
        else:  # one run longer than a block
            gap = ~inside[data[at:]]
            stop = at + int(gap.argmax()) + 1 if gap.any() else len(data)
        yield data[at:stop], np.array([0, stop - at])
        at = stop
    yield data[at:], np.array([0, len(data) - at]) if at else offsets


def count_bytes(kind: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row the table ``kind`` holds for."""
    before, total = np.zeros(len(offsets), np.int64), 0
    for at in range(0, len(data), PIECE_BYTES):
        sums = np.cumsum(kind[data[at:at + PIECE_BYTES]])
        rows = slice(*np.searchsorted(offsets, [at, at + len(sums)], "right"))
        before[rows] = total + sums[offsets[rows] - at - 1]
        total += sums[-1]
    return np.diff(before)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, cut at row borders.

    The third array gives each row's first run, with one entry more than rows.
    """
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[first], closes[last] = inside[first], inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (an invertible mix)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(name: str, factor: int) -> np.ndarray:
    if len(_POWERS.get(name, ())) <= PIECE_BYTES:
        powers = np.full(PIECE_BYTES + 1, factor, np.uint64)
        powers[0] = 1
        _POWERS[name] = np.multiply.accumulate(powers)
    return _POWERS[name]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes anywhere.

    Spans ascend and do not overlap. The sums over all bytes before a span's
    start and end are worked out block by block, so a long text needs little
    memory beside its spans.
    """
    inverse = pow(_FACTOR, -1, 2**64)
    up, down = _powers("up", _FACTOR), _powers("down", inverse)
    opened, closed, shift = (np.zeros(len(starts), np.uint64) for _ in range(3))
    total = 0
    for at in range(0, len(data), PIECE_BYTES):
        codes = _BYTE_CODES[data[at:at + PIECE_BYTES]]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=sums[1:])
        if at:
            sums = sums * np.uint64(pow(_FACTOR, at, 2**64)) + np.uint64(total)
        total = int(sums[-1])
        rows = slice(*np.searchsorted(starts, [at, at + len(codes)]))
        opened[rows] = sums[starts[rows] - at]
        shift[rows] = down[starts[rows] - at] * np.uint64(pow(inverse, at, 2**64))
        rows = slice(*np.searchsorted(ends, [at, at + len(codes)], "right"))
        closed[rows] = sums[ends[rows] - at]
    return scramble((closed - opened) * shift)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all rows, and each row's first word."""
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, WORD[data])
    return hash_spans(data, starts, ends), bounds
