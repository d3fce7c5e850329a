"""Numbers that describe the form of a whole text, for classifiers.

Worked out for many documents at once from their UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from henhouse.llm.text_arrays import LOWER, count_bytes, hash_spans, utf8_pieces, word_spans
from henhouse.session import package_on_workers

#: Names of the statistics, in the order of their columns.
NAMES = ("bytes_log", "upper", "lower", "digits", "other_letters", "stops", "symbols", "spaces", "line_ends",
         "word_length", "words_per_line", "distinct_words", "distinct_lines", "words_log")


def _kind(*ranges: tuple[int, int]) -> np.ndarray:
    kind = np.zeros(256, bool)
    for low, high in ranges:
        kind[low:high + 1] = True
    return kind


_SPACE = _kind((9, 13), (32, 32))
_STOPS = _kind((33, 34), (39, 41), (44, 46), (58, 59), (63, 63))
_SHARES = (_kind((65, 90)), _kind((97, 122)), _kind((48, 57)), _kind((128, 255)), _STOPS,
           _kind((33, 47), (58, 64), (91, 96), (123, 126)) & ~_STOPS, _SPACE, _kind((10, 10)))


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of different hashes in each row."""
    if len(bounds) == 2:
        return np.array([len(np.unique(hashes))])
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)]
    return np.bincount(owner[new], minlength=len(bounds) - 1)


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; all zero for an empty one."""
    sizes = np.diff(offsets)
    columns = [np.log1p(sizes)]
    columns += [count_bytes(kind, data, offsets) / np.maximum(sizes, 1) for kind in _SHARES]
    folded = LOWER[data]
    starts, ends, words = word_spans(data, offsets, ~_SPACE[data])
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    line_starts, line_ends, lines = word_spans(data, offsets, data != 10)
    n_words, n_lines = np.diff(words), np.diff(lines)
    columns += [(lengths[words[1:]] - lengths[words[:-1]]) / np.maximum(n_words, 1), n_words / np.maximum(n_lines, 1),
                _distinct(hash_spans(folded, starts, ends), words) / np.maximum(n_words, 1),
                _distinct(hash_spans(folded, line_starts, line_ends), lines) / np.maximum(n_lines, 1), np.log1p(n_words)]
    return np.column_stack(columns)


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and ``statistics``, an array in the order of ``NAMES``.

    Null texts count as empty. An input column called ``statistics`` is replaced.
    """
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        parts = [describe(data, offsets) for _, data, offsets in utf8_pieces(texts)]
        return as_lists(np.concatenate([np.zeros((0, len(NAMES))), *parts]))

    package_on_workers(docs.sparkSession)
    keep = [name for name in keep if name != "statistics"]
    return docs.select(*keep, statistics("text").alias("statistics"))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Rows of a matrix as a column of arrays."""
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def as_matrix(column: pa.Array) -> np.ndarray:
    """Rows of the ``statistics`` column as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), len(NAMES))
