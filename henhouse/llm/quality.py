"""Quality scores from boosted trees over text statistics.

Trees grow on histograms: each statistic is cut into at most 64 bins, and the
best split of a node comes from sums per bin. All trees are complete and lie
in flat arrays, so a batch of documents walks every tree with a few numpy
lookups per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from henhouse.llm.text_statistics import as_matrix, text_statistics
from henhouse.session import materialise, package_on_workers

#: Labelled documents that train the trees, about; more change little and the driver holds them.
TRAINING_ROWS = 50_000


class Trees(NamedTuple):
    """Inner node k of a tree has children 2k + 1 and 2k + 2; rows of the arrays are trees."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


def predict(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    total, at = np.full(len(rows), trees.start), np.arange(len(rows))
    for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf):
        node = np.zeros(len(rows), np.int64)
        while len(rows) and node[0] < len(feature):
            node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
        total += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, count: int = 120, depth: int = 4, bins: int = 64,
              rate: float = 0.1, ridge: float = 1.0) -> Trees:
    """Boost ``count`` trees of ``depth`` levels on the logistic loss.

    Without rows of both labels the result is a constant.
    """
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature, cut = np.zeros((count, inner), np.int64), np.full((count, inner), np.inf)
    leaf = np.zeros((count, inner + 1))
    if len(set(labels.tolist())) < 2:
        return Trees(start, feature[:0], cut[:0], leaf[:0])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    codes = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
    total = np.full(len(rows), start)
    for tree in range(count):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            best = np.full(width, 1e-6)
            for k, own in enumerate(edges):
                cell = (node - first) * bins + codes[:, k]
                s, b = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, bend))
                gain = (s ** 2 / (b + ridge) + (s[:, -1:] - s) ** 2 / (b[:, -1:] - b + ridge)
                        - s[:, -1:] ** 2 / (b[:, -1:] + ridge))[:, :len(own)]
                if not len(own):
                    continue
                pick = gain.argmax(axis=1)
                better = gain.max(axis=1) > best
                best = np.maximum(best, gain.max(axis=1))
                feature[tree, first:first + width][better] = k
                cut[tree, first:first + width][better] = own[pick[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > cut[tree, node])
        ends = node - inner
        leaf[tree] = rate * np.bincount(ends, slope, inner + 1) / (np.bincount(ends, bend, inner + 1) + ridge)
        total += leaf[tree, ends]
    return Trees(start, feature, cut, leaf)


def training_rows(described: DataFrame, labels: DataFrame, label: str,
                  most: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of about ``most`` labelled documents, spread evenly by id."""
    labelled = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = -(-labelled.count() // most) or 1
    rows = (described.join(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0), "doc_id")
            .select("statistics", "label").limit(2 * most).toArrow())
    if not rows.num_rows:
        return np.zeros((0, 0)), np.zeros(0)
    return as_matrix(rows["statistics"].combine_chunks()), np.array(rows["label"].to_pylist())


def score_quality(docs: DataFrame, labels: DataFrame, good_from: float = 0.7) -> DataFrame:
    """Score every whole text by how much it looks like texts of quality 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) of the documents to
    learn from. Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1
    from ``good_from`` on). Null texts count as empty and are scored too;
    repeated rows repeat. Without labels of both kinds every score is the same.
    """
    described = materialise(text_statistics(docs, ["doc_id"]), "text-statistics")
    rows, quality = training_rows(described, labels, "quality")
    trees = fit_trees(rows, quality.astype(float))
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("score double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = predict(trees, as_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    package_on_workers(docs.sparkSession)
    return (described.select("doc_id", "statistics").mapInArrow(run, schema)
            .withColumn("predicted", (F.col("score") >= good_from).cast("int")))
