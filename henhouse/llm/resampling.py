"""Draw the documents that look most like a target text, by importance resampling.

Words and word pairs fall into buckets by the CRC-32 of their text. A bucket's
gain is the logarithm of how much commoner it is in the target than in the
corpus, a document's weight the mean gain of its features. Gumbel noise on the
weights turns "take the highest scores" into a draw without replacement in which
a document's chance grows with its likeness to the target.

Each text is scanned once. Its words, lower-cased and one space apart, pass
through one running CRC, and the CRC of any run of words follows from the two
states at its ends: appending bytes acts on a state as a linear map over GF(2),
so the earlier state, moved on by the run's length, cancels out of the later one.
The buckets found are stored; counting and weighing read those, not the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.llm.text_arrays import LOWER, WORD, utf8_pieces
from henhouse.session import materialise, package_on_workers

#: Bytes to words: lower-case letters, digits and all non-ASCII bytes stay, the rest become spaces.
_TO_WORDS = bytes(int(x) if WORD[x] else 32 for x in LOWER)
#: Bytes of a text scanned at once.
SLICE_BYTES = 1 << 20
#: Runs of up to so many bytes have a table of their own.
SHORT_RUN = 63
_ONES, _LOW = np.uint32(0xFFFFFFFF), np.uint32(255)


def _byte_steps() -> np.ndarray:
    """The change of a CRC-32 state's low byte when one zero byte is appended."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0))
    return steps


_STEP = _byte_steps()
_SHIFTS: list[np.ndarray] = []
_SHORT: list[np.ndarray] = []


def _shift_tables(power: int) -> np.ndarray:
    """Four tables, one for each byte of a state, that append ``2 ** power`` zero bytes."""
    while len(_SHIFTS) <= power:
        if _SHIFTS:
            _SHIFTS.append(_apply(_SHIFTS[-1], _SHIFTS[-1]))
        else:
            states = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
            _SHIFTS.append(_STEP[states & 255] ^ (states >> np.uint32(8)))
    return _SHIFTS[power]


def _apply(tables: np.ndarray, states: np.ndarray) -> np.ndarray:
    return (tables[0][states & 255] ^ tables[1][(states >> np.uint32(8)) & 255]
            ^ tables[2][(states >> np.uint32(16)) & 255] ^ tables[3][states >> np.uint32(24)])


def _tables_for(length: int) -> np.ndarray:
    """Four tables that append ``length`` zero bytes."""
    tables = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for power in range(length.bit_length()):
        if length >> power & 1:
            tables = _apply(_shift_tables(power), tables)
    return tables


def moved_on(states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC states after ``lengths`` more zero bytes."""
    if not _SHORT:
        _SHORT.append(np.stack([_tables_for(n) for n in range(SHORT_RUN + 1)], axis=1).reshape(4, -1))
    at = np.minimum(lengths, SHORT_RUN) << 8
    moved = _SHORT[0][0].take(at | (states & _LOW))
    for k in range(1, 4):
        moved ^= _SHORT[0][k].take(at | ((states >> np.uint32(8 * k)) & _LOW))
    for k in np.flatnonzero(lengths > SHORT_RUN).tolist():
        tables = _tables_for(int(lengths[k]) - SHORT_RUN)
        moved[k:k + 1] = _apply(tables, moved[k:k + 1])
    return moved


def run_crcs(before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of runs of bytes from the running states before and after each."""
    return after ^ moved_on(before ^ _ONES, lengths) ^ _ONES


def run_buckets(words: list[bytes], counts: np.ndarray, most_words: int,
                buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``most_words`` words, ordered by last word, and the number ending at each word.

    ``words`` are those of several texts in a row and ``counts`` how many each has; runs stay within a text.
    """
    states = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0),
                         np.uint32, len(words) + 1) ^ _ONES
    after_space = _STEP[(states[:-1] ^ np.uint32(32)) & _LOW] ^ (states[:-1] >> np.uint32(8))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends])[:len(words)] + 1
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)  # within the word's text
    found = np.zeros((len(words), most_words), np.uint32)
    for n in range(min(most_words, len(words))):
        first = len(words) - n
        found[n:, n] = run_crcs(after_space[:first], states[n + 1:], ends[n:] - starts[:first]) % np.uint32(buckets)
    real = place[:, None] >= np.arange(most_words)
    return found[real], np.minimum(place + 1, most_words)


def features_of(data: np.ndarray, offsets: np.ndarray, most_words: int,
                buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of some texts in order, and each text's number of words and of features."""
    text = data.tobytes().translate(_TO_WORDS)
    if len(offsets) > 2 or len(text) <= SLICE_BYTES:
        parts = [text[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        found, ending = run_buckets(list(chain.from_iterable(parts)), counts, most_words, buckets)
        sums = np.concatenate([[0], np.cumsum(ending)])
        ends = np.cumsum(counts)
        return found, counts, sums[ends] - sums[ends - counts]
    at, count, known, slices = 0, 0, [], []
    while at < len(text):  # a long text, in slices that start with the last words of the slice before
        cut = text.find(b" ", at + SLICE_BYTES)
        cut = len(text) if cut < 0 else cut
        words = known + text[at:cut].split()
        found, ending = run_buckets(words, np.array([len(words)]), most_words, buckets)
        slices.append(found[ending[:len(known)].sum():])
        at, count = cut, count + len(words) - len(known)
        known = words[len(words) - most_words + 1:] if len(words) >= most_words else words
    found = np.concatenate(slices)
    return found, np.array([count]), np.array([len(found)])


def with_features(docs: DataFrame, keep: list[str], most_words: int, buckets: int) -> DataFrame:
    """The columns in ``keep``, ``n_words`` and ``features``, the buckets of a text as unsigned numbers.

    Numbers have two bytes for up to 65,536 buckets, else four. Null texts have no words.
    """
    width = _bucket_type(buckets)

    @F.arrow_udf("struct<n_words long, features binary>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, features = [], []
            for _, data, offsets in utf8_pieces(texts):
                found, n_words, n_found = features_of(data, offsets, most_words, buckets)
                packed, ends = found.astype(width).tobytes(), np.cumsum(n_found) * width.itemsize
                counts += n_words.tolist()
                features += [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(features, pa.binary())],
                                             ["n_words", "features"])

    package_on_workers(docs.sparkSession)
    # called nondeterministic so that the two fields don't take a run each
    return (docs.select(*keep, run.asNondeterministic()("text").alias("_found"))
            .select(*keep, "_found.n_words", "_found.features"))


def _bucket_type(buckets: int) -> np.dtype:
    return np.dtype("<u2" if buckets <= 1 << 16 else "<u4")


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the ``features`` of all rows."""
    width = _bucket_type(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                counts += np.bincount(np.frombuffer(features.as_buffer(), width), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    totals = featured.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in totals.collect():  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the target, rounded down.

    Every bucket counts once more than it occurs, so that absent ones have a gain too.
    """
    corpus_all, target_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_all / ((s + 1.0) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``features`` by ``n_features`` and ``weight``, the mean gain rounded down (zero without features)."""
    width, shared = _bucket_type(len(gains)), featured.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("long")
    def weight(column: pa.Array) -> pa.Array:
        rows = (np.frombuffer(features.as_buffer(), width) for features in column)
        return pa.array([int(shared.value[row].sum()) // max(len(row), 1) for row in rows], pa.int64())

    return featured.withColumns({"n_features": (F.octet_length("features") / width.itemsize).cast("long"),
                                 "weight": weight("features")}).drop("features")


def gumbel_noise(seed: int) -> Column:
    """A thousand times a standard Gumbel value, rounded down, that depends on the seed and ``doc_id`` alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             most_words: int = 2, buckets: int = 10_000, keep: list[str] | None = None) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with ``min_words`` words.

    Both tables have whole texts in ``text``. Returns one row per input row:
    ``doc_id``, the columns in ``keep``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``, the place among the
    documents drawn, null for the others. Ties go to the smaller ``doc_id``,
    nulls first. Null and empty texts have weight zero. With an empty target
    all gains follow from the corpus alone; an empty table stays empty.

    Scores are whole numbers in a range of about 100,000 values, whatever the
    size of the corpus: counting documents by score gives each score its first
    rank, and only documents of equal score are sorted among themselves.
    """
    keep = ["doc_id", *(keep or ())]
    featured = materialise(with_features(docs, keep, most_words, buckets), "text-features")
    gains = bucket_gains(bucket_counts(featured, buckets),
                         bucket_counts(with_features(target, [], most_words, buckets), buckets))
    scored = materialise(with_weights(featured, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)),
                         "document-scores")
    enough = F.col("n_words") >= min_words
    counts = scored.where(enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)  # one row per score
    places = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
                           F.floor(percent * F.sum("n").over(Window.partitionBy()) / 100).alias("wanted"))
    order = Window.partitionBy("score", enough).orderBy("doc_id")
    place = F.when(enough, F.col("above") + F.row_number().over(order))
    return (scored.join(F.broadcast(places), "score", "left")
            .withColumn("rank", place.cast("long"))
            .select(*keep, "n_words", "n_features", "weight", "score",
                    F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).alias("rank")))


def drawn(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The documents drawn by :func:`resample`; columns stay as they are."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return resample(rows, target, keep=["_row"], **settings).where("rank IS NOT NULL").select("_row.*")
