"""Language identification by mixtures: which languages a text holds, and how much of each.

Character trigrams are counted per language over all labelled documents. A
text is then a mixture: each of its words was written in one language, whose
trigram frequencies give the word's likelihood. Expectation maximisation
estimates the share of every language, and a penalised likelihood decides how
many languages the text really needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from henhouse.llm.text_arrays import between_words, utf8_pieces, word_spans
from henhouse.session import package_on_workers

#: Trigrams fall into this many counters per language.
BUCKETS = 1 << 15
#: Rounds of expectation maximisation; shares change little after a few.
ROUNDS = 12
#: Log-likelihood that one more language must gain, per log of the word count.
PENALTY = 1.5
UNDETERMINED = "und"
#: Words of one long text weighed at once.
BLOCK_WORDS = 1 << 18

#: Bytes of words: letters a-z and non-ASCII characters; the rest separates.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every trigram, first trigram of every word, first word of every row.

    A word counts with one separator on each side, so it has as many trigrams
    as bytes, and short words and word ends tell languages apart.
    """
    starts, ends, bounds = word_spans(data, offsets, _LETTER[data])
    sizes = ends - starts
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(firsts[-1]) + np.repeat(starts - firsts[:-1], sizes)
    middle = data[at].astype(np.uint32)
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    before[firsts[:-1]] = after[firsts[1:] - 1] = 32
    keys = (before << np.uint32(16) | middle << np.uint32(8) | after) * np.uint32(0x9E3779B1)
    return (keys >> np.uint32(17)).astype(np.int64), firsts, bounds


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in ``lang`` and their trigram log-probabilities, from all labelled rows.

    Tasks count trigrams per language; Spark adds the counts up. The driver
    receives at most ``BUCKETS`` numbers per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist())
            for rows, data, offsets in utf8_pieces(pc.utf8_lower(batch.column(0))):
                for part, part_offsets in between_words(data, offsets, _LETTER):
                    keys, firsts, bounds = trigrams(part, part_offsets)
                    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts[bounds]))
                    for lang in np.unique(langs[rows]).tolist():
                        own = keys[(langs[rows] == lang)[owner]]
                        totals[lang] = totals.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], ["lang", "bucket", "n"])

    package_on_workers(docs.sparkSession)
    rows = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[rows["bucket"], np.searchsorted(langs, rows["lang"])] += rows["n"]
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def word_log_likelihoods(data: np.ndarray, offsets: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of every word in every language, and the first word of each text."""
    found, bounds = [np.zeros((0, logs.shape[1]), logs.dtype)], np.zeros(len(offsets), np.int64)
    for part, part_offsets in between_words(data, offsets, _LETTER):
        keys, firsts, part_bounds = trigrams(part, part_offsets)
        if len(keys):
            found.append(np.add.reduceat(logs[keys], firsts[:-1], axis=0))
        bounds += part_bounds
    return np.concatenate(found), bounds


def _blocks(firsts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The words of several texts at once, or of one long text block by block."""
    if len(firsts) > 2:
        yield slice(0, firsts[-1]), firsts
        return
    for at in range(0, firsts[-1], BLOCK_WORDS):
        stop = min(at + BLOCK_WORDS, firsts[-1])
        yield slice(at, stop), np.array([0, stop - at])


def _fit(likelihoods: np.ndarray, firsts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the texts' log-likelihoods.

    ``likelihoods`` has a row per word, ``firsts`` the first word of each text
    and the number of words; every text has a word.
    """
    sizes = np.diff(firsts)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        total = np.zeros(allowed.shape)
        for words, own in _blocks(firsts):
            joint = likelihoods[words] * np.repeat(shares, np.diff(own), axis=0)
            joint /= joint.sum(axis=1, keepdims=True)
            total += np.add.reduceat(joint, own[:-1], axis=0)
        shares = total / sizes[:, None]
    gained = np.zeros(len(sizes))
    for words, own in _blocks(firsts):
        mixed = (likelihoods[words] * np.repeat(shares, np.diff(own), axis=0)).sum(axis=1)
        gained += np.add.reduceat(np.log(mixed), own[:-1])
    return shares, gained


def infer_mixtures(word_logs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text: of the selected set, and of all languages.

    Starts from the best single language. Where the mixture of all languages
    could gain more than the penalty, languages are added one at a time while
    the best addition does.
    """
    top = word_logs.max(axis=1, keepdims=True)
    relative = np.maximum(word_logs - top, -30)
    likelihoods = np.exp(relative)
    sizes, count = np.diff(firsts), word_logs.shape[1]
    single = np.add.reduceat(relative, firsts[:-1], axis=0, dtype=np.float64)
    chosen = np.eye(count)[single.argmax(axis=1)]
    selected, best = chosen.copy(), single.max(axis=1).astype(np.float64)
    full, bound = _fit(likelihoods, firsts, np.ones((len(sizes), count)))
    price = PENALTY * np.log(sizes + 1)
    active = np.flatnonzero(bound > best + price)
    while len(active):
        words = np.repeat(np.isin(np.arange(len(sizes)), active), sizes)
        part, part_firsts = likelihoods[words], np.concatenate([[0], np.cumsum(sizes[active])])
        trials = []
        for k in range(count):
            wider = chosen[active].copy()
            wider[:, k] = 1
            trials.append((*_fit(part, part_firsts, wider), wider))
        gains = np.stack([logs for _, logs, _ in trials])
        pick = gains.argmax(axis=0)
        better = gains.max(axis=0) > best[active] + price[active]
        for k in range(count):
            rows = np.flatnonzero(better & (pick == k))
            selected[active[rows]], chosen[active[rows]] = trials[k][0][rows], trials[k][2][rows]
            best[active[rows]] = trials[k][1][rows]
        active = active[better]
        active = active[(chosen[active] == 0).any(axis=1) & (bound[active] > best[active] + price[active])]
    return selected, full


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray],
                       keep: list[str] | None = None) -> DataFrame:
    """The languages of every whole text.

    Returns the columns named in ``keep`` (``doc_id`` by default) and
    ``lang_pred`` (the language with the largest share), ``score`` (that
    language's share of the text when all languages compete, 0 to 1) and
    ``languages``, a map from each selected language to its share; these
    replace input columns of the same name. Null texts and texts without a
    letter are ``und`` with score 0 and an empty map, as is every text when no
    language was learnt. Every row is judged by its text alone.
    """
    langs, logs = model
    answer = "lang_pred string, score double, languages map<string, double>"

    @F.arrow_udf(f"struct<{answer}>")
    def judge(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        mixtures: list[dict] = [{} for _ in names]
        known = lettered.to_numpy(zero_copy_only=False).astype(bool)
        for rows, data, offsets in utf8_pieces(pc.utf8_lower(texts)):
            words, bounds = word_log_likelihoods(data, offsets, logs)
            usable = np.flatnonzero(known[rows] & (np.diff(bounds) > 0)) if langs else np.zeros(0, int)
            if not len(usable):
                continue
            kept = np.repeat(np.isin(np.arange(len(offsets) - 1), usable), np.diff(bounds))
            shares, full = infer_mixtures(words[kept], np.concatenate([[0], np.cumsum(np.diff(bounds)[usable])]))
            picks = shares.argmax(axis=1)
            scores[rows.start + usable] = np.clip(full[np.arange(len(usable)), picks], 0, 1)
            for row, own, pick in zip((rows.start + usable).tolist(), shares.tolist(), picks.tolist()):
                names[row] = langs[pick]
                mixtures[row] = {lang: share for lang, share in zip(langs, own) if share > 0}
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores),
             pa.array([list(m.items()) for m in mixtures], pa.map_(pa.string(), pa.float64()))],
            ["lang_pred", "score", "languages"])

    package_on_workers(docs.sparkSession)
    keep = [name for name in keep or ["doc_id"] if name not in ("lang_pred", "score", "languages")]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # called nondeterministic so that a filter on the answer does not judge every text a second time
    found = judge.asNondeterministic()("text", lettered)
    return docs.select(*keep, found.alias("_found")).select(*keep, "_found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def with_known_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Drop documents that hold no language; fill ``lang`` where it is missing.

    Columns stay as they are. The decision needs no id, so rows with null or
    repeated ids are judged by their own text. When no language was learnt,
    every text with a letter stays, ``und`` where ``lang`` is missing.
    """
    if not model[0]:
        lettered = docs.where(F.col("text").rlike(r"\p{L}"))
        return lettered.withColumn("lang", F.coalesce("lang", F.lit(UNDETERMINED)))
    rows = docs.select("text", F.struct(*docs.columns).alias("_row"))
    judged = identify_languages(rows, model, ["_row"]).where(F.col("lang_pred") != UNDETERMINED)
    known = F.coalesce("_row.lang", "lang_pred").alias("lang")
    return judged.select(*(known if name == "lang" else F.col("_row")[name].alias(name) for name in docs.columns))
