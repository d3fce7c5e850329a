"""Group the spelling variants of a corpus vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found by how often each group of letters occurs in
them: one edit adds at most one letter to one group and takes at most one from
another. The words' counts, group after group, form a trie. A depth-first search
goes down it with a budget of one surplus and one deficit letter, and only the
words of the leaves that it reaches are compared letter by letter.

Spark spreads the trie over tasks by the counts of four large sets of letters. A
word stays in its own part and visits those that one edit can lead to, ten at
most, so every near pair meets in exactly one place. A part holds a few percent
of the vocabulary, never the rows of a frequent word: words are counted first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from henhouse.llm.text_arrays import utf8_pieces
from henhouse.session import materialise, package_on_workers

_WORDS = re.compile("[A-Za-zÀ-ÿ]+")
#: Characters of a text searched for words at once, and distinct words a task counts before it hands them on.
SLICE_CHARS, HELD_WORDS = 1 << 20, 300_000

#: Sets of letters of about equal frequency; their counts choose a word's part of the trie.
PARTS = ("eudgq", "aslvj", "nitkx", "orcmz")
#: Groups of letters whose counts, up to ``MOST``, form the levels of the trie. Other characters are in no group.
LEVELS = ("e", "a", "i", "o", "u", "n", "r", "t", "s", "l", "d", "c", "h", "m", "gk", "pj", "bq", "fx", "vz", "wy")
BITS, MOST = 2, 3
#: Words a search takes at once, pairs compared at once, and the longest words compared as arrays.
WORDS_AT_ONCE, PAIRS_AT_ONCE, ARRAY_LETTERS = 1 << 19, 1 << 17, 32
#: First and last letters by which leaves list a word; words have at least as many in all.
FIRST, LAST = 2, 3


def words_from(text: str, at: int) -> tuple[list[str], int]:
    """The words of the slice of ``text`` that starts at ``at``, and where it ends: never within a word."""
    rest = _WORDS.match(text, at + SLICE_CHARS)
    end = rest.end() if rest else at + SLICE_CHARS
    return _WORDS.findall(text, at, end), end


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every word in ``text``: runs of Latin letters, A-Z in lower case.

    Null texts have no words. Tasks add up their own words first, so a frequent
    word is a few rows in the shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def hand_on() -> pa.RecordBatch:
            columns = [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for _, data, offsets in utf8_pieces(batch.column(0)):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    text, at = data[a:b].tobytes().lower().decode(), 0  # as bytes, only A-Z change
                    while at < len(text):
                        found, at = words_from(text, at)
                        held.update(found)
                if len(held) > HELD_WORDS:
                    yield hand_on()
        yield hand_on()

    package_on_workers(docs.sparkSession)
    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _places(word: Column) -> Column:
    """The word's own part of the trie, then those it visits: with a letter less of one set, or one exchanged."""
    counts = [F.char_length(word) - F.char_length(F.translate(word, letters, "")) for letters in PARTS]

    def part(less: int | None = None, more: int | None = None) -> Column:
        changed = [count - int(k == less) + int(k == more) for k, count in enumerate(counts)]
        return F.when(changed[less] >= 0 if less is not None else F.lit(True), F.xxhash64(*changed))

    sets = range(len(PARTS))
    return F.array(part(), *[part(i) for i in sets], *[part(i, j) for i in sets for j in sets if i < j])


def one_edit_apart(one: bytes, other: bytes) -> bool:
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(one) < len(other):
        one, other = other, one
    if len(one) - len(other) > 1 or one == other:
        return False
    same = next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), len(other))
    return one[same + 1:] == other[same + (len(one) == len(other)):]


class Words:
    """Words as rows of an array, one byte a character, for comparing many pairs at once."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = np.array(words, f"S{ARRAY_LETTERS}").view(np.uint8).reshape(len(words), ARRAY_LETTERS)
        self.starts = np.array([word[:FIRST] for word in words], "S4").view("<u4").astype(np.uint64)
        self.ends = np.array([word[-LAST:] for word in words], "S4").view("<u4").astype(np.uint64)
        group = np.full(256, len(LEVELS))
        for level, letters in enumerate(LEVELS):
            group[list(letters.encode())] = level
        groups = group[self.letters]
        self.path = np.zeros(len(words), np.uint64)
        for level in range(len(LEVELS)):
            counts = (groups == level).sum(axis=1)
            self.path = (self.path << np.uint64(BITS)) | np.minimum(counts, MOST).astype(np.uint64)
        for k in np.flatnonzero(self.lengths > ARRAY_LETTERS):
            counts = np.bincount(group[list(words[k])], minlength=len(LEVELS))[:len(LEVELS)]
            self.path[k] = sum(min(int(n), MOST) << BITS * (len(LEVELS) - level - 1) for level, n in enumerate(counts))

    def near(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which pairs of words are one edit apart."""
        change = self.lengths[one] - self.lengths[other]
        a, b = self.letters[np.where(change < 0, other, one)], self.letters[np.where(change < 0, one, other)]
        differ = a != b
        first = differ.argmax(axis=1)
        moved = (a[:, 1:] != b[:, :-1])[:, ::-1]
        last = np.where(moved.any(axis=1), ARRAY_LETTERS - 2 - moved.argmax(axis=1), -1)
        near = np.where(change == 0, differ.sum(axis=1) == 1, (np.abs(change) == 1) & (last < first))
        for k in np.flatnonzero(np.maximum(self.lengths[one], self.lengths[other]) > ARRAY_LETTERS):
            near[k] = one_edit_apart(self.words[one[k]], self.words[other[k]])
        return near


class Trie:
    """Words of some parts by their letter-group counts.

    The path of a word is one number: its part, then ``BITS`` bits for each level.
    A node is the beginning of a path, and each level a sorted array of its nodes.
    Leaves list their words twice, by their first and by their last letters: one
    edit spares either.
    """

    def __init__(self, words: Words, paths: np.ndarray, members: np.ndarray):
        self.words = words
        leaves, leaf = np.unique(paths[members], return_inverse=True)
        self.levels = [leaves]
        for _ in LEVELS:
            above = self.levels[0] >> np.uint64(BITS)
            self.levels.insert(0, above[np.concatenate([[True], above[1:] != above[:-1]])[:len(above)]])
        self.listed = []
        for edges in (words.starts, words.ends):
            keys = leaf.astype(np.uint64) << np.uint64(32) | edges[members]
            order = np.argsort(keys, kind="stable")
            self.listed.append((edges, keys[order], members[order]))

    def search(self, paths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs (word, word of the trie) within the budget that share their first or last letters."""
        stack = [(0, np.arange(len(paths)), paths >> np.uint64(BITS * len(LEVELS)), True, True)]
        while stack:
            level, who, nodes, surplus, deficit = stack.pop()
            at = np.searchsorted(self.levels[level], nodes)
            real = at < len(self.levels[level])
            real[real] = self.levels[level][at[real]] == nodes[real]
            who, nodes = who[real], nodes[real]
            if not len(who):
                continue
            if level == len(LEVELS):
                yield from self._in_leaves(who, at[real].astype(np.uint64))
                continue
            counts = (paths[who] >> np.uint64(BITS * (len(LEVELS) - level - 1))) & np.uint64(MOST)
            below = (nodes << np.uint64(BITS)) | counts
            stack.append((level + 1, who, below, surplus, deficit))
            if surplus:
                some = counts > 0
                stack.append((level + 1, who[some], below[some] - np.uint64(1), False, deficit))
            if deficit:
                some = counts < MOST
                stack.append((level + 1, who[some], below[some] + np.uint64(1), surplus, False))

    def _in_leaves(self, who: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for side, (edges, keys, members) in enumerate(self.listed):
            wanted = leaves << np.uint64(32) | edges[who]
            first = np.searchsorted(keys, wanted)
            sizes = np.searchsorted(keys, wanted, "right") - first
            ends = np.cumsum(sizes)
            for start in range(0, int(ends[-1]), PAIRS_AT_ONCE):
                pairs = np.arange(start, min(start + PAIRS_AT_ONCE, int(ends[-1])))
                owner = np.searchsorted(ends, pairs, "right")
                one, other = who[owner], members[first[owner] + pairs - (ends - sizes)[owner]]
                if side:  # pairs that share both ends have been found by the first letters
                    new = self.words.starts[one] != self.words.starts[other]
                    one, other = one[new], other[new]
                yield one, other


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct words of Latin letters in ``word`` and their counts in ``n``.
    """
    def links(parts: np.ndarray, own: np.ndarray, names: pa.Array, counts: pa.Array) -> Iterator[pa.RecordBatch]:
        words = Words([name.encode("latin-1") for name in names.to_pylist()])
        number = np.cumsum(np.concatenate([[False], parts[1:] != parts[:-1]])).astype(np.uint64)
        paths = (number << np.uint64(BITS * len(LEVELS))) | words.path
        for guest, found in Trie(words, paths, np.flatnonzero(own)).search(paths):
            once = ~own[guest] | (guest < found)
            guest, found = guest[once], found[once]
            near = words.near(guest, found)
            a, b = np.concatenate([guest[near], found[near]]), np.concatenate([found[near], guest[near]])
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), counts.take(pa.array(b))],
                                             ["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            part, own, names, counts = (column.combine_chunks() for column in rows.columns)
            return links(part.to_numpy(), own.to_numpy(zero_copy_only=False), names, counts)

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= WORDS_AT_ONCE:
                rows = pa.Table.from_batches(held)
                parts = rows.column(0).to_numpy()
                cut = int(np.searchsorted(parts, parts[-1]))  # the last part may go on in the next batch
                if cut:
                    yield from found(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
        if held:
            yield from found(pa.Table.from_batches(held))

    package_on_workers(words.sparkSession)
    placed = words.select(F.posexplode(_places(F.col("word"))).alias("visit", "part"), "word", "n")
    return (placed.where("part IS NOT NULL").select("part", (F.col("visit") == 0).alias("own"), "word", "n")
            .repartition("part").sortWithinPartitions("part").mapInArrow(run, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """Link every word to its likely correct form.

    ``words`` has ``word`` (Latin letters) and ``n``, its number of occurrences;
    rows of the same word add up, null words are left out. Words of at least
    ``least_letters`` (5 or more) and ``least_count`` are kept. Returns one row for each:
    ``word``, ``form`` (its commonest near word, the first in the alphabet of
    equals, if ``least_ratio`` times as common; else null), ``root`` (the end of the
    chain of forms, the word itself without one), ``n``, ``n_near`` and
    ``form_n``. Other columns are ignored.

    Counts at least double along a chain, so chains are short and few rounds of
    joining each root to its own root follow all of them.
    """
    if least_letters < FIRST + LAST:
        raise ValueError(f"words must have at least {FIRST + LAST} letters")
    kept = materialise(words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
                       .where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("near"))).alias("best")
    near = near_words(kept).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.minus_n") >= least_ratio * F.col("n")
    found = kept.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.minus_n")).alias("form_n"))
    found = materialise(found, "word-forms")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialise(roots.join(onward, "root", "left")
                            .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                            "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (found.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
