"""Token ids of whole texts, running the tokenizer once for each distinct piece.

Byte-level tokenizers first cut a text into words, numbers, punctuation and
white space, and never join tokens across such a cut. So a text can be cut at
places where that is certain, and its ids are those of its pieces in order.
Words repeat, so most pieces are known: they are found by hash for a whole batch
of texts at once, in a table that costs about 40 bytes a piece.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from henhouse.llm.text_arrays import hash_spans, utf8_pieces

#: Pieces that a worker remembers, and ids of pieces; beyond either it starts afresh.
REMEMBERED, REMEMBERED_IDS = 500_000, 8_000_000
#: Bytes of text encoded at once: enough for numpy, small beside the tokenizer itself.
SLICE_BYTES = 1 << 18
#: Pieces without white space inside that go through the tokenizer as one text.
TOGETHER = 100
_PLAIN = re.compile(r" ?\S+")

_LETTER, _DIGIT, _SIGN, _SPACE, _FOREIGN, _UNSURE = range(6)
_KINDS = np.full(256, _UNSURE, np.uint8)
_KINDS[33:127] = _SIGN
_KINDS[48:58] = _DIGIT
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[39] = _UNSURE  # an apostrophe may belong to the letters after it
_KINDS[[9, 10, 13, 32]] = _SPACE
_KINDS[128:] = _FOREIGN
#: Whether texts may be cut between bytes of two kinds.
_CUTS = np.zeros((6, 6), bool)
_CUTS[:3, :4] = True
_CUTS[range(3), range(3)] = False
_CUTS[_FOREIGN, _SPACE] = True


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes of UTF-8 text before which a byte-level tokenizer always cuts."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # À to ÿ are letters, but for the signs × and ÷
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    odd = np.flatnonzero(kinds[1:] == _FOREIGN) + 1  # last bytes of white space beyond ASCII are no sure end of a word
    before, last = data[odd - 1], data[odd]
    space = ((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((before == 0x81) & (last == 0x9F)) \
        | ((before == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))) \
        | ((before == 0x9A) & (last == 0x80))
    kinds[odd[space]] = _UNSURE
    return np.concatenate([[False], _CUTS[kinds[:-1], kinds[1:]]])


class PieceTable:
    """Ids of known pieces by the hash of their text."""

    def __init__(self, id_type: np.dtype):
        self.hashes, self.first, self.count = np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.int32), np.zeros(1 << 12, np.int32)
        self.ids, self.size, self.used = np.zeros(1 << 12, id_type), 0, 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash: its own, or the free one where it belongs."""
        mask = np.uint64(len(self.hashes) - 1)
        slots = hashes & mask
        other = np.flatnonzero((self.hashes[slots] != hashes) & (self.hashes[slots] != 0))
        while len(other):
            slots[other] = (slots[other] + np.uint64(1)) & mask
            there = self.hashes[slots[other]]
            other = other[(there != hashes[other]) & (there != 0)]
        return slots

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add new, distinct hashes with their ids, ``counts`` each."""
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(ids), self.ids.dtype)])
        self.ids[self.used:self.used + len(ids)] = ids
        first = self.used + np.cumsum(counts) - counts
        self.used += len(ids)
        if 2 * (self.size + len(hashes)) > len(self.hashes):
            old = np.flatnonzero(self.hashes)
            hashes, first, counts = (np.concatenate([new, known[old]]) for new, known in
                                     ((hashes, self.hashes), (first, self.first), (counts, self.count)))
            room, self.size = 1 << int(4 * len(hashes)).bit_length() - 1, 0
            self.hashes, self.first, self.count = np.zeros(room, np.uint64), np.zeros(room, np.int32), np.zeros(room, np.int32)
        self.size += len(hashes)
        while len(hashes):  # of hashes that want the same slot one gets it, the others look further
            slots = self.find(hashes)
            self.hashes[slots] = hashes
            there = self.hashes[slots] == hashes
            self.first[slots[there]], self.count[slots[there]] = first[there], counts[there]
            hashes, first, counts = hashes[~there], first[~there], counts[~there]


class TextEncoder:
    """Encodes whole texts with a tokenizer, remembering the ids of their pieces.

    Tokenizers that are not byte-level, and texts with the strings of special
    tokens, are encoded in one go.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        split = rules.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not rules.get("normalizer"))
        added = [re.escape(token["content"].encode()) for token in rules.get("added_tokens", ())]
        self.special = re.compile(b"|".join(added) or rb"(?!)")
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        line = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line = line[0] if len(line) == 1 else None
        self.known = PieceTable(self.id_type)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.id_type) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[bytes], hashes: np.ndarray) -> None:
        """Remember the ids of new pieces; words go through the tokenizer many at a time, a line each."""
        texts = [piece.decode() for piece in pieces]
        plain = np.fromiter((self.line is not None and _PLAIN.fullmatch(text) is not None for text in texts), bool, len(texts))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        texts = [texts[k] for k in order.tolist()]
        words = int(plain.sum())
        ids, counts = [], []
        for found in self._ids(["\n".join(texts[k:min(k + TOGETHER, words)]) for k in range(0, words, TOGETHER)]):
            lines = found == self.line
            ends = np.append(np.flatnonzero(lines), len(found))
            ids.append(found[~lines])
            counts.append(np.diff(ends, prepend=-1) - 1)
        rest = self._ids(texts[words:])
        counts.append(np.fromiter(map(len, rest), np.int64, len(rest)))
        self.known.add(hashes[order], np.concatenate([np.zeros(0, self.id_type), *ids, *rest]), np.concatenate(counts))

    def _encode_slice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in order, and how many each has."""
        if self.known.size > REMEMBERED or self.known.used > REMEMBERED_IDS:
            self.known = PieceTable(self.id_type)
        hashes = hash_spans(data, starts, ends) | np.uint64(1)  # zero marks free slots
        slots = self.known.find(hashes)
        new = np.flatnonzero(self.known.hashes[slots] != hashes)
        if len(new):
            fresh, at = np.unique(hashes[new], return_index=True)
            at = new[at]
            text = data.tobytes()
            self._learn([text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], fresh)
            slots = self.known.find(hashes)
        counts = self.known.count[slots].astype(np.int64)
        sums = np.cumsum(counts)
        where = np.repeat(self.known.first[slots] - (sums - counts), counts) + np.arange(counts.sum())
        return self.known.ids[where], counts

    def encode_utf8(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the number of each; text k is ``data[offsets[k]:offsets[k + 1]]``."""
        if not self.by_piece or self.special.search(data):
            ids = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                if self.by_piece and not self.special.search(data[a:b]):
                    ids.append(self.encode_utf8(data[a:b], np.array([0, b - a]))[0])
                else:
                    ids += self._ids([data[a:b].tobytes().decode()])
            return np.concatenate([np.zeros(0, self.id_type), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))
        found, before, at, size = [], np.zeros(len(offsets), np.int64), 0, SLICE_BYTES
        while at < len(data):
            stop = min(at + size, len(data))
            marks = safe_cuts(data[at:stop])
            marks[offsets[(offsets > at) & (offsets < stop)] - at] = True
            cuts = np.flatnonzero(marks)
            if stop < len(data):
                if not len(cuts):  # one piece longer than the slice
                    size *= 2
                    continue
                stop, cuts = at + int(cuts[-1]), cuts[:-1]
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [stop - at]])
            ids, counts = self._encode_slice(data[at:stop], starts, ends)
            found.append(ids)
            sums = np.concatenate([[0], np.cumsum(counts)])
            before += sums[np.searchsorted(starts, np.clip(offsets - at, 0, stop - at))]
            at, size = stop, SLICE_BYTES
        return np.concatenate([np.zeros(0, self.id_type), *found]), np.diff(before)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian numbers of ``id_type``."""
        found = []
        for _, data, offsets in utf8_pieces(pa.array(texts, pa.large_string())):
            ids, counts = self.encode_utf8(data, offsets)
            found += [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])]
        return found


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts in a row with ``end_id`` after each text, and the new numbers of ids."""
    ended = np.full(len(ids) + len(counts), end_id, ids.dtype)
    text = np.ones(len(ended), bool)
    text[np.cumsum(counts + 1) - 1] = False
    ended[text] = ids
    return ended, counts + 1


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition; it lives on between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]
