"""Pack documents into as few training sequences of fixed length as possible.

Every task packs its documents by best fit, longest first. A lower bound from
dual feasible functions (ways to round lengths up or down that can't make a full
sequence look overfull) shows how many sequences its documents need at least.
Where the two agree, the packing is certified and only its emptiest sequence is
opened again; where there is a gap, the emptiest sequences that could close it
are. Their documents are dealt to new tasks, in exchange with those of the others,
and packed again until one task is enough or an exchange saves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from henhouse.llm.text_arrays import utf8_pieces
from henhouse.llm.text_encoder import encoder, with_end
from henhouse.session import materialise, package_on_workers

#: Pieces that one task packs, about.
PACKED_TOGETHER = 50_000
#: Functions of the second family tried for the lower bound.
ROUNDINGS = 30


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that the pieces need at least."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    # lengths under a limit count nothing, those that leave less than the limit free count a whole sequence
    limits = np.arange(1, capacity // 2 + 1)
    best = int((total[capacity - limits] - total[limits - 1]
                + capacity * (number[-1] - number[capacity - limits])).max(initial=total[-1]))
    bounds = [-(-best // capacity)]
    for parts in range(1, ROUNDINGS):  # round to so many parts of a sequence, unless a length is a multiple already
        scaled = np.where(sizes * (parts + 1) % capacity == 0, sizes * parts, sizes * (parts + 1) // capacity * capacity)
        bounds.append(-(-int((counts * scaled).sum()) // (parts * capacity)))
    return max(bounds)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, packed longest first into the fullest sequence with room.

    Pieces of one length are placed together: a sequence that takes one and has
    room for the next remains the fullest, so it takes as many as fit.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by their free room
    some = np.zeros(capacity + 1, bool)
    opened, at = 0, 0
    sizes, counts = np.unique(lengths, return_counts=True)
    for size, left in zip(sizes[::-1].tolist(), counts[::-1].tolist()):
        while left:
            room = size + int(some[size:].argmax())
            if not some[room]:
                new = -(-left // (capacity // size))
                open_with[capacity] += range(opened + new - 1, opened - 1, -1)
                opened, room, some[capacity] = opened + new, capacity, True
            fit = room // size
            taken = open_with[room][-(-(-left // fit)):][::-1]
            del open_with[room][-len(taken):]
            some[room] = bool(open_with[room])
            placed = min(left, fit * len(taken))
            pieces, number = order[at:at + placed], np.arange(placed)
            sequence[pieces] = np.array(taken)[number // fit]
            offset[pieces] = capacity - room + size * (number % fit)
            last = placed - fit * (len(taken) - 1)
            for rest, those in ((room - size * fit, taken[:-1]), (room - size * last, taken[-1:])):
                open_with[rest] += those
                some[rest] |= bool(those)
            left, at = left - placed, at + placed
    return sequence, offset


def reopened(lengths: np.ndarray, sequence: np.ndarray, capacity: int) -> np.ndarray:
    """Mark the pieces to exchange: those of the emptiest sequences whose free room could close the gap to the bound."""
    free = capacity - np.bincount(sequence, lengths).astype(np.int64)
    gap = len(free) - lower_bound(lengths, capacity)
    order = np.argsort(-free, kind="stable")
    enough = 1 if not gap else 1 + int(np.searchsorted(np.cumsum(free[order]), (gap + 1) * capacity))
    again = np.zeros(len(free), bool)
    again[order[:enough]] = True
    return (again & (free > 0))[sequence]


def pack_lengths(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces by their ``key`` and ``length`` (1 to ``capacity``): ``key``, ``sequence_id`` and ``offset``."""
    def pack(pending: DataFrame, tasks: int, turn: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [batch for batch in batches if batch.num_rows]
            if not held:
                return
            keys, lengths = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
            sequence, offset = best_fit(lengths, capacity)
            first = (turn << 56) + (TaskContext.get().partitionId() << 32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(lengths), pa.array(first + sequence), pa.array(offset),
                 pa.array(reopened(lengths, sequence, capacity))], ["key", "length", "sequence_id", "offset", "again"])

        dealt = pending.select("key", "length").repartition(tasks, F.xxhash64(F.lit(turn), "key"))
        return materialise(dealt.mapInArrow(run, "key long, length long, sequence_id long, offset long, again boolean"),
                           "packed-pieces")

    package_on_workers(pieces.sparkSession)
    placed, pending, before, turn = [], pieces, None, 0
    count = pieces.count()
    while True:
        tasks = max(1, -(-count // PACKED_TOGETHER))
        packed = pack(pending, tasks, turn)
        first = F.col("offset") == 0
        sequences, open_again, count = packed.agg(F.count_if(first), F.count_if(first & F.col("again")),
                                                  F.count_if("again")).first()
        if tasks == 1 or (before is not None and sequences >= before):
            placed.append(packed)
            return reduce(DataFrame.union, placed).select("key", "sequence_id", "offset")
        placed.append(packed.where("NOT again"))
        pending, before, turn = packed.where("again"), open_again, turn + 1


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every whole text and cut the long ones: ``key``, ``doc_id``, ``piece``, ``start``, ``length``, ``ids``."""
    package_on_workers(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, key = encoder(shared.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, data, offsets in utf8_pieces(batch.column(1)):
                ids, counts = with_end(*encode.encode_utf8(data, offsets), end_id)
                pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = counts[owner] - (pieces[owner] - 1 - number) * capacity  # full pieces from the end
                start = np.maximum(end - capacity, 0)
                shift = (np.cumsum(counts) - counts)[owner]
                packed, width = memoryview(ids).cast("B"), ids.itemsize
                parts = [packed[a:b] for a, b in zip(((shift + start) * width).tolist(), ((shift + end) * width).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key + np.arange(len(owner))), batch.column(0)[rows].take(pa.array(owner)),
                     pa.array(number.astype(np.int32)), pa.array(start), pa.array(end - start), pa.array(parts, pa.binary())],
                    ["key", "doc_id", "piece", "start", "length", "ids"])
                key += len(owner)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"key long, doc_id {id_type}, piece int, start long, length long, ids binary")


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the file of a tokenizers definition on the driver;
    ``end_id`` ends each document. Only documents longer than a sequence are cut,
    into full sequences after a first piece with the rest. Returns one row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``, the place in the sequence. Null and empty
    texts have their end alone. Rows with null or repeated ids are pieces of
    their own; other columns are ignored.
    """
    pieces = materialise(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces", compression="zstd")
    full = F.col("length") == capacity
    places = pack_lengths(pieces.where(~full), capacity)

    @F.arrow_udf("binary")
    def wide(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x.as_buffer(), f"<u{len(x.as_buffer()) // n}").astype("<u4").tobytes()
                         for x, n in zip(ids, lengths.to_pylist())], pa.binary())

    columns = ["doc_id", "piece", "start", "length", wide("ids", "length").alias("ids"), "sequence_id", "offset"]
    whole = pieces.where(full).withColumns({"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")})
    return whole.select(columns).union(pieces.where(~full).join(places, "key").select(columns))


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``doc_ids`` in order, ``n_tokens`` and all ``ids`` in one value."""
    part = F.struct("offset", "doc_id", "length", "ids")
    joined = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))  # bounded by the capacity
    add = F.aggregate("parts", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    ids = F.aggregate("parts", F.lit(b""), lambda before, x: F.concat(before, x["ids"]))
    return joined.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), add.alias("n_tokens"), ids.alias("ids"))
