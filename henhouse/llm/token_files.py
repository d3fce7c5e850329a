"""Token ids of a corpus in a compact file format that opens any document alone.

A token folder holds two Parquet tables:

- ``dictionary``: one row with a zstandard dictionary, trained on the id
  arrays of short documents, and its SHA-256;
- ``blocks``: rows of consecutive documents in ascending ``doc_id`` order. A
  block has the documents' ids and token counts, the offset of each document
  in ``payload``, and in ``payload`` every document's id array, compressed on
  its own with the shared dictionary.

Short documents compress well although each can be read without its
neighbours: find the block by its ids, cut the payload at the offset,
decompress. ``shard`` numbers the files in order and ``shard_start`` counts the
ids of the shard before the block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from henhouse.llm.text_arrays import utf8_pieces
from henhouse.llm.text_encoder import TextEncoder, encoder, with_end
from henhouse.session import package_on_workers

#: Documents that train the dictionary, about, and their longest text in bytes.
#: It only has to know the habits of short documents; every text is compressed whole.
TRAINING_DOCS, TRAINING_BYTES = 2000, 16_384
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

_BLOCKS = ("shard int, shard_start long, doc_ids array<{id}>, counts array<long>, offsets array<long>, "
           "id_bytes int, dictionary_hash string, payload binary")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer of 50,000 tokens in ``folder`` or in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def train_dictionary(docs: DataFrame, encode: TextEncoder, end_id: int) -> bytes:
    """A dictionary from about ``TRAINING_DOCS`` short documents spread over the corpus.

    Empty when there are too few short documents to learn from.
    """
    short = docs.where(F.octet_length("text").between(1, TRAINING_BYTES)).select("doc_id", "text")
    share = max(1, short.count() // TRAINING_DOCS)
    rows = short.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).limit(2 * TRAINING_DOCS).collect()
    end = np.array([end_id], encode.id_type).tobytes()
    samples = [ids + end for ids in encode.encode([row["text"] for row in rows])]
    if len(samples) < 100:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # samples too small or too much alike
        return b""


def _packer(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole ``text`` and write a token folder to ``path``.

    ``tokenizer`` is the file of a tokenizers definition on the driver; tasks
    get its content. ``end_id`` ends each document. Null texts are empty: their
    only id is ``end_id``. Rows are ordered by ``doc_id``, nulls first, then by
    text; repeated rows are written as often as they occur. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    package_on_workers(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    dictionary = train_dictionary(docs, encoder(definition), end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        encode, (packer, _) = encoder(definition), _packer(dictionary)
        width, start, shard = encode.id_type.itemsize, 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows, data, offsets in utf8_pieces(batch.column(1)):
                ids, counts = with_end(*encode.encode_utf8(data, offsets), end_id)
                ends = (np.cumsum(counts) * width).tolist()
                packed = memoryview(ids).cast("B")
                frames = [packer.compress(packed[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
                cuts = np.cumsum([0, *map(len, frames)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([start]),
                     pa.array([batch.column(0)[rows].to_pylist()], pa.list_(batch.column(0).type)),
                     pa.array([counts], pa.list_(pa.int64())), pa.array([cuts], pa.list_(pa.int64())),
                     pa.array([width], pa.int32()), pa.array([digest]), pa.array([b"".join(frames)])],
                    ["shard", "shard_start", "doc_ids", "counts", "offsets", "id_bytes", "dictionary_hash", "payload"])
                start += int(counts.sum())

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, _BLOCKS.format(id=id_type)).write.parquet(f"{path}/blocks"))


def _opener(spark: SparkSession, path: str) -> Callable[[str], zstandard.ZstdDecompressor]:
    """Decompressors by dictionary hash, for use in tasks."""
    known = {row["hash"]: bytes(row["dictionary"]) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    return lambda digest: _packer(known[digest])[1]


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit numbers. With ``doc_ids``, only the blocks
    that hold these documents are opened, and only these are decompressed.
    """
    package_on_workers(spark)
    blocks, open_with = spark.read.parquet(f"{path}/blocks"), _opener(spark, path)
    totals = (blocks.select("shard", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids))))
    wanted = None if doc_ids is None else set(doc_ids)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, zstandard.ZstdDecompressor] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                digest = block["dictionary_hash"].as_py()
                if digest not in opened:
                    opened[digest] = open_with(digest)
                kind = f"<u{block['id_bytes'].as_py()}"
                counts, cuts = np.array(block["counts"].as_py(), np.int64), block["offsets"].as_py()
                starts = block["shard_start"].as_py() + np.cumsum(counts) - counts
                ids, payload = block["doc_ids"].as_py(), memoryview(block["payload"].as_buffer())
                used = [k for k, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
                texts = [np.frombuffer(opened[digest].decompress(payload[cuts[k]:cuts[k + 1]]), kind)
                         .astype("<u4").tobytes() for k in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"].as_py()] * len(used), pa.int32()),
                     pa.array([ids[k] for k in used], batch.schema.field("doc_ids").type.value_type),
                     pa.array(starts[used]), pa.array(counts[used]), pa.array(texts, pa.binary())],
                    ["shard", "doc_id", "in_shard", "n_tokens", "ids"])

    documents = blocks.mapInArrow(run, f"shard int, doc_id {id_type}, in_shard long, n_tokens long, ids binary")
    return (documents.join(F.broadcast(starts), "shard")  # one number per file
            .select("doc_id", (F.col("in_shard") + F.col("base")).alias("start"), "n_tokens", "ids"))
