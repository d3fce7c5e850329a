"""The corpus operators as queries over a folder of tables.

Each function takes a session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet, runs one operator over the
whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from henhouse.llm.language import held_out, identify_languages, learn_languages
from henhouse.llm.mixing import mixing_rates
from henhouse.llm.packing import packed_pieces
from henhouse.llm.phrase_index import contamination
from henhouse.llm.quality import score_quality
from henhouse.llm.resampling import resample
from henhouse.llm.sharding import shuffle_into_shards
from henhouse.llm.simhash import near_duplicates
from henhouse.llm.site_lines import drop_site_boilerplate, html_lines
from henhouse.llm.token_files import read_token_files, tokenizer_file, write_token_files
from henhouse.session import scratch_path

#: Share of all tokens that documents of either kind should hold after mixing.
DOMAIN_WEIGHTS = {"prose": 0.95, "noise": 0.05}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents as two domains, readable prose and noise."""
    kind = F.when(F.col("quality") == 1, "prose").when(F.col("quality") == 0, "noise")
    return labels.select("doc_id", kind.alias("domain"))


def page_lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    pages = table(spark, folder, "pages")
    return drop_site_boilerplate(pages.select("page_id", "url", html_lines(F.col("html")).alias("text")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; read each one's place, length and checksum back."""
    path = scratch_path(spark, f"token-files-{os.urandom(8).hex()}")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should occur for the wanted balance of prose and noise."""
    labels = quality_domains(table(spark, folder, "labels"))
    return mixing_rates(table(spark, folder, "documents"), labels, DOMAIN_WEIGHTS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out())
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    labels = table(spark, folder, "labels").where(~held_out())
    scores = score_quality(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and how many items have one nearly there."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=13, one_in=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_ids").cast("long").alias("n_near_items"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in eight uniformly shuffled shards of equal size."""
    placed = shuffle_into_shards(table(spark, folder, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the rank of the quarter drawn by it."""
    scored = resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=25, min_words=20)
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, whole or in pieces, in training sequences of 2048 tokens."""
    return packed_pieces(table(spark, folder, "documents"), tokenizer_file(), capacity=2048).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
