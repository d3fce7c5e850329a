"""Prepare a raw corpus for training a language model, stage by stage.

``run(spark, folder)`` starts from ``documents`` in the folder and returns the
result of the last stage. Each stage gets the rows that the one before kept,
reread from Parquet in the shared checkpoint folder, so a failure costs one
stage at most:

1. documents without any language go;
2. of each group of near duplicates one document stays;
3. documents that repeat benchmark items go;
4. documents are repeated or dropped until prose and noise have their target
   weights;
5. the texts become token files.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from henhouse.llm.language import learn_languages, with_known_language
from henhouse.llm.mixing import mixed
from henhouse.llm.phrase_index import without_contaminated
from henhouse.llm.queries import DOMAIN_WEIGHTS, quality_domains, table
from henhouse.llm.simhash import one_of_each_group
from henhouse.llm.token_files import read_token_files, tokenizer_file, write_token_files
from henhouse.session import delete_tables, materialise, noted_tables, scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that finished stages wrote on their way.
_LEFT_BEHIND: list[str] = []


def stage(work: Stage) -> Stage:
    """A stage that first deletes what the one before left behind, as its output has been written by then.

    Only tables that the stages made themselves go, and none that the incoming
    documents are still read from. Every stage takes null and repeated ids, null
    and empty texts and empty tables, each as its operator says.
    """
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_tables(spark, _LEFT_BEHIND, docs)
        with noted_tables() as made:
            result = work(spark, docs, sf_dir)
        _LEFT_BEHIND.extend(made)
        return result

    return run_stage


@stage
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn the languages named in the corpus; drop documents that hold none."""
    return with_known_language(docs, learn_languages(docs))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by fingerprints of at most 4 differing bits."""
    return one_of_each_group(docs, shingle_words=4, max_bits=4)


@stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of ``benchmark``."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"), window=13, one_in=20)


@stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring prose and noise, as ``labels`` tells them apart, to their target weights in tokens."""
    return mixed(docs, quality_domains(table(spark, sf_dir, "labels")), DOMAIN_WEIGHTS,
                 tokenizer=tokenizer_file())


@stage
def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's place in them and its ids."""
    path = scratch_path(spark, f"token-files-{os.urandom(8).hex()}")
    write_token_files(docs, path, tokenizer_file())
    return read_token_files(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole of ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, work in STAGES:
        docs = materialise(work(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
