"""Held-out accuracy of the language, quality and domain models, and their odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, documents, odd_texts, with_clashes, words
from tokenizers import Tokenizer

from henhouse.llm.language import held_out, identify_languages, learn_languages, with_known_language
from henhouse.llm.mixing import fit_rates, mixed, mixing_rates, rate
from henhouse.llm.quality import fit_trees, predict, score_quality
from henhouse.llm.token_files import tokenizer_file


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return tuple(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))


def test_languages_of_held_out_documents(corpus):
    docs, _ = corpus
    found = identify_languages(docs, learn_languages(docs.where(~held_out())), ["lang", "doc_id"]).where(held_out())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_mixture_names_both_languages(spark):
    one, two = words(1, 4000, "bdgk"), words(2, 4000, "rlnm")
    train = documents(spark, [" ".join(one)], "aa").union(documents(spark, [" ".join(two)], "bb"))
    model = learn_languages(train)
    texts = [" ".join(one[:60]), " ".join(one[:90] + two[:30]), *odd_texts()]
    rows = {r["doc_id"]: r for r in identify_languages(with_clashes(documents(spark, texts)), model).collect()}
    assert set(rows[0]["languages"]) == {"aa"} and set(rows[1]["languages"]) == {"aa", "bb"}
    assert rows[1]["lang_pred"] == "aa" and abs(rows[1]["languages"]["aa"] - 0.75) < 0.05
    lettered = {k for k, text in enumerate(texts) if any(c.isalpha() for c in text or "")}
    assert {k for k, r in rows.items() if r["lang_pred"] != "und"} == lettered
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    docs = with_clashes(documents(spark, texts, None))
    kept = with_known_language(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == lettered
    assert kept.where("lang IS NULL").count() == 0
    nothing = learn_languages(docs)
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
    kept = with_known_language(docs, nothing)
    assert kept.columns == docs.columns and {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(k, "und") for k in lettered}


def test_quality_of_held_out_documents(corpus):
    docs, labels = corpus
    scores = score_quality(docs, labels.where(~held_out())).join(labels, "doc_id").where(held_out())
    right = scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000])
    assert ((predict(trees, rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert np.allclose(predict(fit_trees(rows, np.ones(4000)), rows), 0.999)


def test_odd_rows_are_scored(spark):
    docs = with_clashes(documents(spark, odd_texts()))
    labels = spark.createDataFrame([(3, 1), (5, 0), (6, 1), (None, 1), (7, None)], "doc_id long, quality int")
    rows = score_quality(docs.union(docs), labels).collect()
    assert len(rows) == 2 * len(odd_texts()) and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_rates_reach_the_targets(spark, corpus):
    docs, labels = corpus
    domains = labels.select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("bad").alias("domain"))
    rates = mixing_rates(docs, domains, {"good": 0.5, "bad": 0.5})
    part = F.get("domain_shares", F.lit(0))
    bad, every = rates.agg(F.sum(F.col("n_tokens") * F.col("rate") * part), F.sum(F.col("n_tokens") * F.col("rate"))).first()
    assert abs(bad / every - 0.5) < 0.01 and rates.where("rate < 0").count() == 0
    assert abs(rates.agg(F.avg("copies")).first()[0] - rates.agg(F.avg("rate")).first()[0]) < 0.1


def test_unreachable_targets_give_the_least_squares_and_a_warning(spark):
    random = np.random.default_rng(4)
    first = random.uniform(0.4, 0.7, 60)
    tokens = random.integers(1, 500, 60)
    shares = np.column_stack([first, 1 - first])
    rows = spark.createDataFrame([(int(n), s) for n, s in zip(tokens, shares.tolist())], "n_tokens long, domain_shares array<double>")
    with pytest.warns(UserWarning, match="can't reach"):
        steps = fit_rates(rows, [0.95, 0.05])
    found = rows.select("n_tokens", "domain_shares", rate(steps).alias("rate")).collect()
    reached = sum(r["n_tokens"] * r["rate"] * np.array(r["domain_shares"]) for r in found)
    # the same problem by coordinate descent, one document at a time
    parts, rates = shares * tokens[:, None], np.ones(60)
    current, wanted = parts.sum(axis=0), np.array([0.95, 0.05]) * tokens.sum()
    for _ in range(4000):
        for k, part in enumerate(parts):
            left = wanted - rates @ parts + rates[k] * part
            rates[k] = max(0.0, (left * part / current).sum() / (part * part / current).sum())
    nearest = rates @ parts
    assert abs(reached[0] / reached.sum() - nearest[0] / nearest.sum()) < 0.01


def test_whole_texts_weigh_their_tokens(spark):
    texts = [*odd_texts(), "".join(words(8, 3000))]  # the last one has no white space
    labels = spark.createDataFrame([(4, "a"), (5, "b"), (6, "a")], "doc_id long, domain string")
    rates = mixing_rates(with_clashes(documents(spark, texts)), labels, {"a": 1.0, "b": 1.0})
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = {k: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for k, text in enumerate(texts)}
    assert {r["doc_id"]: r["n_tokens"] for r in rates.collect()} == expected


def test_mixing_keeps_columns_and_odd_rows(spark):
    docs = with_clashes(documents(spark, odd_texts()))
    labels = spark.createDataFrame([(4, "a"), (5, "b"), (6, "a")], "doc_id long, domain string")
    result = mixed(docs, labels, {"a": 1.0, "b": 1.0})
    assert result.columns == docs.columns and 0 < result.count()
    with pytest.raises(ValueError, match="no labelled document"):
        mixed(docs, labels.limit(0), {"a": 1.0})
    empty = mixed(spark.createDataFrame([], SCHEMA), labels, {"a": 1.0})
    assert empty.count() == 0 and empty.columns == spark.createDataFrame([], SCHEMA).columns
