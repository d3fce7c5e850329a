"""Mix documents so that domains reach target weights, although no document belongs to one alone.

A classifier learnt from a table of labelled documents gives every document a
share in each domain. Documents then get rates: how often each should occur.
The rates are the nonnegative solution of a least-squares problem, expected
tokens per domain against the targets, found by projected gradient steps from
rate one. A step only needs the totals of all domains, so each round is one
aggregation in Spark, and a document's rate follows from its own domain shares
and the list of steps.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from henhouse.llm.quality import training_rows
from henhouse.llm.text_arrays import utf8_pieces
from henhouse.llm.text_statistics import NAMES, as_lists, as_matrix, describe
from henhouse.llm.text_encoder import encoder
from henhouse.llm.token_files import tokenizer_file
from henhouse.session import materialise, package_on_workers

#: Relative error of a domain total that is good enough, and the share that a round must take off the squared error to go on.
TOLERANCE, PROGRESS = 0.001, 0.002
#: Step lengths tried in every round.
LENGTHS = tuple(2.0**k for k in range(-2, 9))


class DomainModel(NamedTuple):
    """A softmax regression on standardised text statistics."""

    domains: list[str]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def posteriors(self, rows: np.ndarray) -> np.ndarray:
        """Share of each domain in each document; rows sum to one."""
        logits = np.column_stack([(rows - self.centre) / self.spread, np.ones(len(rows))]) @ self.weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(rows: np.ndarray, domains: np.ndarray, rounds: int = 400) -> DomainModel:
    """Fit the regression; domains without a labelled document are unknown to it."""
    names = sorted(set(domains.tolist()))
    if not names:
        raise ValueError("no labelled document to learn domains from")
    centre, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    inputs = np.column_stack([(rows - centre) / spread, np.ones(len(rows))])
    truth = (domains[:, None] == np.array(names)).astype(float)
    weights = np.zeros((inputs.shape[1], len(names)))
    speed = np.zeros_like(weights)
    size = 2 * len(rows) / np.linalg.eigvalsh(inputs.T @ inputs)[-1]  # the inverse of the steepest curvature
    for _ in range(rounds):
        ahead = weights + 0.9 * speed
        odds = np.exp((logits := inputs @ ahead) - logits.max(axis=1, keepdims=True))
        slope = inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - truth) / len(rows) + 1e-4 * ahead
        speed = 0.9 * speed - size * slope
        weights = weights + speed
    return DomainModel(names, centre, spread, weights)


def described_texts(docs: DataFrame, keep: list[str], tokenizer: str) -> DataFrame:
    """The columns in ``keep``, the ``statistics`` of every text and its ``n_tokens``.

    ``tokenizer`` is the file of a tokenizers definition on the driver. Null
    texts count as empty. Input columns of the same names are replaced.
    """
    package_on_workers(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<statistics array<double>, n_tokens long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(shared.value)
        for texts in batches:
            statistics, counts = [np.zeros((0, len(NAMES)))], []
            for _, data, offsets in utf8_pieces(texts):
                statistics.append(describe(data, offsets))
                counts += encode.encode_utf8(data, offsets)[1].tolist()
            yield pa.StructArray.from_arrays([as_lists(np.concatenate(statistics)), pa.array(counts, pa.int64())],
                                             ["statistics", "n_tokens"])

    keep = [name for name in keep if name not in ("statistics", "n_tokens")]
    # called nondeterministic so that the two fields don't take a run each
    return (docs.select(*keep, run.asNondeterministic()("text").alias("_found"))
            .select(*keep, "_found.statistics", "_found.n_tokens"))


def domain_shares(described: DataFrame, model: DomainModel, keep: list[str]) -> DataFrame:
    """The columns in ``keep``, ``n_words``, ``n_tokens`` and ``domain_shares``, in the model's order of domains.

    ``described`` has the columns ``statistics`` and ``n_tokens``.
    """
    @F.arrow_udf("array<double>")
    def shares(statistics: pa.Array) -> pa.Array:
        return as_lists(model.posteriors(as_matrix(statistics)))

    package_on_workers(described.sparkSession)
    words = F.rint(F.expm1(F.get("statistics", F.lit(NAMES.index("words_log"))))).cast("long")
    keep = [name for name in keep if name not in ("n_words", "n_tokens", "domain_shares")]
    return described.select(*keep, words.alias("n_words"), "n_tokens", shares("statistics").alias("domain_shares"))


def rate(steps: list[list[float]], start: Column | None = None) -> Column:
    """A document's rate after the given steps, from its ``domain_shares`` and the rate at the start, one by default."""
    def after(before: Column, step: list[float]) -> Column:
        change = sum(F.get("domain_shares", F.lit(k)) * F.lit(x) for k, x in enumerate(step))
        return F.greatest(F.lit(0.0), before - change)

    return reduce(after, steps, F.lit(1.0) if start is None else start)


def fit_rates(shares: DataFrame, targets: list[float]) -> list[list[float]]:
    """Gradient steps that bring the expected tokens of each domain to its target weight.

    The total stays that of all documents. A domain without any tokens can't be
    reached and is left out of the balance. Steps end when the targets are met or
    the error stops falling; then the nearest weights are reported as a warning.
    """
    def totals(steps: list[list[float]], next_steps: list[list[float]]) -> np.ndarray:
        """Tokens of each domain after the steps and one of several next ones, a row for each."""
        rows = shares.select("n_tokens", "domain_shares", rate(steps).alias("_rate"))
        sums = [F.sum(F.col("n_tokens") * F.get("domain_shares", F.lit(k)) * rate([step], F.col("_rate")))
                for step in next_steps for k in range(len(targets))]
        found = rows.agg(*[total.alias(f"t{k}") for k, total in enumerate(sums)]).first()
        return np.array([x or 0.0 for x in found]).reshape(len(next_steps), -1)

    current = totals([], [[0.0] * len(targets)])[0]
    present = current > 0
    wanted = np.where(present, targets, 0)
    wanted = wanted / (wanted.sum() or 1) * current.sum()

    def errors(reached: np.ndarray) -> np.ndarray:
        return np.where(present, (reached - wanted) / np.maximum(current, 1e-9), 0)

    steps: list[list[float]] = []
    reached = current
    while np.abs(errors(reached)).max(initial=0) >= TOLERANCE:
        tries = [(length * errors(reached)).tolist() for length in LENGTHS]
        tried = totals(steps, tries)
        losses = [(current * errors(x) ** 2).sum() for x in tried]
        best = int(np.argmin(losses))
        if losses[best] > (1 - PROGRESS) * (current * errors(reached) ** 2).sum():
            nearest = (reached / (reached.sum() or 1)).round(4).tolist()
            warnings.warn(f"the domains can't reach their target weights {targets}; nearest are {nearest}", stacklevel=2)
            break
        steps.append(tries[best])
        reached = tried[best]
    return steps


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], keep: list[str] | None = None,
                 seed: int = 0, tokenizer: str | None = None) -> DataFrame:
    """How often each document should occur so that domains get their target weights.

    ``labels`` has ``doc_id`` and ``domain`` of some documents; ``targets``
    gives each domain's weight in tokens, zero if absent. ``tokenizer`` is the
    file of the tokenizer that the mixture is meant for, by default that of
    ``tokenizer_file()``. Returns ``doc_id``, the columns in ``keep``,
    ``n_words``, ``n_tokens`` (of the whole text), ``domain_shares`` (domains in
    alphabetical order), ``rate`` and ``copies``, the rate rounded up or down at
    random by document, so that the expected number of copies is the rate. Rows
    with null or repeated ids are weighed by their own text; empty texts have
    no tokens and follow their shares. An empty table stays empty.
    """
    keep = ["doc_id", *(keep or ())]
    described = materialise(described_texts(docs, keep, tokenizer or tokenizer_file()), "text-statistics")
    rows, domains = training_rows(described, labels, "domain")
    if not len(rows) and described.isEmpty():  # any model will do
        rows, domains = np.zeros((1, len(NAMES))), np.array(["none"])
    if not len(rows):
        raise ValueError("no labelled document to learn domains from")
    model = fit_domains(rows, domains)
    shares = materialise(domain_shares(described, model, []), "domain-shares")
    steps = fit_rates(shares, [targets.get(domain, 0.0) for domain in model.domains])
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "n_tokens", "domain_shares"), F.lit(1 << 30)) / float(1 << 30)
    return (domain_shares(described, model, keep).withColumn("rate", rate(steps))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float], **settings: int | str) -> DataFrame:
    """Repeat or drop documents by their mixing rates; columns stay as they are."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    rates = mixing_rates(rows, labels, targets, ["_row"], **settings)
    return rates.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
