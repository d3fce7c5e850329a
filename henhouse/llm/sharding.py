"""Shuffle a corpus uniformly into shards of exact size.

Documents first fall into chunks by a hash. How many documents of each chunk go
to each shard is drawn up front from the multivariate hypergeometric
distribution, the law of a true shuffle, so shard sizes come out exact. Each
chunk is then permuted and cut by its row of that matrix, the documents move to
their shards, and each shard is permuted again. No shard and no chunk has to
fit one task: a shard is ordered by many small ranges whose sizes are known.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest population that numpy's sampler takes.
_NUMPY_LIMIT = 10**9


def draw_hypergeometric(random: np.random.Generator, good: int, bad: int, n: int) -> int:
    """Number of good items among ``n`` drawn without replacement, for any population.

    Beyond numpy's limit, items are taken independently with probability
    n / (good + bad), and the few that are missing or too many are drawn from
    the rest or from those taken; every choice of n items stays equally likely.
    """
    if n == 0:
        return 0
    if good + bad < _NUMPY_LIMIT:
        return int(random.hypergeometric(good, bad, n))
    share = n / (good + bad)
    taken, others = int(random.binomial(good, share)), int(random.binomial(bad, share))
    short = n - taken - others
    if short >= 0:
        return taken + draw_hypergeometric(random, good - taken, bad - others, short)
    return taken - draw_hypergeometric(random, taken, others, -short)


def exchange_matrix(chunks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Documents that each chunk sends to each shard.

    Rows add up to the chunks, columns to the shard sizes, which differ by one
    at most.
    """
    random = np.random.default_rng(seed)
    total = sum(chunks)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for size in chunks:
        row, free = [], sum(room)
        for k in range(shards):
            free -= room[k]
            row.append(draw_hypergeometric(random, room[k], free, size))
            size -= row[-1]
        room = [have - sent for have, sent in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, chunks: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Each row gets exactly one place; shard sizes differ by one at most. The
    order depends on ``seed``, ``chunks``, ``doc_id`` and ``text`` alone. Null
    ids and texts are values like others; repeated rows get places of their
    own. ``chunks`` is four times the session's shuffle partitions by default;
    the driver holds one number per chunk and shard. Input columns called
    ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    chunks = chunks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def random_key(n: int) -> Column:
        return F.xxhash64(F.lit(f"{seed}/{n}"), "doc_id", "text")

    rows = docs.drop("shard", "slot").withColumns(
        {"_chunk": F.pmod(random_key(0), F.lit(chunks)).cast("int"), "_first": random_key(1), "_second": random_key(2)})
    counts = dict(rows.groupBy("_chunk").count().collect())
    matrix = exchange_matrix([counts.get(k, 0) for k in range(chunks)], shards, seed)
    stops = json.dumps([{"_chunk": k, "_stops": np.cumsum(row).tolist()} for k, row in enumerate(matrix)])
    cuts = spark.range(1).select(F.inline(F.from_json(F.lit(stops), "array<struct<_chunk int, _stops array<long>>>")))

    # the matrix has one row per chunk, and the chunk count is a setting
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_chunk").orderBy("_first", "_second")))
    sent = ranked.join(F.broadcast(cuts), "_chunk").withColumn(
        "shard", sum((F.col("_rank") > F.get("_stops", F.lit(k))).cast("int") for k in range(shards - 1))
        if shards > 1 else F.lit(0))

    # within a shard, ranges of the second key follow each other
    ranges = max(1, chunks // shards)
    sent = sent.withColumn("_range", F.floor((F.col("_second") / 2.0**64 + 0.5) * ranges).cast("int"))
    sizes = sent.groupBy("shard", "_range").count()
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_second", "_first"))
    return (sent.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_range"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .select(*(name for name in docs.columns if name not in ("shard", "slot")), "shard", "slot"))
