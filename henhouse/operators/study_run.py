"""Run stages over all studies at once, setting aside the studies that break one.

A stage computes its rows for every study in one plan. What a study lacks for a
stage is found from its own input, so a failing study never stops the others and
keeps its other stages.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Stage(NamedTuple):
    """One stage: the studies with input, those that can't be computed and why, and the rows of the others.

    ``inputs`` has ``study_id``, ``failures`` has ``study_id`` and ``reason``, and
    ``rows`` has the study in the column ``study``. ``counts`` may replace the
    number of rows per study (``study_id``, ``n``).
    """

    name: str
    inputs: DataFrame
    failures: DataFrame
    rows: DataFrame
    study: str = "study_id"
    counts: DataFrame | None = None

    def results(self) -> DataFrame:
        """The stage's rows without those of failing studies."""
        failed = self.failures.select(F.col("study_id").alias(self.study)).distinct()
        return self.rows.join(failed, self.study, "left_anti").select(self.rows.columns)


def run_report(stages: list[Stage], results: dict[str, DataFrame]) -> DataFrame:
    """One row per study and stage: ``study_id``, ``stage``, ``status``, ``n`` and ``reason``.

    ``results`` holds each stage's rows as they were written. A stage is ``done``
    with ``n`` rows, has ``no input`` or has ``failed``, for the first of its
    reasons or because nothing came out of it.
    """
    studies = reduce(DataFrame.union, [stage.inputs.select("study_id") for stage in stages]).where("study_id IS NOT NULL").distinct()
    parts = []
    for stage in stages:
        counts = stage.counts if stage.counts is not None else results[stage.name].groupBy(
            F.col(stage.study).alias("study_id")).agg(F.count(F.lit(1)).alias("n"))
        failed = stage.failures.groupBy("study_id").agg(F.min("reason").alias("reason"))
        known = (studies.join(stage.inputs.select("study_id").distinct().withColumn("given", F.lit(True)), "study_id", "left")
                 .join(failed, "study_id", "left").join(counts.select("study_id", F.col("n").alias("found")), "study_id", "left"))
        reason = F.coalesce("reason", F.when(F.coalesce("found", F.lit(0)) == 0, F.lit("the stage gave no row")))
        status = F.when(F.col("given").isNull(), "no input").when(reason.isNotNull(), "failed").otherwise("done")
        parts.append(known.select("study_id", F.lit(stage.name).alias("stage"), status.alias("status"),
                                  F.when(status == "done", F.col("found")).otherwise(0).cast("long").alias("n"),
                                  F.when(status == "failed", reason).alias("reason")))
    return reduce(DataFrame.unionByName, parts)
