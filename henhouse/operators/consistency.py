"""Reference checks between the study domains, reported as findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from henhouse.functions.keys import study_id
from henhouse.functions.text import to_long
from henhouse.operators import protocol as P


def domain_findings(demographics: DataFrame, identifiers: DataFrame, pens: DataFrame, block: DataFrame,
                    sets: DataFrame) -> DataFrame:
    """What one domain table has twice or another lacks: ``rule``, ``STUDYID``, ``value`` and ``n`` rows.

    ``demographics`` (DM) and ``identifiers`` (SI) are those tables, ``pens`` has
    ``study_id`` and ``EUPOOLID``, ``block`` the protocol grids and ``sets`` the
    trial-set parameters. Values are compared exactly; a null is a finding only as
    a start date. A study without fault has no row.

    Birds are counted by value first, so the checks between tables compare
    distinct values. Every bird has its own subject key, so counting makes those
    no fewer: they are dealt out by key once, which both of their checks use.
    """
    def counted(rows: DataFrame, value: str) -> DataFrame:
        return rows.where(F.col(value).isNotNull()).groupBy("STUDYID", F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    def finding(rule: str, rows: DataFrame, value: Column | str = "value") -> DataFrame:
        return rows.select(F.lit(rule).alias("rule"), "STUDYID", F.col(value).alias("value"), F.col("n").cast("long").alias("n"))

    subjects = counted(demographics.select("STUDYID", "USUBJID").repartition("USUBJID"), "USUBJID")
    unknown = identifiers.join(subjects.select(F.col("value").alias("OSUBJID")), "OSUBJID", "left_anti")
    arms = P.label_values(block, P.ARMS_LABEL).select(
        study_id(F.col("study_code")).alias("STUDYID"), F.concat(F.lit("R"), to_long(F.col("arm"))).alias("value")).distinct()
    known_sets = sets.select(F.col("studyid").alias("STUDYID"), F.col("setcd").alias("value")).distinct()
    pools = pens.select(F.col("study_id").alias("STUDYID"), F.col("EUPOOLID").alias("value")).distinct().withColumn("n", F.lit(1))
    unstarted = demographics.where("RFSTDTC IS NULL").groupBy("STUDYID").agg(F.count(F.lit(1)).alias("n"))
    key = ["STUDYID", "value"]
    return reduce(DataFrame.unionByName, [
        finding("DM subject repeated", subjects.where("n > 1")),
        finding("SI subject not in DM", counted(unknown, "OSUBJID")),
        finding("DM arm not in protocol", counted(demographics, "ARMCD").join(arms, key, "left_anti")),
        finding("DM set not in TX", counted(demographics, "SETCD").join(known_sets, key, "left_anti")),
        finding("DM start missing", unstarted.where("STUDYID IS NOT NULL"), "STUDYID"),
        finding("pen without subjects", pools.where("value IS NOT NULL").join(
            demographics.select(F.col("EUPOOLID").alias("value")).distinct(), "value", "left_anti"))])
