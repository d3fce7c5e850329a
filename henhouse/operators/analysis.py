"""Phase analysis of the reporting model: per-phase results and multi-phase spans.

Every pen's growth rows become phase rows (``Base`` for placement, ``P<n>``
for feeding periods), and every run of at least three consecutive phase
positions becomes a span with its own gain, intake and conversion. A pen
has a handful of phases (the trial design caps periods), so its phases are
gathered into one small ordered array and spans are generated from it with
array functions; no pen is joined with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from henhouse.functions.keys import DEFAULT_SITE, pool_id

RESULT_COLUMNS = ["EUPOOLID", "APHASE", "AGE_ST", "AGE_EN", "NUMST", "NUMEN", "BW_AVG", "BG_AVG",
                  "FI_AVG", "IC"]


def phase_name(period: Column) -> Column:
    return F.when(period == 0, F.lit("Base")).otherwise(F.concat(F.lit("P"), period.cast("string")))


def phase_results(growth: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Reporting projection of growth: one row per pen and phase, nulls kept."""
    return growth.select(
        pool_id(F.col("study_id"), F.col("pen"), site).alias("EUPOOLID"),
        phase_name(F.col("period")).alias("APHASE"), F.col("period"),
        F.col("age_start").alias("AGE_ST"), F.col("age_end").alias("AGE_EN"),
        F.col("n_start").alias("NUMST"), F.col("n_end").alias("NUMEN"),
        F.col("wt_bird").alias("BW_AVG"), F.col("gain_bird").alias("BG_AVG"),
        F.col("intake_bird").alias("FI_AVG"), F.col("fcr").alias("IC"))


def _pen_phases(phases: DataFrame) -> DataFrame:
    """Per pen, its phase rows as an array ordered by period (nulls read as 0)."""
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ["AGE_ST", "AGE_EN", "NUMST", "NUMEN"]}
    zd = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["BW_AVG", "FI_AVG"]}
    row = F.struct(F.col("period"), F.col("APHASE"), *[v.alias(k) for k, v in {**z, **zd}.items()])
    return (phases.groupBy("EUPOOLID")
            .agg(F.array_sort(F.collect_list(row)).alias("ph")))


def _spans(ph: Column) -> Column:
    n = F.size(ph)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(-1))),
        lambda i: F.transform(F.sequence(i + 2, F.greatest(n - 1, i + 2)),
                              lambda j: F.struct(i.alias("i"), j.alias("j")))))
    return F.filter(pairs, lambda p: p["j"] <= n - 1)


def phase_spans(phases: DataFrame) -> DataFrame:
    """Every pair of phase positions (i, j) with j >= i + 2 per pen."""
    p = _pen_phases(phases).where(F.size("ph") >= 3)
    s = p.select("EUPOOLID", "ph", F.explode(_spans(F.col("ph"))).alias("s"))
    return s.select(
        "EUPOOLID",
        F.concat(F.get("ph", F.col("s.i"))["APHASE"], F.lit("|"),
                 F.get("ph", F.col("s.j"))["APHASE"]).alias("APHASE"),
        F.col("s.i").cast("int").alias("pos_start"), F.col("s.j").cast("int").alias("pos_end"))


def span_results(phases: DataFrame) -> DataFrame:
    """Growth over every multi-phase span of a pen."""
    p = _pen_phases(phases).where(F.size("ph") >= 3)
    s = p.select("EUPOOLID", "ph", F.explode(_spans(F.col("ph"))).alias("s"))
    a = F.get("ph", F.col("s.i"))
    b = F.get("ph", F.col("s.j"))
    inner = F.slice("ph", F.col("s.i") + 2, F.col("s.j") - F.col("s.i"))
    fi = F.aggregate(inner, F.lit(0.0), lambda acc, x: acc + x["FI_AVG"])
    bg = b["BW_AVG"] - a["BW_AVG"]
    return s.select(
        "EUPOOLID", F.concat(a["APHASE"], F.lit("|"), b["APHASE"]).alias("APHASE"),
        a["AGE_ST"].cast("int").alias("AGE_ST"), b["AGE_EN"].cast("int").alias("AGE_EN"),
        a["NUMST"].cast("long").alias("NUMST"), b["NUMEN"].cast("long").alias("NUMEN"),
        b["BW_AVG"].alias("BW_AVG"), bg.alias("BG_AVG"), fi.alias("FI_AVG"),
        F.try_divide(fi, F.when(bg != 0, bg)).alias("IC"))


def analysis_table(phases: DataFrame) -> DataFrame:
    """Phase rows and span rows together, with the study id of each pen."""
    rows = phases.select(*RESULT_COLUMNS).unionByName(span_results(phases))
    return rows.select(F.substring_index("EUPOOLID", "_", 1).alias("STUDYID"), *RESULT_COLUMNS)
