"""Growth straight from entry sheets, and how it compares with the values typed there.

Each workbook is a group of its own: its pens, the deaths and the individual
weighings of those pens go through the same computation as recorded pen periods,
with the workbook's name in place of the study.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from henhouse.functions.keys import study_id, with_study_id
from henhouse.functions.text import decimal_comma, to_long, trim_ws
from henhouse.operators import entry as E
from henhouse.operators.growth import growth_performance

#: Headers without which a sheet can't be read.
NEEDED_HEADERS = ("Etude", "Parquet")
#: Families of measurements by header pattern; the group is the period.
PERIOD_HEADERS = {
    "start_date": r"^Date début P(\d+)$", "end_date": r"^Date fin P(\d+)$", "crate_gross": r"^Poids caisse \d+ fin P(\d+)$",
    "feed_start": r"^(?=.*Alt)(?=.*départ).*\bP(\d+)\b", "feed_end": r"^(?=.*Alt)(?=.*fin).*\bP(\d+)\b",
}
LISTS = ("crate_gross", "crate_tare", "feed_start", "feed_end", "top_ups")
#: Growth values that sheets also hold as typed.
AUDITED = ("n_start", "n_end", "wt_total", "wt_bird", "wt_corr", "gain_total", "gain_bird", "intake_bird", "fcr")


def unreadable_sheets(cells: DataFrame) -> DataFrame:
    """One row per entry sheet that lacks a needed header: ``source_file``, ``stage`` and ``message``."""
    header = F.when(F.col("row_no") == E.HEADER_ROW, trim_ws(F.col("value")))
    found = (cells.where(F.col("sheet") == E.ENTRY_SHEET).groupBy("source_file")
             .agg(*[F.coalesce(F.max(header == name), F.lit(False)).alias(name) for name in NEEDED_HEADERS]))
    missing = F.array_compact(F.array(*[F.when(~F.col(name), F.lit(name)) for name in NEEDED_HEADERS]))
    return found.where(F.size(missing) > 0).select(
        "source_file", F.lit("sheet_growth").alias("stage"),
        F.concat(F.lit("no header "), F.array_join(missing, ", ")).alias("message"))


def measure_headers(cells: DataFrame) -> DataFrame:
    """Columns that hold raw measurements: ``source_file``, ``col_no``, ``family`` and ``period``."""
    named = E.headers(cells).select("source_file", "col_no", trim_ws(F.col("header")).alias("name"))
    family = F.coalesce(*[F.when(F.col("name").rlike(pattern), F.struct(
        F.lit(family).alias("family"), F.regexp_extract("name", pattern, 1).try_cast("int").alias("period")))
        for family, pattern in PERIOD_HEADERS.items()])
    parts = [named.select("source_file", "col_no", family.alias("f")).where("f IS NOT NULL").select("source_file", "col_no", "f.*"),
             E.tare_periods(cells).select("source_file", "col_no", F.lit("crate_tare").alias("family"), "period"),
             E.top_up_periods(cells).select("source_file", "col_no", F.lit("top_ups").alias("family"), "period")]
    periods = named.select("source_file", F.regexp_extract("name", r"\bP(\d+)\b", 1).try_cast("int").alias("period"))
    # a repeated tare or top-up may count on beyond the last period that the sheet names
    return reduce(DataFrame.unionByName, parts).join(periods.distinct(), ["source_file", "period"], "left_semi")


def sheet_pens(cells: DataFrame) -> DataFrame:
    """One row per body row with a readable pen number, of the sheets that have the needed headers."""
    rows = E.sheet_values(cells, [*NEEDED_HEADERS, "régime", "Nb Animaux départ"]).join(
        unreadable_sheets(cells).select("source_file"), "source_file", "left_anti")
    return rows.select(
        "source_file", "row_no", study_id(F.col("Etude")).alias("study_id"), to_long(F.col("Parquet")).cast("int").alias("pen"),
        to_long(F.col("régime")).cast("int").alias("arm"),
        to_long(F.col("Nb Animaux départ")).cast("int").alias("n_initial")).where("pen IS NOT NULL")


def sheet_pen_periods(cells: DataFrame) -> DataFrame:
    """Pen periods of every readable sheet.

    A period exists for all pens of a sheet if its headers name the period and any
    pen has a measurement in it. Lists hold the filled cells; a pen without any
    filled crate weight has no list of them, so its tares alone weigh nothing.
    """
    body = cells.where((F.col("sheet") == E.ENTRY_SHEET) & (F.col("row_no") > E.HEADER_ROW))
    read = body.join(measure_headers(cells), ["source_file", "col_no"]).select(
        "source_file", "row_no", "period", "family", decimal_comma(F.col("value")).alias("number"),
        F.try_to_date(trim_ws(F.col("value"))).alias("date"))
    read = read.where(F.when(F.col("family").endswith("_date"), F.col("date").isNotNull()).otherwise(F.col("number").isNotNull()))

    def dates(family: str):
        return F.min(F.when(F.col("family") == family, F.col("date"))).alias(family)

    def numbers(family: str):
        found = F.collect_list(F.when(F.col("family") == family, F.col("number")))  # the few cells of one pen period
        return F.when(F.size(found) > 0, found).alias(family)

    values = read.groupBy("source_file", "row_no", "period").agg(dates("start_date"), dates("end_date"), *map(numbers, LISTS))
    periods = read.select("source_file", "period").distinct()
    return (sheet_pens(cells).join(periods, "source_file")
            .join(values, ["source_file", "row_no", "period"], "left"))


def sheet_growth(cells: DataFrame, deaths: DataFrame, pen_weights: DataFrame) -> DataFrame:
    """Mortality-corrected growth of every pen and period of every readable sheet.

    The columns of ``growth_performance`` after ``source_file``. A study in two
    workbooks is computed for each on its own.
    """
    periods = sheet_pen_periods(cells)
    pens = sheet_pens(cells).groupBy("source_file", "pen").agg(F.min("study_id").alias("study_id"))

    def of_sheets(rows: DataFrame) -> DataFrame:
        return with_study_id(rows).join(pens, ["study_id", "pen"]).withColumn("study_id", F.col("source_file")).drop("source_file")

    growth = growth_performance(periods.withColumn("study_id", F.col("source_file")), of_sheets(deaths), of_sheets(pen_weights))
    return (growth.withColumnRenamed("study_id", "source_file").join(pens, ["source_file", "pen"])
            .select("source_file", "study_id", *[name for name in growth.columns if name != "study_id"]))


def audit(reported: DataFrame, recomputed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare typed growth with recomputed growth, measure by measure.

    Both have ``source_file``, ``study_id``, ``pen``, ``period`` and the audited
    measures. Every pen period of either is compared. ``diff`` is recomputed minus
    reported; values are equal within ``tolerance`` times the reported one.
    """
    key = ["source_file", "pen", "period"]

    def long(rows: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias(name)) for m in AUDITED])
        return rows.select(*key, F.col("study_id").alias(f"{name}_study"), F.explode(pairs).alias("pair")).select(
            *key, f"{name}_study", "pair.*")

    both = long(reported, "reported").join(long(recomputed, "recomputed"), [*key, "measure"], "full")
    typed, computed = F.col("reported"), F.col("recomputed")
    status = (F.when(typed.isNull() & computed.isNull(), "missing").when(computed.isNull(), "reported only")
              .when(typed.isNull(), "recomputed only")
              .when(F.abs(computed - typed) <= tolerance * F.abs(typed), "equal").otherwise("different"))
    return both.select("source_file", F.coalesce("recomputed_study", "reported_study").alias("study_id"), "pen", "period",
                       "measure", "reported", "recomputed", (computed - typed).alias("diff"), status.alias("status"))
