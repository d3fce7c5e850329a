"""Cleaning, validation and key queries over a folder of record tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from henhouse.functions.keys import (COMPACT, DEFAULT_SITE, dashed_study_id, pool_id, study_id)
from henhouse.functions.text import first_digits, trim_ws
from henhouse.operators import quality as Q
from henhouse.sources.tables import read_table

#: Tables whose rows carry a raw study code.
CODED_TABLES = ["pens", "pen_periods", "deaths", "weighings", "pen_weights", "registry"]

#: Ring validation rules of individual weighings: ring 1 is repaired to its
#: first run of digits, ring 2 must already be a whole number.
RING_RULES = [Q.Rule("ring_1", "long", first_digits), Q.Rule("ring_2", "long")]


def _study_codes(spark: SparkSession, root: str) -> DataFrame:
    codes = [read_table(spark, root, t).select("study_code") for t in CODED_TABLES]
    return reduce(DataFrame.unionByName, codes).where(F.col("study_code").isNotNull()).distinct()


def study_ids(spark: SparkSession, root: str) -> DataFrame:
    """Canonical id of every dashed study code found in the record tables."""
    codes = _study_codes(spark, root)
    return (codes.withColumn("study_id", dashed_study_id(F.col("study_code")))
            .where(F.col("study_id").isNotNull()))


def compact_study_ids(spark: SparkSession, root: str) -> DataFrame:
    """Canonical id, year, project and order of every compact study code."""
    c = trim_ws(F.col("study_code"))
    codes = _study_codes(spark, root).where(c.rlike(COMPACT))
    year = (F.lit(2000) + F.regexp_extract(c, COMPACT, 1).cast("int")).cast("int")
    return codes.select(
        "study_code", study_id(F.col("study_code")).alias("study_id"), year.alias("year"),
        F.regexp_extract(c, COMPACT, 2).alias("project"),
        F.format_string("%03d", F.regexp_extract(c, COMPACT, 3).cast("long")).alias("order"))


def pool_subject_ids(spark: SparkSession, root: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Pen key of every pen of the pen lists."""
    pens = read_table(spark, root, "pens").select(
        study_id(F.col("study_code")).alias("study_id"), "pen").distinct()
    return pens.withColumn("EUPOOLID", pool_id(F.col("study_id"), F.col("pen"), site))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Normalised name of every entry-sheet header."""
    return Q.header_names(read_table(spark, root, "entry_cells"))


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    """Registry text with surrounding whitespace removed."""
    return Q.trim_strings(read_table(spark, root, "registry"))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Death log without exact repeated rows."""
    return Q.drop_duplicate_rows(read_table(spark, root, "deaths"))


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Registry with missing text as the empty string."""
    return Q.fill_missing(read_table(spark, root, "registry"))


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Registry cleaned in the standard order."""
    return Q.clean_table(read_table(spark, root, "registry"))


def _weighing_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weighings").dropDuplicates(["row_no"])


def extract_integers(spark: SparkSession, root: str) -> DataFrame:
    """Ring numbers repaired to integers."""
    w = _weighing_rows(spark, root).select("row_no", "ring_1", "ring_2")
    return Q.extract_integers(w, ["ring_1", "ring_2"])


def round_measures(spark: SparkSession, root: str) -> DataFrame:
    """Bird weights rounded to two decimals."""
    w = _weighing_rows(spark, root).select("row_no", "weight")
    return Q.round_measures(w, ["weight"])


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ring columns typed by rule, with the reasons of each failing row."""
    w = _weighing_rows(spark, root).select("row_no", "ring_1", "ring_2")
    checked = Q.validate_rows(w, RING_RULES)
    return checked.select("row_no", "ring_1", "ring_2",
                          F.when(F.size("fail_reasons") > 0,
                                 F.array_join("fail_reasons", "; ")).alias("fail_reason"))


def remap_columns(spark: SparkSession, root: str) -> DataFrame:
    """Entry-sheet records with sheet headers renamed by a mapping."""
    from henhouse.operators.entry import sheet_values

    wide = sheet_values(read_table(spark, root, "entry_cells"),
                        ["Etude", "Parquet", "Bloc", "régime", "Sexe"])
    return Q.remap_columns(wide, {"Etude": "study_code", "Parquet": "pen", "Bloc": "block",
                                  "régime": "arm", "Sexe": "sex", "Traitement": "treatment"})


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unexpected entry-sheet headers across all workbooks."""
    from henhouse.operators.entry import EXPECTED_ENTRY_HEADERS, headers

    return Q.schema_drift(headers(read_table(spark, root, "entry_cells")),
                          EXPECTED_ENTRY_HEADERS)


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Weighings that fail the ring rules, with their reasons."""
    _, failed = quarantine_sides(spark, root)
    return failed.select("study_code", "pen", "animal_no", "period", "row_no", "ring_1", "ring_2",
                         "fail_reason")


def quarantine_sides(spark: SparkSession, root: str,
                     materialise: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean, failed) weighings under the ring rules, one row per record."""
    return Q.quarantine_split(_weighing_rows(spark, root), RING_RULES, warn=False,
                              materialise=materialise)


def value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows, pens, birds and periods per study."""
    return Q.value_profile(read_table(spark, root, "weighings"))


def value_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate pens and birds per study."""
    return Q.value_profile_approx(read_table(spark, root, "weighings"))
