"""Cleaning and validation of hand-entered tables.

All operators are column expressions evaluated in one projection; none of
them collects rows or loops in Python. Column-name normalisation needs
Unicode decomposition, which Spark SQL lacks, so it runs as a vectorised
pandas UDF over header cells (or on the driver over a schema's names).
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from henhouse.functions.keys import stored_study_id, study_id
from henhouse.functions.text import (first_digits, normalize_name, to_long,
                                     round_half_up, trim_ws)
from henhouse.session import ship_with_tasks, tasks_for


# --------------------------------------------------------------------------
# names
# --------------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def normalize_name_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normalize_name(s))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised form; a collision is an error."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"normalised column names collide: {dupes}")
    return df.toDF(*names)


def header_names(entry_cells: DataFrame, sheet: str = "Saisie", header_row: int = 1) -> DataFrame:
    """Normalised name of every header cell of the entry sheets."""
    ship_with_tasks("henhouse.functions.text")
    ship_with_tasks(__name__)
    return (entry_cells
            .where((F.col("sheet") == sheet) & (F.col("row_no") == header_row))
            .select("source_file", "col_no", F.col("value").alias("header"),
                    normalize_name_udf(F.col("value")).alias("name")))


def remap_columns(df: DataFrame, mapping: dict[str, str], warn: bool = True) -> DataFrame:
    """Give columns the names a caller knows them by; columns that are absent only cause a warning."""
    absent = ", ".join(sorted(mapping.keys() - set(df.columns)))
    if warn and absent:
        warnings.warn(f"no such columns to rename: {absent}", stacklevel=2)
    return df.withColumnsRenamed(mapping)


# --------------------------------------------------------------------------
# text, repeats, missing values
# --------------------------------------------------------------------------

def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode whitespace from every text column."""
    text = set(_text_columns(df))
    return df.select(*[trim_ws(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows (nulls compare equal)."""
    return df.dropDuplicates()


def fill_missing(df: DataFrame, fill_text: str = "", fill_number: float | None = None) -> DataFrame:
    """Null or ``nan`` text becomes ``fill_text``; missing numbers become ``fill_number``."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(F.when(c.isNull() | (c == "nan"), F.lit(fill_text)).otherwise(c).alias(f.name))
        elif fill_number is not None and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.coalesce(F.nanvl(c, F.lit(None).cast(f.dataType)),
                                  F.lit(fill_number).cast(f.dataType)).alias(f.name))
        elif fill_number is not None and isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(c, F.lit(fill_number).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def clean_table(df: DataFrame, fill_text: str = "", fill_number: float | None = None) -> DataFrame:
    """Names normalised, text trimmed, repeats dropped, then missing values filled.

    Filling comes after the repeat check, so a row with a null and one with
    an empty string in the same place both remain.
    """
    return (df.transform(normalize_columns).transform(trim_strings)
            .transform(drop_duplicate_rows)
            .transform(lambda d: fill_missing(d, fill_text, fill_number)))


# --------------------------------------------------------------------------
# number repair
# --------------------------------------------------------------------------

def extract_integers(df: DataFrame, columns: list[str], suffix: str = "_int") -> DataFrame:
    """Add ``<col><suffix>``: the first run of digits of each column, else null."""
    return df.withColumns({c + suffix: first_digits(F.col(c)) for c in columns})


def round_measures(df: DataFrame, columns: list[str], suffix: str = "_2dec",
                   scale: int = 2) -> DataFrame:
    """Add ``<col><suffix>``: the value rounded half-up to ``scale`` decimals."""
    return df.withColumns({c + suffix: round_half_up(F.col(c), scale) for c in columns})


# --------------------------------------------------------------------------
# rule-driven validation
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """Validation rule of one column: target type and an optional cleaner.

    ``kind`` is one of ``string``, ``long``, ``double``, ``timestamp``. The
    cleaner maps the raw column to a cleaned column; a cleaner returning null
    is not a failure.
    """
    column: str
    kind: str
    cleaner: Callable[[Column], Column] | None = None


def _coerce(kind: str, value: Column) -> Column:
    text = value.cast("string")
    if kind == "string":
        return text
    if kind == "long":
        return to_long(text)
    if kind == "double":
        return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
                      text.try_cast("double"))
    if kind == "timestamp":
        return F.try_to_timestamp(text)
    raise ValueError(f"unknown rule type {kind}")


def validate_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Clean and type-check the ruled columns, collecting one reason per failing cell.

    Rules whose column is absent are skipped. Every ruled column is replaced
    by its typed value (null when it failed) and ``fail_reasons`` holds the
    reasons in rule order.
    """
    present = [r for r in rules if r.column in df.columns]
    typed, reasons = {}, []
    for r in present:
        raw = F.col(r.column)
        cleaned = r.cleaner(raw) if r.cleaner is not None else raw
        value = _coerce(r.kind, cleaned)
        failed = cleaned.isNotNull() & value.isNull()
        typed[r.column] = value
        reasons.append(F.when(failed, F.concat(F.lit(f"Type error in {r.column}: "),
                                               cleaned.cast("string"))))
    reason_col = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return df.withColumn("fail_reasons", reason_col).withColumns(typed)


def quarantine_split(df: DataFrame, rules: list[Rule], mapping: dict[str, str] | None = None,
                     warn: bool = True, materialise: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, failed); failed rows carry ``fail_reason``.

    Columns are remapped, checked against the rules, validated and lower-cased.
    With ``materialise`` the checked rows are written once to the shared
    checkpoint folder, so writing both sides reads them instead of repeating
    the scan, the de-duplication shuffle and the validation per side.
    """
    if mapping:
        df = remap_columns(df, mapping, warn)
    if warn:
        missing, extra = schema_drift_of(df.columns, [r.column for r in rules])
        if missing:
            warnings.warn(f"ruled columns missing from the data: {missing}")
    checked = validate_rows(df, rules)
    checked = checked.toDF(*[c.lower() for c in checked.columns])
    if materialise:
        from henhouse.sources.sinks import cut_lineage

        checked = cut_lineage(checked)
    clean = checked.where(F.size("fail_reasons") == 0).drop("fail_reasons")
    failed = (checked.where(F.size("fail_reasons") > 0)
              .withColumn("fail_reason", F.array_join("fail_reasons", "; "))
              .drop("fail_reasons"))
    return clean, failed


def schema_drift_of(columns: list[str], expected: list[str]) -> tuple[list[str], list[str]]:
    """Expected columns that are missing, and present columns not expected."""
    return sorted(set(expected) - set(columns)), sorted(set(columns) - set(expected))


def schema_drift(headers: DataFrame, expected: list[str]) -> DataFrame:
    """One report over all files: expected columns missing and unexpected columns.

    ``headers`` has ``source_file`` and ``header``. Each file's header set is
    bounded by the sheet width, so it is gathered per file and compared with
    the expected list as arrays; no file is paired with anything else.
    """
    exp = F.array(*[F.lit(e) for e in expected]) if expected else F.array().cast("array<string>")
    per_file = headers.groupBy("source_file").agg(F.collect_set("header").alias("present"))
    missing = per_file.select("source_file", F.lit("missing").alias("issue"),
                              F.explode(F.array_except(exp, "present")).alias("header"))
    extra = per_file.select("source_file", F.lit("unexpected").alias("issue"),
                            F.explode(F.array_except("present", exp)).alias("header"))
    return missing.unionByName(extra)


# --------------------------------------------------------------------------
# profiles
# --------------------------------------------------------------------------

def value_profile(weighings: DataFrame) -> DataFrame:
    """Rows, pens, birds, periods and null weights per study (exact).

    One scan and one shuffle of the weighings, by bird; copies of a row meet
    there. Birds are then summed up to pens and pens to studies, so a study
    with a large share of the rows still spreads over tasks.
    """
    bird, pen = ["study_id", "pen", "animal_no"], ["study_id", "pen"]

    def periods(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(column))).alias("periods")

    rows = (weighings.where(F.col("study_code").isNotNull())
            .select(study_id(F.col("study_code")).alias("study_id"), "pen", "animal_no", "period", "row_no", "weight")
            .repartition(*bird).dropDuplicates([*bird, "row_no"]))
    birds = rows.groupBy(*bird).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("weight").isNull()).alias("n_null"),
                                    F.collect_set("period").alias("periods"))
    pens = birds.groupBy(*pen).agg(F.sum("n").alias("n"), F.sum("n_null").alias("n_null"),
                                   F.count(F.when(F.col("pen").isNotNull(), F.col("animal_no"))).alias("n_birds"),
                                   periods("periods"))
    return pens.groupBy("study_id").agg(
        F.sum("n").alias("n_rows"), F.count("pen").alias("n_pens"), F.sum("n_birds").alias("n_birds"),
        F.size(periods("periods")).cast("long").alias("n_periods"), F.sum("n_null").alias("n_null_weight"))


def value_profile_approx(weighings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per study: exact rows and null weights, HyperLogLog estimates of pens and birds.

    A sketch grows with its study up to a fixed size. Rows are dealt out by pen
    before they are sketched, so a task holds few studies and a large study
    spreads over tasks.
    """
    tasks, precision = tasks_for(weighings), math.ceil(2 * math.log2(1.04 / rsd))
    w = weighings.select(stored_study_id("study_code").alias("study_id"), "pen", "animal_no", "row_no",
                         F.col("weight").isNull().alias("blank"))
    exact = (w.repartition(tasks, "study_id", "row_no").dropDuplicates(["study_id", "row_no"]).groupBy("study_id")
             .agg(F.count("*").alias("n_rows"), F.count_if("blank").alias("n_null_weight")))
    bird = F.when(F.col("pen").isNotNull() & F.col("animal_no").isNotNull(), F.xxhash64("pen", "animal_no"))

    def distinct(values: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(values, precision)).cast("double")

    approx = w.repartition(tasks, "study_id", "pen").groupBy("study_id").agg(
        distinct(F.col("pen")).alias("n_pens_approx"), distinct(bird).alias("n_birds_approx"))
    return exact.join(approx, "study_id").select(
        "study_id", "n_rows", "n_null_weight", "n_pens_approx", "n_birds_approx")
