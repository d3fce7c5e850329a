"""Fixed-schema readers for the trial record tables.

Every table is read with a declared schema, so a workbook export that drifts
(an extra column, a column typed differently) fails at the scan instead of
deep inside a job, and the Parquet reader can prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_dbl = T.ArrayType(T.DoubleType())

SCHEMAS: dict[str, T.StructType] = {
    "pens": T.StructType([
        T.StructField("study_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("pen", T.IntegerType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("arm", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("n_initial", T.IntegerType()),
    ]),
    "pen_periods": T.StructType([
        T.StructField("study_code", T.StringType()),
        T.StructField("pen", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("arm", T.IntegerType()),
        T.StructField("n_initial", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("crate_gross", _dbl),
        T.StructField("crate_tare", _dbl),
        T.StructField("feed_start", _dbl),
        T.StructField("feed_end", _dbl),
        T.StructField("top_ups", _dbl),
    ]),
    "deaths": T.StructType([
        T.StructField("study_code", T.StringType()),
        T.StructField("pen", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("death_date", T.DateType()),
        T.StructField("death_day", T.IntegerType()),
        T.StructField("dead_weight", T.DoubleType()),
        T.StructField("dead_feed", T.DoubleType()),
        T.StructField("post_weighing_weight", T.DoubleType()),
        T.StructField("feed_on_day", T.DoubleType()),
        T.StructField("feed_at_start", T.DoubleType()),
        T.StructField("ring", T.LongType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]),
    "weighings": T.StructType([
        T.StructField("study_code", T.StringType()),
        T.StructField("pen", T.IntegerType()),
        T.StructField("animal_no", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("weigh_date", T.DateType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("arm", T.IntegerType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("ring_start", T.LongType()),
        T.StructField("ring_1", T.StringType()),
        T.StructField("ring_2", T.StringType()),
    ]),
    "pen_weights": T.StructType([
        T.StructField("study_code", T.StringType()),
        T.StructField("pen", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("wt_bird", T.DoubleType()),
        T.StructField("wt_total", T.DoubleType()),
    ]),
    "protocol_cells": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "registry": T.StructType([
        T.StructField("study_code", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("parent", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("technical_lead", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("trial_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "set_params": T.StructType([
        T.StructField("studyid", T.StringType()),
        T.StructField("setcd", T.StringType()),
        T.StructField("txseq", T.IntegerType()),
        T.StructField("txparmcd", T.StringType()),
        T.StructField("txval", T.StringType()),
    ]),
    "entry_cells": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "code_list": T.StructType([
        T.StructField("domain", T.StringType()),
        T.StructField("parmcd", T.StringType()),
        T.StructField("parm", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
    ]),
}

#: Columns whose equal values mark two rows as copies of one record.
RECORD_KEYS: dict[str, list[str]] = {
    "pens": ["study_code", "pen"],
    "pen_periods": ["study_code", "pen", "period"],
    "deaths": ["row_no"],
    "weighings": ["row_no"],
    "pen_weights": ["study_code", "pen", "period"],
    "protocol_cells": ["source_file", "row_no", "col_no"],
    "registry": ["study_code"],
    "set_params": ["studyid", "setcd", "txseq", "txparmcd"],
    "entry_cells": ["source_file", "sheet", "row_no", "col_no"],
    "code_list": ["row_no"],
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one record table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
