"""Sinks: publishing result tables, all-or-nothing gates, exports and appends.

Tables are written through the session catalog with an explicit location,
so the data lives in a shared folder every executor sees (by default a
``tables`` folder under the session's ``spark.checkpoint.dir``) and the
table can be read back by name. Parquet is the default format; any format
the session knows (``delta``, ``orc`` ...) can be named instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from henhouse.session import scratch_path, session_setting


def default_location(spark: SparkSession) -> str:
    return scratch_path(spark, "tables")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to a declared schema; absent columns become null."""
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def publish_table(df: DataFrame, name: str | None, *, location: str | None = None,
                  fmt: str = "parquet", mode: str = "overwrite",
                  schema: T.StructType | None = None, drop_first: bool = False) -> DataFrame | None:
    """Write ``df`` as table ``name``, replacing its data and schema.

    A blank name writes nothing. Without a declared schema an empty result is
    skipped; with one, the table is created empty. ``drop_first`` drops an
    existing table of that name before writing. Returns the table as read
    back from the catalog (None when nothing was written).
    """
    if not name or not name.strip():
        return None
    spark = df.sparkSession
    if schema is not None:
        df = conform(df, schema)
    elif df.isEmpty():
        return None
    if drop_first:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    path = os.path.join(location or default_location(spark), name)
    (df.write.format(fmt).mode(mode).option("overwriteSchema", "true")
     .option("path", path).saveAsTable(name))
    spark.catalog.refreshTable(name)
    return spark.table(name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used where one result is both checked and written, so that both see the
    same rows and a lost executor does not force a recompute from the scan.
    """
    scratch_path(df.sparkSession)
    return df.checkpoint(eager=True)


def write_by_outcome(checked: DataFrame, failed_flag: str, name: str, *, location: str | None = None,
                     fmt: str = "parquet") -> tuple[str, bool]:
    """Write a validated table once, passed and failed rows apart; return its new folder and whether any row failed.

    Each call writes a folder of its own, so tables that point to earlier ones keep
    their rows. Rows without an outcome count as failed.
    """
    spark = checked.sparkSession
    path = os.path.join(location or default_location(spark), f"{name}-{uuid.uuid4().hex}")
    flagged = checked.withColumn(failed_flag, F.coalesce(F.col(failed_flag), F.lit(True)))
    # Both files of a task are open at once; else it would hold all its rows to sort them by outcome.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 2):
        flagged.write.format(fmt).partitionBy(failed_flag).save(path)
    outcomes = spark.read.schema(flagged.schema).format(fmt).load(path)
    return path, not outcomes.where(F.col(failed_flag)).isEmpty()


def point_table(spark: SparkSession, name: str, written: str, failed_flag: str, failed: bool, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """Let table ``name`` show the passed or the failed rows of a folder by :func:`write_by_outcome`.

    Nothing is copied: the table replaces an older one of that name, whose files stay.
    """
    path = os.path.join(written, f"{failed_flag}={str(failed).lower()}")
    columns = T.StructType([field for field in schema.fields if field.name != failed_flag])
    spark.createDataFrame([], columns).write.format(fmt).mode("append").save(path)  # there may be no such row
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=columns)
    return spark.table(name)


def publish_gate(checked: DataFrame, failed_flag: str, clean_name: str, reject_name: str, *,
                 location: str | None = None, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """All-or-nothing publish of a validated table.

    ``checked`` carries a boolean column ``failed_flag``. It is written once; when
    no row failed, table ``clean_name`` shows all rows, otherwise ``reject_name``
    shows the rejected ones and the clean table is left as it was. Returns which
    table was set and its rows.
    """
    written, failed = write_by_outcome(checked, failed_flag, clean_name, location=location, fmt=fmt)
    name = reject_name if failed else clean_name
    return name, point_table(checked.sparkSession, name, written, failed_flag, failed, checked.schema, fmt)


def export_model(tables: dict[str, DataFrame], root: str, *, fmt: str = "parquet",
                 only: list[str] | None = None) -> dict[str, str]:
    """Export reporting tables for a BI tool, one folder per table.

    ``only`` replaces just the named tables; folders of other tables are not
    touched. Returns the folder written for each table.
    """
    written = {}
    for name, df in tables.items():
        if only is not None and name not in only:
            continue
        path = os.path.join(root, name)
        if fmt == "csv":  # holds single values only
            nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
            df = df.withColumns({column: F.to_json(column) for column in nested})
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(path)
        written[name] = path
    return written


#: Declared layout of the product table of the reporting model.
PRODUCT_TABLE_SCHEMA = T.StructType([
    T.StructField("STUDYID", T.StringType()), T.StructField("PHASE", T.StringType()),
    T.StructField("REGIME", T.StringType()), T.StructField("DIECPUR", T.DoubleType()),
    T.StructField("DIECPURU", T.StringType()), T.StructField("DOSDUR", T.StringType()),
    T.StructField("DIETCON", T.DoubleType()), T.StructField("DIETCONU", T.StringType()),
    T.StructField("TRT", T.StringType()), T.StructField("DOSSTDTC", T.StringType()),
    T.StructField("DOSENDTC", T.StringType()), T.StructField("INSERT_DATE", T.TimestampType()),
])


def typed_append(df: DataFrame, name: str, schema: T.StructType = PRODUCT_TABLE_SCHEMA, *,
                 location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Append rows to a declared table, casting them to its types.

    The table is created on first use. Text that does not parse as a
    declared number becomes null rather than failing the append. Each batch has a
    folder named by its content, times left aside, so appending it again, also
    after a failure half-way, replaces its own rows and leaves the table as it was.
    """
    spark = df.sparkSession
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            cols.append((c.try_cast(f.dataType) if not isinstance(f.dataType, T.StringType)
                         else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    typed = df.select(*cols)
    content = [F.col(f.name) for f in schema.fields if not isinstance(f.dataType, T.TimestampType)]
    rows, mixed = typed.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*content).cast("decimal(38,0)"))).first()
    path = os.path.join(location or default_location(spark), name)
    typed.write.format(fmt).mode("overwrite").save(os.path.join(path, f"batch-{rows}-{abs(mixed or 0)}"))
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema, recursiveFileLookup="true")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def route_batches(batch_names: DataFrame, table_stems: list[str]) -> DataFrame:
    """Target table of each batch: the first stem (in list order) found in its name."""
    stems = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(s).alias("stem"))
                      for i, s in enumerate(table_stems)])
    hits = F.filter(stems, lambda s: F.col("batch").contains(s["stem"]))
    return batch_names.withColumn("target", F.get(F.array_sort(hits), 0)["stem"])


def append_batch(old: DataFrame, new: DataFrame, index_col: str = "STUDY_idx",
                 order: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Append a batch to a model table without deduplication and renumber the index.

    Old rows keep their relative order and come first; new rows follow in
    ``order``. Returns the combined table and a one-row count report.
    """
    order = order or []
    tagged = (old.withColumn("_origin", F.lit(0))
              .unionByName(new.withColumn("_origin", F.lit(1)), allowMissingColumns=True))
    keys = [F.col("_origin")] + ([F.col(index_col)] if index_col in old.columns else []) \
        + [F.col(c) for c in order]
    from pyspark.sql import Window

    # A single global numbering: the study table has one row per study, so
    # this window runs over a small table by design.
    numbered = tagged.withColumn(index_col, (F.row_number().over(Window.orderBy(*keys)) - 1)
                                 .cast("long"))
    report = tagged.agg(F.count(F.when(F.col("_origin") == 1, 1)).alias("new_rows"),
                        F.count(F.when(F.col("_origin") == 0, 1)).alias("old_rows"),
                        F.count(F.lit(1)).alias("total_rows"))
    return numbered.drop("_origin"), report


def _append_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """New, old and total row counts of an append, in one aggregation."""
    tagged = (old.select(F.lit(0).alias("_origin"))
              .unionByName(new.select(F.lit(1).alias("_origin"))))
    return tagged.agg(F.count(F.when(F.col("_origin") == 1, 1)).alias("new_rows"),
                      F.count(F.when(F.col("_origin") == 0, 1)).alias("old_rows"),
                      F.count(F.lit(1)).alias("total_rows"))


def append_batches(spark: SparkSession, current_root: str, table_names: list[str],
                   batches: dict[str, DataFrame], target_root: str, *,
                   index_col: str = "STUDY_idx", fmt: str = "parquet") -> DataFrame:
    """Append each new batch to the model table its name routes to.

    ``current_root`` holds one folder per model table (as written by
    :func:`export_model`); ``table_names`` lists them in routing order. A
    batch goes to the first table whose name occurs in the batch name; a
    batch matching none is reported with a null table and not written.
    Rows are appended without deduplication, and a table carrying
    ``index_col`` is renumbered with its old rows first. Updated tables are
    written under ``target_root``, which must differ from ``current_root``;
    the report has one row per target table with the new, old and total
    row counts.
    """
    if os.path.abspath(current_root) == os.path.abspath(target_root):
        raise ValueError("target_root must differ from current_root")
    names = spark.createDataFrame([(b,) for b in batches], "batch string")
    # One row per batch name: routing is metadata, a handful of names.
    routes = {r["batch"]: r["target"] for r in route_batches(names, table_names).collect()}
    grouped: dict[str, list[str]] = {}
    for batch, target in routes.items():
        if target is not None:
            grouped.setdefault(target, []).append(batch)
    schema = "batch string, table string, new_rows bigint, old_rows bigint, total_rows bigint"
    out = spark.createDataFrame([(b, None, None, None, None)
                                 for b, t in routes.items() if t is None], schema)
    for target, batch_list in grouped.items():
        old = spark.read.format(fmt).load(os.path.join(current_root, target))
        new = batches[batch_list[0]]
        for b in batch_list[1:]:
            new = new.unionByName(batches[b], allowMissingColumns=True)
        if index_col in old.columns:
            combined, _ = append_batch(old, new, index_col)
        else:
            combined = old.unionByName(new, allowMissingColumns=True)
        combined.write.mode("overwrite").format(fmt).save(os.path.join(target_root, target))
        counts = _append_counts(old, new).select(
            F.lit(", ".join(sorted(batch_list))).alias("batch"), F.lit(target).alias("table"),
            "new_rows", "old_rows", "total_rows")
        out = out.unionByName(counts)
    return out
