"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The application whose workers already have this package.
_SHIPPED: dict[str, str] = {}
#: Open lists of the folders written by ``materialise``.
_NOTES: list[list[str]] = []

#: Rows that a task holds at once where all copies of a record must meet.
ROWS_PER_TASK = 500_000
#: Neighbouring record numbers that move through a shuffle together.
RUN_LENGTH = 4096

#: Settings every job expects: AQE on (runtime coalescing, skew-join splitting
#: and size-checked broadcast conversion), UTC session time, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "henhouse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    On a cluster the master and the shuffle partition count come from the
    submit command; this helper is for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state under this folder, so it must
    be a path every executor sees (HDFS, object store, shared volume). Only a
    local session may leave it unset: it gets a fresh temporary folder. On a
    cluster the missing setting is an error, because executors would write
    to disks that the others cannot read.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    path = tempfile.mkdtemp(prefix="henhouse-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])


def materialise(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame as Parquet to a new shared folder and read it back.

    Cuts lineage: lost executors cost a reread, not a recomputation, and
    later jobs plan with the real size of the data.
    """
    path = scratch_path(df.sparkSession, f"{label}-{uuid.uuid4().hex}")
    for notes in _NOTES:
        notes.append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """Collect the folders that :func:`materialise` writes within the ``with`` block."""
    notes: list[str] = []
    _NOTES.append(notes)
    try:
        yield notes
    finally:
        _NOTES.remove(notes)


def delete_tables(spark: SparkSession, notes: list[str], still_read: DataFrame) -> None:
    """Delete noted folders, except those that ``still_read`` reads, and take them off the list."""
    in_use = {os.path.dirname(file).rpartition("/")[2] for file in still_read.inputFiles()} if notes else set()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path in [path for path in notes if path.rpartition("/")[2] not in in_use]:
        folder = hadoop(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        notes.remove(path)


def tasks_for(table: DataFrame) -> int:
    """Number of partitions in which a shuffle of ``table`` leaves each task about ``ROWS_PER_TASK`` rows.

    Record tables compress to a few bytes a row, so partitions sized by bytes
    would hold many millions of rows. Counting a stored table reads only its footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Have Spark setting ``name`` at ``value`` for what runs within the ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def distinct_records(table: DataFrame, number: str = "row_no", tasks: int | None = None) -> DataFrame:
    """One row of each record number, which copies of a row share.

    Rows move in runs of neighbouring numbers: those are alike, so the shuffle
    and what is written from it compress far better than scattered rows. They go
    to ``tasks`` partitions, by default as many as :func:`tasks_for` says.
    """
    run = F.floor(F.col(number) / RUN_LENGTH)
    return (table.withColumn("_run", run).repartition(tasks or tasks_for(table), "_run")
            .dropDuplicates(["_run", number]).drop("_run"))


def package_on_workers(spark: SparkSession) -> None:
    """Make this package importable in every Python worker of the session.

    The package is zipped once per Spark application and handed out by Spark,
    so jobs run from a plain checkout and workers keep module state (loaded
    models, caches) from task to task.
    """
    # Rows may carry long texts: small batches keep the memory of a task bounded.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    context = spark.sparkContext
    if _SHIPPED.get("application") == context.applicationId:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="henhouse-zip-"), "henhouse"),
                                  "zip", os.path.dirname(package), os.path.basename(package))
    context.addPyFile(archive)
    _SHIPPED["application"] = context.applicationId


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to the Python workers by value.

    Functions run inside tasks (pandas UDFs, ``mapInPandas``) are normally
    pickled by reference, which needs the package installed on every
    executor. Pickling the defining module by value lets a job run from a
    plain checkout as well as from an installed wheel.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
