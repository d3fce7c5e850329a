"""Whole jobs: read the record tables, compute a domain and publish it.

Each job returns the published table as read back from the catalog, so the
caller sees exactly what was written. Tables go to the session's shared
table folder unless a location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from henhouse.functions.keys import study_id
from henhouse.operators import analysis as A
from henhouse.operators import entry as E
from henhouse.operators import growth as G
from henhouse.operators import protocol as P
from henhouse.operators import quality as Q
from henhouse.operators import subjects as D
from henhouse.plans import cleaning, protocol, subjects
from henhouse.session import distinct_records, session_setting, tasks_for
from henhouse.sources import sinks
from henhouse.sources import workbooks as W
from henhouse.sources.tables import read_table

#: Declared layout of the feeding-period (FP) table.
FP_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["DOMAIN", "STUDYID"]]
    + [T.StructField("FPSEQ", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["FPCD", "FPTXT", "FEEDPH", "ARMCD", "ARM",
                                                  "FPSTDTC", "FPENDTC"]]
    + [T.StructField("FPSTDY", T.IntegerType()), T.StructField("FPENDY", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["FPDUR", "FPUPDES"]])

ERROR_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["study_id", "stage", "message"]])


def _clean_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Fixed-schema read, text trimmed, exact repeated rows dropped."""
    return Q.drop_duplicate_rows(Q.trim_strings(read_table(spark, root, name)))


def growth_errors(pen_periods: DataFrame) -> DataFrame:
    """Studies whose growth cannot be computed, one row each.

    A study needs at least one pen-period row with an initial bird count;
    without it no headcount, weight per bird or conversion can be derived.
    """
    per_study = (pen_periods.withColumn("study_id", study_id(F.col("study_code")))
                 .groupBy("study_id").agg(F.count("n_initial").alias("n_counts")))
    return per_study.where(F.col("n_counts") == 0).select(
        "study_id", F.lit("growth").alias("stage"),
        F.lit("no pen period has an initial bird count").alias("message"))


def growth_recalc_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Recompute growth of every study and publish tables ``growth`` and ``growth_errors``."""
    pp = _clean_input(spark, root, "pen_periods")
    deaths = _clean_input(spark, root, "deaths")
    pw = _clean_input(spark, root, "pen_weights")
    errors = growth_errors(pp)
    growth = G.growth_performance(pp, deaths, pw).join(
        errors.select("study_id"), "study_id", "left_anti")
    sinks.publish_table(errors, "growth_errors", location=location,
                        schema=ERROR_SCHEMA)
    return sinks.publish_table(growth, "growth", location=location,
                               schema=growth.schema)


def feeding_periods_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish the SEND FP table ``fp`` with its declared schema, dropping the old one."""
    fp = protocol.feeding_periods(spark, root)
    return sinks.publish_table(fp, "fp", location=location, schema=FP_SCHEMA, drop_first=True)


def subject_identifiers_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish the SEND SI table ``si``."""
    si = subjects.subject_identifiers(spark, root)
    return sinks.publish_table(si, "si", location=location, schema=si.schema)


def phase_analysis_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Recompute growth and publish the phase and span table ``analysis``."""
    g = G.growth_performance(read_table(spark, root, "pen_periods"), read_table(spark, root, "deaths"),
                             read_table(spark, root, "pen_weights"))
    table = A.analysis_table(A.phase_results(g))
    return sinks.publish_table(table, "analysis", location=location, schema=table.schema)


def reported_growth_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Unpivot the growth typed in entry sheets and publish ``reported_growth``."""
    rg = E.reported_growth(read_table(spark, root, "entry_cells"))
    return sinks.publish_table(rg, "reported_growth", location=location, schema=rg.schema)


def trial_summary_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish the SEND TS table ``ts``."""
    ts = protocol.trial_summary(spark, root)
    return sinks.publish_table(ts, "ts", location=location, schema=ts.schema)


def feed_weights_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish the SEND FW table ``fw``."""
    fw = subjects.feed_domain(spark, root)
    return sinks.publish_table(fw, "fw", location=location, schema=fw.schema)


def demographics_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish the SEND DM table ``dm``."""
    dm = subjects.demographics(spark, root)
    return sinks.publish_table(dm, "dm", location=location, schema=dm.schema)


def publish_table(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish recomputed growth as ``growth_performance`` and read it back."""
    g = G.growth_performance(read_table(spark, root, "pen_periods"), read_table(spark, root, "deaths"),
                             read_table(spark, root, "pen_weights"))
    return sinks.publish_table(g, "growth_performance", location=location, schema=g.schema)


def quarantine_split(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Validate ring columns of weighings, publish both sides, gate the clean table.

    Writes ``weighings_checked`` (clean rows) and ``weighings_quarantine``
    (failed rows with reasons); the clean table ``weighings_valid`` is
    published only when no row failed. All three show parts of one folder, so the
    weighings are written once. Returns the quarantined rows.
    """
    weighings = read_table(spark, root, "weighings")
    tasks = tasks_for(weighings)
    checked = Q.validate_rows(distinct_records(weighings, tasks=tasks), cleaning.RING_RULES)
    checked = (checked.withColumn("fail_reason", F.when(F.size("fail_reasons") > 0, F.array_join("fail_reasons", "; ")))
               .withColumn("failed", F.col("fail_reason").isNotNull()).drop("fail_reasons"))
    # Cut by bytes, a piece of the table has many million rows, which its task would hold or spill to shuffle them.
    with session_setting(spark, "spark.sql.files.minPartitionNum", tasks):
        written, any_failed = sinks.write_by_outcome(checked, "failed", "weighings_by_outcome", location=location)
    clean = checked.drop("fail_reason").schema
    sinks.point_table(spark, "weighings_checked", written, "failed", False, clean)
    failed = sinks.point_table(spark, "weighings_quarantine", written, "failed", True, checked.schema)
    if not any_failed:
        sinks.point_table(spark, "weighings_valid", written, "failed", False, clean)
    return failed.select("study_code", "pen", "animal_no", "period", "row_no", "ring_1", "ring_2",
                         "fail_reason")


def publish_gate(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """All-or-nothing publish of ring-validated weighings.

    Publishes ``weighings_rings`` when every row passes, otherwise only
    ``weighings_rings_rejects``. Returns the table that was written, with
    the name of that table in a ``published`` column.
    """
    w = distinct_records(read_table(spark, root, "weighings"))
    checked = Q.validate_rows(w, cleaning.RING_RULES)
    checked = (checked.withColumn("failed", F.size("fail_reasons") > 0)
               .withColumn("fail_reason", F.array_join("fail_reasons", "; "))
               .drop("fail_reasons"))
    name, out = sinks.publish_gate(checked, "failed", "weighings_rings", "weighings_rings_rejects",
                                   location=location)
    return out.withColumn("published", F.lit(name))


def entry_sheet_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Reshape entry sheets to pen periods, validate them, publish only if all pass.

    Rows fail when the period, pen or study code cannot be read. Returns the
    published table (``entry_pen_periods`` or ``entry_pen_periods_rejects``).
    """
    pp = E.pen_periods_from_cells(read_table(spark, root, "entry_cells"))
    rules = [Q.Rule("period", "long"), Q.Rule("pen", "long"), Q.Rule("study_code", "string")]
    checked = Q.validate_rows(pp, rules)
    missing = F.array_compact(F.array(
        F.when(F.col("pen").isNull(), F.lit("Missing pen")),
        F.when(F.col("study_code").isNull(), F.lit("Missing study code"))))
    checked = (checked.withColumn("fail_reasons", F.concat("fail_reasons", missing))
               .withColumn("failed", F.size("fail_reasons") > 0)
               .withColumn("fail_reason", F.array_join("fail_reasons", "; "))
               .drop("fail_reasons"))
    name, out = sinks.publish_gate(checked, "failed", "entry_pen_periods",
                                   "entry_pen_periods_rejects", location=location)
    return out.withColumn("published", F.lit(name))


def subject_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Temporary DM subject keys shared by several birds."""
    return D.key_collisions(subjects.demographics(spark, root))


def workbook_ingest_job(spark: SparkSession, folder: str, location: str | None = None,
                        sheets: list[str] | None = None) -> DataFrame:
    """Decode every workbook under ``folder`` and publish the cells and the failures.

    Each file is decoded once: the decoded stream is materialised in the
    shared checkpoint folder, then split into ``workbook_cells`` (one row per
    non-blank cell) and ``workbook_errors`` (one row per unreadable file).
    Returns the published cells table.
    """
    decoded = sinks.cut_lineage(W.read_workbooks(spark, folder, sheets))
    errors = W.workbook_errors(decoded)
    sinks.publish_table(errors, "workbook_errors", location=location, schema=errors.schema)
    cells = W.workbook_cells(decoded)
    return sinks.publish_table(cells, "workbook_cells", location=location, schema=cells.schema)


def workbook_calendar_job(spark: SparkSession, folder: str, location: str | None = None,
                          sheet: str = "Infos") -> DataFrame:
    """Read the protocol sheet of every workbook under ``folder`` and publish its feeding periods.

    Writes ``workbook_fp`` and ``workbook_fp_errors``, one row per unreadable file.
    """
    decoded = sinks.cut_lineage(W.read_workbooks(spark, folder, [sheet]))
    errors = W.workbook_errors(decoded)
    sinks.publish_table(errors, "workbook_fp_errors", location=location, schema=errors.schema)
    block = sinks.cut_lineage(P.protocol_block(W.workbook_cells(decoded).drop("sheet")))
    return sinks.publish_table(P.feeding_periods(block), "workbook_fp", location=location, schema=FP_SCHEMA)
