"""Whole jobs that check and evaluate trials; each publishes its table and returns it as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from henhouse.functions.keys import pool_id, with_study_id
from henhouse.operators import entry as E
from henhouse.operators import evaluation as V
from henhouse.operators import growth as G
from henhouse.operators import protocol as P
from henhouse.operators import sheet_growth as S
from henhouse.operators.arms import dose_mode, trial_arms_with_errors
from henhouse.operators.consistency import domain_findings
from henhouse.operators.study_run import Stage, run_report
from henhouse.plans import subjects
from henhouse.plans.growth import growth_performance
from henhouse.plans.protocol import block
from henhouse.sources import sinks
from henhouse.sources.tables import read_table

#: Days after a death beyond which its entry is late.
LATE_DAYS = 14
#: Growth values whose changes are reported.
REVISED = ("n_start", "n_end", "died", "removed", "wt_total", "wt_bird", "wt_corr", "gain_total", "gain_bird", "fcr", "intake_bird")


def _publish(table: DataFrame, name: str, location: str | None) -> DataFrame:
    return sinks.publish_table(table, name, location=location, schema=table.schema)


def sheet_growth_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Growth straight from the entry sheets: tables ``sheet_growth`` and ``sheet_growth_errors``."""
    cells = read_table(spark, root, "entry_cells")
    _publish(S.unreadable_sheets(cells), "sheet_growth_errors", location)
    growth = S.sheet_growth(cells, read_table(spark, root, "deaths"), read_table(spark, root, "pen_weights"))
    return _publish(growth, "sheet_growth", location)


def growth_audit_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Growth typed in the entry sheets beside the values recomputed from them: table ``growth_audit``."""
    cells = read_table(spark, root, "entry_cells")
    recomputed = S.sheet_growth(cells, read_table(spark, root, "deaths"), read_table(spark, root, "pen_weights"))
    return _publish(S.audit(with_study_id(E.reported_growth(cells)), recomputed), "growth_audit", location)


def _effects(spark: SparkSession, root: str, grid: DataFrame) -> DataFrame:
    return V.treatment_effects(growth_performance(spark, root), read_table(spark, root, "pens"), grid)


def treatment_effects_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Means per arm and differences from the negative control: table ``treatment_effects``."""
    return _publish(_effects(spark, root, block(spark, root)), "treatment_effects", location)


def product_effects_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Effects of each test product pooled over studies: table ``product_effects``."""
    grid = block(spark, root)
    effects = sinks.cut_lineage(_effects(spark, root, grid))  # read three times
    return _publish(V.product_effects(effects, V.arm_products(grid)), "product_effects", location)


def mortality_causes_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Birds lost and relative risk per arm and cause of death: table ``mortality_causes``."""
    causes = V.mortality_causes(read_table(spark, root, "deaths"), read_table(spark, root, "pens"), block(spark, root))
    return _publish(causes, "mortality_causes", location)


def flock_uniformity_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Evenness of every pen's birds at every weighing: table ``flock_uniformity``."""
    return _publish(V.flock_uniformity(read_table(spark, root, "weighings")), "flock_uniformity", location)


def domain_check_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Faults between the study domains before hand-over: table ``domain_findings``."""
    demographics = sinks.cut_lineage(subjects.demographics(spark, root).select(
        "STUDYID", "USUBJID", "EUPOOLID", "ARMCD", "SETCD", "RFSTDTC"))  # read six times
    pens = with_study_id(read_table(spark, root, "pens")).select("study_id", pool_id(F.col("study_id"), F.col("pen")).alias("EUPOOLID"))
    found = domain_findings(demographics, subjects.subject_identifiers(spark, root), pens, block(spark, root),
                            read_table(spark, root, "set_params"))
    return _publish(found, "domain_findings", location)


def growth_refresh_job(spark: SparkSession, root: str, location: str | None = None, late_days: int = LATE_DAYS) -> DataFrame:
    """Bring published growth up to date with deaths entered late: tables ``growth_current`` and ``growth_changes``.

    The table first holds growth without the late deaths. Their pens alone are
    computed again and replaced in it. Returns every value that changed.
    """
    periods, weights = read_table(spark, root, "pen_periods"), read_table(spark, root, "pen_weights")
    deaths = read_table(spark, root, "deaths")
    entered = F.to_date(F.to_utc_timestamp("entered_at", F.current_timezone()))
    late = F.coalesce(F.datediff(entered, F.col("death_date")) > late_days, F.lit(False))
    published = _publish(G.growth_performance(periods, deaths.where(~late), weights), "growth_current", location)
    published, changes = refresh_growth(published, periods, deaths, weights, deaths.where(late))
    _publish(published, "growth_current", location)
    return _publish(changes, "growth_changes", location)


def refresh_growth(published: DataFrame, pen_periods: DataFrame, deaths: DataFrame, pen_weights: DataFrame,
                   batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Published growth after a batch of deaths, and the values that it changed.

    ``deaths`` holds all deaths known, the batch included, so the same batch again
    changes nothing. Only pens with a death in the batch are computed.
    """
    pens = sinks.cut_lineage(with_study_id(batch).select("study_id", "pen").distinct())

    def of_pens(rows: DataFrame) -> DataFrame:
        return with_study_id(rows).join(pens, ["study_id", "pen"], "left_semi")

    revised = sinks.cut_lineage(G.growth_performance(of_pens(pen_periods), of_pens(deaths), of_pens(pen_weights)))
    before = published.join(pens, ["study_id", "pen"], "left_semi")
    key = ["study_id", "pen", "period"]

    def long(rows: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias(name)) for m in REVISED])
        return rows.select(*key, F.explode(pairs).alias("pair")).select(*key, "pair.*")

    both = long(before, "published").join(long(revised, "revised"), [*key, "measure"], "full")
    old, new = F.col("published"), F.col("revised")
    changed = (old.isNull() != new.isNull()) | (F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new)))
    changes = sinks.cut_lineage(both.where(changed).select(*key, "measure", "published", "revised"))
    kept = published.join(pens, ["study_id", "pen"], "left_anti").select(published.columns)
    # cut off from the table that the caller is about to replace
    return sinks.cut_lineage(kept.unionByName(revised)), changes


def study_stages(spark: SparkSession, root: str) -> list[Stage]:
    """The stages of a whole run: growth, feeding periods, trial arms and demographics."""
    grid, weighings = block(spark, root), read_table(spark, root, "weighings")
    periods = with_study_id(read_table(spark, root, "pen_periods"))
    uncounted = periods.groupBy("study_id").agg(F.count("n_initial").alias("n")).where("n = 0")
    grids = with_study_id(grid).select("study_id").distinct()
    none = grids.limit(0).withColumn("reason", F.lit(None).cast("string"))
    doses = with_study_id(P.label_values(grid, "Dose")).where(dose_mode(F.col("value")) == "mixed")
    lots = with_study_id(P.lot_references(grid)).where("error IS NOT NULL")
    arms = with_study_id(P.label_values(grid, P.ARMS_LABEL)).where("value IS NOT NULL")
    # a short list that the report reads several times; else each time would go through all weighings
    weighed = with_study_id(sinks.cut_lineage(weighings.select("study_code").distinct())).select("study_id").distinct()
    return [
        Stage("growth", periods.select("study_id").distinct(),
              uncounted.select("study_id", F.lit("no pen period has an initial bird count").alias("reason")),
              growth_performance(spark, root)),
        Stage("feeding_periods", grids, none, P.feeding_periods(grid), "STUDYID"),
        Stage("trial_arms", grids,
              doses.select("study_id", F.concat(F.lit("dose mixes & and +: "), "value").alias("reason")).union(
                  lots.select("study_id", F.concat(F.lit("lots: "), "error"))),
              trial_arms_with_errors(grid)[0], "STUDYID",
              arms.groupBy("study_id").agg(F.countDistinct("value").alias("n"))),
        Stage("demographics", weighed, none, subjects.demographics(spark, root), "STUDYID"),
    ]


def study_run_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Run every stage for every study and report how each went.

    Writes one table per stage (``run_growth`` and so on) without the studies that
    fail it, ``run_errors`` with study, stage and reason, and ``run_report``.
    """
    stages = study_stages(spark, root)
    results = {stage.name: _publish(stage.results(), f"run_{stage.name}", location) for stage in stages}
    report = _publish(run_report(stages, results), "run_report", location)
    _publish(report.where("status = 'failed'").select("study_id", "stage", "reason"), "run_errors", location)
    return report


def batch_errors(spark: SparkSession, root: str) -> DataFrame:
    """Run every stage for every study; return the failures with their reasons."""
    return study_run_job(spark, root).where("status = 'failed'").select("study_id", "stage", F.col("reason").alias("message"))
