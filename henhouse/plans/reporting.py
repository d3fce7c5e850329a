"""Trial-arm and reporting-model queries over a folder of record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from henhouse.functions.keys import stored_study_id
from henhouse.operators import analysis as A
from henhouse.operators import arms as TA
from henhouse.operators import growth as G
from henhouse.operators import protocol as P
from henhouse.operators import reporting as R
from henhouse.operators import subjects as D
from henhouse.operators import summary as S
from henhouse.plans import subjects
from henhouse.plans.protocol import block, study_attribute_parameters, trial_summary
from henhouse.session import materialise, scratch_path
from henhouse.sources import sinks
from henhouse.sources.tables import read_table


def arm_labels(spark: SparkSession, root: str) -> DataFrame:
    """Readable label of every arm."""
    return TA.arm_labels(block(spark, root))


def arm_products(spark: SparkSession, root: str) -> DataFrame:
    """Product names of every arm."""
    return TA.arm_products(block(spark, root))


def enzyme_activity(spark: SparkSession, root: str) -> DataFrame:
    """Enzyme activity of every arm."""
    return TA.enzyme_activity(block(spark, root))


def arm_doses(spark: SparkSession, root: str) -> DataFrame:
    """Doses of every arm, numbers and units apart."""
    return TA.arm_doses(block(spark, root))


def arm_parameters(spark: SparkSession, root: str) -> DataFrame:
    """TA codes and their per-arm numbering."""
    return TA.arm_parameters(block(spark, root))


def dose_sequences(spark: SparkSession, root: str) -> DataFrame:
    """TA parameter rows with sequence and group numbers."""
    return TA.dose_sequences(block(spark, root))


def sequence_phases(spark: SparkSession, root: str) -> DataFrame:
    """Phases and dosing dates of every TA sequence."""
    return TA.sequence_phases(block(spark, root))


def trial_arms(spark: SparkSession, root: str) -> DataFrame:
    """The SEND TA table of every study."""
    return TA.trial_arms(block(spark, root))


def arm_audit(spark: SparkSession, root: str) -> DataFrame:
    """One review row per arm."""
    return TA.arm_audit(block(spark, root))


def trial_arms_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish ``ta``, the review table ``ta_review`` and the error table ``ta_errors``."""
    b = block(spark, root)
    ta, errors = TA.trial_arms_with_errors(b)
    review = TA.arm_audit(b)
    sinks.publish_table(review, "ta_review", location=location, schema=review.schema)
    sinks.publish_table(errors, "ta_errors", location=location, schema=errors.schema)
    return sinks.publish_table(ta, "ta", location=location, schema=ta.schema)


def study_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Study dimension of the reporting model."""
    return R.study_dimension(S.design_values(read_table(spark, root, "pens")))


def product_phases(spark: SparkSession, root: str) -> DataFrame:
    """Products per arm, phase and dose group."""
    return R.product_phases(trial_arms(spark, root)).select(*R.PRODUCT_COLUMNS)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return R.arm_summary(R.product_phases(trial_arms(spark, root)))


def arm_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per arm with ordered products, phases and doses."""
    return _summary(spark, root)


def treatment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Treatment label of every arm."""
    return R.treatment_labels(_summary(spark, root)).select(
        "STUDYID", "REGIME", "BRAS", "TRAITEMENT")


def treatment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Arm treatments with doses by phase position, plus the phase timeline."""
    b = block(spark, root)
    labels = R.treatment_labels(R.arm_summary(R.product_phases(TA.trial_arms(b))))
    return R.treatment_timeline(labels, P.phase_timeline(b), subjects.study_attributes(spark, root))


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "set_params")


def set_products(spark: SparkSession, root: str) -> DataFrame:
    """TX pivoted per set and sequence."""
    return R.set_products(_tx(spark, root))


def set_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per study and set: products, doses, concentrations, dates and ages."""
    return R.set_summary(_tx(spark, root))


def set_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Set summary plus the phase timeline."""
    return R.set_timeline(R.set_summary(_tx(spark, root)), P.phase_timeline(block(spark, root)))


def pen_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Pen dimension labelled from the trial arms."""
    labels = R.treatment_labels(_summary(spark, root))
    return R.pen_dimension(subjects.demographics(spark, root), labels, "REGIME")


def pen_dimension_from_sets(spark: SparkSession, root: str) -> DataFrame:
    """Pen dimension labelled from the trial sets."""
    labels = R.set_summary(_tx(spark, root)).withColumnRenamed("LABEL", "TRAITEMENT")
    return R.pen_dimension(subjects.demographics(spark, root), labels, "SETCD")


def control_classes(spark: SparkSession, root: str) -> DataFrame:
    """Treatment labels classed as positive control, negative control or study arm."""
    return R.control_classes(R.treatment_labels(_summary(spark, root)))


def model_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reporting model: studies, pens, treatments, products and results."""
    g = G.growth_performance(*[read_table(spark, root, name).withColumn("study_id", stored_study_id("study_code"))
                               for name in ("pen_periods", "deaths", "pen_weights")])
    phases = materialise(A.phase_results(g), "phases")  # read for the phases and for their spans
    b = block(spark, root)
    attributes = materialise(D.study_attributes(study_attribute_parameters(spark, root, b)), "study-attributes")
    products = R.product_phases(TA.trial_arms(b))  # the arms are worked out once for three tables
    labels = R.treatment_labels(R.arm_summary(products))
    return {
        "studies": study_dimension(spark, root),
        "pens": R.pen_dimension(D.demographics(D.animal_roster(read_table(spark, root, "weighings")), attributes),
                                labels, "REGIME"),
        "treatments": R.treatment_timeline(labels, P.phase_timeline(b), attributes),
        "products": products.select(*R.PRODUCT_COLUMNS),
        "results": A.analysis_table(phases),
    }


def _export_listing(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(path).groupBy().count()
             .select(F.lit(name).alias("table"), F.lit(path).alias("path"),
                     F.col("count").alias("rows")) for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reporting_model_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the whole reporting model, one folder per table; list what was written."""
    target = target or scratch_path(spark, "model")
    written = sinks.export_model(model_tables(spark, root), target)
    return _export_listing(spark, written)


def export_model(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the model, then replace only the results table, leaving the rest untouched."""
    target = target or scratch_path(spark, "model_export")
    tables = model_tables(spark, root)
    tables["results"] = sinks.cut_lineage(tables["results"])  # exported twice, computed once
    written = sinks.export_model(tables, target)
    sinks.export_model(tables, target, only=["results"])
    return _export_listing(spark, written)


def typed_append(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Append the product table to the declared 12-column product table."""
    products = product_phases(spark, root)
    return sinks.typed_append(products, "model_products", location=location)


def study_attributes_wide(spark: SparkSession, root: str) -> DataFrame:
    """Study attributes of the trial summary, one row per study."""
    return D.study_attributes(trial_summary(spark, root))
