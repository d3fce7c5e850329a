"""Subject, feed-weight and analysis queries over a folder of record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from henhouse.operators import analysis as A
from henhouse.operators import feed_weights as FW
from henhouse.operators import growth as G
from henhouse.operators import subjects as D
from henhouse.plans.protocol import study_attribute_parameters
from henhouse.sources.tables import read_table


def _weighings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weighings")


def animal_roster(spark: SparkSession, root: str) -> DataFrame:
    """One row per bird with first values and earliest weighing."""
    return D.animal_roster(_weighings(spark, root)).drop("ring_start", "ring")


def study_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Trial-summary values pivoted per study."""
    return D.study_attributes(study_attribute_parameters(spark, root))


def demographics(spark: SparkSession, root: str) -> DataFrame:
    """SEND demographics of every bird."""
    return D.demographics(D.animal_roster(_weighings(spark, root)), study_attributes(spark, root))


def demographics_ringed(spark: SparkSession, root: str) -> DataFrame:
    """Demographics keyed by starting ring ids where present."""
    return D.demographics_ringed(D.animal_roster(_weighings(spark, root)),
                                 study_attributes(spark, root))


def subject_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """SEND subject identifiers of every ringed bird."""
    return D.subject_identifiers(_weighings(spark, root))


def subject_identifiers_ringed(spark: SparkSession, root: str) -> DataFrame:
    """Subject identifiers in the older ring-1 layout."""
    return D.subject_identifiers_ringed(_weighings(spark, root))


def reidentify_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Demographics with ring-based keys for birds that have a ring."""
    return D.reidentify_subjects(D.animal_roster(_weighings(spark, root)), study_attributes(spark, root))


def pen_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed weighing records of every pen period slot."""
    return FW.pen_feed_records(read_table(spark, root, "pen_periods"))


def standard_results(spark: SparkSession, root: str) -> DataFrame:
    """Standardised pen feed-weight results."""
    return FW.standard_results(pen_feed_records(spark, root))


def death_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed records of every dead bird."""
    return FW.death_feed_records(read_table(spark, root, "deaths"))


def feed_domain(spark: SparkSession, root: str) -> DataFrame:
    """The SEND feed-weight domain."""
    return FW.feed_domain(pen_feed_records(spark, root), death_feed_records(spark, root))


def death_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Deaths with daily and cumulative counts of their pen."""
    return G.death_timeline(read_table(spark, root, "deaths"))


def _phases(spark: SparkSession, root: str) -> DataFrame:
    g = G.growth_performance(read_table(spark, root, "pen_periods"),
                             read_table(spark, root, "deaths"),
                             read_table(spark, root, "pen_weights"))
    return A.phase_results(g)


def phase_results(spark: SparkSession, root: str) -> DataFrame:
    """Per pen and phase reporting projection of growth."""
    return _phases(spark, root).drop("period")


def phase_spans(spark: SparkSession, root: str) -> DataFrame:
    """Multi-phase spans of every pen."""
    return A.phase_spans(_phases(spark, root))


def span_results(spark: SparkSession, root: str) -> DataFrame:
    """Growth over every multi-phase span."""
    return A.span_results(_phases(spark, root))


def analysis_table(spark: SparkSession, root: str) -> DataFrame:
    """Phase and span rows of the reporting model."""
    return A.analysis_table(_phases(spark, root))
