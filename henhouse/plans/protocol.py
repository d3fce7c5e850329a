"""Protocol-grid and trial-summary queries over a folder of record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from henhouse.operators import protocol as P
from henhouse.operators import summary as S
from henhouse.sources.sinks import cut_lineage
from henhouse.sources.tables import read_table


def block(spark: SparkSession, root: str) -> DataFrame:
    """First block of every protocol grid, tagged with its study code.

    Every protocol parser reads the block several times (labels, widths,
    milestones, base feeds), so it is materialised once in the shared
    checkpoint folder rather than re-derived from the cells at each use.
    """
    return cut_lineage(P.protocol_block(read_table(spark, root, "protocol_cells")))


def _codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_list")


def protocol_block(spark: SparkSession, root: str) -> DataFrame:
    """Cells of block 1 of each protocol grid."""
    return block(spark, root)


def arm_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Dense, left-filled protocol grid per arm column."""
    return P.arm_attributes(block(spark, root))


def base_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Base-feed code and name of each arm column."""
    return P.base_feeds(block(spark, root))


def control_arms(spark: SparkSession, root: str) -> DataFrame:
    """Control flag and kind per arm column."""
    return P.control_arms(block(spark, root))


def order_references(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers per arm column."""
    return P.order_references(block(spark, root))


def lot_references(spark: SparkSession, root: str) -> DataFrame:
    """Lot numbers per arm column."""
    return P.lot_references(block(spark, root))


def dosing_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Dosing intervals of every feed phase."""
    return P.dosing_intervals(block(spark, root))


def arm_phases(spark: SparkSession, root: str) -> DataFrame:
    """TFP rows: arms by dated phases."""
    return P.arm_phases(block(spark, root))


def feeding_periods(spark: SparkSession, root: str) -> DataFrame:
    """SEND feeding periods of every study."""
    return P.feeding_periods(block(spark, root))


def phase_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of the first four feeding periods per study."""
    return P.phase_calendar(feeding_periods(spark, root))


def phase_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Feed phases with dates and bird ages."""
    return P.phase_timeline(block(spark, root))


def code_list_lookup(spark: SparkSession, root: str) -> DataFrame:
    """TS code to label lookup."""
    return S.code_list_lookup(_codes(spark, root))


def design_parameters(spark: SparkSession, root: str) -> DataFrame:
    """TS design parameters from the pen lists."""
    return S.design_parameters(read_table(spark, root, "pens"), _codes(spark, root))


def feed_phase_parameters(spark: SparkSession, root: str) -> DataFrame:
    """TS feed-phase parameters."""
    return S.feed_phase_parameters(block(spark, root), _codes(spark, root))


def study_span_parameters(spark: SparkSession, root: str) -> DataFrame:
    """TS study span parameters."""
    return S.study_span_parameters(block(spark, root), _codes(spark, root))


def registry_parameters(spark: SparkSession, root: str) -> DataFrame:
    """TS parameters from the study registry."""
    return S.registry_parameters(read_table(spark, root, "registry"), _codes(spark, root))


def registry_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Registry parameters of loaded studies, with species fallback."""
    return S.registry_fallback(read_table(spark, root, "registry"), read_table(spark, root, "pens"),
                               _codes(spark, root))


def protocol_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Products, lots and main ingredient per arm column."""
    return S.protocol_tokens(block(spark, root))


def product_parameters(spark: SparkSession, root: str) -> DataFrame:
    """TS test product, lot and diet parameters."""
    return S.product_parameters(block(spark, root), _codes(spark, root))


def trial_summary(spark: SparkSession, root: str) -> DataFrame:
    """The SEND trial-summary table of every study."""
    codes = _codes(spark, root)
    b = block(spark, root)
    return S.trial_summary([
        S.design_parameters(read_table(spark, root, "pens"), codes),
        S.feed_phase_parameters(b, codes),
        S.study_span_parameters(b, codes),
        S.product_parameters(b, codes),
        S.registry_fallback(read_table(spark, root, "registry"), read_table(spark, root, "pens"),
                            codes),
    ])


def study_attribute_parameters(spark: SparkSession, root: str, grids: DataFrame | None = None) -> DataFrame:
    """The trial-summary families that carry the study attributes of demographics.

    Design, span and registry parameters hold every code read per study
    (age, birds per pen, start date, strain, species, study type); each family
    numbers its own rows, so these rows equal their rows in the full trial
    summary, without parsing the product and feed-phase texts. ``grids`` may
    give the protocol block, if the caller has it already.
    """
    codes = _codes(spark, root)
    return S.trial_summary([
        S.design_parameters(read_table(spark, root, "pens"), codes),
        S.study_span_parameters(block(spark, root) if grids is None else grids, codes),
        S.registry_fallback(read_table(spark, root, "registry"), read_table(spark, root, "pens"),
                            codes),
    ])
