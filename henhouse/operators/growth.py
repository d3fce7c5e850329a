"""Growth performance recomputed from raw pen measurements.

For every pen and feeding period the job derives headcounts corrected for
deaths, feed eaten, live weight (from crate weighings, with individual bird
weighings as a fallback), a live weight corrected for birds that die later,
weight gain, feed conversion ratio and intake per bird, plus bird ages.

Plan shape. The three inputs (pen periods, deaths, pen weights) are brought
to pen-period grain and unioned, then hash-partitioned once on
``(study_id, pen)``. Removing copies, merging the three sources with one
conditional aggregation, and every per-pen window (running removals, lag and
lead over periods) all reuse that partitioning, so the whole computation has
a single shuffle. A pen holds a handful of periods and a few hundred deaths
at most, so no partition can be dominated by one key even when one study
holds a large share of all pens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.arrays import list_sum
from henhouse.functions.keys import study_id, with_study_id

PEN = ["study_id", "pen"]
PEN_PERIOD = ["study_id", "pen", "period"]

GROWTH_COLUMNS = [
    "study_id", "pen", "period", "arm", "start_date", "end_date", "age_start", "age_end",
    "n_start", "n_end", "died", "removed", "wt_total", "wt_bird", "wt_corr", "gain_total",
    "gain_bird", "fcr", "intake_bird",
]


def _pen_window() -> Window:
    return Window.partitionBy(*PEN).orderBy("period")


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with a ``study_id``: their own, if they have one, else that of their study code."""
    return rows if "study_id" in rows.columns else with_study_id(rows)


def _nullif_zero(c: Column) -> Column:
    return F.when(c != 0, c)


# --------------------------------------------------------------------------
# deaths
# --------------------------------------------------------------------------

def death_records(deaths: DataFrame) -> DataFrame:
    """Deaths keyed by canonical study id, one row per death (copies removed)."""
    return (deaths
            .withColumn("study_id", study_id(F.col("study_code")))
            .repartition(*PEN_PERIOD)
            .dropDuplicates(PEN_PERIOD + ["row_no"]))


def _death_totals(rows: DataFrame) -> list[Column]:
    return [
        F.count("death_day").alias("removed"),
        F.count("post_weighing_weight").alias("n_post"),
        F.coalesce(F.sum("post_weighing_weight"), F.lit(0.0)).alias("wt_post"),
        F.coalesce(F.sum("dead_weight"), F.lit(0.0)).alias("dead_weight"),
        F.coalesce(F.sum("dead_feed"), F.lit(0.0)).alias("dead_feed"),
    ]


def mortality_summary(deaths: DataFrame) -> DataFrame:
    """Per pen and period with at least one death: death totals.

    ``removed`` counts deaths with a known death day, ``n_post`` those that
    died after the period weighing (their weight is in ``wt_post``), and
    ``died = removed - n_post`` are the birds missing from the weighing.
    """
    agg = death_records(deaths).groupBy(*PEN_PERIOD).agg(*_death_totals(deaths))
    return agg.select(
        *PEN_PERIOD, "removed", (F.col("removed") - F.col("n_post")).alias("died"),
        "n_post", "wt_post", "dead_weight", "dead_feed")


# --------------------------------------------------------------------------
# the pen panel: one row per pen period with every input merged
# --------------------------------------------------------------------------

def pen_panel(pen_periods: DataFrame, deaths: DataFrame | None = None,
              pen_weights: DataFrame | None = None) -> DataFrame:
    """Merge the inputs into one row per (study_id, pen, period).

    Rows come from pen periods, plus period-0 rows of ``pen_weights`` for pens
    that have pen periods. List columns are summed before the shuffle so
    only scalars move. Inputs may bring their own ``study_id`` instead of a
    ``study_code``, to compute growth for other groups of pens. ``in_pp`` marks rows backed by a pen-period record.
    """
    pp = (_keyed(pen_periods)
          .select(
              *PEN_PERIOD, F.lit("pp").alias("src"), F.lit(None).cast("long").alias("row_no"),
              "arm", "n_initial", "start_date", "end_date",
              (list_sum(F.col("feed_start")) + list_sum(F.col("top_ups"))
               - list_sum(F.col("feed_end"))).alias("feed_in"),
              F.when(F.col("crate_gross").isNotNull(),
                     list_sum(F.col("crate_gross")) - list_sum(F.col("crate_tare")))
              .alias("crate_total")))
    parts = [pp]
    if deaths is not None:
        parts.append(_keyed(deaths)
                     .select(*PEN_PERIOD, F.lit("d").alias("src"), "row_no", "death_day",
                             "post_weighing_weight", "dead_weight", "dead_feed"))
    if pen_weights is not None:
        parts.append(_keyed(pen_weights)
                     .select(*PEN_PERIOD, F.lit("pw").alias("src"),
                             F.col("wt_total").alias("pw_total"),
                             F.col("wt_bird").alias("pw_bird")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    for c in ["death_day", "post_weighing_weight", "dead_weight", "dead_feed", "pw_total",
              "pw_bird"]:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("double"))

    # One shuffle on the pen; copies of a record share the pen so they meet here.
    rows = (rows.repartition(*PEN)
            .dropDuplicates(PEN_PERIOD + ["src", "row_no"]))

    is_pp, is_d, is_pw = (F.col("src") == "pp"), (F.col("src") == "d"), (F.col("src") == "pw")

    def pp_value(c: str) -> Column:
        return F.first(F.when(is_pp, F.col(c)), ignorenulls=True).alias(c)

    merged = rows.groupBy(*PEN_PERIOD).agg(
        F.max(is_pp.cast("int")).alias("in_pp"),
        pp_value("arm"), pp_value("n_initial"), pp_value("start_date"), pp_value("end_date"),
        pp_value("feed_in"), pp_value("crate_total"),
        F.count(F.when(is_d, F.col("death_day"))).alias("removed_d"),
        F.count(F.when(is_d, F.col("post_weighing_weight"))).alias("n_post"),
        F.coalesce(F.sum(F.when(is_d, F.col("post_weighing_weight"))), F.lit(0.0)).alias("wt_post"),
        F.coalesce(F.sum(F.when(is_d, F.col("dead_feed"))), F.lit(0.0)).alias("dead_feed"),
        F.max(F.when(is_pw, F.col("pw_total"))).alias("pw_total"),
        F.max(F.when(is_pw, F.col("pw_bird"))).alias("pw_bird"),
        F.max(is_pw.cast("int")).alias("in_pw"),
    )
    pen_all = Window.partitionBy(*PEN)
    lower = _pen_window().rowsBetween(Window.unboundedPreceding, -1)
    # Birds removed in a period count from then on, even if that period was never measured.
    return (merged
            .withColumn("removed_before", F.coalesce(F.sum("removed_d").over(lower), F.lit(0)))
            .withColumn("pen_has_pp", F.max("in_pp").over(pen_all))
            .where((F.col("in_pp") == 1) | ((F.col("period") == 0) & (F.col("pen_has_pp") == 1)
                                             & (F.col("in_pw") == 1)))
            .drop("pen_has_pp"))


def growth_frame(pen_periods: DataFrame, deaths: DataFrame | None = None,
                 pen_weights: DataFrame | None = None) -> DataFrame:
    """All growth columns plus the intermediates the narrower operators expose."""
    w = _pen_window()
    pen_all = Window.partitionBy(*PEN)
    lower = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.col("period") == 0
    real = F.col("in_pp") == 1

    p = pen_panel(pen_periods, deaths, pen_weights)
    # Headcounts: initial count of the lowest period that has one, minus
    # birds removed in earlier periods of the same pen.
    p = (p.withColumn("n0", F.min_by(F.col("n_initial"),
                                     F.when(real & F.col("n_initial").isNotNull(), F.col("period")))
                      .over(pen_all))
         .withColumn("removed_p", F.when(real, F.col("removed_d")))
         .withColumn("died_p", F.when(real, F.col("removed_d") - F.col("n_post")))
         .withColumn("n_start_p", (F.col("n0") - F.col("removed_before")).cast("long"))
         .withColumn("n_end_p", (F.col("n_start_p") - F.col("died_p")).cast("long")))
    # Period-0 rows copy the counts and arm of the pen's first measured period.
    first_real = F.when(real, F.col("period"))
    p = (p.withColumn("n_start", F.when(base & ~real, F.min_by("n_start_p", first_real).over(pen_all))
                      .otherwise(F.col("n_start_p")))
         .withColumn("n_end", F.when(base & ~real, F.min_by("n_end_p", first_real).over(pen_all))
                     .otherwise(F.col("n_end_p")))
         .withColumn("arm_n", F.when(base & ~real, F.min_by("arm", first_real).over(pen_all))
                     .otherwise(F.col("arm"))))
    # Feed eaten and live weight.
    p = (p.withColumn("feed", F.when(real, F.col("feed_in") - F.col("dead_feed")))
         .withColumn("crate_total", _nullif_zero(F.col("crate_total")))
         .withColumn("crate_bird", F.try_divide(F.col("crate_total"),
                                                _nullif_zero(F.col("n_end")).cast("double")))
         .withColumn("wt_total", F.when(real, F.coalesce("crate_total", "pw_total"))
                     .otherwise(F.col("pw_total")))
         .withColumn("wt_bird", F.when(real, F.coalesce("crate_bird", "pw_bird"))
                     .otherwise(F.col("pw_bird")))
         .withColumn("source_total", F.when(F.col("crate_total").isNotNull(), F.lit("crate"))
                     .when(F.col("pw_total").isNotNull(), F.lit("weighing")))
         .withColumn("source_bird", F.when(F.col("crate_bird").isNotNull(), F.lit("crate"))
                     .when(F.col("pw_bird").isNotNull(), F.lit("weighing"))))
    # Weight corrected for birds that die in the next period or after weighing.
    p = p.withColumn(
        "wt_corr",
        F.col("wt_total") - F.col("wt_bird") * F.lead(F.coalesce(F.col("died_p"), F.lit(0))).over(w)
        - F.col("wt_post"))
    # Gain and conversion against the previous period.
    p = (p.withColumn("gain_total", F.col("wt_total") - F.lag("wt_corr").over(w))
         .withColumn("gain_bird", F.col("wt_bird") - F.lag("wt_bird").over(w))
         .withColumn("fcr", F.try_divide(F.col("feed"), _nullif_zero(F.col("gain_total"))))
         .withColumn("intake_bird", F.col("fcr") * F.col("gain_bird")))
    # Dates and ages.
    last_start = F.last("start_date", ignorenulls=True).over(upto)
    p = (p.withColumn("start_d", F.when(real, F.coalesce(F.lag("end_date").over(w), F.col("start_date"))))
         .withColumn("age_end", (F.coalesce(F.datediff("end_date", last_start), F.lit(0)) + 1).cast("int")))
    p = p.withColumn("age_start", F.coalesce(F.lag("age_end").over(w), F.lit(1)).cast("int"))
    return p


def growth_performance(pen_periods: DataFrame, deaths: DataFrame,
                       pen_weights: DataFrame) -> DataFrame:
    """Mortality-corrected growth, intake and feed conversion per pen and period."""
    g = growth_frame(pen_periods, deaths, pen_weights)
    return g.select(
        "study_id", "pen", "period",
        F.concat(F.lit("R"), F.col("arm_n").cast("string")).alias("arm"),
        F.col("start_d").alias("start_date"), "end_date", "age_start", "age_end",
        "n_start", "n_end", F.col("died_p").cast("long").alias("died"),
        F.col("removed_p").cast("long").alias("removed"),
        "wt_total", "wt_bird", "wt_corr", "gain_total", "gain_bird", "fcr", "intake_bird")


# --------------------------------------------------------------------------
# narrower views of the same computation
# --------------------------------------------------------------------------

def headcounts(pen_periods: DataFrame, deaths: DataFrame) -> DataFrame:
    """Birds alive at the start and end of each pen period."""
    g = growth_frame(pen_periods, deaths, None).where(F.col("in_pp") == 1)
    return g.select(*PEN_PERIOD, "n_start", "n_end",
                    F.col("removed_p").cast("long").alias("removed"),
                    F.col("died_p").cast("long").alias("died"))


def feed_consumed(pen_periods: DataFrame, deaths: DataFrame) -> DataFrame:
    """Feed eaten per pen and period: feed given and topped up, minus leftovers."""
    g = pen_panel(pen_periods, deaths, None).where(F.col("in_pp") == 1)
    return g.select(*PEN_PERIOD, (F.col("feed_in") - F.col("dead_feed")).alias("feed"))


def live_weight(pen_periods: DataFrame, deaths: DataFrame) -> DataFrame:
    """Total and per-bird live weight at period end from crate weighings."""
    g = growth_frame(pen_periods, deaths, None).where(F.col("in_pp") == 1)
    return g.select(*PEN_PERIOD, F.col("crate_total").alias("wt_total"),
                    F.col("crate_bird").alias("wt_bird"))


def weight_fallback(pen_periods: DataFrame, deaths: DataFrame,
                    pen_weights: DataFrame) -> DataFrame:
    """Crate weights, each column filled from individual weighings when missing."""
    g = growth_frame(pen_periods, deaths, pen_weights).where(F.col("in_pp") == 1)
    return g.select(*PEN_PERIOD, "wt_total", "wt_bird", "source_total", "source_bird")


def baseline_rows(pen_periods: DataFrame, deaths: DataFrame,
                  pen_weights: DataFrame) -> DataFrame:
    """Period-0 rows: starting weights from individual weighings."""
    g = growth_frame(pen_periods, deaths, pen_weights).where(
        (F.col("period") == 0) & (F.col("in_pp") == 0))
    return g.select(
        *PEN_PERIOD, F.concat(F.lit("R"), F.col("arm_n").cast("string")).alias("arm"),
        "wt_total", "wt_bird", F.lit(1).alias("age_start"), F.lit(1).alias("age_end"),
        "n_start", "n_end")


def corrected_weight(pen_periods: DataFrame, deaths: DataFrame,
                     pen_weights: DataFrame) -> DataFrame:
    """Live weight corrected for birds that die in the next period."""
    return growth_frame(pen_periods, deaths, pen_weights).select(*PEN_PERIOD, "wt_corr")


def gain_and_fcr(pen_periods: DataFrame, deaths: DataFrame,
                 pen_weights: DataFrame) -> DataFrame:
    """Weight gain, feed conversion ratio and intake per bird."""
    return growth_frame(pen_periods, deaths, pen_weights).select(
        *PEN_PERIOD, "gain_total", "gain_bird", "fcr", "intake_bird")


def period_ages(pen_periods: DataFrame, pen_weights: DataFrame) -> DataFrame:
    """Start and end dates and bird ages of every pen period."""
    g = growth_frame(pen_periods, None, pen_weights)
    return g.select(*PEN_PERIOD, F.col("start_d").alias("start_date"), "end_date",
                    "age_start", "age_end")


# --------------------------------------------------------------------------
# death timeline
# --------------------------------------------------------------------------

def death_timeline(deaths: DataFrame) -> DataFrame:
    """One row per death with daily and cumulative death counts of its pen.

    Deaths without a date are listed but not counted. The cumulative count
    uses a range frame on the date, so deaths of the same day share it.
    """
    d = with_study_id(deaths).repartition(*PEN).dropDuplicates(PEN_PERIOD + ["row_no"])
    pen_day = Window.partitionBy("study_id", "pen", "death_date")
    upto_day = Window.partitionBy("study_id", "pen").orderBy("death_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    dated = F.col("death_date").isNotNull()
    return d.select(
        "study_id", "pen", "row_no",
        F.concat(F.lit("P"), F.col("period").cast("string")).alias("APHASE"),
        F.col("death_date").alias("ADT"), F.col("death_day").alias("AGED"),
        F.when(dated, F.count("death_date").over(pen_day)).alias("NUMD"),
        F.when(dated, F.count("death_date").over(upto_day)).alias("NUMD_CUM"))
