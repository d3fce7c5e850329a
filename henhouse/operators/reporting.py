"""Reporting model for BI tools: studies, pens, treatments, products, results.

Dimensions are built from the SEND domains: the study dimension from the
trial-summary design parameters, the product and treatment tables from the
trial arms (TA) or trial sets (TX), the pen dimension from demographics.
Arm-level lists (products, phases, doses) hold a few entries per arm, so
they are gathered with ordered collections and rendered with array
functions; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.text import trim_ws

#: Codes of the TA table pivoted into the product table.
PRODUCT_CODES = ["TFP", "DIECPUR", "DIECPURU", "DOSDUR", "DIETCON", "DIETCONU", "TRT", "TCNTRL",
                 "DOSSTDTC", "DOSENDTC", "ARM"]
PRODUCT_COLUMNS = ["STUDYID", "PHASE", "REGIME", "DIECPUR", "DIECPURU", "DOSDUR", "DIETCON",
                   "DIETCONU", "TRT", "DOSSTDTC", "DOSENDTC"]
#: Control names used in reporting labels.
CONTROL_LABELS = {"Positive Control": "Positive control", "Negative Control": "Negative control",
                  "Basis Diet": "Basis diet"}


def _days(text: Column) -> Column:
    return F.regexp_extract(text, r"^P(\d+)D$", 1).cast("int")


# --------------------------------------------------------------------------
# studies
# --------------------------------------------------------------------------

def study_dimension(design: DataFrame) -> DataFrame:
    """One row per study with design values, year, name and a stable index.

    ``design`` is one row per study with the design parameters as columns.
    The index numbers studies from 0 by year, name and order number; the
    study table has one row per study, so this single ordered window runs
    over a small table.
    """
    parts = F.split("STUDYID", "-")
    d = design.select(
        "STUDYID", F.col("STRAIN").cast("string"),
        F.regexp_replace("SBSTRAIN", "Mâles", "").alias("SBSTRAIN"),
        *[F.col(c).cast("string").alias(c) for c in ["AGE", "AGEU", "NUMANIEU", "NUMEU",
                                                     "NUMEUARM", "SSTYP"]],
        F.get(parts, 0).try_cast("int").alias("YEAR"), F.get(parts, 1).alias("Study_name"),
        F.get(parts, 2).try_cast("long").alias("_order"))
    idx = F.row_number().over(Window.orderBy("YEAR", "Study_name", "_order", "STUDYID")) - 1
    return d.withColumn("STUDY_idx", idx.cast("long")).drop("_order")


# --------------------------------------------------------------------------
# products and treatments from the trial arms
# --------------------------------------------------------------------------

def product_phases(ta: DataFrame) -> DataFrame:
    """TA pivoted per arm, sequence and group; values filled down within a sequence."""
    wide = ta.where(F.col("TAPARMCD").isin(PRODUCT_CODES)).groupBy(
        "STUDYID", "ARMCD", "TASEQ", "TAGRPID").agg(
        *[F.first(F.when(F.col("TAPARMCD") == c, F.col("TAVAL")), ignorenulls=True).alias(c)
          for c in PRODUCT_CODES])
    fill = (Window.partitionBy("STUDYID", "ARMCD", "TASEQ").orderBy("TAGRPID")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wide = wide.withColumns({c: F.last(c, ignorenulls=True).over(fill) for c in PRODUCT_CODES})
    trt = F.when(F.col("TRT") == "ctrl", F.coalesce("TCNTRL", F.col("TRT"))).otherwise(F.col("TRT"))
    return wide.select(
        "STUDYID", F.col("TFP").alias("PHASE"),
        F.regexp_replace("ARMCD", "^T", "R").alias("REGIME"),
        F.col("DIECPUR").try_cast("double").alias("DIECPUR"), "DIECPURU", "DOSDUR",
        F.col("DIETCON").try_cast("double").alias("DIETCON"), "DIETCONU", trt.alias("TRT"),
        "DOSSTDTC", "DOSENDTC", "TASEQ", "TAGRPID", F.col("ARM").alias("BRAS"), "TCNTRL")


def _num_text(c: Column) -> Column:
    """A dose number as written: no trailing ``.0`` for whole values."""
    return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))


def arm_summary(products: DataFrame) -> DataFrame:
    """One row per arm: ordered products, phases and doses, first start, last end, days."""
    ctrl_name = F.when(F.col("TCNTRL").isNotNull(),
                       F.element_at(F.create_map(*[x for k, v in CONTROL_LABELS.items()
                                                   for x in (F.lit(k), F.lit(v))]),
                                    F.col("TCNTRL")))
    p = products.withColumn("product", F.coalesce(ctrl_name, F.col("TRT"), F.col("BRAS")))
    row = F.struct("TASEQ", "TAGRPID", "PHASE", "product", "DIECPUR", "DIECPURU", "DIETCON",
                   "DIETCONU", "DOSDUR")
    g = p.groupBy("STUDYID", "REGIME").agg(
        F.array_sort(F.collect_list(row)).alias("rows"),
        F.min("DOSSTDTC").alias("DOSSTDTC"), F.max("DOSENDTC").alias("DOSENDTC"),
        F.first("BRAS", ignorenulls=True).alias("BRAS"))
    first_seq = F.get(F.col("rows"), 0)["TASEQ"]
    seq1 = F.filter("rows", lambda r: r["TASEQ"] == first_seq)
    total = F.aggregate(seq1, F.lit(0), lambda a, r: a + F.coalesce(_days(r["DOSDUR"]), F.lit(0)))
    return g.select(
        "STUDYID", "REGIME", "BRAS",
        F.array_distinct(F.transform("rows", lambda r: r["product"])).alias("products"),
        F.array_distinct(F.transform("rows", lambda r: r["PHASE"])).alias("phases"),
        F.filter(F.transform("rows", lambda r: F.struct(
            r["PHASE"].alias("phase"), r["product"].alias("product"), r["DIECPUR"].alias("dose"),
            r["DIECPURU"].alias("unit"), r["DIETCON"].alias("conc"), r["DIETCONU"].alias("conc_unit"))),
            lambda d: d["dose"].isNotNull()).alias("doses"),
        "DOSSTDTC", "DOSENDTC",
        F.concat(F.lit("P"), total.cast("string"), F.lit("D")).alias("DOSDUR"),
        F.lit(1).alias("AGE_ST"),
        F.datediff(F.try_to_date("DOSENDTC"), F.try_to_date("DOSSTDTC")).alias("AGE_END"))


def _dose_text(d: Column, spaced: bool) -> Column:
    conc = F.when(d["conc"].isNotNull(), F.concat(
        F.lit(" (" if spaced else "("), _num_text(d["conc"]), F.lit(" "),
        F.coalesce(d["conc_unit"], F.lit("")), F.lit(")"))).otherwise(F.lit(""))
    return F.concat(_num_text(d["dose"]), F.lit(" "), F.coalesce(d["unit"], F.lit("")), conc)


def _phase_no(ph: Column) -> Column:
    return F.regexp_extract(ph, r"(\d+)", 1).cast("int")


def treatment_labels(summary: DataFrame) -> DataFrame:
    """``TRAITEMENT = <products> - <doses> - <duration>`` for every arm.

    One product with the same dose throughout shows that dose; otherwise doses
    are listed per phase (``P1: d u & d u P2: ...``). An arm without doses leaves
    the middle empty.
    """
    products = F.array_join("products", " & ")
    phases = F.array_sort(F.transform(F.array_distinct(F.transform("doses", lambda d: d["phase"])),
                                      lambda ph: F.struct(_phase_no(ph).alias("n"), ph.alias("ph"))))
    per_phase = F.array_join(F.transform(phases, lambda p: F.concat(
        p["ph"], F.lit(": "),
        F.array_join(F.transform(F.filter("doses", lambda d: d["phase"] == p["ph"]),
                                 lambda d: _dose_text(d, False)), " & "))), " ")
    texts = F.array_distinct(F.transform("doses", lambda d: _dose_text(d, True)))
    doses = (F.when(F.size("doses") == 0, F.lit(""))
             .when((F.size("products") == 1) & (F.size(texts) == 1), F.get(texts, 0))
             .otherwise(per_phase))
    return summary.withColumn("TRAITEMENT", F.concat_ws(" - ", products, doses, F.col("DOSDUR")))


def treatment_timeline(labels: DataFrame, timeline: DataFrame, attributes: DataFrame) -> DataFrame:
    """Arm treatments with doses spread by phase, plus the phase timeline.

    ``DIECPUR`` and ``DIETCON`` map each phase to the numbers of all its doses and
    concentrations, in the order of products; a dose without a phase is under ``-``.
    """
    def by_phase(value: str, name: str) -> Column:
        given = F.filter("doses", lambda d: d[value].isNotNull())
        phases = F.array_distinct(F.transform(given, lambda d: F.coalesce(d["phase"], F.lit("-"))))
        return F.map_from_arrays(phases, F.transform(phases, lambda phase: F.transform(
            F.filter(given, lambda d: F.coalesce(d["phase"], F.lit("-")) == phase), lambda d: d[value]))).alias(name)

    arms = labels.select(
        "STUDYID", "BRAS", F.array_join("products", " & ").alias("TRT"), "DOSDUR", "DOSSTDTC",
        "DOSENDTC", "REGIME", "TRAITEMENT", F.lit(None).cast("string").alias("PHASE"),
        F.col("AGE_END").cast("int").alias("AGE_END"), F.col("AGE_ST").cast("int").alias("AGE_ST"),
        by_phase("dose", "DIECPUR"), by_phase("conc", "DIETCON"))
    arms = arms.join(attributes.select("STUDYID", "EXPSTDTC", "AGE", "AGEU"), "STUDYID", "left")
    phases = timeline.select("STUDYID", "PHASE", F.col("FDSTDTC").alias("DOSSTDTC"),
                             F.col("FDENDTC").alias("DOSENDTC"), "AGE_ST", "AGE_END", "EXPSTDTC")
    return arms.unionByName(phases, allowMissingColumns=True)


# --------------------------------------------------------------------------
# trial sets (TX)
# --------------------------------------------------------------------------

TX_CODES = ["ARM", "SPGRPCD", "TRT", "TCNTRL", "DIECPUR", "DIECPURU", "DIETCON", "DIETCONU",
            "DOSSTDTC", "DOSENDTC"]
_FTU = r"\s*\d+\s*FTU(/kg)?"


def set_products(tx: DataFrame) -> DataFrame:
    """TX pivoted per set and sequence; product and arm filled down; controls spelled out."""
    wide = tx.where(F.col("txparmcd").isin(TX_CODES)).groupBy("studyid", "setcd", "txseq").agg(
        *[F.first(F.when(F.col("txparmcd") == c, F.col("txval")), ignorenulls=True).alias(c)
          for c in TX_CODES])
    fill = (Window.partitionBy("studyid", "setcd").orderBy("txseq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wide = wide.withColumns({c: F.last(c, ignorenulls=True).over(fill)
                             for c in ["TRT", "ARM", "TCNTRL"]})
    trt = F.when(F.col("TRT") == "ctrl", F.coalesce("TCNTRL", F.col("TRT"))) \
        .otherwise(trim_ws(F.regexp_replace("TRT", _FTU, "")))
    return wide.select(
        F.col("studyid").alias("STUDYID"), F.col("setcd").alias("SETCD"),
        F.concat(F.lit("P"), F.col("txseq").cast("string")).alias("PHASE"), "ARM",
        trt.alias("TRT"), F.col("DIECPUR").try_cast("double").alias("DIECPUR"), "DIECPURU",
        F.col("DIETCON").try_cast("double").alias("DIETCON"), "DIETCONU")


def set_summary(tx: DataFrame) -> DataFrame:
    """Per study and set: control name, products, doses, concentrations, dates, ages."""
    p = set_products(tx)
    dates = tx.where(F.col("txparmcd").isin("DOSSTDTC", "DOSENDTC")).groupBy("studyid", "setcd").agg(
        F.min(F.when(F.col("txparmcd") == "DOSSTDTC", F.col("txval"))).alias("DOSSTDTC"),
        F.max(F.when(F.col("txparmcd") == "DOSENDTC", F.col("txval"))).alias("DOSENDTC"))
    row = F.struct(F.regexp_extract("PHASE", r"(\d+)", 1).cast("int").alias("seq"), "TRT",
                   "DIECPUR", "DIECPURU", "DIETCON", "DIETCONU", "ARM")
    g = p.groupBy("STUDYID", "SETCD").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    g = g.join(dates.withColumnRenamed("studyid", "STUDYID").withColumnRenamed("setcd", "SETCD"),
               ["STUDYID", "SETCD"], "left")
    concs = F.array_distinct(F.filter(F.transform("rows", lambda r: F.when(
        r["DIETCON"].isNotNull(), F.concat(_num_text(r["DIETCON"]), F.lit(" "),
                                           F.coalesce(r["DIETCONU"], F.lit(""))))),
        lambda x: x.isNotNull()))
    trt = F.array_join(F.array_distinct(F.transform("rows", lambda r: r["TRT"])), " & ")
    label = F.coalesce(F.when(F.size(concs) > 0, F.concat(trt, F.lit(" "),
                                                          F.array_join(concs, " | "))), trt)
    return g.select(
        "STUDYID", "SETCD", F.get(F.col("rows"), 0)["ARM"].alias("ARM"), trt.alias("TRT"),
        label.alias("LABEL"),
        F.transform("rows", lambda r: r["DIECPUR"]).alias("doses"),
        F.transform("rows", lambda r: r["DIETCON"]).alias("concs"),
        "DOSSTDTC", "DOSENDTC", F.lit("Treatement").alias("PHASE"), F.lit(1).alias("AGE_ST"),
        (F.datediff(F.try_to_date("DOSENDTC"), F.try_to_date("DOSSTDTC")) + 1).alias("AGE_END"))


def set_timeline(summary: DataFrame, timeline: DataFrame) -> DataFrame:
    """Set summary plus the phase timeline, lists rendered as comma-joined text."""
    s = (summary.withColumn("doses", F.array_join(F.transform("doses", _num_text), ","))
         .withColumn("concs", F.array_join(F.transform("concs", _num_text), ",")))
    phases = timeline.select("STUDYID", "PHASE", F.col("FDSTDTC").alias("DOSSTDTC"),
                             F.col("FDENDTC").alias("DOSENDTC"), "AGE_ST", "AGE_END")
    return s.unionByName(phases, allowMissingColumns=True)


# --------------------------------------------------------------------------
# pens and control classes
# --------------------------------------------------------------------------

def pen_dimension(dm: DataFrame, labels: DataFrame, key: str = "REGIME") -> DataFrame:
    """Demographics collapsed to pens, with the treatment label of the pen's arm.

    ``labels`` has ``STUDYID``, the arm key column ``key`` and ``TRAITEMENT``.
    """
    def first_nn(c: str) -> Column:
        return F.first(c, ignorenulls=True).alias(c)
    pens = dm.groupBy("STUDYID", "EUPOOLID").agg(
        F.avg("AGE").alias("AGE"), first_nn("AGEU"), first_nn("ARM"),
        F.first("ARMCD", ignorenulls=True).alias("REGIME"),
        F.first("SETCD", ignorenulls=True).alias("SETCD"), first_nn("BRTHDTC"),
        first_nn("SBSTRAIN"), first_nn("SPECIES"), first_nn("STRAIN"))
    lab = labels.select("STUDYID", F.col(key).alias("_k"), "TRAITEMENT").dropDuplicates(
        ["STUDYID", "_k"])
    join_key = "REGIME" if key == "REGIME" else "SETCD"
    out = pens.join(lab, (pens["STUDYID"] == lab["STUDYID"]) & (pens[join_key] == lab["_k"]), "left")
    return out.select(pens["STUDYID"], "EUPOOLID", "AGE", "AGEU", "ARM", "REGIME", "BRTHDTC",
                      "SBSTRAIN", "SPECIES", "STRAIN", "TRAITEMENT")


def control_class_by_dose(label: Column) -> Column:
    """Dose-based class: a label without doses is a control, which kind by its words; so is any marked ``ctrl``."""
    dose_part = F.get(F.split(label, " - "), 1)
    empty = dose_part.isNull() | (trim_ws(dose_part) == "")
    pos, neg, dys = label.contains("Positive"), label.contains("Negative"), \
        label.contains("Régime dysbiose")
    return (F.when(empty & (pos | ~(pos | neg | dys)), F.lit("Positive control"))
            .when(empty & neg, F.lit("Negative control"))
            .when(label.contains("ctrl"), F.lit("Positive control"))
            .otherwise(F.lit("Study")))


def control_class_by_keyword(label: Column) -> Column:
    """Keyword class: ``Positive`` or ``Negative`` first, then a bare ``Control``."""
    return (F.when(label.contains("Positive"), F.lit("Positive Control"))
            .when(label.contains("Negative"), F.lit("Negative Control"))
            .when(label.contains("Control"), F.lit("Positive Control"))
            .otherwise(F.lit("Study")))


def control_classes(labels: DataFrame) -> DataFrame:
    """Class of every treatment label under both rule sets."""
    t = F.col("TRAITEMENT")
    return labels.select("STUDYID", "REGIME", "TRAITEMENT",
                         control_class_by_dose(t).alias("class_by_dose"),
                         control_class_by_keyword(t).alias("class_by_keyword"))
