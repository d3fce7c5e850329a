"""Trial arms (TA): protocol text of every arm parsed into SEND parameters.

Each arm column of a protocol grid carries free text: the item (products
and controls), doses, lots, order numbers, the main ingredient and the base
feed. The parsers below are column expressions over the table of all arm
columns of all studies, so one plan handles every protocol.

Dose mode. The first dose cell of an arm decides how its sequences are
formed: ``&`` separates doses given in successive feed phases (sequence k is
phase k), ``+`` separates doses of products given together (sequence k is
product k, over every phase), and no separator means one sequence. A dose
mixing ``&`` and ``+`` is ambiguous; its study goes to the error table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.keys import study_id
from henhouse.functions.text import trim_ws
from henhouse.operators import protocol as P
from henhouse.sources.sinks import cut_lineage

#: Protocol labels and their TA parameter codes.
TA_CODES = {"Dose": "DIECPUR", "DoseU": "DIECPURU", "Items": "TRT", "Lots": "REFPT",
            "N° Cde": "REFFF", "Régimes": "SPGRPCD", "MP principale": "FEED",
            "Base Aliment": "REFBFF"}

#: Wording deleted from item text before products are read, in this order:
#: a leading diet phrase, a leading control phrase, a leading lower-case diet
#: phrase, a gel phrase, brackets and basal-diet tags, control tags,
#: treatment tags, and any text mentioning a control.
ITEM_WORDING = [r"^Régime(.*?)(?:\+ |$)", r"^Témoin(.*?)(?:\+ |$)", r"^régime(.*?)(?:\+ |$)",
                r"(.*?)gel(.*?)(?:\+ |$)", r"\(|BD\+|\)|\=\s*BD|BD", r"PC\s*\+?|NC\s*\+?",
                r"T[1-9]\s*\+?", r"(.*?)control(.*)"]

#: Item labels kept as a treatment although they name no product.
TREATMENT_LABELS = ["Régime dysbiose"]

_ACTIVITY = r"(\d+)\s*FTU/kg"
_BARE_FTU = r"FTU(?!\W*/kg)"
_LABELS = ["Régimes", "Items", "Dose", "Lots", "N° Cde", "MP principale", "Base Aliment"]


def arm_columns(block: DataFrame) -> DataFrame:
    """One row per arm column with its left-filled protocol texts and base feed."""
    g = P.arm_grid(block).where(F.col("label").isin(_LABELS))
    cols = g.groupBy("source_file", "col_no").agg(
        F.first("study_code", ignorenulls=True).alias("study_code"),
        *[F.min_by(F.when(F.col("label") == lab, F.col("value")),
                   F.when(F.col("label") == lab, F.col("row_no"))).alias(lab) for lab in _LABELS])
    feeds = P.base_feeds(block).select("source_file", "col_no", "base_code", "base_name")
    cols = cols.join(feeds, ["source_file", "col_no"], "left")
    arm_no = trim_ws(F.col("Régimes"))
    # One row per arm column: small next to the protocol cells, read by every
    # TA parser, so it is materialised once instead of re-planned per use.
    return cut_lineage(cols.select(
        "source_file", "study_code", study_id(F.col("study_code")).alias("STUDYID"), "col_no",
        arm_no.alias("arm"), F.concat(F.lit("T"), arm_no).alias("ARMCD"),
        F.col("Items").alias("item"), F.col("Dose").alias("dose"), F.col("Lots").alias("lots"),
        F.col("N° Cde").alias("orders"), F.col("MP principale").alias("feed"),
        "base_code", "base_name"))


def arm_label(item: Column, base_name: Column) -> Column:
    """Readable arm label: tags and newlines removed, units completed, base feed first."""
    t = F.regexp_replace(item, "\n", " ")
    t = F.regexp_replace(t, r"T[1-9]\s*\+*", "")
    t = trim_ws(F.regexp_replace(t, _BARE_FTU, "FTU/kg"))
    return F.when(base_name.isNull() | t.contains(base_name), t) \
        .otherwise(F.concat(base_name, F.lit(" + "), t))


def arm_labels(block: DataFrame) -> DataFrame:
    """Label of every arm column, prefixed with the name of its base feed."""
    c = arm_columns(block)
    return c.select("source_file", "study_code", "STUDYID", "col_no", "ARMCD",
                    arm_label(F.col("item"), F.col("base_name")).alias("ARM"))


def products_of(item: Column) -> Column:
    """Product names of an item text (array), before activities are split off.

    Control and diet wording is deleted; a text without digits is split on
    ``+``; an empty result means no product.
    """
    t = F.regexp_replace(item, "\n", "")
    t = F.regexp_replace(t, _BARE_FTU, "FTU/kg")
    t = F.regexp_replace(t, "|".join(ITEM_WORDING), "")
    t = trim_ws(t)
    split = F.transform(F.split(t, r"\+"), lambda p: trim_ws(p))
    parts = F.when(t.contains("+") & ~t.rlike(r"\d"), split).otherwise(F.array(t))
    return F.filter(parts, lambda p: (p != "") & (p != "/"))


def arm_products(block: DataFrame) -> DataFrame:
    """Product names of each arm column, one per row."""
    c = arm_columns(block).where(F.col("item").isNotNull())
    return (c.select("source_file", "study_code", "STUDYID", "col_no", "ARMCD",
                     F.posexplode(products_of(F.col("item"))).alias("pos", "product"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def enzyme_activity(block: DataFrame) -> DataFrame:
    """Enzyme activity per arm column and products with the activity removed."""
    c = arm_columns(block).where(F.col("item").isNotNull())
    prods = products_of(F.col("item"))
    text = F.array_join(prods, " ")
    act = F.regexp_extract(text, _ACTIVITY, 1)
    cleaned = F.filter(F.transform(prods, lambda p: trim_ws(F.regexp_replace(p, _ACTIVITY, ""))),
                       lambda p: p != "")
    return c.select("source_file", "study_code", "STUDYID", "col_no", "ARMCD",
                    F.when(act != "", act).alias("DIETCON"),
                    F.when(act != "", F.lit("FTU/kg")).alias("DIETCONU"),
                    cleaned.alias("products"))


def dose_pieces(dose: Column) -> Column:
    """Doses of a cell split on ``&`` or ``+``, as (value, unit) structs."""
    parts = F.filter(F.transform(F.split(dose, r"[&+]"), lambda p: trim_ws(p)), lambda p: p != "")
    pat = r"^([0-9]+(?:[.,][0-9]+)?)\s*(.*)$"

    def piece(p: Column) -> Column:
        num = F.regexp_extract(p, pat, 1)
        return F.struct(F.when(num != "", F.regexp_replace(num, ",", ".")).alias("value"),
                        F.when(num != "", F.nullif(trim_ws(F.regexp_extract(p, pat, 2)), F.lit("")))
                        .otherwise(p).alias("unit"))
    return F.when(dose.isNull() | (trim_ws(dose) == "/"), F.array()) \
        .otherwise(F.transform(parts, piece))


def dose_mode(dose: Column) -> Column:
    """``&``, ``+``, ``mixed`` or null for a dose cell."""
    amp, plus = dose.contains("&"), dose.contains("+")
    return (F.when(amp & plus, F.lit("mixed")).when(amp, F.lit("&")).when(plus, F.lit("+")))


def arm_doses(block: DataFrame) -> DataFrame:
    """Doses of each arm column: numbers (DIECPUR) and units (DIECPURU) per piece."""
    c = arm_columns(block)
    return (c.select("source_file", "study_code", "STUDYID", "col_no", "ARMCD",
                     dose_mode(F.col("dose")).alias("mode"),
                     F.posexplode(dose_pieces(F.col("dose"))).alias("pos", "d"))
            .select("source_file", "study_code", "STUDYID", "col_no", "ARMCD", "mode",
                    (F.col("pos") + 1).cast("int").alias("pos"),
                    F.col("d.value").alias("DIECPUR"), F.col("d.unit").alias("DIECPURU")))


def _pieces(text: Column, pattern: str) -> Column:
    return F.filter(F.transform(F.split(text, pattern), lambda p: trim_ws(p)), lambda p: p != "")


def _arm_values(c: DataFrame) -> DataFrame:
    """Per arm column, the list of values of every non-date TA code."""
    prods = products_of(F.col("item"))
    act = F.regexp_extract(F.array_join(prods, " "), _ACTIVITY, 1)
    prods = F.filter(F.transform(prods, lambda p: trim_ws(F.regexp_replace(p, _ACTIVITY, ""))),
                     lambda p: p != "")
    kind = P.control_kind(F.col("item"))
    label = arm_label(F.col("item"), F.col("base_name"))
    trt = (F.when(kind.isNotNull(), F.array(F.lit("ctrl")))
           .when(F.col("item").isin(TREATMENT_LABELS), F.array(F.col("item")))
           .otherwise(prods))
    doses = dose_pieces(F.col("dose"))
    lots = F.when(F.col("lots").contains("&"), _pieces(F.col("lots"), r"[&,]")) \
        .when(F.col("lots").rlike(r"(?<![\p{L}\p{N}])et(?![\p{L}\p{N}])"),
              _pieces(F.col("lots"), r"(?<![\p{L}\p{N}])et(?![\p{L}\p{N}])|,")) \
        .otherwise(F.array(trim_ws(F.col("lots"))))
    orders = F.when(F.col("orders").contains("&"), _pieces(F.col("orders"), r"[&,]")) \
        .otherwise(F.array(trim_ws(F.col("orders"))))

    def one(c_: Column) -> Column:
        return F.array(c_)

    codes = F.array(
        F.struct(F.lit("SPGRPCD").alias("code"), one(F.col("arm")).alias("vals")),
        F.struct(F.lit("ARM").alias("code"), one(label).alias("vals")),
        F.struct(F.lit("TRT").alias("code"), trt.alias("vals")),
        F.struct(F.lit("TCNTRL").alias("code"), one(kind).alias("vals")),
        F.struct(F.lit("DIETCON").alias("code"), one(F.when(act != "", act)).alias("vals")),
        F.struct(F.lit("DIETCONU").alias("code"),
                 one(F.when(act != "", F.lit("FTU/kg"))).alias("vals")),
        F.struct(F.lit("DIECPUR").alias("code"), F.transform(doses, lambda d: d["value"]).alias("vals")),
        F.struct(F.lit("DIECPURU").alias("code"), F.transform(doses, lambda d: d["unit"]).alias("vals")),
        F.struct(F.lit("REFPT").alias("code"), lots.alias("vals")),
        F.struct(F.lit("REFFF").alias("code"), orders.alias("vals")),
        F.struct(F.lit("FEED").alias("code"), one(trim_ws(F.col("feed"))).alias("vals")),
        F.struct(F.lit("REFBFF").alias("code"), one(F.col("base_code")).alias("vals")))
    keep = F.transform(codes, lambda s: F.struct(
        s["code"].alias("code"),
        F.filter(s["vals"], lambda v: v.isNotNull() & (trim_ws(v) != "/") & (v != "")).alias("vals")))
    return c.withColumn("codes", keep)


def arm_parameters(block: DataFrame) -> DataFrame:
    """Protocol values mapped to TA codes and numbered per code within the arm.

    In an arm spanning several columns the numbering continues from the
    previous column of the same arm.
    """
    c = _arm_values(arm_columns(block))
    long = (c.select("source_file", "STUDYID", "ARMCD", "col_no", F.explode("codes").alias("s"))
            .select("source_file", "STUDYID", "ARMCD", "col_no", F.col("s.code").alias("TAPARMCD"),
                    F.posexplode("s.vals").alias("pos", "TAVAL")))
    w = Window.partitionBy("source_file", "ARMCD", "TAPARMCD").orderBy("col_no", "pos")
    return long.withColumn("IDX", F.row_number().over(w)).drop("pos")


def trial_arms_with_errors(block: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The TA table of all studies and the error table of rejected studies."""
    c = _arm_values(arm_columns(block))
    arm_w = Window.partitionBy("source_file", "ARMCD")
    c = (c.withColumn("mode", F.min_by(dose_mode(F.col("dose")), F.col("col_no")).over(arm_w))
         .withColumn("n_dose", F.size(dose_pieces(F.col("dose")))))
    non_date_max = F.aggregate(F.transform("codes", lambda s: F.size(s["vals"])), F.lit(0),
                               lambda a, x: F.greatest(a, x))
    c = c.withColumn("n_seq", F.when(F.col("mode") == "&", F.greatest(F.col("n_dose"), F.lit(1)))
                     .when(F.col("mode") == "+", F.greatest(non_date_max, F.lit(1)))
                     .otherwise(F.lit(1)))
    before = arm_w.orderBy("col_no").rowsBetween(Window.unboundedPreceding, -1)
    c = cut_lineage(c.withColumn("seq_offset", F.coalesce(F.sum("n_seq").over(before), F.lit(0))))

    errors = (c.where(dose_mode(F.col("dose")) == "mixed")  # in any column of the arm
              .select("STUDYID", "source_file", F.lit("trial_arms").alias("stage"),
                      F.concat(F.lit("dose of arm "), F.col("ARMCD"),
                               F.lit(" mixes '&' and '+'")).alias("message"))
              .dropDuplicates(["STUDYID", "message"]))
    c = c.join(errors.select("source_file").distinct(), "source_file", "left_anti")

    # Parameter rows: one value per sequence in a dose mode, all values otherwise.
    p = c.select("STUDYID", "source_file", "ARMCD", "mode", "n_seq", "seq_offset",
                 F.explode("codes").alias("s"))
    single = (p.where(F.col("mode").isNull())
              .select("*", F.posexplode("s.vals").alias("g", "TAVAL"))
              .select("STUDYID", "ARMCD", (F.col("seq_offset") + 1).alias("TASEQ"),
                      (F.col("g") + 1).alias("TAGRPID"), F.col("s.code").alias("TAPARMCD"), "TAVAL"))
    per_seq = (p.where(F.col("mode").isNotNull() & (F.size("s.vals") > 0))
               .select("*", F.explode(F.sequence(F.lit(1), F.col("n_seq"))).alias("k"))
               .select("STUDYID", "ARMCD", (F.col("seq_offset") + F.col("k")).alias("TASEQ"),
                       F.lit(1).alias("TAGRPID"), F.col("s.code").alias("TAPARMCD"),
                       F.coalesce(F.get("s.vals", F.col("k") - 1), F.get("s.vals", 0)).alias("TAVAL")))

    # Phase rows: the feed phase and its dosing dates, placed by dose mode.
    m = P.milestones(block).where(F.col("phase").isNotNull())
    pw = Window.partitionBy("source_file").orderBy("row_no")
    m = m.withColumn("pi", F.row_number().over(pw))
    ph = m.select("source_file", "pi", F.explode(F.array(
        F.struct(F.lit("TFP").alias("code"), F.col("label").alias("val")),
        F.struct(F.lit("DOSSTDTC").alias("code"), F.date_format("prev_date", "yyyy-MM-dd").alias("val")),
        F.struct(F.lit("DOSENDTC").alias("code"), F.date_format("date", "yyyy-MM-dd").alias("val")),
        F.struct(F.lit("DOSDUR").alias("code"),
                 F.concat(F.lit("P"), F.datediff("date", "prev_date").cast("string"), F.lit("D"))
                 .alias("val")))).alias("s"))
    cols = c.select("source_file", "STUDYID", "ARMCD", "mode", "n_seq", "seq_offset")
    j = cols.join(ph, "source_file").where(F.col("s.val").isNotNull())
    none_ph = j.where(F.col("mode").isNull()).select(
        "STUDYID", "ARMCD", (F.col("seq_offset") + 1).alias("TASEQ"), F.col("pi").alias("TAGRPID"),
        F.col("s.code").alias("TAPARMCD"), F.col("s.val").alias("TAVAL"))
    amp_ph = j.where((F.col("mode") == "&") & (F.col("pi") <= F.col("n_seq"))).select(
        "STUDYID", "ARMCD", (F.col("seq_offset") + F.col("pi")).alias("TASEQ"),
        F.lit(1).alias("TAGRPID"), F.col("s.code").alias("TAPARMCD"), F.col("s.val").alias("TAVAL"))
    plus_ph = (j.where(F.col("mode") == "+")
               .select("*", F.explode(F.sequence(F.lit(1), F.col("n_seq"))).alias("k"))
               .select("STUDYID", "ARMCD", (F.col("seq_offset") + F.col("k")).alias("TASEQ"),
                       F.col("pi").alias("TAGRPID"), F.col("s.code").alias("TAPARMCD"),
                       F.col("s.val").alias("TAVAL")))
    ta = single.unionByName(per_seq).unionByName(none_ph).unionByName(amp_ph).unionByName(plus_ph)
    ta = ta.select(F.lit("TA").alias("DOMAIN"), "STUDYID", "ARMCD",
                   F.col("TASEQ").cast("int").alias("TASEQ"),
                   F.col("TAGRPID").cast("int").alias("TAGRPID"), "TAPARMCD",
                   F.col("TAVAL").cast("string").alias("TAVAL"))
    return cut_lineage(ta), cut_lineage(errors)


def trial_arms(block: DataFrame) -> DataFrame:
    """The SEND TA table of all studies whose doses can be sequenced."""
    return trial_arms_with_errors(block)[0]


def dose_sequences(block: DataFrame) -> DataFrame:
    """TA parameter rows (without phases and dates) with their sequence and group."""
    ta = trial_arms(block)
    return ta.where(~F.col("TAPARMCD").isin("TFP", "DOSSTDTC", "DOSENDTC", "DOSDUR"))


def sequence_phases(block: DataFrame) -> DataFrame:
    """Feed phases and dosing dates attached to each TA sequence."""
    ta = trial_arms(block)
    return ta.where(F.col("TAPARMCD").isin("TFP", "DOSSTDTC", "DOSENDTC", "DOSDUR"))


def arm_audit(block: DataFrame) -> DataFrame:
    """One review row per arm column: number, label, raw item and base feed."""
    c = arm_columns(block)
    return c.select("STUDYID", "source_file", "col_no", F.col("arm").alias("arm_no"), "ARMCD",
                    arm_label(F.col("item"), F.col("base_name")).alias("ARM"),
                    F.col("item").alias("item_raw"), "base_code", "base_name")
