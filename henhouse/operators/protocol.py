"""Protocol grids: block selection, the dense arm grid and dated milestones.

A protocol sheet is transposed: labels run down column 0, one column per
arm runs across, and the milestone dates sit in column 1 below the ``Dates``
row. A blank cell inherits the value on its left, while ``/`` means none.
Some grids are pasted twice below each other; one block is chosen per file.

Grids are small and bounded by the sheet size, so every per-file window
here works on a few hundred cells; the number of files is what grows, and
files are spread over partitions by their name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.keys import study_id
from henhouse.functions.text import trim_ws

MARKER = "Essai n°"
ARMS_LABEL = "Régimes"
DATES_LABEL = "Dates"
START_LABEL = "Début"
_PHASE = r"^P(\d+)$"


def protocol_block(cells: DataFrame, block: int = 1, choice: DataFrame | None = None) -> DataFrame:
    """Cells of one block of each file, tagged with the file's study code.

    Marker rows have ``Essai n°`` in column 0; the study code is the
    column-1 value of the first marker. Block 1 is every row before the
    second marker, block 2 the second marker and after. ``choice`` may give
    a per-file block (columns ``source_file``, ``block``); other files use
    ``block``.
    """
    is_marker = (F.col("col_no") == 0) & (trim_ws(F.col("value")) == MARKER)
    markers = (cells.where(is_marker).groupBy("source_file")
               .agg(F.array_sort(F.collect_set("row_no")).alias("m")))
    markers = markers.select("source_file", F.col("m")[0].alias("m1"),
                             F.get(F.col("m"), 1).alias("m2"))
    code = (cells.where(F.col("col_no") == 1).join(markers, "source_file")
            .where(F.col("row_no") == F.col("m1"))
            .select("source_file", F.col("value").alias("study_code")))
    tagged = cells.join(markers, "source_file").join(code, "source_file", "left")
    in_block = F.when(F.col("m2").isNull() | (F.col("row_no") < F.col("m2")), 1).otherwise(2)
    tagged = tagged.withColumn("block_no", in_block)
    if choice is not None:
        tagged = (tagged.join(choice.withColumnRenamed("block", "chosen"), "source_file", "left")
                  .withColumn("wanted", F.coalesce("chosen", F.lit(block))))
    else:
        tagged = tagged.withColumn("wanted", F.lit(block))
    return (tagged.where(F.col("block_no") == F.col("wanted"))
            .select("source_file", "study_code", "row_no", "col_no", "value"))


def _labelled(block: DataFrame) -> DataFrame:
    """Block cells with the label of their row (the column-0 text)."""
    labels = (block.where(F.col("col_no") == 0)
              .select("source_file", "row_no", trim_ws(F.col("value")).alias("label")))
    return block.join(labels, ["source_file", "row_no"], "left")


def _label_row(block: DataFrame, label: str) -> DataFrame:
    """(source_file, row_no) of the first row carrying ``label``."""
    return (block.where((F.col("col_no") == 0) & (trim_ws(F.col("value")) == label))
            .groupBy("source_file").agg(F.min("row_no").alias("row_no")))


def arm_grid(block: DataFrame) -> DataFrame:
    """Dense grid of every label row above ``Dates`` by every arm column.

    Columns run from 1 to the last column of the ``Régimes`` row; a blank
    cell takes the nearest non-blank value on its left. ``arm`` is the
    filled ``Régimes`` value of the column.
    """
    lab = _labelled(block)
    dates_row = _label_row(block, DATES_LABEL).withColumnRenamed("row_no", "dates_row")
    width = (lab.where(F.col("label") == ARMS_LABEL).groupBy("source_file")
             .agg(F.max("col_no").alias("width")))
    rows = (lab.where(F.col("col_no") == 0)
            .join(dates_row, "source_file", "left")
            .where(F.col("dates_row").isNull() | (F.col("row_no") < F.col("dates_row")))
            .join(width, "source_file")
            .select("source_file", "study_code", "row_no", "label",
                    F.explode(F.sequence(F.lit(1), F.col("width"))).alias("col_no")))
    own = block.where(F.col("col_no") >= 1).select("source_file", "row_no", "col_no",
                                                    F.col("value").alias("own"))
    dense = rows.join(own, ["source_file", "row_no", "col_no"], "left")
    fill = (Window.partitionBy("source_file", "row_no").orderBy("col_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dense = dense.withColumn("value", F.last("own", ignorenulls=True).over(fill))
    arms = dense.where(F.col("label") == ARMS_LABEL).groupBy("source_file", "col_no").agg(
        F.min_by("value", "row_no").alias("arm"))
    return dense.join(arms, ["source_file", "col_no"], "left").select(
        "source_file", "study_code", "row_no", "label", "col_no", "arm", "own", "value")


def arm_attributes(block: DataFrame) -> DataFrame:
    """Value of every protocol label for every arm column (left-filled)."""
    g = arm_grid(block)
    first_row = Window.partitionBy("source_file", "label", "col_no").orderBy("row_no")
    return (g.withColumn("rk", F.row_number().over(first_row)).where(F.col("rk") == 1)
            .select("source_file", "study_code", "label", "col_no", "arm", "value"))


def label_values(block: DataFrame, label: str) -> DataFrame:
    """Left-filled value of one label for each arm column."""
    return (arm_attributes(block).where(F.col("label") == label)
            .select("source_file", "study_code", "col_no", "arm", "value"))


def base_feeds(block: DataFrame) -> DataFrame:
    """Base-feed code of each arm column and the name of each code.

    A code is named by the ``Items`` text of the first column that has it, stated or
    inherited. The default code ``0`` has a name only where some column states it.
    """
    g = arm_grid(block)
    items = (g.where(F.col("label") == "Items")
             .select("source_file", "study_code", "col_no", F.col("value").alias("item")))
    base = g.where(F.col("label") == "Base Aliment").select(
        "source_file", "col_no", F.col("value").alias("filled"), F.col("own").alias("own_code"))
    cols = items.join(base, ["source_file", "col_no"], "left").withColumn(
        "base_code", F.coalesce(trim_ws(F.col("filled")), F.lit("0")))
    named = (F.col("base_code") != "0") | F.max(F.col("own_code").isNotNull())
    names = (cols.groupBy("source_file", "base_code")
             .agg(F.when(named, F.min_by("item", "col_no")).alias("base_name")))
    return cols.join(names, ["source_file", "base_code"], "left").select(
        "source_file", "study_code", "col_no", "base_code", "base_name")


def control_kind(item: Column) -> Column:
    """``Positive Control``, ``Negative Control``, ``Basis Diet`` or null."""
    t = trim_ws(item)
    low = F.lower(t)
    return (F.when((t == "PC") | low.contains("positive control"), F.lit("Positive Control"))
            .when((t == "NC") | low.contains("negative control"), F.lit("Negative Control"))
            .when(t == "BD", F.lit("Basis Diet")))


def control_arms(block: DataFrame) -> DataFrame:
    """Control flag and kind of every arm column."""
    items = label_values(block, "Items")
    kind = control_kind(F.col("value"))
    return items.select("source_file", "study_code", "col_no", F.col("value").alias("item"),
                        F.when(kind.isNotNull(), F.lit("ctrl")).alias("TRT"),
                        kind.alias("TCNTRL"))


def _pieces(text: Column, pattern: str) -> Column:
    parts = F.transform(F.split(text, pattern), lambda p: trim_ws(p))
    return F.filter(parts, lambda p: p != "")


_WORD_ET = r"(?<![\p{L}\p{N}])et(?![\p{L}\p{N}])"


def order_references(block: DataFrame) -> DataFrame:
    """Order numbers of each arm column, one reference per row."""
    v = label_values(block, "N° Cde").where(F.col("value").isNotNull()
                                            & (trim_ws(F.col("value")) != "/"))
    parts = F.when(F.col("value").contains("&"), _pieces(F.col("value"), r"[&,]")).otherwise(
        F.array(trim_ws(F.col("value"))))
    return v.select("source_file", "study_code", "col_no",
                    F.posexplode(F.filter(parts, lambda p: p != "")).alias("pos", "REFFF")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def lot_references(block: DataFrame) -> DataFrame:
    """Lot numbers of each arm column, one per row; mixed separators are errors."""
    v = label_values(block, "Lots").where(F.col("value").isNotNull()
                                          & (trim_ws(F.col("value")) != "/"))
    amp = F.col("value").contains("&")
    word_et = F.col("value").rlike(_WORD_ET)
    parts = (F.when(amp & word_et, F.array(F.lit(None).cast("string")))
             .when(amp, _pieces(F.col("value"), r"[&,]"))
             .when(word_et, _pieces(F.col("value"), _WORD_ET + "|,"))
             .otherwise(F.filter(F.array(trim_ws(F.col("value"))), lambda p: p != "")))
    out = v.select("source_file", "study_code", "col_no",
                   F.posexplode(parts).alias("pos", "REFPT"),
                   F.when(amp & word_et, F.lit("mixed separators")).alias("error"))
    return out.withColumn("pos", (F.col("pos") + 1).cast("int"))


def milestones(block: DataFrame) -> DataFrame:
    """Dated milestones below ``Dates``, numbered in row order per file.

    Columns: source_file, study_code, STUDYID, row_no, label, date, seq,
    prev_date (previous milestone, null for the first), first_date,
    phase (n of a ``P<n>`` label, else null).
    """
    lab = _labelled(block)
    dates_row = _label_row(block, DATES_LABEL).withColumnRenamed("row_no", "dates_row")
    dated = (lab.where(F.col("col_no") == 1).join(dates_row, "source_file")
             .where(F.col("row_no") > F.col("dates_row"))
             .withColumn("date", F.try_to_date(trim_ws(F.col("value"))))
             .where(F.col("date").isNotNull()))
    w = Window.partitionBy("source_file").orderBy("row_no")
    whole = Window.partitionBy("source_file")
    tok = F.regexp_extract(F.col("label"), _PHASE, 1)
    return dated.select(
        "source_file", "study_code", study_id(F.col("study_code")).alias("STUDYID"), "row_no",
        "label", "date", F.row_number().over(w).alias("seq"),
        F.lag("date").over(w).alias("prev_date"),
        F.min_by("date", "row_no").over(whole).alias("first_date"),
        F.min("date").over(whole).alias("min_date"), F.max("date").over(whole).alias("max_date"),
        F.when(tok != "", tok.cast("int")).alias("phase"))


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def _days(n: Column) -> Column:
    return F.concat(F.lit("P"), n.cast("string"), F.lit("D"))


def feeding_periods(block: DataFrame) -> DataFrame:
    """SEND feeding periods (FP): milestones as dated intervals with study days."""
    m = milestones(block)
    w = Window.partitionBy("source_file").orderBy("row_no")
    m = (m.withColumn("end_dy", F.datediff("date", "first_date"))
         .withColumn("st_dy", F.coalesce(F.lag("end_dy").over(w), F.col("end_dy")))
         .withColumn("st_date", F.coalesce("prev_date", "date"))
         .where(F.col("label") != START_LABEL))
    seq = F.row_number().over(w)
    null = F.lit(None).cast("string")
    return m.select(
        F.lit("FP").alias("DOMAIN"), "STUDYID", seq.cast("int").alias("FPSEQ"),
        F.col("label").alias("FPCD"), null.alias("FPTXT"), null.alias("FEEDPH"),
        null.alias("ARMCD"), null.alias("ARM"), _iso(F.col("st_date")).alias("FPSTDTC"),
        _iso(F.col("date")).alias("FPENDTC"), F.col("st_dy").cast("int").alias("FPSTDY"),
        F.col("end_dy").cast("int").alias("FPENDY"),
        _days(F.col("end_dy") - F.col("st_dy")).alias("FPDUR"), null.alias("FPUPDES"))


def dosing_intervals(block: DataFrame) -> DataFrame:
    """Dosing start, end and duration of every feed phase."""
    m = milestones(block).where(F.col("phase").isNotNull())
    return m.select("STUDYID", F.col("label").alias("phase"),
                    _iso(F.col("prev_date")).alias("DOSSTDTC"), _iso(F.col("date")).alias("DOSENDTC"),
                    _days(F.datediff("date", "prev_date")).alias("DOSDUR"))


def arm_phases(block: DataFrame) -> DataFrame:
    """One TFP row per arm and dated feed phase of each study.

    Arms and phases are both bounded by the sheet size, so the per-file
    equi-join emits at most a few dozen rows per study.
    """
    arms = (label_values(block, ARMS_LABEL).where(F.col("value").isNotNull())
            .select("source_file", trim_ws(F.col("value")).alias("arm")).distinct())
    phases = milestones(block).where(F.col("phase").isNotNull()).select(
        "source_file", "STUDYID", F.col("label").alias("TAVAL"))
    return arms.join(phases, "source_file").select(
        "STUDYID", F.concat(F.lit("T"), F.col("arm")).alias("ARMCD"),
        F.lit("TFP").alias("TAPARMCD"), "TAVAL").distinct()


def phase_calendar(fp: DataFrame, phases: int = 4) -> DataFrame:
    """One row per study with start and end of its first feeding periods."""
    aggs = []
    for n in range(1, phases + 1):
        aggs += [F.max(F.when(F.col("FPCD") == f"P{n}", F.col("FPSTDTC"))).alias(f"P{n}_FPSTDTC"),
                 F.max(F.when(F.col("FPCD") == f"P{n}", F.col("FPENDTC"))).alias(f"P{n}_FPENDTC")]
    return fp.groupBy("STUDYID").agg(*aggs)


def phase_timeline(block: DataFrame) -> DataFrame:
    """Per study and feed phase: dates and bird ages counted from the experiment start."""
    m = milestones(block).where(F.col("phase").isNotNull())
    return m.select(
        "STUDYID", F.col("label").alias("PHASE"), _iso(F.col("prev_date")).alias("FDSTDTC"),
        _iso(F.col("date")).alias("FDENDTC"), _iso(F.col("min_date")).alias("EXPSTDTC"),
        (F.datediff("prev_date", "min_date") + 1).cast("int").alias("AGE_ST"),
        (F.datediff("date", "min_date") + 1).cast("int").alias("AGE_END"))
