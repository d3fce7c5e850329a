"""Entry sheets read as cells: headers, records and reshaping to pen periods.

An entry sheet has a title on row 0, headers on row 1 and one row per pen
below. Headers are data: they are classified once in a small table (family,
period, slot) and joined back to the body cells, so workbooks with different
layouts share one plan and no code loops over files or columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from henhouse.functions.text import to_long, trim_ws

ENTRY_SHEET = "Saisie"
HEADER_ROW = 1

#: Headers every entry sheet is expected to carry (checked by schema drift).
EXPECTED_ENTRY_HEADERS = [
    "Etude", "Parquet", "Bloc", "régime", "Nb Animaux départ", "Sexe", "Date début P1",
    "Consommation brut P1", "Remarques",
]

#: Header spelling repairs: (pattern, replacement), applied in order.
HEADER_REPAIRS = [
    (r"finP1", "fin P1"),
    (r"^Alt fin brut ([12]) granulés fin", "Alt brut $1 granulés fin"),
    (r"^Nb animaux début", "Nb Animaux début"),
    (r"^Nb animaux fin", "Nb Animaux fin"),
]

#: Case-sensitive substrings of headers that hold derived values or free text,
#: dropped when only raw measurements are wanted.
DERIVED_HEADER_MARKS = [
    "I.C.", "IC", "GP", "PV", "Conso", "éliminés", "Remarques", "Unnam", "moyen",
    "Nb Animaux fin", "Nb animaux fin", "Nb Animaux début", "prélevé", "sorti", "retiré",
    "rééquilibré", "poulet",
]

_PERIOD = r"\bP(\d+)\b"


def headers(cells: DataFrame, sheet: str = ENTRY_SHEET, header_row: int = HEADER_ROW) -> DataFrame:
    """Header cells of each sheet: (source_file, sheet, col_no, header)."""
    return (cells.where((F.col("sheet") == sheet) & (F.col("row_no") == header_row))
            .select("source_file", "sheet", "col_no", F.col("value").alias("header")))


def sheet_records(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Body cells named by their column header (cells without a header are left out)."""
    head = (cells.where(F.col("row_no") == header_row)
            .select("source_file", "sheet", "col_no", trim_ws(F.col("value")).alias("header"))
            .where(F.col("header").isNotNull()))
    body = cells.where(F.col("row_no") > header_row)
    return body.join(head, ["source_file", "sheet", "col_no"]).select(
        "source_file", "sheet", "row_no", "col_no", "header", "value")


def sheet_values(cells: DataFrame, names: list[str], sheet: str = ENTRY_SHEET) -> DataFrame:
    """One row per body row with the named header columns side by side.

    A name repeated in a sheet takes the value of its leftmost column.
    """
    rec = sheet_records(cells.where(F.col("sheet") == sheet)).where(F.col("header").isin(names))
    out = rec.groupBy("source_file", "row_no").agg(
        *[F.min_by(F.when(F.col("header") == n, F.col("value")),
                   F.when(F.col("header") == n, F.col("col_no"))).alias(n) for n in names])
    return out


def tare_periods(cells: DataFrame) -> DataFrame:
    """Period of every repeated ``Tare caisse <n>`` header.

    The k-th repeat of a crate's tare belongs to period k; crate 3 is only
    weighed from period 3 on, so its k-th repeat belongs to period k + 2.
    """
    h = headers(cells).withColumn("t", trim_ws(F.col("header")))
    pat = r"^Tare caisse (\d+)$"
    h = h.where(F.col("t").rlike(pat)).withColumn(
        "crate", F.regexp_extract("t", pat, 1).cast("int"))
    k = F.row_number().over(Window.partitionBy("source_file", "header").orderBy("col_no"))
    return (h.withColumn("k", k.cast("int"))
            .withColumn("period", (F.col("k") + F.when(F.col("crate") == 3, 2).otherwise(0))
                        .cast("int"))
            .select("source_file", "col_no", "crate", "k", "period"))


def top_up_periods(cells: DataFrame) -> DataFrame:
    """Period and canonical name of every repeated top-up header.

    The k-th repeat of top-up n belongs to period k, shifted by one when the
    sheet has no lower-case ``apport`` header before ``Consommation brut P1``;
    sheets with lower-case ``apport`` headers number their later top-ups
    further on (n = 3 adds 1, n >= 4 adds 2), other sheets shift n >= 4 by 1.
    """
    h = headers(cells).withColumn("t", trim_ws(F.col("header")))
    per_file = Window.partitionBy("source_file")
    marker = F.min(F.when(F.col("t") == "Consommation brut P1", F.col("col_no"))).over(per_file)
    lower_hdr = F.col("t").startswith("apport")
    h = (h.withColumn("marker_col", marker)
         .withColumn("lower", F.max((lower_hdr & (F.col("col_no") < F.col("marker_col")))
                                    .cast("int")).over(per_file) == 1)
         .withColumn("any_lower", F.max(lower_hdr.cast("int")).over(per_file) == 1))
    pat = r"^(?:Apport|apport sac) (\d+)$"
    h = h.where(F.col("t").rlike(pat)).withColumn("n", F.regexp_extract("t", pat, 1).cast("int"))
    k = F.row_number().over(Window.partitionBy("source_file", "header").orderBy("col_no"))
    base = F.col("k") + F.when(F.col("lower"), 0).otherwise(1)
    shift = (F.when(F.col("any_lower"), F.when(F.col("n") == 3, 1).when(F.col("n") >= 4, 2)
                    .otherwise(0))
             .otherwise(F.when(F.col("n") >= 4, 1).otherwise(0)))
    return (h.withColumn("k", k.cast("int"))
            .withColumn("period", (base + shift).cast("int"))
            .select("source_file", "col_no", "n", "k", "period",
                    F.concat(F.lit("Apport "), F.col("n").cast("string")).alias("name")))


def raw_measure_headers(cells: DataFrame) -> DataFrame:
    """Headers after spelling repair, keeping only raw measurement columns."""
    h = headers(cells)
    fixed = F.col("header")
    for pat, rep in HEADER_REPAIRS:
        fixed = F.regexp_replace(fixed, pat, rep)
    derived = F.lit(False)
    for m in DERIVED_HEADER_MARKS:
        derived = derived | F.col("fixed").contains(m)
    return (h.withColumn("fixed", fixed).where(~derived)
            .select("source_file", "col_no", "header", F.col("fixed").alias("name")))


def classify_headers(cells: DataFrame) -> DataFrame:
    """Family, period and slot of every entry-sheet header.

    Families name what a column holds (``pen``, ``crate_gross``, ``wt_bird``
    ...). ``period`` is the ``P<n>`` token, 0 for start-of-trial columns,
    or the repeat-based period of tare and top-up columns; ``slot`` orders
    columns of one family within a period.
    """
    h = headers(cells).withColumn("t", trim_ws(F.col("header")))
    t = F.col("t")
    fam = (F.when(t == "Etude", "study_code").when(t == "Parquet", "pen")
           .when(t == "Bloc", "block").when(F.lower(t) == "régime", "arm")
           .when(t.startswith("Nb Animaux départ"), "n_initial").when(t == "Sexe", "sex")
           .when(t.startswith("Date début"), "start_date").when(t.startswith("Date fin"), "end_date")
           .when(t.rlike(r"^Poids caisse \d+"), "crate_gross")
           .when(t.rlike(r"^Tare caisse \d+$"), "crate_tare")
           .when(t.contains("Alt") & t.contains("départ"), "feed_start")
           .when(t.contains("Alt") & t.contains("fin"), "feed_end")
           .when(t.rlike(r"^(?:Apport|apport sac) \d+$"), "top_up")
           .when(t.rlike(r"^Nb [Aa]nimaux début"), "n_start")
           .when(t.rlike(r"^Nb [Aa]nimaux fin"), "n_end")
           .when(t.startswith("PV total corrigé"), "wt_corr")
           .when(t.startswith("PV total"), "wt_total")
           .when(t.startswith("PV indiv"), "wt_bird")
           .when(t.startswith("GP total"), "gain_total")
           .when(t.startswith("GP indiv"), "gain_bird")
           .when(t.startswith("Conso indiv"), "intake_bird")
           .when(t.startswith("I.C."), "fcr"))
    token = F.regexp_extract(t, _PERIOD, 1)
    period = (F.when(token != "", token.cast("int"))
              .when(t.contains("départ") & ~t.startswith("Alt"), F.lit(0)))
    h = h.withColumn("family", fam).withColumn("period", period)
    tares = tare_periods(cells).select("source_file", "col_no", F.col("period").alias("tp"))
    tops = top_up_periods(cells).select("source_file", "col_no", F.col("period").alias("up"))
    h = (h.join(tares, ["source_file", "col_no"], "left").join(tops, ["source_file", "col_no"], "left")
         .withColumn("period", F.coalesce("tp", "up", "period")).drop("tp", "up"))
    slot = F.row_number().over(
        Window.partitionBy("source_file", "family", "period").orderBy("col_no"))
    return h.withColumn("slot", slot.cast("int")).select(
        "source_file", "col_no", "header", "family", "period", "slot")


def _body(cells: DataFrame) -> DataFrame:
    return cells.where((F.col("sheet") == ENTRY_SHEET) & (F.col("row_no") > HEADER_ROW))


def classified_values(cells: DataFrame) -> DataFrame:
    """Every body row's value under every header, with the header's family, period and slot.

    Blank cells are absent from the sheets' cells; here they are null values.
    """
    cls = classify_headers(cells).where(F.col("family").isNotNull())
    body = _body(cells).select("source_file", "row_no", "col_no", "value")
    grid = body.select("source_file", "row_no").distinct().join(cls, "source_file")
    return grid.join(body, ["source_file", "row_no", "col_no"], "left").select(
        "source_file", "row_no", "col_no", "family", "period", "slot", "value")


def _row_value(family: str) -> Column:
    return F.max(F.when(F.col("family") == family, F.col("value"))).over(
        Window.partitionBy("source_file", "row_no"))


_LIST_FAMILIES = ["crate_gross", "crate_tare", "feed_start", "feed_end", "top_up"]


def pen_periods_from_cells(cells: DataFrame) -> DataFrame:
    """Reshape entry-sheet cells to one row per pen and period.

    Row-level columns (study, pen, arm, initial count, trial start) repeat on
    every period. A period is kept for all pens of a sheet when any pen has a
    measurement other than a headcount in it. Measurement lists hold one
    slot per source column, ordered by column.
    """
    v = classified_values(cells)
    num = F.regexp_replace(trim_ws(F.col("value")), ",", ".")
    v = (v.withColumn("study_code", _row_value("study_code"))
         .withColumn("pen_v", _row_value("pen"))
         .withColumn("arm_v", _row_value("arm"))
         .withColumn("n_initial_v", _row_value("n_initial"))
         .withColumn("trial_start", _row_value("start_date"))
         .withColumn("num", F.when(num.rlike(r"^[+-]?[0-9]*\.?[0-9]+$"), num.cast("double"))))
    per = v.where(F.col("period") > 0)
    measured = (per.where(F.col("family").isin(_LIST_FAMILIES + ["end_date"])
                          & F.col("value").isNotNull())
                .select("source_file", "period").distinct())
    agg = per.groupBy("source_file", "row_no", "period").agg(
        F.first("study_code").alias("study_code"), F.first("pen_v").alias("pen_v"),
        F.first("arm_v").alias("arm_v"), F.first("n_initial_v").alias("n_initial_v"),
        F.first("trial_start").alias("trial_start"),
        F.max(F.when(F.col("family") == "end_date", F.col("value"))).alias("end_v"),
        *[F.transform(F.array_sort(F.collect_list(F.when(
            F.col("family") == fam, F.struct("slot", "num")))), lambda s: s["num"]).alias(fam)
          for fam in _LIST_FAMILIES])
    out = agg.join(measured, ["source_file", "period"], "left_semi")
    return out.select(
        trim_ws(F.col("study_code")).alias("study_code"),
        to_long(F.col("pen_v")).cast("int").alias("pen"), F.col("period").cast("int"),
        to_long(F.col("arm_v")).cast("int").alias("arm"),
        to_long(F.col("n_initial_v")).cast("int").alias("n_initial"),
        F.when(F.col("period") == 1, F.try_to_date(trim_ws(F.col("trial_start")))).alias("start_date"),
        F.try_to_date(trim_ws(F.col("end_v"))).alias("end_date"),
        F.col("crate_gross"), F.col("crate_tare"), F.col("feed_start"), F.col("feed_end"),
        F.col("top_up").alias("top_ups"), "source_file")


def reported_periods(cells: DataFrame) -> DataFrame:
    """Periods of each sheet from its per-bird live-weight headers (0 = start)."""
    h = headers(cells).where(F.col("header").contains("PV indiv"))
    tok = F.regexp_extract(F.col("header"), _PERIOD, 1)
    return (h.select("source_file", F.when(tok != "", tok.cast("int")).otherwise(0)
                     .cast("int").alias("period")).distinct())


def reported_headcounts(cells: DataFrame) -> DataFrame:
    """Headcounts typed per pen and period, with deaths and removals derived."""
    v = classified_values(cells).withColumn("pen_v", _row_value("pen"))
    v = v.where(F.col("family").isin("n_start", "n_end") & F.col("period").isNotNull())
    has_start = v.groupBy("source_file", "row_no", "period").agg(
        F.max((F.col("family") == "n_start").cast("int")).alias("has_start"),
        F.first("pen_v", ignorenulls=True).alias("pen_v"),
        F.max(F.when(F.col("family") == "n_start", F.col("value"))).alias("s"),
        F.max(F.when(F.col("family") == "n_end", F.col("value"))).alias("e"))
    w = Window.partitionBy("source_file", "row_no").orderBy("period")
    r = (has_start.where(F.col("has_start") == 1)
         .withColumn("n_start", to_long(F.col("s")))
         .withColumn("n_end", to_long(F.col("e")))
         .withColumn("next_start", F.lead("n_start").over(w)))
    return r.select("source_file", to_long(F.col("pen_v")).cast("int").alias("pen"),
                    F.col("period").cast("int"), "n_start", "n_end",
                    (F.col("n_start") - F.col("n_end")).alias("died"),
                    (F.col("n_start") - F.col("next_start")).alias("removed"))


_METRICS = ["intake_bird", "gain_total", "gain_bird", "fcr", "wt_total", "wt_bird", "wt_corr"]


def reported_metrics(cells: DataFrame) -> DataFrame:
    """Growth values typed in each sheet, one row per pen and period.

    Rows exist for period 0 and for periods with an intake column. Start
    date and start age lag the end values; ages count days since the trial
    start plus one. The baseline end date and the last period's corrected
    weight are blanked, as the sheet does not report them.
    """
    v = classified_values(cells)
    v = (v.withColumn("pen_v", _row_value("pen"))
         .withColumn("study_code", _row_value("study_code"))
         .withColumn("trial_start", _row_value("start_date"))
         .withColumn("arm_v", _row_value("arm")))
    num = F.regexp_replace(trim_ws(F.col("value")), ",", ".")
    v = v.withColumn("num", F.when(num.rlike(r"^[+-]?[0-9]*\.?[0-9]+$"), num.cast("double")))
    dated = v.withColumn("period", F.when(F.col("family") == "start_date", 0)
                         .otherwise(F.col("period")))
    per = dated.where(F.col("period").isNotNull()).groupBy("source_file", "row_no", "period").agg(
        F.first("study_code", ignorenulls=True).alias("study_code"),
        F.first("pen_v", ignorenulls=True).alias("pen_v"),
        F.first("arm_v", ignorenulls=True).alias("arm_v"),
        F.first("trial_start", ignorenulls=True).alias("trial_start"),
        F.max(F.when(F.col("family").isin("end_date", "start_date"), F.col("value"))).alias("end_v"),
        F.max((F.col("family") == "intake_bird").cast("int")).alias("has_intake"),
        *[F.max(F.when(F.col("family") == m, F.col("num"))).alias(m) for m in _METRICS])
    per = per.where((F.col("period") == 0) | (F.col("has_intake") == 1))
    w = Window.partitionBy("source_file", "row_no").orderBy("period")
    last = F.max("period").over(Window.partitionBy("source_file", "row_no"))
    start = F.try_to_date(trim_ws(F.col("trial_start")))
    end = F.try_to_date(trim_ws(F.col("end_v")))
    per = (per.withColumn("end_date", end)
           .withColumn("age_end", (F.datediff(F.col("end_date"), start) + 1).cast("int"))
           .withColumn("start_date", F.lag("end_date").over(w))
           .withColumn("age_start", F.lag("age_end").over(w))
           .withColumn("end_date", F.when(F.col("period") > 0, F.col("end_date")))
           .withColumn("wt_corr", F.when(F.col("period") != last, F.col("wt_corr"))))
    return per.select(
        "source_file", trim_ws(F.col("study_code")).alias("study_code"),
        to_long(F.col("pen_v")).cast("int").alias("pen"), F.col("period").cast("int"),
        to_long(F.col("arm_v")).cast("int").alias("arm"), "start_date", "end_date",
        "age_start", "age_end", *_METRICS)


def reported_growth(cells: DataFrame) -> DataFrame:
    """Typed metrics joined to typed headcounts, counts back-filled within the pen."""
    m = reported_metrics(cells)
    h = reported_headcounts(cells)
    j = m.join(h, ["source_file", "pen", "period"], "left")
    w = (Window.partitionBy("source_file", "pen").orderBy("period")
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (j.withColumn("n_start", F.first("n_start", ignorenulls=True).over(w))
            .withColumn("n_end", F.first("n_end", ignorenulls=True).over(w)))
