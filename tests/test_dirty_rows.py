"""Small made-up inputs with the gaps and slips of hand-entered records."""

from __future__ import annotations

import zipfile
from datetime import date, datetime

from pyspark.sql import functions as F

from henhouse.functions.text import first_digits, round_half_up, to_long
from henhouse.operators.entry import pen_periods_from_cells, reported_headcounts, reported_metrics
from henhouse.operators.growth import growth_frame
from henhouse.operators.quality import remap_columns
from henhouse.operators.reporting import treatment_labels
from henhouse.operators.subjects import animal_roster, reidentify_subjects
from henhouse.sources.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[name])


def test_unreadable_numbers_become_null(spark):
    texts = spark.createDataFrame([("9" * 25,), ("ring 12",), ("7.0",)], "t string")
    assert [tuple(r) for r in texts.select(first_digits(F.col("t")), to_long(F.col("t"))).collect()] == \
        [(None, None), (12, None), (7, 7)]
    numbers = spark.createDataFrame([(float("nan"),), (float("inf"),), (2.675,)], "x double")
    assert [r[0] for r in numbers.select(round_half_up(F.col("x"))).collect()] == [None, None, 2.68]


def test_blank_sheet_cells_keep_rows_and_slots(spark):
    sheet = [["Etude", "Parquet", "Poids caisse 1 P1", "Poids caisse 2 P1", "Nb Animaux début P1", "Nb animaux fin P1",
              "Nb Animaux début P2", "Nb animaux fin P2", "Conso indiv P1", "GP indiv P1"],
             ["22-1-AB", "1", None, "500", None, "9", "9", "8", None, "20"], ["22-1-AB", "2", "400", "300", "10", "9", "9", "9", "5", "6"]]
    cells = spark.createDataFrame([("a.xlsx", "Saisie", r + 1, c, v) for r, row in enumerate(sheet)
                                   for c, v in enumerate(row) if v is not None], SCHEMAS["entry_cells"])
    crates = {(r["pen"], r["period"]): r["crate_gross"] for r in pen_periods_from_cells(cells).collect()}
    assert crates[1, 1] == [None, 500.0] and crates[2, 1] == [400.0, 300.0]
    counts = {(r["pen"], r["period"]): (r["n_start"], r["n_end"], r["removed"]) for r in reported_headcounts(cells).collect()}
    assert counts == {(1, 1): (None, 9, None), (1, 2): (9, 8, None), (2, 1): (10, 9, 1), (2, 2): (9, 9, None)}
    gains = {(r["pen"], r["period"]): r["gain_bird"] for r in reported_metrics(cells).collect()}
    assert gains[1, 1] == 20.0


def test_deaths_in_an_unmeasured_period_count(spark):
    pens = table(spark, "pen_periods", [{"study_code": "22-1-AB", "pen": 1, "period": p, "arm": 1, "n_initial": 100}
                                        for p in (1, 3)])
    deaths = table(spark, "deaths", [{"study_code": "22-1-AB", "pen": 1, "period": 2, "row_no": n, "death_day": 9}
                                     for n in (1, 2)])
    starts = {r["period"]: r["n_start"] for r in growth_frame(pens, deaths).collect()}
    assert starts == {1: 100, 3: 98}


def test_each_bird_gets_its_own_ring(spark):
    rows = [{"study_code": "22-1-AB", "pen": 1, "animal_no": a, "period": 0, "row_no": a, "arm": 1, "ring_1": ring,
             "weigh_date": date(2022, 1, 1), "birth_date": date(2022, 1, 1), "treatment": "T"}
            for a, ring in [(1, "900"), (2, "100"), (3, None), (4, "Mort")]]
    attributes = spark.createDataFrame([], ", ".join(f"{c} string" for c in (
        "STUDYID", "AGEU", "SBSTRAIN", "SPECIES", "STRAIN", "EXPSTDTC")))
    found = {r["SUBJID"]: r["USUBJID"].rsplit("_", 1)[1] for r in
             reidentify_subjects(animal_roster(table(spark, "weighings", rows)), attributes).collect()}
    assert found == {"00001T": "00900", "00002T": "00100", "00003T": "00003T", "00004T": "00004T"}


def test_label_lists_every_dose(spark):
    dose = "struct<phase: string, product: string, dose: double, unit: string, conc: double, conc_unit: string>"
    doses = [[(f"P{p}", "A", d, "g/T", None, None) for p, d in pairs] for pairs in ([(1, 50.0), (2, 25.0)], [(1, 50.0), (2, 50.0)])]
    arms = spark.createDataFrame([(k, ["A"], d, "P10D") for k, d in enumerate(doses)],
                                 f"BRAS int, products array<string>, doses array<{dose}>, DOSDUR string")
    labels = [r["TRAITEMENT"] for r in treatment_labels(arms).orderBy("BRAS").collect()]
    assert "25" in labels[0] and "50" in labels[0] and labels[1].count("50") == 1


def test_absent_columns_only_warn(spark, recwarn):
    assert remap_columns(spark.range(1), {"id": "n", "x": "y"}).columns == ["n"]
    assert "x" in str(recwarn[0].message)
