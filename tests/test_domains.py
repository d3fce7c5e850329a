"""Study domains and reporting tables from one small made-up study, with rows worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from test_dirty_rows import table
from test_evaluation import cells_of

from henhouse.operators import arms as TA
from henhouse.operators import entry as E
from henhouse.operators import protocol as P
from henhouse.operators import quality as Q
from henhouse.operators import reporting as R
from henhouse.operators import subjects as D
from henhouse.operators import summary as S
from henhouse.sources import sinks

GRID = [["Essai n°", "22-1-AB"], ["Régimes", "1", "2", "3"], ["Items", "PC", "T2 + Enzyme X 500 FTU", "Produit A + Produit B"],
        ["Dose", "/", "50 & 100", "1,5 kg/t + 2 kg/t"], ["Lots", "/", "L1 et L2", "L2 & L3"], ["Dates"], ["Début", "2022-03-01"],
        ["P1", "2022-03-11"], ["P2", "2022-03-22"]]
STUDY = "2022-AB-001"


@pytest.fixture(scope="module")
def grid(spark):
    return P.protocol_block(cells_of(spark, {"p.xlsx": GRID}, "protocol_cells", 0)).cache()


@pytest.fixture(scope="module")
def products(grid):
    return R.product_phases(TA.trial_arms(grid)).cache()


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_arms_of_the_grid(grid):
    assert rows(TA.arm_labels(grid), "ARMCD", "ARM") == [("T1", "PC"), ("T2", "Enzyme X 500 FTU/kg"), ("T3", "Produit A + Produit B")]
    assert rows(TA.arm_products(grid), "ARMCD", "pos", "product") == [
        ("T2", 1, "Enzyme X 500 FTU/kg"), ("T3", 1, "Produit A"), ("T3", 2, "Produit B")]
    assert rows(TA.enzyme_activity(grid).where("DIETCON IS NOT NULL"), "ARMCD", "DIETCON", "DIETCONU", "products") == [
        ("T2", "500", "FTU/kg", ["Enzyme X"])]
    assert rows(TA.arm_doses(grid), "ARMCD", "mode", "pos", "DIECPUR", "DIECPURU") == [
        ("T2", "&", 1, "50", None), ("T2", "&", 2, "100", None), ("T3", "+", 1, "1.5", "kg/t"), ("T3", "+", 2, "2", "kg/t")]
    assert rows(TA.arm_audit(grid), "arm_no", "ARMCD", "item_raw") == [
        ("1", "T1", "PC"), ("2", "T2", GRID[2][2]), ("3", "T3", GRID[2][3])]


def test_products_and_lots_are_numbered_once(spark, grid):
    codes = table(spark, "code_list", [{"domain": "TS", "parmcd": c, "parm": c.lower(), "row_no": 1} for c in ("TESTPROD", "REFPT")])
    assert rows(S.product_parameters(grid, codes), "TSPARMCD", "TSSEQ", "TSVAL") == [
        ("REFPT", 1, "L1"), ("REFPT", 2, "L2"), ("REFPT", 3, "L3"),
        ("TESTPROD", 1, "Enzyme X"), ("TESTPROD", 2, "Produit A"), ("TESTPROD", 3, "Produit B")]


def test_treatments_keep_every_dose(spark, grid, products):
    summary = R.arm_summary(products)
    found = {r["REGIME"]: r for r in summary.collect()}
    assert found["R2"]["products"] == ["Enzyme X"] and found["R3"]["products"] == ["Produit A", "Produit B"]
    assert [(d["phase"], d["dose"]) for d in found["R2"]["doses"]] == [("P1", 50.0), ("P2", 100.0)]
    assert found["R1"]["phases"] == ["P1", "P2"] and (found["R1"]["DOSSTDTC"], found["R1"]["DOSENDTC"]) == ("2022-03-01", "2022-03-22")
    attributes = spark.createDataFrame([(STUDY, "2022-03-01", "1", "DAYS")], "STUDYID string, EXPSTDTC string, AGE string, AGEU string")
    timeline = R.treatment_timeline(R.treatment_labels(summary), P.phase_timeline(grid), attributes)
    doses = {r["REGIME"]: r["DIECPUR"] for r in timeline.where("REGIME IS NOT NULL").collect()}
    assert doses == {"R1": {}, "R2": {"P1": [50.0], "P2": [100.0]}, "R3": {"P1": [1.5, 2.0], "P2": [1.5, 2.0]}}
    assert rows(timeline.where("REGIME IS NULL"), "PHASE", "AGE_ST", "AGE_END") == [("P1", 1, 11), ("P2", 11, 22)]


def test_nested_columns_are_text_in_csv(spark, tmp_path):
    sinks.export_model({"t": spark.createDataFrame([({"P1": [1.5]}, 1)], "d map<string,array<double>>, n int")}, str(tmp_path), fmt="csv")
    assert [tuple(r) for r in spark.read.csv(f"{tmp_path}/t", header=True, escape='"').collect()] == [('{"P1":[1.5]}', "1")]


def test_control_classes(spark):
    labels = ["ctrl - 50 g/T - P10D", "Negative control -  - P10D", "Enzyme X - 50 g/T - P10D", "Positive control -  - P9D"]
    found = spark.createDataFrame([(x,) for x in labels], "x string").select(R.control_class_by_dose(F.col("x")))
    assert [r[0] for r in found.collect()] == ["Positive control", "Negative control", "Study", "Positive control"]


def test_sets_with_a_control_and_four_doses(spark):
    params = [("1", 1, "TRT", "ctrl"), ("1", 1, "TCNTRL", "Negative Control")]
    params += [("2", 1, "TRT", "Enzyme X 500 FTU/kg")] + [("2", k, "DIECPUR", str(10 * k)) for k in (1, 2, 3, 4)]
    params += [("2", 1, "DOSSTDTC", "2022-03-01"), ("2", 4, "DOSENDTC", "2022-03-22")]
    tx = table(spark, "set_params", [dict(zip(("setcd", "txseq", "txparmcd", "txval"), p), studyid=STUDY) for p in params])
    assert rows(R.set_products(tx), "SETCD", "PHASE", "TRT", "DIECPUR") == [
        ("1", "P1", "Negative Control", None), *(("2", f"P{k}", "Enzyme X", 10.0 * k) for k in (1, 2, 3, 4))]
    found = {r["SETCD"]: r for r in R.set_summary(tx).collect()}
    assert found["2"]["doses"] == [10.0, 20.0, 30.0, 40.0] and found["1"]["TRT"] == "Negative Control"
    assert (found["2"]["AGE_ST"], found["2"]["AGE_END"]) == (1, 22)


def test_birds_first_weighed_on_different_days(spark):
    first, second = date(2022, 3, 1), date(2022, 3, 8)
    birds = [(1, first, "900", None), (2, first, None, None), (3, second, None, 77)]
    weighings = table(spark, "weighings", [{
        "study_code": "22-1-AB", "pen": 4, "animal_no": a, "period": 0, "row_no": a, "weigh_date": d, "birth_date": date(2022, 2, 28),
        "arm": 2, "treatment": "X", "ring_1": ring, "ring_start": start} for a, d, ring, start in birds])
    attributes = spark.createDataFrame([(STUDY, "2022-03-01", *"abcd")], "STUDYID string, EXPSTDTC string, AGEU string, SBSTRAIN string, SPECIES string, STRAIN string")
    roster, pool = D.animal_roster(weighings), f"{STUDY}_S01_004"
    assert rows(D.demographics(roster, attributes), "USUBJID", "AGE", "ARMCD", "SETCD") == [
        (f"{pool}_00001T", 2, "R2", "2"), (f"{pool}_00001T", 2, "R2", "2"), (f"{pool}_00002T", 2, "R2", "2")]
    assert rows(D.demographics_ringed(roster, attributes), "SUBJID") == [("00001T",), ("00002T",), ("00077",)]
    assert rows(D.subject_identifiers_ringed(weighings), "USUBJID", "NSUBJID") == [(f"{pool}_00001T", f"{pool}_900")]
    labels = spark.createDataFrame([(STUDY, f"R{k}", f"label {k}") for k in (1, 2)], "STUDYID string, REGIME string, TRAITEMENT string")
    assert rows(R.pen_dimension(D.demographics(roster, attributes), labels), "EUPOOLID", "REGIME", "TRAITEMENT") == [(pool, "R2", "label 2")]


def test_blank_counts_take_those_of_later_periods(spark):
    sheet = [["Etude", "Parquet", "Conso indiv P1", "Conso indiv P2", "Nb Animaux début P1", "Nb Animaux fin P1", "Nb Animaux début P2",
              "Nb Animaux fin P2"], ["22-1-AB", "1", "10,5", "20", None, None, "9", "8"]]
    found = E.reported_growth(cells_of(spark, {"a.xlsx": sheet})).where("period > 0")
    assert rows(found, "period", "intake_bird", "n_start", "n_end") == [(1, 10.5, 9, 8), (2, 20.0, 9, 8)]


def test_headers_of_sheets(spark):
    cells = cells_of(spark, {"a.xlsx": [["Etude", "Poids caisse 1 finP1", "PV total P1", "Nb animaux début P1"]]})
    assert rows(E.raw_measure_headers(cells), "header", "name") == [("Etude", "Etude"), ("Poids caisse 1 finP1", "Poids caisse 1 fin P1")]
    drift = Q.schema_drift(E.headers(cells), ["Etude", "Parquet"])
    text = str(sorted(map(str, drift.collect())))
    assert "Parquet" in text and "PV total P1" in text
