"""Growth from sheets, trial evaluation and consistency checks on small hand-worked trials.

All records are made up; expected values are worked out by hand.
"""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from test_dirty_rows import table

from henhouse.operators import evaluation as V
from henhouse.operators import protocol as P
from henhouse.operators.consistency import domain_findings
from henhouse.operators.growth import growth_performance
from henhouse.operators.sheet_growth import audit, sheet_growth, sheet_pen_periods, unreadable_sheets
from henhouse.operators.study_run import Stage, run_report
from henhouse.plans.evaluation import refresh_growth
from henhouse.sources.sinks import cut_lineage
from henhouse.sources.tables import SCHEMAS


def cells_of(spark, files: dict[str, list[list]], name: str = "entry_cells", first_row: int = 1):
    rows = [(file, *(["Saisie"] if name == "entry_cells" else []), r + first_row, c, str(v)) for file, sheet in files.items()
            for r, row in enumerate(sheet) for c, v in enumerate(row) if v is not None]
    return spark.createDataFrame(rows, SCHEMAS[name])


SHEET = [["Etude", "Parquet", "régime", "Nb Animaux départ", "Date début P1", "Tare caisse 1", "Consommation brut P1", "Date fin P1",
          "Alt départ brut granulés P1", "Alt fin brut granulés fin P1", "Poids caisse 1 fin P1", "Poids caisse 2 fin P1", "PV total P10"],
         ["22-1-AB", "1", "2", "20", "2022-01-01", "1000", None, "2022-01-11", "10000", "3972,0", None, "6700", None],
         ["22-1-AB", "2", "1", "20", "2022-01-01", "1000", None, "2022-01-11", "10000", "9000", "?", None, "5"],
         [None, None, None, "40", None, "1", None, None, None, None, None, None, None]]  # a line of totals is no pen


def test_growth_from_a_sheet(spark):
    cells = cells_of(spark, {"a.xlsx": SHEET, "b.xlsx": [["Etude", "Bloc"], ["22-1-AB", "1"]]})
    assert [tuple(r) for r in unreadable_sheets(cells).collect()] == [("b.xlsx", "sheet_growth", "no header Parquet")]
    crates = {(r["pen"], r["period"]): r["crate_gross"] for r in sheet_pen_periods(cells).collect()}
    assert crates == {(1, 1): [6700.0], (2, 1): None}  # and there is no period 10
    one = {"study_code": "22-1-AB", "pen": 1, "period": 1, "death_day": 5}
    deaths = table(spark, "deaths", [one | {"row_no": 1, "dead_feed": 100.0}, one | {"row_no": 2, "post_weighing_weight": 290.0},
                                     one | {"row_no": 2, "post_weighing_weight": 290.0}, one | {"row_no": 3, "pen": 9}])
    weights = table(spark, "pen_weights", [{"study_code": "22-1-AB", "pen": 1, "period": 0, "wt_total": 800.0, "wt_bird": 40.0}])
    found = {(r["pen"], r["period"]): r for r in sheet_growth(cells, deaths, weights).collect()}
    assert set(found) == {(1, 0), (1, 1), (2, 1)}
    row = found[1, 1]
    assert (row["source_file"], row["study_id"], row["arm"], row["n_start"], row["n_end"]) == ("a.xlsx", "2022-AB-001", "R2", 20, 19)
    assert row["start_date"] == date(2022, 1, 1) and (row["age_start"], row["age_end"]) == (1, 11)
    assert (row["wt_bird"], row["gain_total"], row["fcr"], row["intake_bird"]) == (300.0, 4940.0, 1.2, 312.0)
    assert found[2, 1]["wt_total"] is None and found[2, 1]["fcr"] is None


def test_audit_has_every_status(spark):
    schema = "source_file string, study_id string, pen int, period int, " + ", ".join(
        f"{m} double" for m in ("n_start", "n_end", "wt_total", "wt_bird", "wt_corr", "gain_total", "gain_bird", "intake_bird", "fcr"))
    typed = spark.createDataFrame([("a", "s", 1, 1, 20.0, 19.0, 100.0, None, 7.0, None, -1.0, 0.0, 1.0)], schema)
    computed = spark.createDataFrame([("a", "s", 1, 1, 20.0, 18.0, 101.0, 5.0, None, None, -1.02, 0.0, 1.02),
                                      ("a", "s", 2, 1, *[None] * 9)], schema)
    found = {(r["pen"], r["measure"]): (r["diff"], r["status"]) for r in audit(typed, computed).collect()}
    assert len(found) == 18 and {status for pen, (_, status) in ((k[0], v) for k, v in found.items()) if pen == 2} == {"missing"}
    status = {m: s for (pen, m), (_, s) in found.items() if pen == 1}
    assert status == {"n_start": "equal", "n_end": "different", "wt_total": "equal", "wt_bird": "recomputed only",
                      "wt_corr": "reported only", "gain_total": "missing", "gain_bird": "different", "intake_bird": "equal", "fcr": "different"}
    assert found[1, "n_end"][0] == -1.0


GRID = [["Essai n°", "22-1-AB"], ["Régimes", "1", "2", "3"], ["Items", "Negative Control", "Testin", "Testin + Other 5%"], ["Dates"],
        ["Début", "2022-01-01"]]


@pytest.fixture()
def grid(spark):
    return P.protocol_block(cells_of(spark, {"p.xlsx": GRID}, "protocol_cells", 0))


def pens_of(spark, rows: list[tuple]):
    return table(spark, "pens", [dict(zip(("study_code", "pen", "block", "arm", "n_initial"), ("22-1-AB", *row))) for row in rows])


def test_effects_within_blocks(spark, grid):
    values = {1: (1, 1, 10.0), 2: (1, 2, 14.0), 3: (2, 1, 20.0), 4: (2, 2, 22.0), 5: (2, 2, 24.0), 6: (3, 2, 99.0), 7: (3, 1, None), 8: (None, 2, 41.0)}
    growth = spark.createDataFrame([("2022-AB-001", pen, period, f"R{arm}", v, v, v, v) for pen, (_, arm, v) in values.items() for period in (0, 1)],
                                   "study_id string, pen int, period int, arm string, wt_bird double, gain_bird double, intake_bird double, fcr double")
    pens = pens_of(spark, [(pen, block, arm, 10) for pen, (block, arm, _) in values.items() if block] * 2)
    found = {(r["arm"], r["measure"]): r for r in V.treatment_effects(growth, pens, grid).collect()}
    assert len(found) == 8
    arm = found["R2", "fcr"]  # blocks 1 and 2: 14 - 10 and 23 - 20; block 3 has no control value
    assert (arm["n_pens"], arm["mean"], arm["n_blocks"], arm["diff"], arm["diff_se"]) == (5, 40.0, 2, 3.5, pytest.approx(0.5))
    control = found["R1", "fcr"]
    assert (control["n_pens"], control["mean"], control["n_blocks"], control["diff"], control["diff_se"]) == (2, 15.0, 2, 0.0, 0.0)
    alone = V.treatment_effects(growth, pens, grid.limit(0)).collect()
    assert {(r["n_blocks"], r["diff"]) for r in alone} == {(0, None)}


def test_products_are_pooled_over_studies(spark, grid):
    assert [tuple(r) for r in V.arm_products(grid).where("arm <> 'R1'").collect()] == [("2022-AB-001", "R2", "Testin")]
    effects = spark.createDataFrame([("a", 1, "R2", "fcr", 1.0, 1.0), ("b", 1, "R2", "fcr", 5.0, 1.0), ("a", 2, "R2", "fcr", 3.0, 0.5),
                                     ("b", 2, "R2", "fcr", 4.0, 0.0), ("b", 3, "R2", "fcr", 4.0, None)],
                                    "study_id string, period int, arm string, measure string, diff double, diff_se double")
    products = spark.createDataFrame([("a", "R2", "Testin"), ("b", "R2", "Testin")], "study_id string, arm string, product string")
    found = {r["period"]: tuple(r)[3:] for r in V.product_effects(effects, products).collect()}
    # period 1: Q = 4 + 4 = 8, tau2 = (8 - 1) / (2 - 2 / 2) = 7, so both weigh 1 / 8
    assert found == {1: (2, 2, 3.0, pytest.approx(2.0), pytest.approx(7.0)), 2: (1, 1, 3.0, 0.5, 0.0)}


def test_causes_of_death(spark, grid):
    pens = pens_of(spark, [(1, 1, 1, 100), (2, 1, 2, 50), (2, 1, 2, 50), (3, 2, 2, 10), (4, 1, 2, None)])
    diagnoses = [(1, "Ascite"), (1, None), (2, " ascite ; PICAGE;ascite"), (2, ";"), (3, "ascite"), (4, "ascite")]
    deaths = table(spark, "deaths", [{"study_code": "22-1-AB", "pen": pen, "row_no": k, "diagnosis": text}
                                     for k, (pen, text) in enumerate(diagnoses)] * 2)
    found = {(r["arm"], r["cause"]): tuple(r)[3:] for r in V.mortality_causes(deaths, pens, grid).collect()}
    assert len(found) == 8 and found["R1", "picage"] == (100, 0, 0.0, None)
    # block 1 alone holds both arms: (1 * 100 / 150) / (1 * 50 / 150)
    assert found["R2", "ascite"] == (60, 2, pytest.approx(100 / 30), pytest.approx(2.0))
    assert found["R2", "all"] == (60, 3, 5.0, pytest.approx((2 * 100) / (2 * 50))) and found["R1", "all"][3] == 1.0
    assert found["R1", "inconnu"][1] == found["R2", "inconnu"][1] == 1


def test_uniformity(spark):
    day = date(2022, 1, 9)
    rows = [(1, 1, day, 0.9), (2, 2, day, 1000.0), (3, 3, day, 1100.0), (3, 3, day, 1100.0), (4, 4, day, None), (5, 5, day, -3.0),
            (2, 6, date(2022, 1, 8), 500.0), (6, 7, day, float("nan"))]
    weighings = table(spark, "weighings", [{"study_code": "22-1-AB", "pen": 1, "period": 1, "animal_no": a, "row_no": r, "weigh_date": d,
                                            "weight": w} for a, r, d, w in rows] + [{"study_code": "22-1-AB", "pen": 2, "period": 1,
                                            "animal_no": 1, "row_no": 9, "weigh_date": day, "weight": 1.0005}])
    found = {r["pen"]: tuple(r)[3:] for r in V.flock_uniformity(weighings).collect()}
    assert found == {1: (3, 1, 1000.0, pytest.approx(10.0), 100.0), 2: (1, 1, 1001.0, None, 100.0)}


def test_each_rule_finds_its_fault(spark, grid):
    columns = "STUDYID string, USUBJID string, EUPOOLID string, ARMCD string, SETCD string, RFSTDTC string"
    s, good = "2022-AB-001", ("p1", "R1", "1", "2022-01-01")
    clean = [(s, "b1", *good), (s, "b2", *good)]
    faulty = [(s, "b2", *good), (s, "b3", "p1", "R9", "1", "2022-01-01"), (s, "b4", "p1", "R1", "7", "2022-01-01"), (s, "b5", "p1", None, None, None)]
    known = spark.createDataFrame([("b1",), ("b2",)], "OSUBJID string").selectExpr(f"'{s}' STUDYID", "OSUBJID")
    lost = spark.createDataFrame([(s, "b77")], known.schema)
    pens = spark.createDataFrame([(s, "p1"), (s, "p1")], "study_id string, EUPOOLID string")
    empty = spark.createDataFrame([(s, "p2")], pens.schema)
    sets = table(spark, "set_params", [{"studyid": s, "setcd": "1"}])
    assert domain_findings(spark.createDataFrame(clean, columns), known, pens, grid, sets).count() == 0
    found = domain_findings(spark.createDataFrame(clean + faulty, columns), known.union(lost), pens.union(empty), grid, sets)
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("DM subject repeated", s, "b2", 2), ("SI subject not in DM", s, "b77", 1), ("DM arm not in protocol", s, "R9", 1),
        ("DM set not in TX", s, "7", 1), ("DM start missing", s, s, 1), ("pen without subjects", s, "p2", 1)])


def test_subject_keys_are_compared_after_one_shuffle_a_table(spark, grid):
    columns = "STUDYID string, USUBJID string, EUPOOLID string, ARMCD string, SETCD string, RFSTDTC string"
    rest = ("p1", None, None, "2022-01-01")
    birds = [("A", "b1", *rest), ("A", "b1", *rest), ("B", "b1", *rest), (None, "b2", *rest), (None, "b2", *rest), ("A", None, *rest), ("A", None, *rest)]
    keys = [("C", "b1"), ("A", "b2"), ("A", "b3"), ("A", "b3"), ("B", "b3"), (None, "b4"), ("A", None)]
    found = domain_findings(cut_lineage(spark.createDataFrame(birds, columns)), spark.createDataFrame(keys, "STUDYID string, OSUBJID string"),
                            spark.createDataFrame([], "study_id string, EUPOOLID string"), grid, table(spark, "set_params", []))
    assert set(map(tuple, found.collect())) == {
        ("DM subject repeated", "A", "b1", 2), ("DM subject repeated", None, "b2", 2),
        ("SI subject not in DM", "A", "b3", 2), ("SI subject not in DM", "B", "b3", 1), ("SI subject not in DM", None, "b4", 1)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\([^)]*SUBJID", plan)) == 2


def test_late_deaths_change_their_pens_only(spark):
    pens = table(spark, "pen_periods", [{"study_code": "22-1-AB", "pen": pen, "period": p, "arm": 1, "n_initial": 10,
                                         "crate_gross": [1000.0 * p], "crate_tare": [0.0]} for pen in (1, 2) for p in (1, 2)])
    weights = table(spark, "pen_weights", [])
    deaths = table(spark, "deaths", [{"study_code": "22-1-AB", "pen": 1, "period": 2, "row_no": 1, "death_day": 20,
                                      "entered_at": datetime(2022, 3, 1)}])
    before = growth_performance(pens, deaths.limit(0), weights)
    table_now, changes = refresh_growth(before, pens, deaths, weights, deaths)
    found = {(r["pen"], r["period"], r["measure"]): (r["published"], r["revised"]) for r in changes.collect()}
    assert found[1, 2, "n_end"] == (10.0, 9.0) and found[1, 1, "wt_corr"] == (1000.0, 900.0) and {pen for pen, *_ in found} == {1}
    assert sorted(map(str, table_now.collect())) == sorted(map(str, growth_performance(pens, deaths, weights).collect()))
    again, none = refresh_growth(table_now, pens, deaths, weights, deaths)
    assert none.count() == 0 and again.exceptAll(table_now).count() == 0


def test_a_failing_study_keeps_its_other_stages(spark):
    ids = {name: spark.createDataFrame([(x,) for x in name], "study_id string") for name in ("abc", "ab", "b", "aab")}
    broken = ids["b"].selectExpr("study_id", "'no counts' reason")
    one = Stage("one", ids["abc"], broken, ids["aab"])
    two = Stage("two", ids["ab"], broken.limit(0), ids["ab"])
    found = {(r["study_id"], r["stage"]): tuple(r)[2:] for r in run_report([one, two], {s.name: s.results() for s in (one, two)}).collect()}
    assert found == {("a", "one"): ("done", 2, None), ("b", "one"): ("failed", 0, "no counts"),
                     ("c", "one"): ("failed", 0, "the stage gave no row"), ("a", "two"): ("done", 1, None),
                     ("b", "two"): ("done", 1, None), ("c", "two"): ("no input", 0, None)}
