"""Bird sheets: per-period live-weight columns unpivoted to one row per weighing."""

from __future__ import annotations

import pytest

from henhouse.operators import bird_sheet as B


def test_weight_columns_finds_placement_and_periods():
    cols = ["study_code", "pen", "animal_no", "PV début", "PV fin P1", "PV fin P12 ", "Remarques"]
    assert B.weight_columns(cols) == {"PV début": 0, "PV fin P1": 1, "PV fin P12 ": 12}


def test_unpivot_keeps_every_weighed_bird_and_drops_blanks(spark):
    # Made-up sheet: a bird that died after period 1, a text weight, a note column.
    rows = [("22-1-MEGA", 1, 1, 41.0, 450.0, 1210.0, None),
            ("22-1-MEGA", 1, 2, 39.5, 430.0, None, "mort"),
            ("22-1-MEGA", 2, 1, None, None, None, None),
            ("19-13-AAAA", 7, 3, 40.0, None, 1300.5, "pesé tard")]
    sheet = spark.createDataFrame(
        rows, "study_code string, pen int, animal_no int, `PV début` double, "
              "`PV fin P1` double, `PV fin P2` double, Remarques string")
    got = sorted(tuple(r) for r in
                 B.weighings_long(sheet, ["study_code", "pen", "animal_no"]).collect())
    want = sorted([("22-1-MEGA", 1, 1, 0, 41.0), ("22-1-MEGA", 1, 1, 1, 450.0),
                   ("22-1-MEGA", 1, 1, 2, 1210.0), ("22-1-MEGA", 1, 2, 0, 39.5),
                   ("22-1-MEGA", 1, 2, 1, 430.0), ("19-13-AAAA", 7, 3, 0, 40.0),
                   ("19-13-AAAA", 7, 3, 2, 1300.5)])
    assert got == want


def test_text_weights_are_read_as_numbers(spark):
    sheet = spark.createDataFrame([(1, "52.5", "x")], "animal_no int, `PV début` string, `PV fin P1` string")
    got = [tuple(r) for r in B.weighings_long(sheet, ["animal_no"]).collect()]
    assert got == [(1, 0, 52.5)]


def test_sheet_without_weights_is_refused(spark):
    sheet = spark.createDataFrame([(1, "a")], "animal_no int, note string")
    with pytest.raises(ValueError):
        B.weighings_long(sheet, ["animal_no"])


def test_no_weighing_looks_its_period_up(spark):
    sheet = spark.createDataFrame([(1, 40.0, 450.0)], "animal_no int, `PV début` double, `PV fin P1` double")
    long = B.weighings_long(sheet, ["animal_no"])
    assert [tuple(r) for r in long.collect()] == [(1, 0, 40.0), (1, 1, 450.0)]
    assert "keys:" not in long._jdf.queryExecution().executedPlan().toString()
