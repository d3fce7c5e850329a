"""Trial arms: the dose mode of an arm decides how its sequences are formed."""

from __future__ import annotations

import pytest

from henhouse.operators import arms as TA
from henhouse.operators import protocol as P

# Made-up protocol grids: three arms (a control, '&' doses, '+' products) and a
# second study whose dose mixes both separators.
CELLS = [
    ("a.xlsx", 0, 0, "Essai n°"), ("a.xlsx", 0, 1, "22-1-TEST"),
    ("a.xlsx", 1, 0, "Régimes"), ("a.xlsx", 1, 1, "1"), ("a.xlsx", 1, 2, "2"), ("a.xlsx", 1, 3, "3"),
    ("a.xlsx", 2, 0, "Items"), ("a.xlsx", 2, 1, "PC"), ("a.xlsx", 2, 2, "Enzyme X 500 FTU/kg"),
    ("a.xlsx", 2, 3, "Produit A + Produit B"),
    ("a.xlsx", 3, 0, "Dose"), ("a.xlsx", 3, 1, "/"), ("a.xlsx", 3, 2, "50 & 100"),
    ("a.xlsx", 3, 3, "1,5 kg/t + 2 kg/t"),
    ("a.xlsx", 4, 0, "Dates"),
    ("a.xlsx", 5, 0, "Début"), ("a.xlsx", 5, 1, "2022-03-01"),
    ("a.xlsx", 6, 0, "P1"), ("a.xlsx", 6, 1, "2022-03-11"),
    ("a.xlsx", 7, 0, "P2"), ("a.xlsx", 7, 1, "2022-03-22"),
    ("b.xlsx", 0, 0, "Essai n°"), ("b.xlsx", 0, 1, "22-2-MIX"),
    ("b.xlsx", 1, 0, "Régimes"), ("b.xlsx", 1, 1, "1"),
    ("b.xlsx", 2, 0, "Items"), ("b.xlsx", 2, 1, "Produit C"),
    ("b.xlsx", 3, 0, "Dose"), ("b.xlsx", 3, 1, "50 & 10 + 5"),
    ("b.xlsx", 4, 0, "Dates"), ("b.xlsx", 5, 0, "Début"), ("b.xlsx", 5, 1, "2022-01-01"),
]


@pytest.fixture(scope="module")
def ta(spark):
    cells = spark.createDataFrame(CELLS, "source_file string, row_no int, col_no int, value string")
    rows, errors = TA.trial_arms_with_errors(P.protocol_block(cells))
    return ([r.asDict() for r in rows.collect()], [r.asDict() for r in errors.collect()])


def _values(rows, arm, code):
    return sorted((r["TASEQ"], r["TAGRPID"], r["TAVAL"]) for r in rows
                  if r["ARMCD"] == arm and r["TAPARMCD"] == code)


def test_single_sequence_arm_has_phases_as_groups(ta):
    rows, _ = ta
    assert _values(rows, "T1", "TFP") == [(1, 1, "P1"), (1, 2, "P2")]
    assert _values(rows, "T1", "TCNTRL") == [(1, 1, "Positive Control")]
    assert _values(rows, "T1", "TRT") == [(1, 1, "ctrl")]
    assert _values(rows, "T1", "DIECPUR") == []


def test_ampersand_doses_are_successive_phases(ta):
    rows, _ = ta
    assert _values(rows, "T2", "TFP") == [(1, 1, "P1"), (2, 1, "P2")]
    assert _values(rows, "T2", "DIECPUR") == [(1, 1, "50"), (2, 1, "100")]
    assert _values(rows, "T2", "DOSDUR") == [(1, 1, "P10D"), (2, 1, "P11D")]
    assert _values(rows, "T2", "DIETCON") == [(1, 1, "500"), (2, 1, "500")]
    assert _values(rows, "T2", "TRT") == [(1, 1, "Enzyme X"), (2, 1, "Enzyme X")]


def test_plus_doses_are_products_over_every_phase(ta):
    rows, _ = ta
    assert _values(rows, "T3", "TRT") == [(1, 1, "Produit A"), (2, 1, "Produit B")]
    assert _values(rows, "T3", "DIECPUR") == [(1, 1, "1.5"), (2, 1, "2")]
    assert _values(rows, "T3", "DIECPURU") == [(1, 1, "kg/t"), (2, 1, "kg/t")]
    assert _values(rows, "T3", "TFP") == [(1, 1, "P1"), (1, 2, "P2"), (2, 1, "P1"), (2, 2, "P2")]


def test_mixed_separators_send_the_study_to_the_error_table(ta):
    rows, errors = ta
    assert {r["STUDYID"] for r in rows} == {"2022-TEST-001"}
    assert [(e["STUDYID"], e["stage"]) for e in errors] == [("2022-MIX-002", "trial_arms")]


def test_every_row_is_a_ta_row_with_a_value(ta):
    rows, _ = ta
    assert all(r["DOMAIN"] == "TA" and r["TAVAL"] is not None and r["TASEQ"] >= 1 for r in rows)
