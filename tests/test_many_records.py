"""Steps over all weighings: bounded tasks, few shuffles, copies counted once."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from test_dirty_rows import table

from henhouse import session
from henhouse.functions.keys import stored_study_id, study_id
from henhouse.operators import subjects as D
from henhouse.operators.quality import value_profile_approx
from henhouse.plans import evaluation, jobs, reporting
from henhouse.sources import sinks
from henhouse.sources.tables import SCHEMAS, read_table


def shuffles(df) -> int:
    """Shuffles by key in the plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def weighings(spark):
    """Made-up weighings: 2 studies, 5 pens of 20 birds each, 3 periods; the first 10 rows come twice."""
    rows = [{"study_code": code, "pen": pen, "animal_no": bird, "period": period, "weigh_date": date(2022, 1, 1 + period),
             "weight": 40.0 + bird, "arm": 1, "treatment": "T", "birth_date": date(2022, 1, 1), "ring_2": str(bird)}
            for code in ("22-1-AB", " 21CD7 ") for pen in range(1, 6) for bird in range(1, 21) for period in range(3)]
    rows = [row | {"row_no": number} for number, row in enumerate(rows)]
    return table(spark, "weighings", rows + rows[:10])


@pytest.fixture(scope="module")
def root(spark, weighings, tmp_path_factory):
    """Record tables of which only the weighings have rows."""
    folder = tmp_path_factory.mktemp("records")
    for name, schema in SCHEMAS.items():
        (weighings if name == "weighings" else spark.createDataFrame([], schema)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_profile_sketches_stay_small(spark, weighings):
    profile = value_profile_approx(weighings)
    assert sorted(map(tuple, profile.collect())) == [("2021-CD-007", 300, 0, 5.0, 100.0), ("2022-AB-001", 300, 0, 5.0, 100.0)]
    # one sketch a column, not thousands of registers that every row drags along
    assert "hll_sketch_agg" in profile._jdf.queryExecution().optimizedPlan().toString()


def test_usual_and_odd_codes_have_one_id(spark):
    codes = {"22-1-MEGA": "2022-MEGA-001", " 22-1-MEGA\n": "2022-MEGA-001", "22-0012-A_B": "2022-A_B-012", "2-7-AB": "2002-AB-007",
             "21AAAA24": "2021-AAAA-024", "21AAAA1234 ": "2021-AAAA-1234", "21A1B2": "21A1B2", "": "", None: None,
             "22-1-AB  ": "2022-AB-001", "21CD7 ": "2021-CD-007"}
    rows = spark.createDataFrame([(code,) for code in codes], "code string").select("code", study_id(F.col("code")), stored_study_id("code"))
    assert {r[0]: r[1] for r in rows.collect()} == {r[0]: r[2] for r in rows.collect()} == codes


def test_report_does_not_go_through_the_weighings(spark, root):
    inputs = evaluation.study_stages(spark, root)[3].inputs
    assert sorted(r[0] for r in inputs.collect()) == ["2021-CD-007", "2022-AB-001"]
    assert "weighings.parquet" not in inputs._jdf.queryExecution().executedPlan().toString()


def test_birds_are_gathered_in_more_tasks(weighings, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    birds = D.animal_roster(weighings)
    assert birds.count() == 200 and birds.rdd.getNumPartitions() == 13


def test_words_are_found_among_rings_without_patterns(spark):
    rings = spark.createDataFrame([("12", None), ("MORT", "7"), ("Remplacant 3", "mort le 5"), (None, "x9")],
                                  "ring_2 string, ring_1 string").select(D.live_ring())
    assert [r[0] for r in rings.collect()] == ["12", "7", None, "x9"]
    assert "RLIKE" not in rings._jdf.queryExecution().optimizedPlan().toString()


def runs_by_file(rows) -> list[int]:
    """Number of written files that hold rows of each run of neighbouring numbers."""
    run = F.floor(F.col("row_no") / session.RUN_LENGTH).alias("run")
    return [r[1] for r in rows.select(run, F.input_file_name()).distinct().groupBy("run").count().collect()]


def test_checked_rows_stay_beside_their_neighbours(spark, root, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "RUN_LENGTH", 20)
    assert jobs.quarantine_split(spark, root, str(tmp_path)).count() == 0
    checked = spark.table("weighings_checked")
    assert checked.count() == 600 and len(checked.inputFiles()) > 1
    assert runs_by_file(checked) == [1] * 30


def test_published_rows_stay_beside_their_neighbours(spark, root, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "RUN_LENGTH", 20)
    published = jobs.publish_gate(spark, root, str(tmp_path))
    assert published.count() == 600 and len(published.inputFiles()) > 1
    assert runs_by_file(published) == [1] * 30


def test_weighings_are_read_in_small_pieces_when_checked(spark, weighings, monkeypatch, tmp_path):
    weighings.repartition(12).write.parquet(f"{tmp_path}/weighings.parquet")
    stored, pieces, write = read_table(spark, str(tmp_path), "weighings"), [], sinks.write_by_outcome

    def write_and_note(*args, **options):
        pieces.append(stored.select("*").rdd.getNumPartitions())
        return write(*args, **options)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(sinks, "write_by_outcome", write_and_note)
    assert jobs.quarantine_split(spark, str(tmp_path), str(tmp_path / "tables")).count() == 0
    assert spark.table("weighings_checked").count() == 600
    assert pieces == [12] and stored.select("*").rdd.getNumPartitions() < 12
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_identifiers_take_one_shuffle(weighings):
    identifiers = D.subject_identifiers(weighings)
    assert identifiers.count() == 200 and shuffles(identifiers) == 1


def test_birds_are_numbered_where_they_were_gathered(spark, weighings):
    attributes = spark.createDataFrame([("2022-AB-001", *["1"] * 8)], ["STUDYID", *D.STUDY_ATTRIBUTES])
    birds = D.demographics(D.animal_roster(weighings), F.broadcast(attributes))
    assert birds.count() == 200 and shuffles(birds) == 1


def test_identifiers_are_spread_over_more_tasks(weighings, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    assert D.subject_identifiers(weighings).rdd.getNumPartitions() == 13


def test_model_works_out_study_attributes_once(spark, root, monkeypatch):
    calls, attributes = [], D.study_attributes
    monkeypatch.setattr(D, "study_attributes", lambda parameters: calls.append(parameters) or attributes(parameters))
    assert reporting.model_tables(spark, root)["pens"].count() == 10 and len(calls) == 1
