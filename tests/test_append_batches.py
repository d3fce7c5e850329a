"""Batch append: routing by table name, no deduplication, study index renumbered."""

from __future__ import annotations

from henhouse.sources import sinks


def test_append_routes_counts_and_renumbers(spark, tmp_path):
    current = {
        "studies": spark.createDataFrame([("2019-AAAA-013", 1), ("2020-BBBB-002", 0)],
                                         "STUDYID string, STUDY_idx long"),
        "pens": spark.createDataFrame([("2019-AAAA-013", 1), ("2019-AAAA-013", 1)],
                                      "STUDYID string, pen int"),
    }
    sinks.export_model(current, str(tmp_path / "current"))
    batches = {
        "studies_2024": spark.createDataFrame([("2024-CCCC-001", 0), ("2019-AAAA-013", 1)],
                                              "STUDYID string, STUDY_idx long"),
        "pens_2024": spark.createDataFrame([("2024-CCCC-001", 4, "Ross")],
                                           "STUDYID string, pen int, strain string"),
        "unknown_batch": spark.createDataFrame([("x",)], "v string"),
    }
    report = sinks.append_batches(spark, str(tmp_path / "current"), ["studies", "pens"], batches,
                                  str(tmp_path / "updated"))
    got = sorted((tuple(r) for r in report.collect()), key=repr)
    assert got == sorted([("unknown_batch", None, None, None, None),
                          ("studies_2024", "studies", 2, 2, 4),
                          ("pens_2024", "pens", 1, 2, 3)], key=repr)
    studies = spark.read.parquet(str(tmp_path / "updated" / "studies"))
    order = [r["STUDYID"] for r in studies.orderBy("STUDY_idx").collect()]
    assert order == ["2020-BBBB-002", "2019-AAAA-013", "2024-CCCC-001", "2019-AAAA-013"]
    assert sorted(r["STUDY_idx"] for r in studies.collect()) == [0, 1, 2, 3]
    pens = spark.read.parquet(str(tmp_path / "updated" / "pens"))
    assert pens.count() == 3 and "strain" in pens.columns


def test_route_prefers_first_listed_table(spark):
    names = spark.createDataFrame([("pen_list_update",), ("studies_pen",)], "batch string")
    got = {r["batch"]: r["target"] for r in sinks.route_batches(names, ["studies", "pen"]).collect()}
    assert got == {"pen_list_update": "pen", "studies_pen": "studies"}
