"""Sinks: replace-on-publish, empty tables with a schema, all-or-nothing gate, partial export."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from henhouse.sources import sinks


def test_publish_replaces_data_and_schema(spark, tmp_path):
    loc = str(tmp_path)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "pen int, note string")
    assert sinks.publish_table(first, "sink_replace", location=loc).count() == 2
    second = spark.createDataFrame([(3.5,)], "wt double")
    out = sinks.publish_table(second, "sink_replace", location=loc)
    assert out.columns == ["wt"] and [r[0] for r in out.collect()] == [3.5]


def test_blank_name_and_empty_without_schema_write_nothing(spark, tmp_path):
    df = spark.createDataFrame([], "pen int")
    assert sinks.publish_table(df, "  ", location=str(tmp_path)) is None
    assert sinks.publish_table(df, "sink_empty_skipped", location=str(tmp_path)) is None
    assert not os.path.exists(tmp_path / "sink_empty_skipped")


def test_empty_result_with_schema_creates_empty_table(spark, tmp_path):
    schema = T.StructType([T.StructField("pen", T.IntegerType()), T.StructField("wt", T.DoubleType())])
    df = spark.createDataFrame([], schema)
    out = sinks.publish_table(df, "sink_empty_schema", location=str(tmp_path), schema=schema)
    assert out.count() == 0 and out.schema == schema


def test_gate_publishes_clean_rows_only_when_nothing_failed(spark, tmp_path):
    loc = str(tmp_path)
    ok = spark.createDataFrame([(1, False), (2, False)], "row_no int, failed boolean")
    name, out = sinks.publish_gate(ok, "failed", "gate_clean", "gate_rejects", location=loc)
    assert name == "gate_clean" and out.count() == 2 and "failed" not in out.columns
    bad = spark.createDataFrame([(1, False), (2, True)], "row_no int, failed boolean")
    name, out = sinks.publish_gate(bad, "failed", "gate_clean2", "gate_rejects2", location=loc)
    assert name == "gate_rejects2" and [r["row_no"] for r in out.collect()] == [2]
    assert not os.path.exists(tmp_path / "gate_clean2")


def test_export_replaces_only_the_named_table(spark, tmp_path):
    root = str(tmp_path / "model")
    tables = {"studies": spark.createDataFrame([("s1",)], "STUDYID string"),
              "results": spark.createDataFrame([(1.0,)], "IC double")}
    sinks.export_model(tables, root)
    before = sorted(os.listdir(os.path.join(root, "studies")))
    tables["results"] = spark.createDataFrame([(1.0,), (2.0,)], "IC double")
    tables["studies"] = spark.createDataFrame([("s1",), ("s2",)], "STUDYID string")
    sinks.export_model(tables, root, only=["results"])
    assert spark.read.parquet(os.path.join(root, "results")).count() == 2
    assert spark.read.parquet(os.path.join(root, "studies")).count() == 1
    assert sorted(os.listdir(os.path.join(root, "studies"))) == before


def test_rows_are_written_once_and_shown_by_outcome(spark, tmp_path):
    rows = spark.createDataFrame([(1, False), (2, True), (3, None)], "row_no int, failed boolean")
    written, failed = sinks.write_by_outcome(rows, "failed", "outcomes", location=str(tmp_path))
    clean = sinks.point_table(spark, "outcome_clean", written, "failed", False, rows.schema)
    rejects = sinks.point_table(spark, "outcome_rejects", written, "failed", True, rows.schema)
    assert failed and [r[0] for r in clean.collect()] == [1] and sorted(r[0] for r in rejects.collect()) == [2, 3]
    assert os.listdir(tmp_path) == [os.path.basename(written)]
    again, failed = sinks.write_by_outcome(rows.where("row_no = 1"), "failed", "outcomes", location=str(tmp_path))
    assert not failed and sinks.point_table(spark, "outcome_rejects", again, "failed", True, rows.schema).count() == 0


def test_the_same_batch_is_appended_once(spark, tmp_path):
    columns = "STUDYID string, DIECPUR string, INSERT_DATE timestamp"
    first = spark.createDataFrame([("a", "1.5", None), ("a", "1.5", None), ("b", "much", None)], columns)
    second = spark.createDataFrame([("c", "2", None)], columns)
    for batch in (first, second, first, first.selectExpr("STUDYID", "DIECPUR", "current_timestamp() INSERT_DATE")):
        table = sinks.typed_append(batch, "append_products", location=str(tmp_path))
    assert sorted(((r["STUDYID"], r["DIECPUR"]) for r in table.collect()), key=str) == [("a", 1.5), ("a", 1.5), ("b", None), ("c", 2.0)]
    assert len(table.columns) == 12
