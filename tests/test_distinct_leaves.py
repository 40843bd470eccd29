"""Reports on the leaves that occur in a stream; all records are made up for the test."""

import pytest
from pyspark.sql import functions as F

from changelake.functions.documents import distinct_leaves
from changelake.queries import stream
from tests.records import change, route_table, stream_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("leaves"))
    rows = [change(f"e{n}", "a", "k", {"fooBar": {"S": "x"}, "gone": {"NULL": None}}) for n in range(40)]
    rows += [change("f1", "a", "k", {"foo_bar": {"S": "y"}}), change("f2", "b", "k", {"gone": {"S": "here"}})]
    stream_table(spark, rows).coalesce(1).write.parquet(f"{path}/stream_records.parquet")
    route_table(spark, "a", "b").write.parquet(f"{path}/route_map.parquet")
    specs = [("raw_a", "dynamodb_new_image_foo_bar_s", "int")]
    spark.createDataFrame(specs, "target_table string, column_name string, data_type string").write.parquet(
        f"{path}/column_specs.parquet")
    return path


def in_one_survey(report, capsys) -> bool:
    """Whether the records' leaves are surveyed in the workers, not unfolded into rows."""
    report.explain()
    plan = capsys.readouterr().out
    return "MapInArrow" in plan and "explode(leaves" not in plan and "array_sort(leaves" not in plan


def test_workers_hand_on_each_leaf_once(spark):
    docs = spark.range(500).coalesce(1).select(
        F.lit("k").alias("kind"), F.lit('{"aB": 1, "a_b": null, "l": [true]}').alias("document"))
    found = distinct_leaves(docs)
    assert sorted(map(tuple, found.collect())) == [
        ("k", "a_b", "aB", True, True), ("k", "a_b", "a_b", False, False), ("k", "l_0", "l_0", True, True)]
    assert [tuple(r) for r in distinct_leaves(docs.limit(1).withColumn("document", F.lit(" {} "))).collect()] == [
        ("k", None, None, False, False)]


def test_column_names_come_from_one_survey(spark, folder, capsys):
    report = stream.normalize_column_names(spark, folder)
    assert in_one_survey(report, capsys)
    names = dict(map(tuple, report.collect()))
    assert names["dynamodb_NewImage_fooBar_S"] == names["dynamodb_NewImage_foo_bar_S"] == "dynamodb_new_image_foo_bar_s"
    assert len(names) == 8


def test_duplicate_columns_come_from_one_survey(spark, folder, capsys):
    report = stream.drop_duplicate_columns(spark, folder)
    assert in_one_survey(report, capsys)
    assert [tuple(r) for r in report.collect()] == [
        ("raw_a", "dynamodb_new_image_foo_bar_s", "dynamodb_NewImage_fooBar_S", ["dynamodb_NewImage_foo_bar_S"])]


def test_null_columns_come_from_one_survey(spark, folder, capsys):
    report = stream.drop_all_null_columns(spark, folder)
    assert in_one_survey(report, capsys)
    assert [tuple(r) for r in report.collect()] == [("raw_a", "dynamodb_new_image_gone_null")]
