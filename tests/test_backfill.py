"""Backfill rules on small hand-built scans (made-up items for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changelake.functions.timestamps import strict_or_fail
from changelake.plans import backfill as bf
from changelake.sinks.lake import read_back

RUN = "2025-01-01 00:00:00"


def _items(spark, items):
    rows = [("customers", json.dumps(i)) for i in items]
    return spark.createDataFrame(rows, "table_name string, item string")


def test_backfill_rows(spark):
    items = _items(spark, [
        {"id": {"S": "a"}, "status": {"S": ""}, "updatedAt": {"N": "1704067200000"},
         "createdAt": {"N": "1704067200"}, "tags": {"L": []}},
        {"id": {"S": "b"}, "updatedAt": {"S": "2024-05-01T10:00:00Z"}, "step": {"N": "2.9"}},
    ])
    types = {"dynamodb_new_image_updated_at_n": "timestamp",
             "dynamodb_new_image_created_at_n": "timestamp",
             "dynamodb_new_image_step_n": "int", "date": "date"}
    path = os.path.join(tempfile.mkdtemp(prefix="backfill-test-"), "t")
    rows = bf.backfill_table(items, types, "id", path, "append", RUN)
    got = {r["dynamodb_keys_id_s"]: r for r in read_back(spark, path, rows.schema).collect()}
    a, b = got["a"], got["b"]
    assert a["event_source"] == "aws:backfill"
    assert a["date"] == dt.date(2024, 1, 1)
    assert b["date"] == dt.date(2025, 1, 1)
    assert a["dynamodb_new_image_created_at_n"] == dt.datetime(2024, 1, 1)
    assert a["dynamodb_new_image_status_s"] is None
    assert b["dynamodb_new_image_step_n"] == 2
    assert a["dynamodb_new_image_step_n"] == 0
    assert "dynamodb_new_image_tags_l" not in rows.columns


def test_backfill_refuses_unknown_mode(spark):
    with pytest.raises(ValueError):
        bf.backfill_table(_items(spark, [{"id": {"S": "a"}}]), {}, "id", "/nonexistent",
                          "truncate", RUN)


def test_strict_parser_fails_the_job(spark):
    df = spark.createDataFrame([("2024-07-30 18:27:00",), ("not a time",)], "v string")
    with pytest.raises(PySparkException):
        df.select(strict_or_fail(F.col("v"))).collect()


def test_backfill_since_a_start_day(spark):
    """Made-up items of two tables; only those updated after the start land."""
    routes = spark.createDataFrame([("customers", "raw_customers", "id"), ("fx", "raw_fx", "pair"), ("none", "raw_none", "id")],
                                   "source_table string, target_table string, key_attribute string")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    items = [("customers", {"id": {"S": ""}, "updatedAt": {"N": "1704067201"}, "step": {"N": "2.9"}}),
             ("customers", {"id": {"S": "at start"}, "updatedAt": {"N": "1704067200"}}),
             ("customers", {"id": {"S": "no time"}, "updatedAt": {"S": "soon"}}), ("customers", {"id": {"S": "none"}}),
             ("fx", {"pair": {"S": "A/B"}, "updatedAt": {"S": "2024-05-01T10:00:00Z"}}),
             ("fx", {"pair": {"S": "A/B"}, "updatedAt": {"S": "2024-05-01T10:00:00Z"}}), ("unknown", {"id": {"S": "x"}})]
    table = spark.createDataFrame([(t, json.dumps(i)) for t, i in items] + [("customers", "no item")],
                                  "table_name string, item string")
    root = tempfile.mkdtemp(prefix="backfill-test-")
    types = {"raw_customers": {"dynamodb_new_image_step_n": "int"}}
    for run in (1, 2):
        schemas = bf.backfill_tables_since(table, routes, types, root, start, RUN)
        assert set(schemas) == {"raw_customers", "raw_fx"}
        customers = read_back(spark, f"{root}/raw_customers", schemas["raw_customers"]).collect()
        assert [(r.dynamodb_keys_id_s, r.dynamodb_new_image_step_n, r.date, r.event_source) for r in customers] == [
            ("", 2, dt.date(2024, 1, 1), "aws:backfill")] * run
        assert read_back(spark, f"{root}/raw_fx", schemas["raw_fx"]).count() == 2 * run
    audit = spark.read.parquet(f"{root}/{bf.AUDIT}").drop("run_at").distinct()
    assert sorted(map(tuple, audit.collect())) == [("raw_customers", 5, 1), ("raw_fx", 2, 2), ("raw_none", 0, 0)]
