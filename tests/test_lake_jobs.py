"""Writes of the lake on small hand-built inputs: schema evolution,
partition-only overwrite, typed landing and inference rules."""

from __future__ import annotations

import base64
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from changelake.operators.infer import infer_types_from_values
from changelake.plans import landing
from changelake.sinks.lake import read_back, write_table
from changelake.sources.stream import decoded


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="lake-test-")


def test_inference_rules(spark):
    cases = {"a": ["1", "2"], "b": ["1", "3000000000"], "c": ["1", "1.5"],
             "d": ["true", "FALSE"], "e": ["1", "true"], "f": ["", None, "None"],
             "g": ["2024-01-01", "2024-02-03"], "h": ["2024-01-01 10:00:00"],
             "x_date_y": ["1", "2"], "k": ["0423"]}
    rows = [("t", k, v) for k, vs in cases.items() for v in vs]
    long = spark.createDataFrame(rows, "t string, name string, value string")
    got = {r["name"]: r["inferred_type"] for r in
           infer_types_from_values(long, ["t"]).collect()}
    assert got == {"a": "int", "b": "bigint", "c": "double", "d": "boolean", "e": "string",
                   "f": "string", "g": "date", "h": "timestamp", "x_date_y": "string",
                   "k": "string"}


def test_overwrite_replaces_only_its_partitions(spark):
    path = os.path.join(_fresh(), "t")
    first = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, date string")
    write_table(first, path, mode="append", partition_by=["date"])
    second = spark.createDataFrame([(3, "2024-01-02"), (4, "2024-01-02")], "v int, date string")
    write_table(second, path, mode="overwrite", partition_by=["date"])
    got = sorted(tuple(r) for r in read_back(spark, path)
                 .select("v", F.col("date").cast("string")).collect())
    assert got == [(1, "2024-01-01"), (3, "2024-01-02"), (4, "2024-01-02")]
    with pytest.raises(ValueError):
        write_table(second, path, mode="overwrite")


def test_new_columns_read_as_null_in_older_rows(spark):
    path = os.path.join(_fresh(), "t")
    write_table(spark.createDataFrame([(1, "d1")], "a int, date string"), path,
                partition_by=["date"])
    write_table(spark.createDataFrame([(2, "x", "d2")], "a int, b string, date string"), path,
                partition_by=["date"])
    got = sorted(tuple(r) for r in read_back(spark, path, merge_schema=True)
                 .select("a", "b").collect())
    assert got == [(1, None), (2, "x")]


# Made-up change records for the test; not real customer data.
def _record(eid, route, image, old=None):
    body = {"eventID": eid, "eventName": "MODIFY",
            "dynamodb": {"ApproximateCreationDateTime": 1704067200000,
                         "Keys": {"id": {"S": "k1"}}, "NewImage": image}}
    if old is not None:
        body["dynamodb"]["OldImage"] = old
    data = base64.b64encode(json.dumps(body).encode()).decode()
    return (eid, f"arn:x:table/{route}/stream/1", "s1", eid.zfill(5), "p",
            "2024-01-01 10:00:00", data)


STREAM_SCHEMA = ("event_id string, event_source_arn string, shard_id string, "
                 "sequence_number string, partition_key string, arrival_ts string, data string")


def _stream_rows(spark):
    rows = [_record("1", "r1", {"id": {"S": "k1"}, "n": {"N": "12.7"}, "s": {"S": ""}},
                    old={"id": {"S": "k0"}}),
            _record("2", "r1", {"id": {"S": "k2"}, "extra": {"L": [{"S": "a"}]}, "e": {}}),
            ("3", "arn:x:table/r1/stream/1", "s1", "00003", "p", "2024-01-01 11:00:00", "%%"),
            _record("4", "nowhere", {"id": {"S": "k4"}})]
    return spark.createDataFrame(rows, STREAM_SCHEMA).withColumn(
        "arrival_ts", F.col("arrival_ts").cast("timestamp"))


def test_landing_types_and_columns(spark):
    recs = decoded(_stream_rows(spark)).where(F.col("route") == "r1")
    flat = landing.flatten_records(recs)
    cols = landing.column_names(flat)
    assert "dynamodb_old_image_id_s" not in cols
    assert "dynamodb_new_image_extra_l_0_s" in cols
    rows = landing.land(flat, cols, {"dynamodb_new_image_n_n": "int"}, F.col("arrival_ts"))
    got = {r["event_id"]: r for r in rows.collect()}
    assert got["1"]["dynamodb_new_image_n_n"] == 12
    assert got["2"]["dynamodb_new_image_n_n"] == 0
    assert got["1"]["dynamodb_new_image_s_s"] is None
    assert got["1"]["date"] == "2024-01-01"


def test_records_from_batches(spark):
    # Made-up delivery batch for the test.
    batch = {"Records": [{"eventID": "a", "eventSourceARN": "arn:x:table/r1/stream/1",
                          "kinesis": {"data": "e30=", "sequenceNumber": "1"}},
                         {"eventID": "b", "eventSourceARN": "arn:x:table/missing_table/stream/1",
                          "kinesis": {"data": "e30=", "sequenceNumber": "2"}}]}
    path = os.path.join(_fresh(), "batch.json")
    with open(path, "w") as f:
        f.write(json.dumps(batch))
    from changelake.sources.stream import read_change_records
    got = [(r["event_id"], r["data"]) for r in read_change_records(spark, path).collect()]
    assert got == [("a", "e30="), ("b", "e30=")]


def test_normalize_blanks_modes(spark):
    df = spark.createDataFrame([("", None, 1)], "a string, b string, n int")
    assert tuple(landing.normalize_blanks(df).first()) == (None, None, 1)
    assert tuple(landing.normalize_blanks(df, "to_empty").first()) == ("", "", 1)


def test_version_inventory_union(spark):
    from changelake.operators.versions import build_version_inventory
    v = spark.createDataFrame([("k", "1", 10)], "object_key string, version_id string, size long")
    m = spark.createDataFrame([("k", "2")], "object_key string, version_id string")
    rows = sorted(tuple(r) for r in build_version_inventory(v, m)
                  .select("version_id", "size", "is_delete_marker").collect())
    assert rows == [("1", 10, False), ("2", None, True)]
