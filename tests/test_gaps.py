"""Gaps between lake and source are closed once, on small made-up changes."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from changelake.plans import gaps
from changelake.session import work_dir
from changelake.sources.stream import attach_routes

RUN = "2025-01-01 00:00:00"
SCANNED = dt.datetime(2024, 12, 1)
ROUTES = [("r1", "t1", "s1", "id", "keys", "updatedAt", 0.9, True),
          ("r2", "t2", "s2", "id", "new_image", None, None, True)]


def _item(key, version=None, **more):
    return {"id": {"S": key}, **({"updatedAt": {"N": str(version)}} if version else {}), **more}


def _changes(spark, routes, rows):
    """Decoded records: (route, key, new image or None, day of arrival)."""
    table = [(route, json.dumps({"dynamodb": {"Keys": {"id": {"S": key}}, "NewImage": image}}),
              dt.datetime(2024, 1, 1) + dt.timedelta(days=day), "1", "shard", key) for route, key, image, day in rows]
    df = spark.createDataFrame(table, "route string, record string, arrival_ts timestamp, sequence_number string, "
                                      "shard_id string, event_id string")
    return attach_routes(df.withColumn("payload", F.parse_json("record")).drop("record"), routes)


def test_gaps_are_closed_once(spark):
    routes = spark.createDataFrame(ROUTES, "route string, target_table string, source_table string, key_attribute string, "
                                           "key_location string, version_attribute string, threshold double, recon_enabled boolean")
    root = work_dir(spark, "gaps-test")
    late = 1767225600  # later than the run
    gaps.land_with_state(_changes(spark, routes, [
        ("r1", "same", _item("same", 1), 0), ("r1", "gone", _item("gone", late), 0), ("r1", "gone", _item("gone"), 1),
        ("r1", "new since", _item("new since", 1), 350), ("r1", "deleted", None, 0),
        ("r2", "no key", _item("no key"), 0)]), {}, root)
    items = spark.createDataFrame([("s1", SCANNED, json.dumps(i)) for i in (
        _item("same", 1), _item("deleted", 1), _item(" É", 1704067200, name={"S": "old"}),
        _item(" É", 1704153600, name={"S": "new"}), _item("", 5), _item("", 5), _item("two"), _item("two", 9))],
        "table_name string, scanned_at timestamp, item string")

    def close():
        found = gaps.close_gaps(items, routes, {}, root, RUN).collect()
        return {(r.target_table, r.item_key): (r.issue, r.action, r.version) for r in found}

    reported = {("t1", "deleted"): ("deleted_in_lake", "report", None),
                ("t1", "new since"): ("missing_in_source", "report", None),
                ("t2", "no key"): ("missing_in_source", "report", None)}
    assert close() == reported | {
        ("t1", "gone"): ("missing_in_source", "delete", None), ("t1", "two"): ("missing_in_lake", "insert", None),
        ("t1", " É"): ("missing_in_lake", "insert", dt.datetime(2024, 1, 2)),
        ("t1", ""): ("missing_in_lake", "insert", dt.datetime(1970, 1, 1, 0, 0, 5))}
    landed = spark.read.option("mergeSchema", True).parquet(f"{root}/t1")
    assert landed.count() == 5 + 4
    added = landed.where("event_source = 'aws:backfill'").select("dynamodb_keys_id_s", "dynamodb_new_image_name_s", "event_name")
    assert sorted(map(tuple, added.collect()), key=str) == sorted([
        (" É", "new", "INSERT"), (None, None, "INSERT"), ("two", None, "INSERT"), ("gone", None, "REMOVE")], key=str)
    assert close() == reported
    assert spark.read.schema("date string").parquet(f"{root}/t1").count() == 9
