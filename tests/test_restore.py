"""Restored rows beside current ones, on small made-up versions."""

from __future__ import annotations

import tempfile

from changelake.plans.restore import restore_rows, restored_rows, versions_without_rows
from changelake.sinks.lake import write_table


def test_rows_come_back_once_however_often_it_runs(spark):
    root = tempfile.mkdtemp(prefix="restore-test-")
    current = spark.createDataFrame([("now", 5, "2024-01-01")], "event_id string, n int, date string")
    write_table(current, f"{root}/raw_a", partition_by=["date"])
    a, b, lost = "raw/raw_a/date=2024-01-01/f.parquet", "raw/raw_b/20240102/g", "raw/raw_a/date=2024-01-03/h"
    plan = spark.createDataFrame([("s3", k, "v", f"{k}_restored_v") for k in (a, a, b, lost)],
                                 "bucket string, object_key string, version_id string, restored_key string")
    rows = [("s3", a, "v", 0, '{"event_id":"old","n":"7","extra":"x"}'), ("s3", a, "v", 1, '{"event_id":"old","n":"seven"}'),
            ("s3", a, "w", 0, '{"event_id":"other version"}'), ("s3", b, "v", 0, '{"event_id":"b"}'),
            ("S3", a, "v", 2, '{"event_id":"other bucket"}')]
    contents = spark.createDataFrame(
        rows, "bucket string, object_key string, version_id string, row_number long, record string")
    for part in (contents.where("row_number = 0"), contents, contents):
        tables = restore_rows(plan, part, root)
    back = restored_rows(spark, root, tables)
    assert sorted((r.lake_table, r.row_number, r.record) for r in back.collect()) == [
        ("raw_a", 0, rows[0][4]), ("raw_a", 1, rows[1][4]), ("raw_b", 0, rows[3][4])]
    table = spark.read.option("mergeSchema", "true").parquet(f"{root}/raw_a")
    assert sorted(((r.event_id, r.n, r.extra, str(r.date)) for r in table.collect()), key=str) == [
        ("now", 5, None, "2024-01-01"), ("old", 7, "x", "2024-01-01"), ("old", None, None, "2024-01-01")]
    assert [r.object_key for r in versions_without_rows(plan, contents).collect()] == [lost]
