"""Compaction keeps every row and touches only partitions with files to merge."""

from __future__ import annotations

import glob
import os

import pytest

from changelake.plans import compact
from changelake.session import work_dir

SCHEMA = "id long, text string, day string"


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*.parquet")}


def _table(spark):
    """Small made-up rows: day a in four files, b in one, NULL in two."""
    path = work_dir(spark, "compact-test")
    batches = [[(1, "x", "a"), (1, "x", "a"), (2, None, "a")], [(3, "", "a")], [(None, "é", "a")],
               [(4, "y" * 5000, "a"), (5, "z", None)], [(6, "z", None)], [(7, None, "b")]]
    for rows in batches:
        (spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").partitionBy("day").parquet(path))
    return path, sorted((r for b in batches for r in b), key=str)


def _rows(spark, path):
    return sorted(map(tuple, spark.read.schema(SCHEMA).parquet(path).collect()), key=str)


def test_small_files_become_one_and_no_row_changes(spark):
    path, rows = _table(spark)
    schema = spark.createDataFrame([], SCHEMA).schema
    before = _files(path)
    assert len(before) == 7
    assert compact.compact_partitions(spark, path, schema, ["day"]) == 2
    after = _files(path)
    assert len(after) == 3 and _rows(spark, path) == rows
    assert [f for f in before if f in after and before[f] == after[f]] == [f for f in before if "day=b" in f]
    assert compact.compact_partitions(spark, path, schema, ["day"]) == 0
    assert _files(path) == after


def test_files_are_packed_up_to_the_wanted_size(spark):
    sizes = {"a": [40, 40, 40, 40, 40], "big": [300, 300], "one": [5], "pair": [90, 5], "late": [200, 10]}
    files = spark.createDataFrame([(d, f"{d}/{i}", s) for d, all_sizes in sizes.items() for i, s in enumerate(all_sizes)],
                                  "folder string, file_path string, file_size long")
    packs = {(r.folder, r.file_path[-1]): r.pack for r in compact.packed_files(files, 100).collect()}
    assert packs == {("a", "0"): 0, ("a", "1"): 0, ("a", "2"): 0, ("a", "3"): 1, ("a", "4"): 1,
                     ("pair", "0"): 0, ("pair", "1"): 0}


def test_nothing_is_replaced_when_rows_differ(spark, monkeypatch):
    path, rows = _table(spark)
    before = _files(path)
    seen = []

    def digests(table, partition_by):
        seen.append(table)
        return original(table if len(seen) == 1 else table.limit(2), partition_by)

    original = compact.row_digests
    monkeypatch.setattr(compact, "row_digests", digests)
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        compact.compact_partitions(spark, path, spark.createDataFrame([], SCHEMA).schema, ["day"])
    assert _files(path) == before and _rows(spark, path) == rows
