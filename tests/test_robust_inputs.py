"""Inputs that the sample tables do not hold: deep nesting, part files, odd text."""

import datetime as dt
import json
import shutil

from pyspark.sql import functions as F

from changelake.functions.documents import leaves
from changelake.sinks.fallback import read_fallback, write_with_fallback


def test_deep_documents_keep_every_leaf(spark):
    deep = value = {}
    for level in range(60):
        value["next"] = {"n": level}
        value = value["next"]
    df = spark.createDataFrame([(json.dumps(deep),), ('{"a":[{"b":1},[2]]}',)], "t string")
    got = [r.p for r in df.select(F.parse_json("t").alias("doc")).select(leaves("doc")["path"].alias("p")).collect()]
    assert sorted(got[0]) == sorted("next_" * (n + 1) + "n" for n in range(60))
    assert got[1] == ["a_0_b", "a_1_0"]


def test_csv_fallback_keeps_texts(spark, tmp_path):
    texts = ["a\nb\r\n", "  x ", 'say "hi", ok', "", None, "%N", "%0A%25", "\\", "é,\t"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    blocked = tmp_path / "blocked"
    blocked.write_text("not a folder")
    kind, where = write_with_fallback(df, str(blocked), str(tmp_path), "t", dt.datetime(2024, 5, 6, 7, 8, 9))
    assert (kind, where) == ("csv", f"{tmp_path}/t_fallback/20240506/070809")
    assert sorted(map(tuple, read_fallback(spark, where, df.schema).collect())) == list(enumerate(texts))
