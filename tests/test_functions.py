"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import base64
import datetime as dt

from pyspark.sql import functions as F

from changelake.functions.codec import decode_columns
from changelake.functions.coerce import boolean_from_text, double_from_text, integer_from_text
from changelake.functions.names import is_deep_list_name, lake_name, normalize_name_col
from changelake.functions.timestamps import (bounded_epoch_to_date, console_to_ts,
                                             epoch_text_to_ts, lenient_to_ts, strict_to_ts)
from changelake.operators.reconcile import check_count_tolerance
from changelake.operators.versions import restored_key
from changelake.plans.landing import OUT_OF_RANGE, canonical_text


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_names(spark):
    cases = {"awsRegion": "aws_region", "ARN": "a_rn", "sizeMB": "size_mb", "loan__Rate": "loan__rate",
             "a___b": "a__b", "tax-ID_N": "tax_id_n", "Éclair_ÄB": "Éclair_Ä_b",
             "dynamodb_Keys_payeeId_S": "dynamodb_keys_payee_id_s", "plain": "plain", "": ""}
    assert _one(spark, list(cases), normalize_name_col) == list(cases.values())
    assert lake_name(spark, "payeeId") == "payee_id"


def test_deep_list_names(spark):
    assert _one(spark, ["a_l_99_s", "a_l_100_s", "a_ss_100"], is_deep_list_name) == [
        False, True, False]


def test_lenient_timestamps(spark):
    want = dt.datetime(2023, 11, 25, 6, 4, 9)
    texts = ["2023-11-25T06:04:09Z", "11/25/2023 6:04:09 AM", "2023-11-25 06:04:09",
             "25-11-2023 06:04:09", "November 25, 2023 06:04:09", "25th November 2023 06:04:09",
             "2023/11/25 06:04:09", "1700892249", "1700892249000", "2023-11-25T08:04:09+02:00"]
    assert _one(spark, texts, lenient_to_ts) == [want] * len(texts)
    assert _one(spark, ["soon", None, "", "2023-02-29 10:00:00"], lenient_to_ts) == [None] * 4
    # month first when the first number is at most 12, day first otherwise
    assert _one(spark, ["05-04-2023 00:00:01"], lenient_to_ts) == [dt.datetime(2023, 5, 4, 0, 0, 1)]


def test_strict_day_first(spark):
    assert _one(spark, ["03-07-2024 18:27:00", "1720000000", "1720000000000"], strict_to_ts) == [
        dt.datetime(2024, 7, 3, 18, 27), dt.datetime(2024, 7, 3, 9, 46, 40),
        dt.datetime(2024, 7, 3, 9, 46, 40)]


def test_epoch_millis_or_seconds(spark):
    want = dt.datetime(2023, 11, 25, 6, 4, 9)
    assert _one(spark, ["1700892249", "1700892249000", "1700892249.5", "1e400", "x"], epoch_text_to_ts) == [
        want, want, want.replace(microsecond=500000), None, None]


def test_console_timestamps(spark):
    cases = {"March 9, 2024, 00:30:00 (UTC+01:00)": dt.datetime(2024, 3, 8, 23, 30),
             "February 28, 2024, 23:15:05 (UTC-01:30)": dt.datetime(2024, 2, 29, 0, 45, 5),
             "": None, "2024-03-09 00:30:00": None}
    assert _one(spark, list(cases), console_to_ts) == list(cases.values())


def test_bounded_epoch_day(spark):
    assert _one(spark, ["1704808598", "1704808598441", "-5", "x"], bounded_epoch_to_date) == [
        dt.date(2024, 1, 9), None, None, None]


def test_number_coercion(spark):
    """Numbers beyond exact decimals are out of range for integers, not missing."""
    texts = ["7.9", "-7.9", "n/a", None, "2147483648", "007", "1e30", "-1E+45"]
    assert _one(spark, texts, lambda c: integer_from_text(c, "int")) == [7, -7, 0, 0, None, 7, None, None]
    assert _one(spark, texts, double_from_text) == [7.9, -7.9, 0.0, 0.0, 2147483648.0, 7.0, 1e30, -1e45]
    for kind, want in (("int", ["7", "0", None]), ("double", ["7.9", "0", "1.0E30"])):
        got = _one(spark, ["7.9", "n/a", "1e30"], lambda c: canonical_text(c, F.lit(kind)))
        assert [None if g == OUT_OF_RANGE else g for g in got] == want


def test_boolean_coercion(spark):
    assert _one(spark, ["true", "False", None, "yes"], boolean_from_text) == [
        True, False, None, None]


def test_restored_keys(spark):
    df = spark.createDataFrame([("x.snappy.parquet",), ("a.b.txt",), ("plain",)], "k string")
    out = [r[0] for r in df.select(restored_key(F.col("k"), F.lit("7"))).collect()]
    assert out == ["x_restored_7.snappy.parquet", "a.b_restored_7.txt", "plain_restored_7"]


def test_count_tolerance(spark):
    """The ratio must be above the threshold; equal counts always are."""
    df = spark.createDataFrame([(400, 399), (400, 301), (400, 299), (400, 400), (400, 900)], "s long, l long")
    out = [r[0] for r in df.select(check_count_tolerance(F.col("s"), F.col("l"), F.lit(0.75))).collect()]
    assert out == [True, True, False, True, True]


def test_decode_reasons(spark):
    def b64(b: bytes) -> str:
        return base64.b64encode(b).decode()
    rows = [b64(b'{"a": 1}'), "", "abc%%!", b64(b'\xc3\x28'), b64(b'[1, 2]'),
            b64(b'{"a": '), b64(b'{"a":1}')[:4] + "\r\n" + b64(b'{"a":1}')[4:]]
    df = spark.createDataFrame([(r,) for r in rows], "data string")
    out = [r[0] for r in df.select(decode_columns("data")["reason"]).collect()]
    assert out == [None, "bad_base64", "bad_base64", "bad_utf8", "bad_json", "bad_json", None]
