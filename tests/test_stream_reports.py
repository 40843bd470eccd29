"""Stream reports against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from changelake.queries import stream
from tests import bruteforce as bf
from tests.conftest import data_dir


def _records(folder):
    path = f"{data_dir(folder)}/stream_records.parquet"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cols = ["event_id", "event_source_arn", "shard_id", "sequence_number", "partition_key",
            "arrival_ts", "data"]
    rows = con.sql(f"SELECT {', '.join(cols)} FROM '{path}'").fetchall()
    out = []
    for r in rows:
        d = dict(zip(cols, r))
        d["arrival_ts"] = d["arrival_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(d)
    return out


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_change_payloads(spark, folder):
    want = Counter()
    for r in _records(folder):
        obj, reason = bf.decode(r["data"])
        ok = reason is None
        ddb = obj.get("dynamodb") if ok and isinstance(obj.get("dynamodb"), dict) else {}
        created = ddb.get("ApproximateCreationDateTime") if ok else None
        created_ts = (bf.EPOCH0 + dt.timedelta(milliseconds=int(created))
                      if isinstance(created, int) else None)
        want[(r["event_id"], r["sequence_number"], reason,
              bf.leaf_text(obj.get("eventID")) if ok else None,
              bf.leaf_text(obj.get("eventName")) if ok else None,
              bf.leaf_text(obj.get("tableName")) if ok else None, created_ts)] += 1
    got = Counter(tuple(r) for r in stream.decode_change_payloads(spark, data_dir(folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_change_documents(spark, folder):
    want = Counter()
    for r in _records(folder):
        obj, reason = bf.decode(r["data"])
        if reason:
            continue
        for name, (_, text) in bf.named_leaves(obj).items():
            want[(r["event_id"], r["sequence_number"], name, text)] += 1
    got = Counter(tuple(r) for r in
                  stream.flatten_change_documents(spark, data_dir(folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_customer_state(spark, folder):
    best = {}
    for r in _records(folder):
        obj, reason = bf.decode(r["data"])
        if reason or bf.route_of(r["event_source_arn"]) != "lake-cdc-customers":
            continue
        ddb = obj.get("dynamodb") or {}
        key = bf.tag((ddb.get("Keys") or {}).get("id"), "S")
        img = ddb.get("NewImage")
        version = bf.epoch(bf.tag((img or {}).get("updatedAt"), "N")) if img else None
        rank = (version or bf.RUN_TIME, r["arrival_ts"], len(r["sequence_number"]),
                r["sequence_number"], r["shard_id"], r["event_id"])
        status = bf.tag((img or {}).get("status"), "S")
        row = (key, status if status != "" else None, obj.get("eventName"), version,
               r["arrival_ts"], img is None)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    want = sorted((v[1] for v in best.values()), key=str)
    got = sorted((tuple(r) for r in stream.current_customer_state(spark, data_dir(folder))
                  .collect()), key=str)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_redelivery_counts_repeats_once(spark, folder):
    df = stream.redelivery_report(spark, data_dir(folder))
    assert df.where("deliveries < 2 OR exact_copies >= deliveries").count() == 0


def _routes(folder):
    con = duckdb.connect()
    rows = con.sql(f"SELECT route, target_table, key_attribute, key_location, version_attribute "
                   f"FROM '{data_dir(folder)}/route_map.parquet'").fetchall()
    return {r[0]: r[1:] for r in rows}


def _version(typed):
    n, s = bf.tag(typed, "N"), bf.tag(typed, "S")
    if n is not None:
        return bf.epoch(n)
    if s is not None:
        try:
            v = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        except ValueError:
            return None
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_by_key_all_routes(spark, folder):
    routes = _routes(folder)
    best = {}
    for r in _records(folder):
        obj, reason = bf.decode(r["data"])
        route = bf.route_of(r["event_source_arn"])
        if reason or route not in routes:
            continue
        target, key_attr, key_loc, version_attr = routes[route]
        ddb = obj.get("dynamodb") or {}
        img = ddb.get("NewImage")
        section = (ddb.get("Keys") if key_loc == "keys" else img) or {}
        key = bf.tag(section.get(key_attr), "S")
        version = _version((img or {}).get(version_attr)) if version_attr and img else None
        rank = (version or bf.RUN_TIME, r["arrival_ts"], len(r["sequence_number"]),
                r["sequence_number"], r["shard_id"], r["event_id"])
        row = (target, key, obj.get("eventName"), version, r["arrival_ts"], img is None)
        k = (target, key)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, row)
    want = sorted((v[1] for v in best.values()), key=str)
    got = sorted((tuple(r) for r in stream.latest_by_key_all_routes(spark, data_dir(folder))
                  .collect()), key=str)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_null_columns(spark, folder):
    routes = _routes(folder)
    rejects, seen = Counter(), {}
    for r in _records(folder):
        obj, reason = bf.decode(r["data"])
        route = bf.route_of(r["event_source_arn"])
        if reason is None and route not in routes:
            reason = "unmapped_route"
        if reason:
            rejects[(r["event_id"], reason)] += 1
            continue
        for name, (_, text) in bf.named_leaves(obj).items():
            k = (routes[route][0], name)
            seen[k] = seen.get(k, False) or text is not None
    got = Counter((r["event_id"], r["reason"]) for r in
                  stream.quarantine_bad_records(spark, data_dir(folder)).collect())
    assert got == rejects
    want_null = sorted(k for k, v in seen.items() if not v)
    got_null = sorted(tuple(r) for r in stream.drop_all_null_columns(spark, data_dir(folder))
                      .collect())
    assert got_null == want_null
