"""The timelines on a hand-worked change log (start 2024-01-01, run day
2024-01-05 12:00); A = AWAITING_APPROVAL, B = APPROVED, R = REJECTED."""

from __future__ import annotations

import datetime as dt

import pytest

from changelake.operators import timeline as tl

A, B, R = "AWAITING_APPROVAL", "APPROVED", "REJECTED"
AS_OF = "2024-01-05 12:00:00"


def _t(day, hour=10):
    return dt.datetime(2024, 1, day, hour)


def _row(n, entity, status, day, hour=10, deletion=False, created=1):
    ts = _t(day, hour)
    return (f"e{n}", entity, None if deletion else entity, None if deletion else status, None,
            "DEFAULT", _t(created, 0), None if deletion else ts, ts, ts.date(),
            "REMOVE" if deletion else "MODIFY")


@pytest.fixture(scope="module")
def changes(spark):
    rows = [
        _row(1, "u1", A, 1), _row(2, "u1", B, 3, 9),
        _row(3, "u2", A, 2, 8, created=2), _row(4, "u2", R, 2, 17, created=2),
        _row(5, "u3", A, 1), _row(6, "u3", B, 2), _row(7, "u3", A, 3),
        _row(8, "u4", A, 1), _row(9, "u4", None, 2, deletion=True),
        _row(10, "u5", A, 5, 9, created=5),
        _row(11, "u6", A, 1), _row(12, "u6", None, 2, deletion=True), _row(13, "u6", B, 4),
        # an exact replay changes nothing
        _row(1, "u1", A, 1),
    ]
    schema = ("event_id string, entity_id string, new_id string, status string, "
              "old_status string, type string, created_at timestamp, updated_at timestamp, "
              "timestamp_extracted timestamp, date date, event_name string")
    return spark.createDataFrame(rows, schema)


def _by_entity(df, col="status"):
    out = {}
    for r in df.orderBy("entity_id", "status_date").collect():
        out.setdefault(r["entity_id"], []).append(r[col])
    return out


def test_bounded(changes):
    out = tl.status_timeline_bounded(changes.where("entity_id != 'u5'"), "2024-01-01", AS_OF)
    assert _by_entity(out) == {"u1": [A, A, B], "u2": [R], "u3": [A, B], "u4": [A],
                               "u6": [A, A, A, B]}


def test_calendar(changes):
    out = tl.status_timeline_calendar(changes, "2024-01-01", "2024-01-05 00:00:00")
    got = _by_entity(out)
    assert got == {"u1": [A, A, B, B, B], "u2": [None, R, R, R, R], "u3": [A, B, B, B, B],
                   "u6": [A, A, A, B, B]}
    assert out.count() == 20


def test_counts_and_deletions(changes):
    on_day = tl.statuses_on(changes, "2024-01-05 00:00:00")
    counts = {r["status"]: r["entities"] for r in tl.status_counts(on_day).collect()}
    assert counts == {B: 3, R: 1, "ALL": 4}
    deleted = [r["entity_id"] for r in tl.deleted_entities(changes, AS_OF).collect()]
    assert deleted == ["u4"]


def test_join_and_window_formulation_agrees(spark):
    """The spine + left join + forward fill formulation of the bounded
    timeline gives the same rows as the per-entity array formulation."""
    from pyspark.sql import functions as F

    from changelake.queries.customers import TIMELINE_START
    from tests.conftest import data_dir
    log = spark.read.parquet(f"{data_dir('sf0.01')}/customer_log.parquet")
    changes = tl.changes_from_log(log)
    run = "2025-01-01 00:00:00"
    transitions = tl.dated_transitions(tl.filter_timeline_source(changes, TIMELINE_START, run))
    bounds = transitions.groupBy("entity_id").agg(F.min("day").alias("first_day"),
                                                  F.max("day").alias("last_day"))
    # a winner whose raw status is NULL still marks its day: label it first
    labelled = tl.attach_transitions(tl.entity_day_spine(bounds), transitions.withColumn(
        "status", tl.status_label("status")))
    filled = tl.forward_fill_status(labelled)
    via_join = filled.select("entity_id", F.col("day").alias("status_date"), "status")
    via_arrays = tl.status_timeline_bounded(changes, TIMELINE_START, run)
    assert via_join.exceptAll(via_arrays).count() == 0
    assert via_arrays.exceptAll(via_join).count() == 0
