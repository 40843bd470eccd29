"""Plan shape: no Python in the hot path, partial aggregation before the
shuffle for latest-row-per-key, pruned scans."""

from __future__ import annotations

import pytest

from changelake.queries import customers, stream
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_state_aggregates_before_shuffle(spark):
    plan = _plan(stream.current_customer_state(spark, data_dir("sf0.01")))
    assert "partial_max" in plan
    assert "unbase64" in plan and plan.count("unbase64") == 1


def test_latest_log_state_limits_before_shuffle(spark):
    plan = _plan(customers.latest_customer_log_state(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(customers.flag_tombstones(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timestamp_extracted" not in scan.split("ReadSchema")[-1]
