"""Golden cases for log routing, alerts, event time, the day store and search (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsewire.plans import log_queries as logq
from tests.conftest import T0, write_tables


def log(log_id, level, sec, node=1, details=None, message="SENT EMOJI TO SERVER [🔥]"):
    return (log_id, node, level, "LOG", message, "CLIENT", details, None if sec is None else float(T0 + sec))


@pytest.fixture(scope="module")
def g5(spark, tmp_path_factory):
    rows = [
        log("a", "INFO", -0.5),
        log("b", "ERROR", 0, details=("e1", "Service Unavailable")),
        log("c", "INFO", 1.25),
        log("d", "INFO", 1.25),
        log("e", "WARN", 2),
        log("f", "info", 3),
        log("g", None, 4),
        log("h", "INFO", 1e13),  # milliseconds by mistake: no event time
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("g5")), log_msgs=rows)


def test_route(spark, g5):
    got = {r.log_id: r.topic for r in logq.log_route(spark, g5).collect()}
    assert got == {"a": "info_log", "b": "error_log", "c": "info_log", "d": "info_log", "h": "info_log"}


def test_alerts_and_event_time(spark, g5):
    (alert,) = logq.error_alerts(spark, g5).collect()
    assert (alert.log_id, alert.error_code, alert.error_message) == ("b", "e1", "Service Unavailable")
    days = {r.log_id: r.log_date for r in logq.log_event_time(spark, g5).collect()}
    assert days["a"] == dt.date(2023, 12, 31) and days["b"] == dt.date(2024, 1, 1) and days["h"] is None


def test_latest_and_search(spark, g5):
    assert [r.log_id for r in logq.latest_logs(spark, g5).orderBy("rank").collect()] == ["c", "d", "b"]
    assert [r.log_id for r in logq.log_search(spark, g5).orderBy("rank").collect()] == ["c", "d", "b"]


def test_store_keeps_null_days_and_prunes(spark, g5):
    stored = logq.log_daily_store(spark, g5)
    assert stored.count() == 5 and stored.where(F.col("log_date").isNull()).count() == 1
    scan = logq.log_store_scan(spark, g5, start_date="2024-01-01", end_date="2024-01-01")
    assert sorted(r.log_id for r in scan.collect()) == ["b", "c", "d"]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
