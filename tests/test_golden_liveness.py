"""Golden cases for heartbeats: failures, liveness, outages and uptime (made-up rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsewire.operators import liveness as V
from pulsewire.plans import liveness_queries as live
from tests.conftest import ts, write_tables


def beats(node, seconds, origin="client", start="2024-01-01 00:00:00.000001"):
    return [(node, origin, "HEARTBEAT", "UP", start, ts(s)) for s in seconds]


@pytest.fixture(scope="module")
def g4(spark, tmp_path_factory):
    rows = (
        beats(1, range(0, 31, 3))
        + beats(2, [0, 9, 19, 21])  # exactly 9 s passes, 10 s fails, then the node rejoins
        + beats(3, [0, 3])  # one alert for the outage
        + beats(3, [3])  # an exact copy changes nothing
        + beats(None, [30])  # null node id is a group of its own
    )
    registry = [(n, "CLIENT", f"h{n}", "a", ts(-100), None) for n in (1, 2, 3, 4)]
    return write_tables(spark, str(tmp_path_factory.mktemp("g4")), heartbeat_msgs=rows, node_registry=registry)


def test_failures_as_of_latest(spark, g4):
    got = sorted((r.node_id, r.last_seen, r.failed_at) for r in live.node_failures(spark, g4).collect())
    assert got == [(2, ts(9), ts(18)), (3, ts(3), ts(12))]


def test_outages_and_live_nodes(spark, g4):
    outages = {(r.node_id, r.last_seen): (r.rejoined_at, r.silent_us) for r in live.node_outages(spark, g4).collect()}
    assert outages == {(2, ts(9)): (ts(19), 10_000_000), (3, ts(3)): (None, None)}
    alive = {r.node_id: r.silent_us for r in live.live_nodes(spark, g4).collect()}
    assert alive == {1: 0, 2: 9_000_000, None: 0}  # node 4 never beat, node 3 is silent for 27 s


def test_custom_cut_off(spark, g4):
    hb = spark.read.parquet(f"{g4}/heartbeat_msgs.parquet")
    as_of = F.lit(ts(20)).cast("timestamp")
    got = sorted((r.node_id, r.last_seen) for r in V.node_failures(hb, "9 seconds", as_of).collect())
    assert got == [(2, ts(9)), (3, ts(3))]  # node 1's last beat at 18 is only 2 s old at 20


def test_uptime_sums_to_union_of_intervals(spark, g4):
    up = {(r.node_id, r.day): r.up_us for r in live.node_uptime_daily(spark, g4).collect()}
    day = ts(0).date()
    # node 1 is up the whole 30 s; node 2: [0,9) + [9,18) + [19,21) + [21,30); node 3: [0,3) + [3,12)
    assert up == {(1, day): 30_000_000, (2, day): 29_000_000, (3, day): 12_000_000}


def test_gap_stats_and_restarts(spark, tmp_path):
    rows = beats(7, [0, 3, 6, 9, 12], start="a") + beats(7, [15, 18], start="b") + beats(7, [30], start="b")
    base = write_tables(spark, str(tmp_path), heartbeat_msgs=rows)
    (s,) = live.heartbeat_gap_stats(spark, base).collect()
    assert (s.beats, s.max_gap_s, s.long_gaps, s.p95_gap_s) == (8, 12.0, 1, 12.0)
    assert s.mean_gap_s == pytest.approx(30 / 7)
    (r,) = live.node_restarts(spark, base).collect()
    assert (r.restarted_at, r.old_start, r.new_start) == (ts(15), "a", "b")


def test_adaptive_gaps(spark, tmp_path):
    # Ten regular 3 s gaps, then a 20 s gap: z = (20 - 3) / 0.1 is far above 5.
    rows = beats(9, [3 * i for i in range(11)] + [50])
    base = write_tables(spark, str(tmp_path), heartbeat_msgs=rows)
    (r,) = live.adaptive_failure_detection(spark, base).collect()
    assert (r.node_id, r.last_seen, r.next_seen, r.gap_s) == (9, ts(30), ts(50), 20.0)
