"""Bucketed ordered scans equal plain per-key windows (random made-up rows, tiny buckets)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsewire.operators.ordered import row_index, running_max, sessionize, time_bucket, with_neighbors


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for key in [None, "a", "b", "hot"]:
        n = 400 if key == "hot" else 40
        seconds = sorted(rng.sample(range(0, 3000), n))
        for s in seconds:
            rows.append((key, base + dt.timedelta(seconds=s), rng.choice([None, 1, 2, 3])))
    return spark.createDataFrame(rows, "k string, t timestamp, v int")


def _plain(df, fn):
    w = Window.partitionBy("k").orderBy("t")
    return {(r.k, r.t): r.x for r in df.select("k", "t", fn(w).alias("x")).collect()}


def test_neighbors_match_lag_and_lead(events):
    got = with_neighbors(events, ["k"], "t", time_bucket("t", "1 minute"), carry=["v"])
    rows = {(r.k, r.t): (r.prev, r.next, r.prev_v) for r in got.collect()}
    lag = _plain(events, lambda w: F.lag("t").over(w))
    lead = _plain(events, lambda w: F.lead("t").over(w))
    lag_v = _plain(events, lambda w: F.lag("v").over(w))
    assert rows == {key: (lag[key], lead[key], lag_v[key]) for key in lag}


def test_running_max_and_row_index(events):
    got = running_max(events, ["k"], "t", "v", time_bucket("t", "1 minute"), "m", exclusive=True)
    want = _plain(events, lambda w: F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert {(r.k, r.t): r.m for r in got.collect()} == want
    idx = row_index(events, ["k"], "t", time_bucket("t", "1 minute"))
    rn = _plain(events, lambda w: F.row_number().over(w) - 1)
    assert {(r.k, r.t): r.idx for r in idx.collect()} == rn


def test_sessionize_matches_gap_rule(events):
    got = {(r.k, r.t): r.s for r in sessionize(events, ["k"], "t", time_bucket("t", "1 minute"), 30_000_000, "s").collect()}
    by_key: dict = {}
    for (k, t) in sorted(got, key=lambda x: (str(x[0]), x[1])):
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        start = None
        for i, t in enumerate(times):
            if i == 0 or (t - times[i - 1]).total_seconds() >= 30:
                start = t
            assert got[(k, t)] == start
