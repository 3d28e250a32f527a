"""Queries without reference SQL, checked against brute-force Python over the sample tables."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from pulsewire.plans import audience_queries as aud
from pulsewire.plans import log_queries as logq
from pulsewire.plans import stream_queries as sq
from tests.conftest import data_dir, ts, write_tables


class _Number(str):
    """A JSON number kept as its literal text."""


def _reject(text):
    raise ValueError(text)


def strict_json(text):
    """(valid, value) under standard JSON: no NaN, no trailing text; numbers stay literal text."""
    try:
        return True, json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_reject)
    except (ValueError, TypeError):
        return False, None


def _text(obj, key):
    if key not in obj or obj[key] is None:
        return None
    value = obj[key]
    return str(value) if isinstance(value, str) else json.dumps(value)


def _messages(df):
    out = {}
    for r in df.collect():
        body = json.loads(r.value)
        assert set(body) == {"max_emoji", "max_count", "window_start", "window_end"}
        assert body["window_start"] == r.window_start
        out.setdefault(r.topic, {})[r.window_start] = (body["max_emoji"], body["max_count"], body["window_end"])
    return out


def test_archive_lines_hold_the_routed_records(spark):
    base = data_dir("odd")
    lines = sq.log_archive_stream(spark, base).collect()
    routed = logq.log_route(spark, base).collect()
    assert len(lines) == len(routed)

    def fields(rec):
        details = rec.get("error_details")
        return (rec["log_id"], rec.get("node_id"), rec["log_level"], rec.get("message_type"), rec.get("message"),
                rec.get("service_name"), None if details is None else (details.get("error_code"), details.get("error_message")),
                rec.get("timestamp"))

    got = sorted((fields(json.loads(r.line)) for r in lines), key=repr)
    want = sorted(
        (
            (r.log_id, r.node_id, r.log_level, r.message_type, r.message, r.service_name,
             None if r.error_details is None else tuple(r.error_details), r.timestamp)
            for r in routed
        ),
        key=repr,
    )
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:7] == w[:7]
        # Standard JSON has no NaN: Spark writes it as the string "NaN" and reads it back as NaN.
        assert (g[7] is None and w[7] is None) or (g[7] == w[7]) or (g[7] == "NaN" and math.isnan(w[7]))
    assert all(json.loads(r.line)["log_id"] == r.log_id for r in lines)


def test_approximate_distinct_users_within_bounds(spark):
    base = data_dir("sf0.01")
    exact = {r.hour_start: (r.reactions, r.users) for r in aud.distinct_reactors_hourly(spark, base).collect()}
    approx = {r.hour_start: (r.reactions, r.users_est) for r in aud.approx_distinct_reactors_hourly(spark, base).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for hour, (n, users) in exact.items():
        assert approx[hour][0] == n
        err = abs(approx[hour][1] - users)
        assert err <= max(0.25 * users, 3)
        close += err <= max(0.10 * users, 3)
    assert close >= 0.95 * len(exact)


def test_forecast_tracks_a_trend_and_bot_is_flagged(spark, tmp_path):
    # Made-up traffic: 🔥 grows by 10 reactions each hour; user_7 fires every 0.2 s, others rarely.
    rows, rid = [], 0
    for hour in range(24):
        for i in range(10 * (hour + 1)):
            rid += 1
            sec = hour * 3600 + i * 3600 / (10 * (hour + 1))
            user = "user_7" if i % 2 == 0 else f"user_{100 + (i % 40)}"
            body = json.dumps({"user_id": user, "emoji_type": "🔥", "timestamp": 1704067200 + int(sec)})
            rows.append((rid, 0, body, ts(sec)))
    for k in range(400):
        rid += 1
        body = json.dumps({"user_id": "user_7", "emoji_type": "😂", "timestamp": 1704067200 + 20 * 3600})
        rows.append((rid, 0, body, ts(20 * 3600 + 0.2 * k)))
    base = write_tables(spark, str(tmp_path), reaction_msgs=rows)
    fire = [r for r in aud.reaction_volume_forecast(spark, base).collect() if r.emoji_type == "🔥"][0]
    assert fire.last_count == 240 and fire.hours == 24
    assert abs(fire.forecast - 250) < 20  # a linear trend is extrapolated, not averaged away
    bots = {r.user_id for r in aud.bot_user_detection(spark, base).collect() if r.likely_bot}
    assert bots == {"user_7"}
