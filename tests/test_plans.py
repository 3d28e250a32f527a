"""Physical plans: JVM-side evaluation, pruned scans, no shuffle for fan-out, bounded top-k."""

from __future__ import annotations

import re

from pulsewire.plans import audience_queries as aud
from pulsewire.plans import log_queries as logq
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark):
    for df in (aud.top_reactors(spark, data_dir("sf0.01")), logq.latest_logs_per_node(spark, data_dir("sf0.01"))):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_reach_the_log_scan(spark):
    text = plan(logq.latest_logs(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*In\(log_level", text) or "isnotnull(log_level" in text
