"""Repair jobs that find nothing the second time, and searches that read only the days they need (made-up rows)."""

from __future__ import annotations

import json

from pulsewire.config import LEAVES
from pulsewire.plans import log_queries as logq
from pulsewire.plans import relay_queries as relay
from pulsewire.sources.tables import SCHEMAS
from pulsewire.sources.topics import Topics, topic_source
from tests.conftest import ts, write_tables


def winner(start, emoji="a", **more):
    return json.dumps({"max_emoji": emoji, "max_count": 1, "window_start": start, **more})


def test_redelivery_sends_each_missing_message_once(spark, tmp_path):
    first, second, third = (f"2024-01-01 00:00:0{s}" for s in (0, 2, 4))
    rows = [("main_topic", winner(first)), ("main_topic", winner(first, "newest")), ("main_topic", winner(second)), ("c1", winner(second))]
    rows += [(leaf, winner(second)) for leaf in LEAVES if leaf not in ("c1s2", "c3s1")] + [("c1s1", winner(first)), ("c2", winner(third))]
    rows += [("main_topic", "{broken"), ("main_topic", json.dumps({"window_start": 5})), ("c9", winner(first))]
    stored = spark.createDataFrame([(i, t, v, ts(i)) for i, (t, v) in enumerate(rows)], SCHEMAS["relay_msgs"])
    topics = Topics(str(tmp_path / "topics"))
    sent = {(r.topic, r.window_start): (r.last_topic, json.loads(r.value)["max_emoji"]) for r in relay.redeliver_winners(spark, stored, topics).collect()}
    expected = {(leaf, first): ("main_topic", "newest") for leaf in LEAVES if leaf != "c1s1"}
    assert sent == expected | {("c1s2", second): ("c1", "a"), ("c3s1", second): ("main_topic", "a")}
    assert topic_source(spark, topics, LEAVES, stream=False).count() == len(sent)
    assert relay.redeliver_winners(spark, stored, topics).count() == 0
    assert topic_source(spark, topics, LEAVES, stream=False).count() == len(sent)


def test_search_reads_the_newest_days_first(spark, tmp_path):
    day = 86400
    logs = [(f"id-{d}-{i}", 1, "INFO", "LOG", "text", "CLIENT", None, 1704067200.0 + d * day + i) for d in (0, 1, 5, 6) for i in range(2)]
    logs.append(("no time", 1, "INFO", "LOG", "text", "CLIENT", None, None))
    base, store = write_tables(spark, str(tmp_path / "tables"), log_msgs=logs), str(tmp_path / "store")
    logq.build_log_store(spark, base, store)
    found = logq.search_store(spark, store, n=3)
    assert [r.log_id for r in found.orderBy("rank").collect()] == ["id-6-1", "id-6-0", "id-5-1"]
    assert [r.log_id for r in logq.search_store(spark, store, end_date="2024-01-03", n=1).collect()] == ["id-1-1"]
    assert logq.search_store(spark, store, start_date="2024-02-01").count() == 0
    assert logq.search_store(spark, store, n=50).count() == 8
