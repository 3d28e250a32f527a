"""Jobs connected through topics: restarts, interrupted writes, silent nodes and relays (made-up rows)."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsewire.config import CLUSTERS, LEAVES, LOG_ROUTES
from pulsewire.sources.tables import SCHEMAS
from pulsewire.sources.topics import Topics, records, topic_source
from pulsewire.streaming import liveness_jobs as LJ
from pulsewire.streaming import log_jobs as GJ
from pulsewire.streaming import reaction_jobs as RJ
from pulsewire.streaming import service
from tests.conftest import forget_last_commit, reaction_rows, ts


def add(spark, folder, table, rows):
    """Add one file of ``table`` to ``folder`` and return the folder as a stream."""
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)


def log(i, level):
    details = ("E1", "made up") if level == "ERROR" else None
    return (f"id-{i}", 1, level, "LOG", f"line\n{i}", "CLIENT", details, 1704067200.5 + i)


def test_stopped_log_jobs_neither_lose_nor_repeat_lines(spark, tmp_path):
    source, archive, index = (str(tmp_path / x) for x in ("source", "archive", "index"))
    topics, ck = Topics(str(tmp_path / "topics")), {x: str(tmp_path / "ck" / x) for x in ("routing", "archive", "alerts", "index")}
    levels = ["INFO", "ERROR", "WARN", None, "info", "INFO"]

    def run(stream):
        GJ.start_log_routing(stream, topics, ck["routing"])
        GJ.start_log_archive(spark, topics, archive, ck["archive"])
        GJ.start_error_alerts(spark, topics, str(tmp_path / "alerts"), ck["alerts"])
        GJ.start_log_index(spark, archive, index, ck["index"])

    run(add(spark, source, "log_msgs", [log(i, level) for i, level in enumerate(levels)]))
    for checkpoint in ck.values():
        forget_last_commit(checkpoint)
    # A task that was stopped leaves files that no finished micro-batch lists.
    with open(f"{archive}/part-left-over.txt", "w") as f:
        f.write(json.dumps({"log_id": "left over", "log_level": "INFO"}) + "\n")
    run(add(spark, source, "log_msgs", [log(10 + i, level) for i, level in enumerate(levels)]))
    run(spark.readStream.schema(SCHEMAS["log_msgs"]).parquet(source))

    routed = sorted(f"id-{i + k}" for k in (0, 10) for i, level in enumerate(levels) if level in LOG_ROUTES)
    assert sorted(r.log_id for r in GJ.read_log_topics(spark, topics, stream=False).collect()) == routed
    assert sorted(json.loads(r.line)["log_id"] for r in GJ.read_archive(spark, archive, stream=False).collect()) == routed
    stored = GJ.read_index(spark, index).collect()
    assert sorted(r.log_id for r in stored) == routed and {r.log_date for r in stored} == {dt.date(2024, 1, 1)}
    assert sorted(r.log_id for r in spark.read.parquet(str(tmp_path / "alerts")).collect()) == ["id-1", "id-11"]


def test_unparsable_archive_lines_are_kept_aside(spark, tmp_path):
    archive, index = str(tmp_path / "archive"), str(tmp_path / "index")
    lines = ['{"log_id":"a","log_level":"INFO","timestamp":1704067200.0}', "{broken", "", '{"log_id":"b"}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(archive)
    GJ.start_log_index(spark, archive, index, str(tmp_path / "ck"))
    assert sorted((r.log_id, r.log_date) for r in GJ.read_index(spark, index).collect()) == [("a", dt.date(2024, 1, 1)), ("b", None)]
    assert sorted(r.line for r in GJ.read_unparsable(spark, index).collect()) == ["", "{broken"]


def test_dropped_levels_are_counted(spark, tmp_path):
    stream = add(spark, str(tmp_path / "source"), "log_msgs", [log(i, x) for i, x in enumerate(["INFO", "WARN", None, "WARN"])])
    GJ.start_drop_counts(stream, str(tmp_path / "drops"), str(tmp_path / "ck"))
    assert {r.log_level: r.dropped for r in spark.read.parquet(str(tmp_path / "drops")).collect()} == {"WARN": 2, None: 1}


def beat(node, seconds):
    return (node, "client", "HEARTBEAT", "UP", "start", ts(seconds))


@pytest.mark.parametrize("last,fails", [(20, False), (20.000001, False), (19.999999, True), (19.9995, True)])
def test_silence_must_exceed_the_timeout_by_the_microsecond(spark, tmp_path, last, fails):
    # The last beat is at 30 s and so the monitor's time 29 s; node 1 is silent since ``last``.
    topics = Topics(str(tmp_path / "topics"))
    rows = [beat(1, last), beat(2, 11), beat(2, 20), beat(2, 29), beat(2, 30)]
    LJ.start_heartbeat_routing(add(spark, str(tmp_path / "beats"), "heartbeat_msgs", rows), topics, str(tmp_path / "ck1"))
    LJ.start_failure_alerts(spark, topics, str(tmp_path / "alerts"), str(tmp_path / "ck2"))
    alerts = spark.read.parquet(str(tmp_path / "alerts")).collect()
    assert [(r.node_id, r.last_seen, r.failed_at) for r in alerts] == ([(1, ts(last), ts(last + 9))] if fails else [])


def test_monitor_alerts_once_per_node_when_all_are_silent(spark, tmp_path):
    topics = Topics(str(tmp_path / "topics"))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(node, "server", "HEARTBEAT", "UP", "start", now) for node in (1, 2, None)]
    LJ.start_heartbeat_routing(add(spark, str(tmp_path / "beats"), "heartbeat_msgs", rows), topics, str(tmp_path / "ck1"))
    query = LJ.start_failure_alerts(spark, topics, str(tmp_path / "alerts"), str(tmp_path / "ck2"), timeout="2 seconds", once=False)
    try:
        stop_at, nodes = time.time() + 90, []
        while len(nodes) < 3 and time.time() < stop_at:
            time.sleep(1)
            if os.path.exists(tmp_path / "alerts" / "_spark_metadata" / "0"):
                nodes = [r.node_id for r in spark.read.schema("node_id bigint").parquet(str(tmp_path / "alerts")).collect()]
        time.sleep(4)
        nodes = [r.node_id for r in spark.read.schema("node_id bigint").parquet(str(tmp_path / "alerts")).collect()]
    finally:
        query.stop()
    assert sorted(nodes, key=str) == [1, 2, None]


def test_service_restarts_without_loss_or_repeats(spark, tmp_path):
    topics = Topics(str(tmp_path / "topics"))
    reactions = reaction_rows([("🔥", s) for s in range(0, 40)] + [("😂", s) for s in range(0, 40, 3)] + [(None, 5)])
    bad = [(900, 0, "{'single': 'quotes'}", ts(1)), (901, 0, '"text"', ts(1)), (902, 0, "", ts(1))]
    logs = [log(i, level) for i, level in enumerate(["INFO", "ERROR", "WARN", "INFO"])]
    beats = [beat(node, s) for node in (1, 2) for s in range(0, 30, 3)]
    halves = [(reactions[:20] + bad, logs[:2], beats[:9]), (reactions[20:] + reactions[:5], logs[2:], beats[9:])]
    for posts, some_logs, some_beats in halves:
        streams = [
            add(spark, str(tmp_path / name), name, rows)
            for name, rows in (("reaction_msgs", posts), ("log_msgs", some_logs), ("heartbeat_msgs", some_beats))
        ]
        service.start_service(*streams, topics, str(tmp_path / "out"), str(tmp_path / "state"))
    got = {r.topic: r.messages for r in service.topic_volumes(spark, topics).collect()}
    assert got.pop("emoji_topic") == len(reactions) + 1
    assert (got.pop("info_log"), got.pop("error_log")) == (2, 1)
    assert (got.pop("clientHeartbeat"), got.pop("serverHeartbeat"), got.pop("cpubHeartbeat")) == (len(beats), 0, 0)
    windows = got.pop("main_topic")
    assert windows == 19 and got == dict.fromkeys([*CLUSTERS, *LEAVES], windows)
    rejected = records(topic_source(spark, topics, ["emoji_rejects"], stream=False), "record_id bigint, value string").collect()
    assert {(r.record_id, r.value) for r in rejected} == {(900, "{'single': 'quotes'}"), (902, "")}
    assert Counter(r.status_code for r in RJ.read_replies(spark, topics).collect()) == {200: len(reactions), 500: 3}


def test_relay_logs_each_outcome_and_passes_every_message_on(spark, tmp_path):
    topics = Topics(str(tmp_path / "topics"))
    values = ['{"max_emoji":"\\ud83d\\udd25"}', '{"max_emoji":null}', '{"max":1}', "[1]", "{broken", '{"max_emoji":" a "}']
    rows = [(i, "main_topic", v, ts(i)) for i, v in enumerate(values)]
    RJ.start_logged_relay(add(spark, str(tmp_path / "in"), "relay_msgs", rows + rows[:2]), topics, str(tmp_path / "ck"))
    sent = topic_source(spark, topics, CLUSTERS, stream=False).groupBy("value").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r.value: r.n for r in sent} == dict.fromkeys(values, len(CLUSTERS))
    logs = records(topic_source(spark, topics, list(LOG_ROUTES.values()), stream=False), "record_id bigint, " + GJ.LOG_SCHEMA)
    texts = {r.record_id: (r.topic, r.message) for r in logs.collect()}
    failed = ("error_log", "[FAILED TO PUBLISH EMOJI ]")
    assert texts == {
        0: ("info_log", "[PUBLISHED EMOJI 🔥]"), 1: ("info_log", "[PUBLISHED EMOJI ]"), 2: failed, 3: failed, 4: failed, 5: ("info_log", "[PUBLISHED EMOJI  a ]"),
    }
