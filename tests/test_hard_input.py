"""Input that is allowed but unusual: clean tables, far-off clocks, odd JSON, late records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsewire.config import prepare_session
from pulsewire.functions.json_fields import with_parsed
from pulsewire.operators import reactions as R
from pulsewire.plans import audience_queries as aud
from pulsewire.sources.tables import SCHEMAS
from pulsewire.streaming import reaction_archive as RA

START = dt.datetime(2026, 11, 2)
LAST_SECOND = 253402300799


def _tables(spark, base, bodies):
    rows = [(i, 0, body, START + dt.timedelta(seconds=i)) for i, body in enumerate(bodies)]
    sessions = [(1, "user_1", 9, "c1s1", START, None)]
    spark.createDataFrame(rows, SCHEMAS["reaction_msgs"]).write.parquet(f"{base}/reaction_msgs.parquet")
    spark.createDataFrame(sessions, SCHEMAS["client_sessions"]).write.parquet(f"{base}/client_sessions.parquet")
    spark.createDataFrame([("a", "a", True, START)], SCHEMAS["emoji_catalog"]).write.parquet(f"{base}/emoji_catalog.parquet")
    return str(base)


def _body(second):
    return f'{{"user_id":"user_1","emoji_type":"a","timestamp":{second}}}'


def test_clean_reactions_give_no_quarantine(spark, tmp_path):
    base = _tables(spark, tmp_path, [_body(1793577601)])
    assert aud.reaction_quarantine(spark, base).count() == 0


def test_one_far_off_clock_breaks_no_query(spark, tmp_path):
    base = _tables(spark, tmp_path, [_body(1793577601), _body(LAST_SECOND)])
    assert aud.leaf_delivery_counts(spark, base).count() >= 1
    for query in (aud.emoji_share_ewma, aud.reaction_volume_forecast):
        assert query(spark, base).select(F.count(F.lit(1))).first()[0] >= 1


def test_only_one_whole_value_is_valid_json(spark):
    good = ["{}", " 1 ", "null", '"]"', '[1,2]', '{"a":{"b":[]}}']
    bad = ["", "]", "]0", '{"emoji_type":"a"}] x "y"', "{'a':1}", '{"a":1', '1,2', '{"a":1} {"b":2}']
    df = with_parsed(spark.createDataFrame([(v,) for v in good + bad], "value string"))
    found = {r.value: r._valid for r in df.select("value", "_valid").collect()}
    assert found == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_number_text_is_that_of_the_field_itself(spark):
    bodies = {
        '{"meta":{"timestamp":5},"timestamp":1793577601}': "1793577601",
        '{"emoji_type":"timestamp","timestamp":1.50}': "1.50",
        '{"meta":{"timestamp":1.50},"timestamp":1.5}': "1.5",
        ' {"a":[{"timestamp":2.50}, "]}\\""],"timestamp" : 2.5, "b":{"c":{"timestamp":2.500}}}': "2.5",
        '{"timestamp":1,"timestamp":2.0}': "2.0",
    }
    df = spark.createDataFrame([(i, v, START) for i, v in enumerate(bodies)], "record_id bigint, value string, received_at timestamp")
    assert [r.ts_text for r in R.decode(df).orderBy("record_id").collect()] == list(bodies.values())


def test_objects_may_repeat_a_key(spark):
    prepare_session(spark)
    rows = [(1, '{"emoji_type":"a","emoji_type":"b"}', START), (2, '{"emoji_type":"a","x":1,"x":2}', START)]
    df = spark.createDataFrame(rows, "record_id bigint, value string, received_at timestamp")
    assert {r.record_id: (r.forwarded, r.status_code, r.emoji) for r in R.admission(df).collect()} == {1: (True, 200, "b"), 2: (True, 200, "a")}


def test_archive_keeps_records_that_arrive_late(spark, tmp_path):
    source = str(tmp_path / "source")
    for i, hours in enumerate([5, 9, 0, 0]):
        row = [(min(i, 2), 0, "{}", START + dt.timedelta(hours=hours))]
        spark.createDataFrame(row, SCHEMAS["reaction_msgs"]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["reaction_msgs"]).parquet(source)
        RA.start_topic_archive(stream, str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted(r.record_id for r in RA.read_reaction_archive(spark, str(tmp_path / "out")).collect()) == [0, 1, 2]
