"""Topic round trips on files and outcome logs in each service's wording (made-up rows)."""

from __future__ import annotations

import pytest

from pulsewire.operators.logs import outcome_logs
from pulsewire.sources.topics import Topics, topic_sink, topic_source
from tests.conftest import ts


@pytest.mark.parametrize(
    "service,ok,message,detail",
    [
        ("CLIENT", True, "SENT EMOJI TO SERVER [🔥]", None),
        ("CLIENT", False, "[FAILED TO SEND EMOJI 🔥]", "[FAILED TO SEND EMOJI 🔥]"),
        ("SERVER", True, "RECIEVED & SENT EMOJI FROM CLIENT [🔥]", None),
        ("SERVER", False, "FAILED TO FORWARD EMOJI [🔥]", "Service Unavailable"),
        ("PUBLISHER", True, "[PUBLISHED EMOJI 🔥]", None),
        ("PUBLISHER", False, "[FAILED TO PUBLISH EMOJI 🔥]", "[FAILED TO SEND EMOJI 🔥]"),
    ],
)
def test_service_wording(spark, service, ok, message, detail):
    outcomes = spark.createDataFrame([(ok, "🔥", ts(1.5), 7)], "ok boolean, emoji string, at timestamp, source_id bigint")
    (log,) = outcome_logs(outcomes, service).collect()
    assert (log.service_name, log.message, log.log_level) == (service, message, "INFO" if ok else "ERROR")
    assert (log.error_details is None) == ok
    if not ok:
        assert log.error_details.error_message == detail and log.error_details.error_code
    assert log.timestamp == pytest.approx(1704067201.5)
    (again,) = outcome_logs(outcomes, service).collect()
    assert again.log_id == log.log_id


def test_topics_round_trip_on_files(spark, tmp_path):
    rows = [("a", "1", ts(0)), ("b", "2", ts(1)), ("a", "3", ts(2)), ("c", "4", ts(3))]
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, "topic string, value string, received_at timestamp").write.parquet(src)
    stream = spark.readStream.schema("topic string, value string, received_at timestamp").parquet(src)
    where = Topics(str(tmp_path / "topics"), {"first": ["a", "b", "c"], "second": ["b", "d"]})
    topic_sink(stream, where, str(tmp_path / "ck1"), "first")
    merged = topic_source(spark, where, ["a", "b", "d"])
    query = merged.writeStream.format("memory").queryName("round_trip").trigger(availableNow=True).start()
    query.awaitTermination()
    got = sorted(tuple(r) for r in spark.sql("SELECT topic, value, received_at FROM round_trip").collect())
    assert got == sorted(r for r in rows if r[0] in ("a", "b"))
    with pytest.raises(ValueError, match="no job publishes"):
        topic_source(spark, where, ["e"])


def test_one_setting_chooses_the_broker():
    assert Topics("kafka:one:9092,two:9092").kafka_servers == "one:9092,two:9092"
    assert Topics("/shared/topics").kafka_servers is None
