"""The session feed meets pages of messages, and its stored form holds each message once."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsewire.config import LEAVES, PUBLISHERS
from pulsewire.sources.store import materialize
from pulsewire.sources.topics import Topics, publish
from pulsewire.streaming import reaction_jobs as RJ
from tests.conftest import T0


def _messages(spark, n: int):
    """Messages of ``n`` two-second windows on one leaf."""
    start = F.lit(T0) + 2 * F.col("id")
    return spark.range(n).select(
        F.lit(LEAVES[0]).alias("leaf_topic"),
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + 2).alias("window_end"),
        F.lit("x").alias("max_emoji"),
    )


def _sessions(spark):
    """One open session, one within a page, one over several pages, one before all messages."""
    rows = [(1, 0, None), (2, 11, 21), (3, 100, 3001), (4, -100, -50)]
    at = lambda c: F.timestamp_seconds(F.lit(T0) + F.col(c)).alias(c)
    table = spark.createDataFrame(rows, "session_id bigint, joined_at bigint, left_at bigint")
    return table.select("session_id", F.lit("u").alias("user_id"), F.lit(LEAVES[0]).alias("leaf_topic"), at("joined_at"), at("left_at"))


EXPECTED = {1: 3600, 2: 5, 3: 1451}


def test_stored_feed_holds_each_message_once(spark, tmp_path):
    folder = str(tmp_path)
    text = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c)
    body = F.to_json(F.struct("max_emoji", text("window_start"), text("window_end"))).alias("value")
    topics = Topics(f"{folder}/topics")
    relay = next(job for job, published in PUBLISHERS.items() if LEAVES[0] in published)
    publish(_messages(spark, 3600).select(F.col("leaf_topic").alias("topic"), body), topics, relay)
    for _ in range(2):  # the second run finds nothing new
        RJ.start_session_feed(spark, topics, _sessions(spark), f"{folder}/feed", f"{folder}/checkpoint")
    assert spark.read.parquet(f"{folder}/feed/pages").agg(F.sum(F.size("sent"))).first()[0] == 3600
    feed = RJ.read_session_feed(spark, f"{folder}/feed")
    assert {r.session_id: r["count"] for r in feed.groupBy("session_id").count().collect()} == EXPECTED
