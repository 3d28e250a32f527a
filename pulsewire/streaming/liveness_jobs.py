"""Standing jobs on heartbeats: routing, failure alerts, last contact and node status.

Failure detection is a session window per node: beats at most ``timeout``
apart merge into one session, and a session closes once the watermark has
passed ``last beat + timeout``. Each closed session is one outage alert with
``failed_at = last_seen + timeout``; a node that beats again opens a new
session, so it can fail again. The watermark only advances with input, so a
monitor that runs continuously also reads a clock, as ticks of a reserved node
id: if every node falls silent the ticks still move time forward and the alerts fire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import HEARTBEAT_ORIGINS, HEARTBEAT_TIMEOUT, WATERMARK_DELAY
from pulsewire.functions.times import duration_us, plus
from pulsewire.operators import liveness as V
from pulsewire.sources import store as S
from pulsewire.sources.topics import Topics, records, to_record, topic_sink, topic_source
from pulsewire.streaming.runner import first_deliveries, run

# Node id reserved for clock ticks; no real node uses it.
CLOCK_NODE = -1
HEARTBEAT_FIELDS = ("node_id", "origin", "message_type", "status", "timestamp")
HEARTBEAT_SCHEMA = "node_id bigint, origin string, message_type string, status string, timestamp string"
STATUS_SCHEMA = "node_id bigint, first_seen timestamp, last_seen timestamp, beat_rows bigint"
LAST_SEEN_SCHEMA = "node_id bigint, last_seen timestamp, beat_count bigint"


def start_heartbeat_routing(heartbeats: DataFrame, topics: Topics, checkpoint: str, once: bool = True):
    """Standing job: forward each heartbeat, as JSON with all its fields, to its collector's topic."""
    routed = V.heartbeat_route(heartbeats).select("topic", to_record(HEARTBEAT_FIELDS).alias("value"), "received_at")
    return topic_sink(routed, topics, checkpoint, "heartbeat_routing", once)


def read_heartbeat_topics(
    spark: SparkSession, topics: Topics, origins: Sequence[str] = HEARTBEAT_ORIGINS, stream: bool = True
) -> DataFrame:
    """The heartbeat topics of the collectors ``origins`` as one relation, with ``topic``."""
    envelopes = topic_source(spark, topics, [f"{o}Heartbeat" for o in origins], stream)
    return records(envelopes, HEARTBEAT_SCHEMA)


def clock_ticks(spark: SparkSession, every: str = "1 second") -> DataFrame:
    """A stream of clock ticks as heartbeats of the reserved node ``CLOCK_NODE``.

    The node id is nullable, as that of heartbeats is: in a micro-batch of ticks alone, Spark
    would otherwise take the null id of a node that it remembers for 0.
    """
    seconds = max(1, int(every.split()[0]))
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    ticks = ticks.where(F.col("value") % seconds == 0)
    node = F.when(F.col("value") >= 0, F.lit(CLOCK_NODE).cast("bigint"))
    return ticks.select(node.alias("node_id"), F.col("timestamp").alias("received_at"))


def failure_alerts(
    heartbeats: DataFrame,
    timeout: str = HEARTBEAT_TIMEOUT,
    delay: str = WATERMARK_DELAY,
    ticks: DataFrame | None = None,
) -> DataFrame:
    """One alert per outage: ``node_id, last_seen, failed_at``, emitted when the outage is certain.

    A node has failed when it is silent for more than ``timeout``; a silence of exactly
    that length is none. Spark keeps watermarks in whole milliseconds, which is too
    coarse for this test, so sessions are formed on a stretched clock where
    a microsecond of arrival time lasts a millisecond. The watermark stays one such step
    behind the delay, and so a session closes only after its timeout has passed.

    Ticks, when given, are kept out of the result by aggregating only real
    arrivals and dropping sessions without one; a plain filter on ``node_id``
    would be pushed below the watermark and stop the ticks from moving it.
    """
    beats = heartbeats.select("node_id", "received_at")
    if ticks is not None:
        beats = beats.unionByName(ticks)
    slow = beats.withColumn("at", F.timestamp_micros(F.unix_micros("received_at") * 1000))
    real = ~F.coalesce(F.col("node_id") == CLOCK_NODE, F.lit(False))
    sessions = (
        slow.withWatermark("at", f"{duration_us(delay) + 1} milliseconds")
        .groupBy("node_id", F.session_window("at", f"{duration_us(timeout)} milliseconds").alias("s"))
        .agg(F.max(F.when(real, F.col("received_at"))).alias("last_seen"))
    )
    return sessions.where(F.col("last_seen").isNotNull()).select(
        "node_id", "last_seen", plus("last_seen", timeout).alias("failed_at")
    )


def start_failure_alerts(
    spark: SparkSession,
    topics: Topics,
    out: str,
    checkpoint: str,
    timeout: str = HEARTBEAT_TIMEOUT,
    delay: str = WATERMARK_DELAY,
    with_clock: bool | None = None,
    once: bool = True,
):
    """Standing job: merge the heartbeat topics and append one alert per outage to ``out``.

    A continuous run reads the clock as well, unless ``with_clock`` is false; a run
    ``once`` over stored topics ends at their last heartbeat and needs none.
    """
    with_clock = not once if with_clock is None else with_clock
    ticks = clock_ticks(spark) if with_clock else None
    alerts = failure_alerts(read_heartbeat_topics(spark, topics), timeout, delay, ticks)
    writer = alerts.writeStream.queryName("node_failures").format("parquet").option("path", out).outputMode("append")
    return run(writer.option("checkpointLocation", checkpoint), once)


def merge_status(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Node status after some changes: first and last arrival and rows seen, keyed by node.

    Inserts new nodes and updates existing ones; the result does not depend on
    how rows are split into batches or ordered within them.
    """
    both = current.unionByName(changes)
    return both.groupBy("node_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("beat_rows").cast("bigint").alias("beat_rows"),
    )


def start_status_upsert(heartbeats: DataFrame, table: str, checkpoint: str, once: bool = True):
    """Standing job: merge each micro-batch of heartbeats into the node status table, keyed by node."""
    status = S.KeyedTable(table, STATUS_SCHEMA, merge_status, S.bucket_of("node_id"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = batch.where(F.col("node_id").isNotNull()).groupBy("node_id")
        times = [F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")]
        status.apply(seen.agg(*times, F.count(F.lit(1)).alias("beat_rows")), batch_id)

    writer = heartbeats.writeStream.queryName("node_status").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run(writer, once)


def merge_last_seen(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest arrival and number of beats per node after some changes; null ids are one node."""
    both = current.unionByName(changes)
    return both.groupBy("node_id").agg(F.max("last_seen").alias("last_seen"), F.sum("beat_count").cast("bigint").alias("beat_count"))


def start_last_seen(heartbeats: DataFrame, table: str, checkpoint: str, remember: str = "1 day", once: bool = True):
    """Standing job: keep each node's latest arrival and distinct arrival count in a keyed table.

    A beat that is delivered again within ``remember`` counts once; a new one counts however
    late it comes. ``last_seen`` is a maximum, so an out-of-order row never moves it back.
    Each micro-batch publishes the buckets of the nodes that it changed.
    """
    last_seen = S.KeyedTable(table, LAST_SEEN_SCHEMA, merge_last_seen, S.bucket_of("node_id"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        beats = batch.groupBy("node_id").agg(F.max("received_at").alias("last_seen"), F.count(F.lit(1)).alias("beat_count"))
        last_seen.apply(beats, batch_id)

    distinct = first_deliveries(heartbeats.select("node_id", "received_at"), ["node_id", "received_at"], remember)
    writer = distinct.writeStream.queryName("node_last_seen").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run(writer, once)
