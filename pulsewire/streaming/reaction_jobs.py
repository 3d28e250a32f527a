"""Standing jobs on the reaction topic: winners, relays, feeds, de-duplication, archive, ingest.

The live winner job is one streaming query:

    reaction records -> decode -> event time -> watermark -> window
      -> drop repeated (record_id, window) -> counts per (window, emoji)
      -> winner per window -> JSON message for the main topic

Repeated deliveries are dropped on ``(record_id, window)``: the window carries
the event-time watermark, so the de-duplication state is evicted exactly when
the window closes and a row counts as late under the same rule as in the
window aggregation. No row is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import (
    CLUSTERS,
    LEAVES,
    LOG_ROUTES,
    MAIN_TOPIC,
    REACTION_TOPIC,
    REJECT_TOPIC,
    REPLY_TOPIC,
    SUBSCRIBERS,
    WATERMARK_DELAY,
    WINDOW_SIZE,
)
from pulsewire.functions.json_fields import node_string, object_field, with_parsed
from pulsewire.operators import delivery as D
from pulsewire.operators import reactions as R
from pulsewire.operators.logs import LOG_COLUMNS, outcome_logs
from pulsewire.sources.store import materialize
from pulsewire.sources.topics import Topics, records, to_record, topic_sink, topic_source
from pulsewire.streaming.runner import first_deliveries, idempotent_writer, run

MESSAGE_FIELDS = "max_emoji string, max_count bigint, window_start string, window_end string"


def windowed_reactions(msgs: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decoded, timed and watermarked reactions with their window, repeats dropped.

    Messages of the reaction topic have no ``record_id``: ingest has put each post there once.
    """
    keys = [c for c in ("record_id",) if c in msgs.columns]
    timed = R.with_event_time(R.decode(msgs, keep=(*keys, "received_at")))
    windowed = timed.withWatermark("event_time", delay).withColumn("window", F.window("event_time", size))
    windowed = windowed.where(F.col("window").isNotNull())
    return windowed.dropDuplicates([*keys, "window"]) if keys else windowed


def stream_counts(msgs: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Counts per (window, emoji), each emitted once when the watermark passes the window end."""
    counted = windowed_reactions(msgs, size, delay).groupBy("window", "emoji_type").agg(
        F.count(F.lit(1)).alias("reaction_count")
    )
    return counted


def stream_winners(msgs: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """One winner per closed window, a second stateful aggregation over the counts."""
    per_window = stream_counts(msgs, size, delay).groupBy("window").agg(
        R.best_of("reaction_count", "emoji_type").alias("best")
    )
    return per_window.where(F.col("best").isNotNull()).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("best.label").alias("max_emoji"),
        (-F.col("best.neg")).alias("max_count"),
    )


def flat_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "emoji_type",
        "reaction_count",
    )


def start_window_counts(msgs: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Standing job: closed-window counts appended to Parquet at ``out``."""
    writer = (
        flat_counts(stream_counts(msgs))
        .writeStream.queryName("window_counts")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run(writer, once)


def start_window_winners(msgs: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Standing job: one winner per closed window appended to Parquet at ``out``."""
    writer = (
        stream_winners(msgs)
        .writeStream.queryName("window_winners")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run(writer, once)


def start_live_winners(msgs: DataFrame, topics: Topics, checkpoint: str, once: bool = True):
    """Standing job: publish each closed window's winner once to the main topic.

    ``msgs`` are broker records or messages of the reaction topic. Consumers key
    on the message's ``window_start``. Empty micro-batches publish nothing.
    """
    messages = R.winner_payload(stream_winners(msgs), MAIN_TOPIC).select("topic", "value")
    return topic_sink(messages, topics, checkpoint, "winners", once)


def start_cluster_relay(
    spark: SparkSession, topics: Topics, checkpoint: str, clusters: Sequence[str] = CLUSTERS, once: bool = True
):
    """Standing job: relay every main-topic message unchanged to each cluster topic."""
    fanned = R.cluster_fanout(topic_source(spark, topics, [MAIN_TOPIC]).select("value"), clusters)
    return topic_sink(fanned, topics, checkpoint, "cluster_relay", once)


def start_subscriber_relay(
    spark: SparkSession,
    topics: Topics,
    checkpoint: str,
    cluster: str,
    subscribers: Sequence[str] = SUBSCRIBERS,
    once: bool = True,
):
    """Standing job: relay one cluster topic's messages to each of its subscriber leaf topics."""
    fanned = R.subscriber_fanout(topic_source(spark, topics, [cluster]).select("topic", "value"), subscribers)
    return topic_sink(fanned, topics, checkpoint, f"subscriber_relay_{cluster}", once)


def start_logged_relay(
    messages: DataFrame, topics: Topics, checkpoint: str, clusters: Sequence[str] = CLUSTERS, once: bool = True
):
    """Standing job: relay main-topic records to the cluster topics and log each outcome as the publisher does.

    ``messages`` has record_id, value and received_at; a repeated record_id is one
    message. Every message is relayed unchanged. One that is a JSON object with a
    ``max_emoji`` gives an INFO log, any other an ERROR log; logs carry the record's
    id, and their own ids depend on it alone. Messages and logs leave in one step.
    """
    parsed = with_parsed(first_deliveries(messages.select("record_id", "value", "received_at"), ["record_id"]))
    emoji = object_field("max_emoji")
    outcomes = parsed.select("record_id", "value", F.col("received_at").alias("at"), emoji.isNotNull().alias("ok"), node_string(emoji).alias("emoji"))
    logs = outcome_logs(outcomes, "PUBLISHER", source_id="record_id", keep=["value"])
    log_topic = F.element_at(F.create_map(*(F.lit(x) for pair in LOG_ROUTES.items() for x in pair)), F.col("log_level"))
    copies = [F.struct(F.lit(c).alias("topic"), F.col("value")) for c in clusters]
    log = F.struct(log_topic.alias("topic"), to_record(["record_id", *LOG_COLUMNS]).alias("value"))
    sent = logs.select(F.inline(F.array(*copies, log)))
    return topic_sink(sent, topics, checkpoint, "cluster_relay", once)


def read_messages(spark: SparkSession, topics: Topics, names: Sequence[str], stream: bool = False) -> DataFrame:
    """Winner messages of the topics ``names``: topic, window_start and the JSON ``value``."""
    sent = topic_source(spark, topics, names, stream)
    return sent.select("topic", F.get_json_object("value", "$.window_start").alias("window_start"), "value")


def start_session_feed(
    spark: SparkSession, topics: Topics, sessions: DataFrame, out: str, checkpoint: str, once: bool = True
):
    """Deliver each leaf message to every session connected to that leaf at the window's end.

    Each micro-batch of leaf messages meets the sessions of its leaf. Below ``out``,
    ``pages`` stores each message once, and ``visits`` which of them each session
    received; :func:`read_session_feed` gives single rows. A micro-batch that is
    repeated after a restart replaces its own folders, so no delivery is lost or repeated.
    """
    msgs = records(topic_source(spark, topics, LEAVES), MESSAGE_FIELDS)
    parsed = msgs.select(
        F.col("topic").alias("leaf_topic"),
        F.to_timestamp("window_start", "yyyy-MM-dd HH:mm:ss").alias("window_start"),
        F.to_timestamp("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end"),
        "max_emoji",
    )

    def visits(batch: DataFrame) -> DataFrame:
        return D.page_visits(materialize(D.message_pages(batch)), sessions, LEAVES).drop("sent")

    deliver = idempotent_writer({f"{out}/pages": D.message_pages, f"{out}/visits": visits})
    writer = parsed.writeStream.queryName("session_feed").foreachBatch(deliver).option("checkpointLocation", checkpoint)
    return run(writer, once)


def read_session_feed(spark: SparkSession, path: str) -> DataFrame:
    """The stored feed, one row per session and message: session_id, user_id, leaf_topic, window_start, max_emoji."""
    visits, pages = (spark.read.parquet(f"{path}/{name}") for name in ("visits", "pages"))
    return D.single_messages(visits.join(pages, ["batch", "leaf_topic", "page"])).drop("window_end")


def start_dedup(msgs: DataFrame, out: str, checkpoint: str, remember: str = "1 day", once: bool = True):
    """Standing job: pass each broker record on once to Parquet at ``out``."""
    writer = first_deliveries(msgs, ["record_id"], remember).writeStream.queryName("reaction_dedup").format("parquet")
    return run(writer.option("path", out).option("checkpointLocation", checkpoint), once)


def start_ingest(msgs: DataFrame, topics: Topics, checkpoint: str, remember: str = "1 day", once: bool = True):
    """Ingest tier as a job: forward valid JSON bodies, keep the rest aside, record each reply.

    ``msgs`` has record_id, value and received_at; a record_id that is repeated
    within ``remember`` is one post, and a new post is admitted however late it comes.
    Valid JSON goes unchanged to the reaction topic, any other body with its
    record_id to the reject topic, and the reply that each poster gets to the
    reply topic. One step publishes all of them, so they always agree.
    """
    posts = first_deliveries(msgs.select("record_id", "value", "received_at"), ["record_id"], remember)
    decided = R.admission(posts, keep=("value", "received_at"))
    body = F.struct(
        F.when(F.col("forwarded"), REACTION_TOPIC).otherwise(REJECT_TOPIC).alias("topic"),
        F.when(F.col("forwarded"), F.col("value")).otherwise(to_record(["record_id", "value"])).alias("value"),
    )
    reply = F.struct(F.lit(REPLY_TOPIC).alias("topic"), to_record(["record_id", "forwarded", "status_code", "emoji"]).alias("value"))
    sent = decided.select("received_at", F.inline(F.array(body, reply)))
    return topic_sink(sent, topics, checkpoint, "ingest", once)


def read_replies(spark: SparkSession, topics: Topics, stream: bool = False) -> DataFrame:
    """The reply to each post: record_id, forwarded, status_code and emoji."""
    schema = "record_id bigint, forwarded boolean, status_code int, emoji string"
    return records(topic_source(spark, topics, [REPLY_TOPIC], stream), schema).drop("topic", "received_at")
