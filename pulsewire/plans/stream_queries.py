"""Standing jobs run over the stored tables, returning what they published.

Each function replays a table as a file stream into a fresh run folder below
the session's checkpoint directory, drains it (``availableNow``) and reads the
job's output back as a batch DataFrame. In production the same job functions
run continuously against live topic folders or Kafka.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import CLUSTERS, LEAVES, LOG_ROUTES, MAIN_TOPIC, prepare_session
from pulsewire.plans.reaction_queries import REACTIONS_CTE_SQL, WINNERS_CTE_SQL
from pulsewire.sources import store as S
from pulsewire.sources import tables as T
from pulsewire.sources.topics import Topics, records, topic_source
from pulsewire.streaming import liveness_jobs as LJ
from pulsewire.streaming import log_jobs as GJ
from pulsewire.streaming import reaction_archive as RA
from pulsewire.streaming import reaction_jobs as RJ
from pulsewire.streaming import service
from pulsewire.streaming import winner_tables as WT
from pulsewire.streaming.drops import log_drops, read_drops, with_record_range


def _start(spark: SparkSession, job: str) -> str:
    prepare_session(spark)
    return S.run_dir(spark, job)


def _reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.stream_table(spark, base_dir, "reaction_msgs")


def stream_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed 2-second window counts from the reaction stream; late rows are counted per micro-batch."""
    work = _start(spark, "stream_window_counts")
    with log_drops(spark, "window_counts", f"{work}/drops"):
        RJ.start_window_counts(_reactions(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_watermark_drops(spark: SparkSession, base_dir: str, batches: int = 10) -> DataFrame:
    """Reactions that came too late for their window, per micro-batch and stateful operator.

    The records arrive in the order of their ids, in ``batches`` portions of about equal
    size, and the counting job is started again for each.
    """
    work = _start(spark, "stream_watermark_drops")
    msgs = T.reaction_msgs(spark, base_dir)
    cuts = sorted(set(msgs.approxQuantile("record_id", [i / batches for i in range(1, batches)], 0.01)))
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        portion = msgs if low is None else msgs.where(F.col("record_id") > low)
        portion = portion if high is None else portion.where(F.col("record_id") <= high)
        portion.dropDuplicates(["record_id"]).write.mode("append").parquet(f"{work}/records")
        arriving = with_record_range(spark.readStream.schema(T.SCHEMAS["reaction_msgs"]).parquet(f"{work}/records"))
        with log_drops(spark, "window_counts", f"{work}/drops"):
            RJ.start_window_counts(arriving, f"{work}/out", f"{work}/checkpoint")
    return read_drops(spark, f"{work}/drops")


def stream_window_winner(spark: SparkSession, base_dir: str) -> DataFrame:
    """One winner per closed 2-second window from the reaction stream."""
    work = _start(spark, "stream_window_winner")
    RJ.start_window_winners(_reactions(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def _live_winners(spark: SparkSession, base_dir: str, work: str) -> Topics:
    topics = Topics(f"{work}/topics")
    with log_drops(spark, "winners", f"{work}/drops"):
        RJ.start_live_winners(_reactions(spark, base_dir), topics, f"{work}/checkpoints/live")
    return topics


def live_winner_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-topic winner messages published by the live winner job."""
    work = _start(spark, "live_winner_stream")
    return RJ.read_messages(spark, _live_winners(spark, base_dir, work), [MAIN_TOPIC])


def _relay(spark: SparkSession, base_dir: str, work: str, clusters: Sequence[str] = CLUSTERS) -> Topics:
    topics = _live_winners(spark, base_dir, work)
    RJ.start_cluster_relay(spark, topics, f"{work}/checkpoints/clusters")
    for cluster in clusters:
        RJ.start_subscriber_relay(spark, topics, f"{work}/checkpoints/{cluster}", cluster)
    return topics


def winner_delivery_stream(spark: SparkSession, base_dir: str, only_clusters: Sequence[str] | None = None) -> DataFrame:
    """Leaf-topic messages after the cluster and subscriber relays, optionally of some clusters' relays only."""
    work = _start(spark, "winner_delivery_stream")
    return RJ.read_messages(spark, _relay(spark, base_dir, work, only_clusters or CLUSTERS), LEAVES)


def subscriber_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winners delivered to each connected client session by the feed job."""
    work = _start(spark, "subscriber_feed_stream")
    topics = _relay(spark, base_dir, work)
    sessions = T.client_sessions(spark, base_dir, "session_id", "user_id", "leaf_topic", "joined_at", "left_at")
    RJ.start_session_feed(spark, topics, sessions, f"{work}/feed", f"{work}/checkpoints/feed")
    return RJ.read_session_feed(spark, f"{work}/feed")


def relay_outcome_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The publisher's log of each main-topic message that the relay passed on."""
    work = _start(spark, "relay_outcome_stream")
    topics = Topics(f"{work}/topics")
    messages = T.stream_table(spark, base_dir, "relay_msgs").where(F.col("topic") == MAIN_TOPIC)
    RJ.start_logged_relay(messages, topics, f"{work}/checkpoint")
    logs = topic_source(spark, topics, list(LOG_ROUTES.values()), stream=False)
    return records(logs, "record_id bigint, " + GJ.LOG_SCHEMA).select("record_id", *GJ.RECORD_FIELDS)


def topic_service_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages on each topic after the whole service has processed all posts, logs and heartbeats."""
    work = _start(spark, "topic_service_job")
    topics = Topics(f"{work}/topics")
    posts, logs, heartbeats = (T.stream_table(spark, base_dir, t) for t in ("reaction_msgs", "log_msgs", "heartbeat_msgs"))
    service.start_service(posts, logs, heartbeats, topics, f"{work}/out", f"{work}/checkpoints")
    return service.topic_volumes(spark, topics)


def stream_reaction_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each broker record passed on once by the streaming de-duplication job."""
    work = _start(spark, "stream_reaction_dedup")
    RJ.start_dedup(_reactions(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(T.SCHEMAS["reaction_msgs"]).parquet(f"{work}/out")


def _reaction_archive(spark: SparkSession, base_dir: str, work: str) -> str:
    RA.start_topic_archive(_reactions(spark, base_dir), f"{work}/archive", f"{work}/checkpoint")
    return f"{work}/archive"


def reaction_topic_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw reaction archive, partitioned by arrival date, one row per record."""
    archive = _reaction_archive(spark, base_dir, _start(spark, "reaction_topic_archive"))
    return RA.read_reaction_archive(spark, archive).select("arrival_date", "record_id", "partition_no", "value", "received_at")


def user_erasure_job(spark: SparkSession, base_dir: str, user_ids: Sequence[str] = ("user_7",)) -> DataFrame:
    """Erased and kept records per day after all reactions of some users were erased from the archive."""
    return RA.erase_users(spark, _reaction_archive(spark, base_dir, _start(spark, "user_erasure_job")), user_ids)


def reaction_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies of the ingest job: forwarding and status per distinct post."""
    work = _start(spark, "reaction_ingest_job")
    topics = Topics(f"{work}/topics")
    RJ.start_ingest(_reactions(spark, base_dir), topics, f"{work}/checkpoint")
    return RJ.read_replies(spark, topics)


def winner_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winners table after a full backfill, partitioned by UTC day."""
    work = _start(spark, "winner_backfill")
    WT.backfill_winners(T.reaction_msgs(spark, base_dir, "record_id", "value"), f"{work}/winners")
    return spark.read.parquet(f"{work}/winners").select("win_date", "window_start", "window_end", "max_emoji", "max_count")


def winner_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winners table kept current by merging each micro-batch's recounted windows."""
    work = _start(spark, "winner_table_upsert")
    WT.start_winner_upsert(_reactions(spark, base_dir), f"{work}/records", f"{work}/winners", f"{work}/checkpoint")
    return S.read_keyed(spark, f"{work}/winners", WT.WINNER_SCHEMA)


def _routed_heartbeats(spark: SparkSession, base_dir: str, work: str) -> Topics:
    topics = Topics(f"{work}/topics")
    LJ.start_heartbeat_routing(T.stream_table(spark, base_dir, "heartbeat_msgs"), topics, f"{work}/checkpoints/routing")
    return topics


def heartbeat_routing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats as published to their collectors' topics."""
    work = _start(spark, "heartbeat_routing_stream")
    sent = LJ.read_heartbeat_topics(spark, _routed_heartbeats(spark, base_dir, work), stream=False)
    return sent.select("topic", *LJ.HEARTBEAT_FIELDS, "received_at")


def node_failure_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outage alerts of the streaming failure monitor over the heartbeat topics."""
    work = _start(spark, "node_failure_stream")
    LJ.start_failure_alerts(spark, _routed_heartbeats(spark, base_dir, work), f"{work}/alerts", f"{work}/checkpoints/alerts")
    return spark.read.parquet(f"{work}/alerts")


def stream_node_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each node's latest arrival as published by the streaming job."""
    work = _start(spark, "stream_node_last_seen")
    hb = T.stream_table(spark, base_dir, "heartbeat_msgs")
    LJ.start_last_seen(hb, f"{work}/state", f"{work}/checkpoint")
    return S.read_keyed(spark, f"{work}/state", LJ.LAST_SEEN_SCHEMA)


def node_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The node status table after merging every heartbeat batch."""
    work = _start(spark, "node_status_upsert")
    hb = T.stream_table(spark, base_dir, "heartbeat_msgs")
    LJ.start_status_upsert(hb, f"{work}/status", f"{work}/checkpoint")
    return S.read_keyed(spark, f"{work}/status", LJ.STATUS_SCHEMA)


def _routed_logs(spark: SparkSession, base_dir: str, work: str) -> Topics:
    topics = Topics(f"{work}/topics")
    GJ.start_log_routing(T.stream_table(spark, base_dir, "log_msgs"), topics, f"{work}/checkpoints/routing")
    return topics


def log_routing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records as published to info_log and error_log; the dropped ones are counted per level."""
    work = _start(spark, "log_routing_stream")
    topics = _routed_logs(spark, base_dir, work)
    GJ.start_drop_counts(T.stream_table(spark, base_dir, "log_msgs"), f"{work}/dropped", f"{work}/checkpoints/dropped")
    return GJ.read_log_topics(spark, topics, stream=False).select("topic", *GJ.RECORD_FIELDS)


def stream_error_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts raised from the error topic as records arrive."""
    work = _start(spark, "stream_error_alerts")
    GJ.start_error_alerts(spark, _routed_logs(spark, base_dir, work), f"{work}/alerts", f"{work}/checkpoints/alerts")
    return spark.read.parquet(f"{work}/alerts")


def _archive(spark: SparkSession, base_dir: str, work: str) -> str:
    topics, archive = _routed_logs(spark, base_dir, work), f"{work}/archive"
    GJ.start_log_archive(spark, topics, archive, f"{work}/checkpoints/archive")
    return archive


def log_archive_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive lines written by the archive job, with id and level; ERROR records also raise alerts."""
    work = _start(spark, "log_archive_stream")
    archive = _archive(spark, base_dir, work)
    GJ.start_error_alerts(spark, Topics(f"{work}/topics"), f"{work}/alerts", f"{work}/checkpoints/alerts")
    field = {name: F.get_json_object("line", f"$.{name}").alias(name) for name in ("log_id", "log_level")}
    return GJ.read_archive(spark, archive, stream=False).select(*field.values(), "line")


def log_index_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day-partitioned store written incrementally from the archive."""
    work = _start(spark, "log_index_stream")
    GJ.start_log_index(spark, _archive(spark, base_dir, work), f"{work}/store", f"{work}/checkpoints/index")
    return GJ.read_index(spark, f"{work}/store")


# Reference SQL (DuckDB): what each job has published once its input is drained.
# Window jobs emit only windows that closed: end at most the last event time minus 1 s.
CLOSED_WINDOWS_SQL = """
, closed AS (SELECT max(event_time) - INTERVAL 1 SECOND AS wm FROM reactions)
"""

STREAM_WINDOW_COUNTS_SQL = REACTIONS_CTE_SQL + CLOSED_WINDOWS_SQL + """
, counts AS (
  SELECT make_timestamp(epoch_us(event_time) // 2000000 * 2000000) AS window_start,
         make_timestamp(epoch_us(event_time) // 2000000 * 2000000 + 2000000) AS window_end,
         emoji_type, count(*) AS reaction_count
  FROM reactions WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT counts.* FROM counts, closed WHERE window_end <= wm
"""

STREAM_WINDOW_WINNER_SQL = WINNERS_CTE_SQL + """
, closed AS (SELECT max(event_time) - INTERVAL 1 SECOND AS wm FROM reactions)
SELECT window_start, window_end, max_emoji, max_count FROM winners, closed WHERE window_end <= wm
"""

WINNER_BACKFILL_SQL = WINNERS_CTE_SQL + """
SELECT window_start::DATE AS win_date, window_start, window_end, max_emoji, max_count FROM winners
"""

WINNER_TABLE_UPSERT_SQL = WINNERS_CTE_SQL + """
, latest AS (
  SELECT make_timestamp(epoch_us(event_time) // 2000000 * 2000000) AS window_start, max(record_id) AS updated_record
  FROM reactions WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT w.window_start, w.window_end, w.max_emoji, w.max_count, l.updated_record FROM winners w JOIN latest l USING (window_start)
"""

STREAM_REACTION_DEDUP_SQL = """
SELECT * FROM reaction_msgs QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at) = 1
"""

REACTION_TOPIC_ARCHIVE_SQL = """
SELECT received_at::DATE AS arrival_date, record_id, partition_no, value, received_at FROM reaction_msgs
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at) = 1
"""

HEARTBEAT_ROUTING_STREAM_SQL = """
SELECT origin || 'Heartbeat' AS topic, node_id, origin, message_type, status, timestamp, received_at FROM heartbeat_msgs
"""

NODE_STATUS_UPSERT_SQL = """
SELECT node_id, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS beat_rows
FROM heartbeat_msgs WHERE node_id IS NOT NULL GROUP BY node_id
"""

STREAM_NODE_LAST_SEEN_SQL = """
SELECT node_id, max(received_at) AS last_seen, count(DISTINCT received_at) AS beat_count
FROM heartbeat_msgs GROUP BY node_id
"""

NODE_FAILURE_STREAM_SQL = """
WITH cut AS (SELECT max(received_at)::TIMESTAMP - INTERVAL 1 SECOND AS as_of FROM heartbeat_msgs),
arr AS (
  SELECT DISTINCT node_id, received_at::TIMESTAMP AS received_at FROM heartbeat_msgs, cut
  WHERE received_at IS NOT NULL AND received_at::TIMESTAMP <= as_of
),
gaps AS (SELECT node_id, received_at, lead(received_at) OVER (PARTITION BY node_id ORDER BY received_at) AS nxt FROM arr)
SELECT node_id, received_at AS last_seen, received_at + INTERVAL 9 SECOND AS failed_at
FROM gaps, cut WHERE epoch_us(coalesce(nxt, as_of)) - epoch_us(received_at) > 9000000
"""

LOG_ROUTING_STREAM_SQL = """
SELECT CASE log_level WHEN 'INFO' THEN 'info_log' ELSE 'error_log' END AS topic, *
FROM log_msgs WHERE log_level IN ('INFO', 'ERROR')
"""

STREAM_ERROR_ALERTS_SQL = """
SELECT log_id, node_id, service_name, message, error_details.error_code AS error_code,
       error_details.error_message AS error_message, timestamp,
       CASE WHEN timestamp IS NULL OR isnan(timestamp) OR isinf(timestamp) OR timestamp < 0
                 OR timestamp >= 253402300800 THEN NULL
            ELSE make_timestamp(round(timestamp * 1000000)::BIGINT) END AS event_time
FROM log_msgs WHERE log_level = 'ERROR'
"""

LOG_INDEX_STREAM_SQL = """
WITH t AS (
  SELECT *, CASE WHEN timestamp IS NULL OR isnan(timestamp) OR isinf(timestamp) OR timestamp < 0
                      OR timestamp >= 253402300800 THEN NULL
                 ELSE make_timestamp(round(timestamp * 1000000)::BIGINT) END AS event_time
  FROM log_msgs WHERE log_level IN ('INFO', 'ERROR')
)
SELECT event_time::DATE AS log_date, log_id, node_id, log_level, message, service_name, error_details,
       timestamp, event_time FROM t
"""
