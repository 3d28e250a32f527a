"""The whole service as standing jobs that are connected only through topics.

    posts -> ingest -> emoji_topic -> winners -> main_topic -> clusters -> leaves
    logs -> routing -> info_log, error_log -> archive, alerts
    heartbeats -> routing -> one topic per collector -> failure alerts

Where the topics live, on a broker or in a shared folder, is one setting for all jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewire.config import CLUSTERS, REACTION_TOPIC, SERVICE_TOPICS
from pulsewire.sources.topics import Topics, topic_source
from pulsewire.streaming import liveness_jobs, log_jobs, reaction_jobs


def start_service(
    posts: DataFrame, logs: DataFrame, heartbeats: DataFrame, topics: Topics, out: str, state: str, once: bool = True
) -> list[StreamingQuery]:
    """Start every job of the service and return their queries.

    ``posts`` (record_id, value, received_at), ``logs`` and ``heartbeats`` are the streams
    that reach the service from outside; all other jobs read topics. The log archive and the
    alerts go to folders below ``out``. Each job keeps its position below ``state``, so that a
    restart goes on where it stopped. With ``once`` the jobs run one after the
    other until all input is processed; otherwise they run side by side until stopped.
    """
    spark = posts.sparkSession
    jobs = [
        lambda ck: reaction_jobs.start_ingest(posts, topics, ck, once=once),
        lambda ck: reaction_jobs.start_live_winners(topic_source(spark, topics, [REACTION_TOPIC]), topics, ck, once),
        lambda ck: reaction_jobs.start_cluster_relay(spark, topics, ck, once=once),
        *(lambda ck, c=c: reaction_jobs.start_subscriber_relay(spark, topics, ck, c, once=once) for c in CLUSTERS),
        lambda ck: log_jobs.start_log_routing(logs, topics, ck, once),
        lambda ck: log_jobs.start_log_archive(spark, topics, f"{out}/log_archive", ck, once),
        lambda ck: log_jobs.start_error_alerts(spark, topics, f"{out}/error_alerts", ck, once),
        lambda ck: liveness_jobs.start_heartbeat_routing(heartbeats, topics, ck, once),
        lambda ck: liveness_jobs.start_failure_alerts(spark, topics, f"{out}/failure_alerts", ck, once=once),
    ]
    return [start(f"{state}/{number}") for number, start in enumerate(jobs)]


def topic_volumes(spark: SparkSession, topics: Topics, names: Sequence[str] = SERVICE_TOPICS) -> DataFrame:
    """Messages published to each of the topics ``names`` so far, 0 where there are none."""
    sent = topic_source(spark, topics, names, stream=False).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    wanted = spark.createDataFrame([(name,) for name in names], "topic string")
    return wanted.join(sent, "topic", "left").select("topic", F.coalesce("n", F.lit(0)).cast("bigint").alias("messages"))
