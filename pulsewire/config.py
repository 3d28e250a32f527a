"""Constants of the service and session helpers.

The constants are the service's configured values: the delivery tree of
clusters and subscribers, topic names, window sizes and the heartbeat timeout.
Transforms take them as default arguments so callers can override.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Delivery tree: cluster topics and the subscriber suffixes of each cluster.
CLUSTERS = ["c1", "c2", "c3"]
SUBSCRIBERS = ["s1", "s2", "s3"]
# Leaf topics in delivery order: every cluster followed by each of its subscribers.
LEAVES = [c + s for c in CLUSTERS for s in SUBSCRIBERS]

MAIN_TOPIC = "main_topic"
REACTION_TOPIC = "emoji_topic"
LOG_ROUTES = {"INFO": "info_log", "ERROR": "error_log"}
HEARTBEAT_ORIGINS = ["client", "server", "cpub"]
HEARTBEAT_TOPICS = [origin + "Heartbeat" for origin in HEARTBEAT_ORIGINS]
# Ingest's own topics: bodies that are not JSON, and the reply to each post.
REJECT_TOPIC, REPLY_TOPIC = "emoji_rejects", "emoji_replies"
# Every topic that a user of the service may subscribe to.
SERVICE_TOPICS = [REACTION_TOPIC, MAIN_TOPIC, *CLUSTERS, *LEAVES, *LOG_ROUTES.values(), *HEARTBEAT_TOPICS]
# Which job publishes which topics. On a file system each job has a folder of its own.
PUBLISHERS = {
    "ingest": [REACTION_TOPIC, REJECT_TOPIC, REPLY_TOPIC],
    "winners": [MAIN_TOPIC],
    "cluster_relay": [*CLUSTERS, *LOG_ROUTES.values()],
    **{f"subscriber_relay_{c}": [c + s for s in SUBSCRIBERS] for c in CLUSTERS},
    "log_routing": [*LOG_ROUTES.values()],
    "heartbeat_routing": HEARTBEAT_TOPICS,
    "repairs": [MAIN_TOPIC, *LEAVES],
}

WINDOW_SIZE = "2 seconds"
WATERMARK_DELAY = "1 second"
HEARTBEAT_TIMEOUT = "9 seconds"

# Largest epoch second that is still a valid timestamp (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECOND = 253402300799

# Sub-folder of the session's checkpoint directory that holds job state and outputs.
WORK_SUBDIR = "pulsewire"


def prepare_session(spark: SparkSession) -> None:
    """Pin what the service's data needs: times in UTC, and JSON objects may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    directory). Jobs keep their streaming checkpoints and intermediate tables
    below it, so an executor loss never loses state kept on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is as shared as it gets.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pulsewire-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    return root.rstrip("/")
