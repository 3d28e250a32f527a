"""Readers for the stored tables of the service.

Each table is one Parquet dataset below a base folder. Reads name only the
columns a caller asks for, so the scan's ReadSchema stays narrow and filters on
those columns reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column types of the service's tables (Spark DDL).
SCHEMAS = {
    "reaction_msgs": "record_id bigint, partition_no int, value string, received_at timestamp",
    "log_msgs": (
        "log_id string, node_id bigint, log_level string, message_type string, message string, "
        "service_name string, error_details struct<error_code:string,error_message:string>, "
        "timestamp double"
    ),
    "heartbeat_msgs": (
        "node_id bigint, origin string, message_type string, status string, timestamp string, "
        "received_at timestamp"
    ),
    "node_registry": (
        "node_id bigint, service_name string, host string, zone string, "
        "registered_at timestamp, retired_at timestamp"
    ),
    "client_sessions": (
        "session_id bigint, user_id string, node_id bigint, leaf_topic string, "
        "joined_at timestamp, left_at timestamp"
    ),
    "relay_msgs": "record_id bigint, topic string, value string, received_at timestamp",
    "emoji_catalog": "emoji string, label string, active boolean, added_at timestamp",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` below ``base_dir``, optionally only ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def reaction_msgs(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "reaction_msgs", *columns)


def log_msgs(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "log_msgs", *columns)


def heartbeat_msgs(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "heartbeat_msgs", *columns)


def node_registry(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "node_registry", *columns)


def client_sessions(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "client_sessions", *columns)


def emoji_catalog(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "emoji_catalog", *columns)


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of new files in its folder.

    A table may be a single Parquet file or a folder of part files; new files
    that appear are read in later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base_dir, name)
    if "://" not in path and os.path.isfile(path):
        # A single-file table: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
