"""Standing jobs on service logs: routing, archive, alerts and the day-partitioned index.

    posted logs -> route by level -> info_log / error_log topics
    topics -> archive (one JSON line per record); error_log -> alerts
    archive files -> parse -> event time and day -> store partitioned by log_date

Each job keeps its own checkpoint and writes through Spark's file sink. Its list of
finished micro-batches is what the next job reads, and how far that job has read it is the position
from which it resumes: no line is skipped or stored twice, wherever a job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import LOG_ROUTES
from pulsewire.functions.json_fields import parsed_json
from pulsewire.operators import logs as L
from pulsewire.sources.store import make_folder
from pulsewire.sources.tables import SCHEMAS
from pulsewire.sources.topics import Topics, records, to_record, topic_sink, topic_source
from pulsewire.streaming.runner import idempotent_writer, run

LOG_SCHEMA = SCHEMAS["log_msgs"]
RECORD_FIELDS = ("log_id", "node_id", "log_level", "message_type", "message", "service_name", "error_details", "timestamp")
INDEX_SCHEMA = (
    "valid boolean, log_date date, log_id string, node_id bigint, log_level string, message string, service_name string, "
    "error_details struct<error_code:string,error_message:string>, timestamp double, event_time timestamp, line string"
)
STORE_COLUMNS = ("log_id", "node_id", "log_level", "message", "service_name", "error_details", "timestamp", "event_time")


def start_log_routing(logs: DataFrame, topics: Topics, checkpoint: str, once: bool = True):
    """Standing job: publish INFO and ERROR records as JSON to their topics; other levels go nowhere."""
    routed = L.route(logs).select("topic", to_record(RECORD_FIELDS).alias("value"))
    return topic_sink(routed, topics, checkpoint, "log_routing", once)


def start_drop_counts(logs: DataFrame, drops: str, checkpoint: str, once: bool = True):
    """Standing job: count the records of each level that no route accepts, per micro-batch.

    Only the level is read; a repeated micro-batch replaces its own counts.
    """
    unrouted = ~F.coalesce(F.col("log_level").isin(list(LOG_ROUTES)), F.lit(False))
    write = idempotent_writer({drops: lambda b: b.groupBy("log_level").agg(F.count(F.lit(1)).alias("dropped"))})
    writer = logs.select("log_level").where(unrouted).writeStream.queryName("log_drops").foreachBatch(write)
    return run(writer.option("checkpointLocation", checkpoint), once)


def read_log_topics(spark: SparkSession, topics: Topics, *names: str, stream: bool = True) -> DataFrame:
    """Log records of the topics ``names`` (default: all log topics), with ``topic``."""
    envelopes = topic_source(spark, topics, names or list(LOG_ROUTES.values()), stream)
    return records(envelopes, LOG_SCHEMA).drop("received_at")


def start_log_archive(spark: SparkSession, topics: Topics, archive: str, checkpoint: str, once: bool = True):
    """Standing job: append every record of both log topics, whole, as one JSON line to the archive."""
    merged = topic_source(spark, topics, list(LOG_ROUTES.values()))
    writer = merged.select("value").writeStream.queryName("log_archive").format("text").option("path", archive)
    return run(writer.option("checkpointLocation", checkpoint), once)


def start_error_alerts(spark: SparkSession, topics: Topics, out: str, checkpoint: str, once: bool = True):
    """Standing job: one alert per record of the error topic, details flattened."""
    alerts = L.error_alerts(read_log_topics(spark, topics, LOG_ROUTES["ERROR"]))
    writer = alerts.writeStream.queryName("error_alerts").format("parquet").option("path", out)
    return run(writer.option("checkpointLocation", checkpoint), once)


def read_archive(spark: SparkSession, archive: str, stream: bool = True) -> DataFrame:
    """Lines of the archive's finished files; a stream goes on after the last file it has read."""
    make_folder(spark, archive)
    reader = spark.readStream if stream else spark.read
    return reader.schema("value string").text(archive).select(F.col("value").alias("line"))


def parse_archive(lines: DataFrame) -> DataFrame:
    """Archive lines as log records with ``event_time`` and ``log_date``; ``valid`` marks parsable lines."""
    record = F.from_json("line", LOG_SCHEMA)
    parsed = lines.select("line", parsed_json("line").isNotNull().alias("valid"), record.alias("r"))
    return L.with_event_time(parsed.select("line", "valid", "r.*"))


def start_log_index(spark: SparkSession, archive: str, index: str, checkpoint: str, once: bool = True):
    """Standing job: store new archive lines in the day-partitioned log store.

    Lines that are not valid JSON are kept aside in a partition of their own, so
    that each line is read and parsed once and is in exactly one place.
    """
    parsed = parse_archive(read_archive(spark, archive)).withColumn("line", F.when(~F.col("valid"), F.col("line")))
    rows = parsed.select("valid", "log_date", *STORE_COLUMNS, "line")
    writer = rows.writeStream.queryName("log_index").format("parquet").partitionBy("valid", "log_date").option("path", index)
    return run(writer.option("checkpointLocation", checkpoint), once)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The stored logs; a filter on ``log_date`` reads only those days."""
    return spark.read.schema(INDEX_SCHEMA).parquet(index).where("valid").select("log_date", *STORE_COLUMNS)


def read_unparsable(spark: SparkSession, index: str) -> DataFrame:
    """The archive lines that were kept aside."""
    return spark.read.schema(INDEX_SCHEMA).parquet(index).where("not valid").select("line")
