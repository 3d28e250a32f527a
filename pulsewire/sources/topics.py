"""Topics: the broker behind one envelope schema, on Kafka or on a shared file system.

An envelope is ``topic string, value string, received_at timestamp``. Jobs are
connected only through topics, and one setting, the location, decides for all of
them where topics live:

- ``kafka:host:9092,host2:9092``: topics of a broker. The value is the record's bytes as
  UTF-8 text and ``received_at`` the broker's timestamp. Needs Spark's Kafka connector.
- any other text: a shared folder. Each job publishes to a folder of its own, below which a
  topic is a ``topic=<name>`` partition. Spark's file sink lists the files of each
  finished micro-batch in that folder, and subscribers read only listed files: a job that
  stops while it writes, or writes a micro-batch again, changes nothing for them.

Subscribing to several topics reads them as one stream, as a consumer of several topics does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewire.config import PUBLISHERS
from pulsewire.sources.store import make_folder
from pulsewire.streaming.runner import run

ENVELOPE = "value string, received_at timestamp, topic string"
KAFKA = "kafka:"


@dataclass(frozen=True)
class Topics:
    """Where topics live, and which job publishes which of them."""

    location: str
    publishers: Mapping[str, Sequence[str]] = field(default_factory=lambda: PUBLISHERS)

    @property
    def kafka_servers(self) -> str | None:
        return self.location[len(KAFKA) :] if self.location.startswith(KAFKA) else None

    def folders(self, topics: Sequence[str]) -> list[str]:
        """Folders of the jobs that publish any of ``topics``."""
        unknown = set(topics) - {t for published in self.publishers.values() for t in published}
        if unknown:
            raise ValueError(f"no job publishes {sorted(unknown)}")
        jobs = [job for job, published in self.publishers.items() if set(topics) & set(published)]
        return [f"{self.location.rstrip('/')}/{job}" for job in jobs]


def topic_source(
    spark: SparkSession, where: Topics, topics: Sequence[str], stream: bool = True, starting_offsets: str = "earliest"
) -> DataFrame:
    """Envelopes of ``topics``: a stream, or with ``stream=False`` what they hold now.

    A new stream starts with the oldest message, so that jobs may be started in any
    order; ``starting_offsets="latest"`` skips what a broker holds already. Topics
    without a message yet are empty.
    """
    reader = spark.readStream if stream else spark.read
    if where.kafka_servers:
        options = {"kafka.bootstrap.servers": where.kafka_servers, "subscribe": ",".join(topics)}
        if stream:
            options["startingOffsets"] = starting_offsets
        raw = reader.format("kafka").options(**options).load()
        return raw.select("topic", F.col("value").cast("string").alias("value"), F.col("timestamp").alias("received_at"))
    parts = []
    for folder in where.folders(topics):
        make_folder(spark, folder)
        files = reader.schema(ENVELOPE).parquet(folder)
        parts.append(files.where(F.col("topic").isin(list(topics))).select("topic", "value", "received_at"))
    return reduce(DataFrame.unionByName, parts)


def topic_sink(
    envelopes: DataFrame, where: Topics, checkpoint: str, publisher: str, once: bool = True
) -> StreamingQuery:
    """Publish a stream of envelopes, each row to the topic in its ``topic`` column.

    ``publisher`` names the job, and with it the query. Files hold every row exactly once, also after
    a restart from ``checkpoint``. A broker may get a micro-batch twice, so its consumers
    key on the message content. Rows without ``received_at`` get the time of publishing.
    """
    if where.kafka_servers:
        writer = envelopes.select("topic", "value").writeStream.format("kafka").option("kafka.bootstrap.servers", where.kafka_servers)
    else:
        folder = f"{where.location.rstrip('/')}/{publisher}"
        received = F.coalesce(F.col("received_at"), F.current_timestamp()) if "received_at" in envelopes.columns else F.current_timestamp()
        rows = envelopes.select("value", received.alias("received_at"), "topic")
        writer = rows.writeStream.format("parquet").partitionBy("topic").option("path", folder)
    return run(writer.queryName(publisher).option("checkpointLocation", checkpoint), once)


def publish(envelopes: DataFrame, where: Topics, publisher: str) -> None:
    """Publish the rows of a batch job, each to the topic in its ``topic`` column."""
    if where.kafka_servers:
        envelopes.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", where.kafka_servers).save()
    else:
        rows = envelopes.select("value", F.current_timestamp().alias("received_at"), "topic")
        rows.write.mode("append").partitionBy("topic").parquet(f"{where.location.rstrip('/')}/{publisher}")


def to_record(columns: Sequence[str]) -> Column:
    """The columns of a row as one JSON object; nulls are left out."""
    return F.to_json(F.struct(*columns))


def records(envelopes: DataFrame, schema: str) -> DataFrame:
    """The JSON objects in ``envelopes`` as columns, with ``topic`` and ``received_at``."""
    return envelopes.select("topic", "received_at", F.from_json("value", schema).alias("_r")).select("topic", "received_at", "_r.*")
