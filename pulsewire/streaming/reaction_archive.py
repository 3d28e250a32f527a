"""The archive of the raw reaction topic, and the erasure of users from it.

Records lie in Parquet files by arrival date, arrival hour and the micro-batch that wrote
them. A record that is delivered again has the same arrival time, so a micro-batch needs
only the stored ids of its own arrival hours to tell what is new: no record is archived twice, however late it is
repeated, and the job keeps no state.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions.json_fields import node_text, object_field, with_parsed
from pulsewire.functions.times import utc_date
from pulsewire.sources.store import make_folder, materialize
from pulsewire.streaming.runner import run

RECORD = "record_id bigint, partition_no int, value string, received_at timestamp"
ARCHIVE = RECORD + ", arrival_date date, arrival_hour int, batch bigint"
PARTITIONS = ["arrival_date", "arrival_hour", "batch"]


def read_reaction_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records with their partitions; a filter on ``arrival_date`` reads only those days."""
    make_folder(spark, archive)
    return spark.read.schema(ARCHIVE).parquet(archive)


def _replace_partitions(rows: DataFrame, archive: str) -> None:
    """Write ``rows``, replacing the partitions that they belong to and no others."""
    spread = rows.hint("rebalance", *[F.col(c) for c in PARTITIONS])
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(archive)


def start_topic_archive(msgs: DataFrame, archive: str, checkpoint: str, once: bool = True):
    """Standing job: archive each broker record once, unchanged, by its UTC arrival date.

    A micro-batch that is run again after a restart replaces its own files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.pmod(F.unix_seconds("received_at"), F.lit(86400)) / 3600).cast("int")
        rows = batch.select("*", utc_date("received_at").alias("arrival_date"), hour.alias("arrival_hour"))
        hours = rows.select("arrival_date", "arrival_hour").distinct().collect()
        if not hours:
            return
        known = read_reaction_archive(batch.sparkSession, archive).where(
            F.col("arrival_date").isin({r[0] for r in hours}) & F.col("arrival_hour").isin({r[1] for r in hours}) & (F.col("batch") < batch_id)
        )
        fresh = rows.dropDuplicates(["record_id"]).join(known.select("record_id"), "record_id", "left_anti")
        _replace_partitions(fresh.withColumn("batch", F.lit(batch_id).cast("bigint")), archive)

    writer = msgs.writeStream.queryName("reaction_archive").foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, once)


def names_user(value: str, user_ids: Sequence[str]) -> Column:
    """Whether a body parsed by ``with_parsed`` is of one of the users.

    A JSON object is judged by its ``user_id``. Any other text, such as a body that was
    cut off, counts if it holds an id that is not followed by a further digit.
    """
    user = node_text(object_field("user_id"), value, "user_id")
    anywhere = "|".join(re.escape(u) for u in user_ids)
    found = F.when(F.col("_object"), user.isin(list(user_ids))).otherwise(F.col(value).rlike(f"(?:{anywhere})(?![0-9])"))
    return F.coalesce(found, F.lit(False))


def erase_users(spark: SparkSession, archive: str, user_ids: Sequence[str]) -> DataFrame:
    """Erase all records of ``user_ids`` from the archive; returns erased and kept records per ``arrival_date``.

    Only partitions that hold such a record are written anew, and their old files go.
    All other records stay as they are, byte for byte. Doing it again erases nothing.
    Stop the archive job meanwhile.
    """
    marked = with_parsed(read_reaction_archive(spark, archive)).withColumn("_erased", names_user("value", user_ids))
    counts = marked.groupBy(*PARTITIONS).agg(F.count_if("_erased").alias("erased"), F.count_if(~F.col("_erased")).alias("kept"))
    counts = materialize(counts)
    touched = counts.where("erased > 0")
    left = marked.where(~F.col("_erased")).join(touched.select(*PARTITIONS), PARTITIONS, "left_semi")
    columns = [f.split()[0] for f in ARCHIVE.split(", ")]
    _replace_partitions(left.select(*columns), archive)
    # A partition that loses every record gets an empty file in place of its old ones.
    nothing = spark.createDataFrame([], RECORD).coalesce(1)
    for r in touched.where("kept = 0").select(*PARTITIONS).toLocalIterator():
        nothing.write.mode("overwrite").parquet(f"{archive}/" + "/".join(f"{name}={r[name]}" for name in PARTITIONS))
    return counts.groupBy("arrival_date").agg(F.sum("erased").alias("erased"), F.sum("kept").alias("kept"))
